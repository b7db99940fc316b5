"""CSV exports that read back exactly.

Spark's CSV defaults lose data: they trim outer spaces, write an empty string
and a null alike, escape quotes with a backslash and cut timestamps to
milliseconds. The options below keep every value: quotes are doubled,
spaces kept, a null written as nothing and an empty string as ``""``,
timestamps written to the microsecond, and values with line breaks quoted and
read back with ``multiLine``. Tables need at least two columns: a null alone on
its line would read back as an empty line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


#: A quoted line break hides where rows begin, so one task reads each file whole; this keeps files small.
ROWS_PER_FILE = 100_000

WRITTEN_NULLS = {"nullValue": "", "emptyValue": '""'}


def _read_nulls() -> dict[str, str]:
    # The reader turns a missing value into the null token before comparing
    # values with it, so the token must be one that no text equals.
    return {"nullValue": uuid.uuid4().hex, "emptyValue": ""}


def _options(sep: str, header: bool = True) -> dict[str, str]:
    opts = dict(CSV_OPTIONS)
    opts["sep"] = sep
    opts["header"] = "true" if header else "false"
    return opts


def csv_sink(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as a CSV folder with a header, replacing the previous run's output.

    Each task writes its own part files of at most ``ROWS_PER_FILE`` rows, so that
    both the export and reading it back scale with the cluster.
    """
    options = {**_options(sep), **WRITTEN_NULLS, "maxRecordsPerFile": ROWS_PER_FILE}
    df.write.mode("overwrite").options(**options).csv(path)


def csv_sink_semicolon(df: DataFrame, path: str) -> None:
    """As :func:`csv_sink`, separated by ``;``."""
    csv_sink(df, path, sep=";")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a folder written by :func:`csv_sink` back with its declared schema."""
    return spark.read.options(**_options(sep), **_read_nulls()).schema(schema).csv(path)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(hadoop_conf), jpath


def report_csv_sink(
    df: DataFrame,
    path: str,
    header: list[str],
    staging_dir: str,
    sep: str = ";",
) -> str:
    """Write ``df`` as exactly one CSV file at ``path`` with the given header line.

    ``df`` must already be globally ordered (``orderBy``); its range partitions
    are written in parallel as headerless parts under a fresh folder in
    ``staging_dir`` and then concatenated in partition order into ``path``,
    replacing the previous file. An empty ``df`` gives a header-only file.
    The concatenation copies bytes inside the JVM; no row reaches Python.
    """
    staging = f"{staging_dir.rstrip('/')}/report-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").options(**_options(sep, header=False), **WRITTEN_NULLS).csv(staging)
    jvm, fs, target = _jvm_fs(df.sparkSession, path)
    _, staging_fs, staging_path = _jvm_fs(df.sparkSession, staging)
    statuses = staging_fs.listStatus(staging_path)
    # Parts are named part-<index>-...; order by the index as a number, as
    # the index widens past five digits on very large outputs.
    parts = sorted(
        (s.getPath() for s in statuses if s.getPath().getName().startswith("part-")),
        key=lambda p: int(p.getName().split("-")[1]),
    )
    out = fs.create(target, True)
    try:
        out.write(bytearray((sep.join(header) + "\n").encode("utf-8")))
        for part in parts:
            stream = staging_fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    staging_fs.delete(staging_path, True)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a single-file report written by :func:`report_csv_sink`."""
    return spark.read.options(**_options(sep), **_read_nulls()).option("enforceSchema", "true").schema(schema).csv(path)
