"""Append-only tables with a commit log, for exactly-once merges and stream output.

Each write goes to a fresh attempt folder ``key=<key>/attempt=<id>`` and
becomes visible only when a log entry naming that attempt is appended.
Readers see committed attempts only, so a write that stopped half way is
never read, and a key already in the log is never written twice. Nothing is
ever deleted; abandoned attempt folders are inert.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        # Smallest and largest value of the ledger's range column in the
        # append, when it has one; lets readers skip appends outside a range.
        T.StructField("lo", T.LongType()),
        T.StructField("hi", T.LongType()),
    ]
)

#: Appends under this prefix and a number hold everything that the numbered appends up to it left standing.
SNAPSHOT = "snapshot-"

_SAFE_KEY = re.compile(r"^[A-Za-z0-9_.\-]+$")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


class Ledger:
    """A table at ``root`` made of committed, keyed appends of rows with ``schema``.

    With ``range_column`` (a bigint column), each commit records the column's
    smallest and largest value, and :meth:`read` can skip whole appends that
    cannot hold values in a given range. With ``parted_by`` (a column of few
    values), rows are stored apart by its value, and a condition on it opens
    only the folders it names.
    """

    def __init__(
        self, root: str, schema: T.StructType, range_column: str | None = None, parted_by: str | None = None
    ):
        self.root = root.rstrip("/")
        self.schema = schema
        self.range_column = range_column
        self.parted_by = parted_by

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def log(self, spark: SparkSession) -> DataFrame:
        """Committed appends: key, attempt, rows and commit time."""
        if not _exists(spark, self.log_path):
            return spark.createDataFrame([], LOG_SCHEMA)
        return spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def is_committed(self, spark: SparkSession, key: str) -> bool:
        return self.log(spark).where(F.col("key") == key).limit(1).count() > 0

    def read(
        self,
        spark: SparkSession,
        within: tuple[int, int] | None = None,
        keys: Column | None = None,
    ) -> DataFrame:
        """Committed rows, with the ``key`` they were appended under.

        ``within=(lo, hi)`` reads only appends whose recorded range overlaps
        it (and appends with no recorded range); rows outside the range may
        still be returned, never rows of a skipped append inside it.
        ``keys`` is a condition on the log's ``key`` column selecting appends.
        """
        full = T.StructType(
            list(self.schema.fields)
            + [T.StructField("key", T.StringType()), T.StructField("attempt", T.StringType())]
        )
        log = self.log(spark)
        if within is not None:
            lo, hi = within
            unknown = F.col("lo").isNull() | F.col("hi").isNull()
            log = log.where(unknown | ((F.col("hi") >= F.lit(lo)) & (F.col("lo") <= F.lit(hi))))
        if keys is not None:
            log = log.where(keys)
        # The log holds one row per commit (metadata, not data); reading it
        # on the driver lets the scan open only committed, in-range folders.
        folders = [f"{self.data_path}/key={r['key']}/attempt={r['attempt']}" for r in log.select("key", "attempt").collect()]
        if not folders:
            return spark.createDataFrame([], full).drop("attempt")
        return spark.read.schema(full).option("basePath", self.data_path).parquet(*folders).drop("attempt")

    def live(self, spark: SparkSession) -> DataFrame:
        """Rows of the newest snapshot and of the numbered appends after it.

        The newest snapshot is found in the log (one row per append); the folders
        of earlier appends are never opened.
        """
        newest = (
            self.log(spark)
            .where(F.col("key").startswith(SNAPSHOT))
            .agg(F.max(F.substring("key", len(SNAPSHOT) + 1, 20).cast("long")).alias("number"))
            .first()["number"]
        )
        if newest is None:
            return self.read(spark)
        # try_cast: snapshot keys are not numbers, whatever order the conditions run in.
        later = ~F.col("key").startswith(SNAPSHOT) & (F.expr("try_cast(key AS BIGINT)") > F.lit(newest))
        return self.read(spark, keys=(F.col("key") == f"{SNAPSHOT}{newest}") | later)

    def append(self, df: DataFrame, key: str, checked: bool = False) -> int:
        """Write ``df`` under ``key`` and commit it; returns the rows written.

        A key that is already committed is skipped and 0 is returned;
        ``checked=True`` says the caller has just made that check.
        """
        if not _SAFE_KEY.match(key):
            raise ValueError(f"key must match {_SAFE_KEY.pattern}: {key!r}")
        spark = df.sparkSession
        if not checked and self.is_committed(spark, key):
            return 0
        attempt = uuid.uuid4().hex
        folder = f"{self.data_path}/key={key}/attempt={attempt}"
        # Count and range are observed while writing, so no second pass reads them back.
        written = Observation(f"ledger-{attempt}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if self.range_column:
            metrics += [F.min(self.range_column).alias("lo"), F.max(self.range_column).alias("hi")]
        counted = df.select(*self.schema.fieldNames()).observe(written, *metrics)
        parted = [self.parted_by] if self.parted_by else []
        # Rows of a part meet in one task first, so that each part is one file.
        laid = counted.repartition(*parted) if parted else counted
        laid.write.mode("errorifexists").partitionBy(*parted).parquet(folder)
        seen = written.get
        rows = seen["rows"]
        entry = spark.createDataFrame(
            [(key, attempt, int(rows), dt.datetime.now().replace(microsecond=0), seen.get("lo"), seen.get("hi"))],
            LOG_SCHEMA,
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return int(rows)
