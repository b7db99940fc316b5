"""Session helpers: building a session and locating shared storage.

Jobs that write (exports, checkpoints, merged tables, stream state) need a
folder every executor can reach. On a cluster that folder is the one named
by ``spark.checkpoint.dir`` (or the more specific
``spark.supplylens.outputDir``); it is read from the session, never assumed.
Only a local-mode session with neither setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.supplylens.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "supplylens", **conf: str) -> SparkSession:
    """Return a session tuned for the reports; extra settings override defaults."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, made active for ``checkpoint()``.

    A local session without one is given a fresh folder, as in tests; any
    other session must be configured with ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    active = sc.getCheckpointDir()
    if active:
        return active
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder shared by all executors "
            "(for example on HDFS or object storage)."
        )
    folder = tempfile.mkdtemp(prefix="supplylens-checkpoint-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared output root for ``parts``."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/supplylens"
    return "/".join([root.rstrip("/"), *parts])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the session's shared folder and read it back.

    Later steps then start from files that every executor can read, whichever
    executors are lost meanwhile.
    """
    path = output_dir(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_version(spark: SparkSession, path: str) -> str:
    """Modification time and size of a single file; ``folder`` for a folder, which grows by new files."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target)
    return "folder" if status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"


def path_token(path: str) -> str:
    """A short stable name for a source folder, to keep per-source state apart."""
    import hashlib

    norm = os.path.normpath(path)
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.sha1(norm.encode()).hexdigest()[:10]
