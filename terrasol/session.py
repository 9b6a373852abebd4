"""Session helpers: a local session for tests and tools, UTC pinning and scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "terrasol", master: str = "local[*]", partitions: int = 8) -> SparkSession:
    """A small local session with the settings the jobs assume (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Tables store instants as UTC and naive clocks as ``timestamp_ntz``; every cast
    between the two in this library assumes a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediates.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder).  Raises if neither is set: callers on a cluster must name a shared
    folder, and tests set their own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir to a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured shared folder; only when none is configured (tests, local tools) use ``fallback``."""
    sc = spark.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/terrasol/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder a new path that doesn't exist yet, in the same store."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration()).rename(hadoop(path), hadoop(to))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make sure that there is a folder at ``path``."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(at)


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of files below ``path`` and their bytes."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(at)
    return found.getFileCount(), found.getLength()
