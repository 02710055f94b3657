"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # All day and hour boundaries in this package are computed from epoch
    # arithmetic, but results read best in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tallystream",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings this package assumes."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so on
    a cluster it must be a folder every executor can reach (HDFS, S3, a
    shared mount) and an unset value is an error.  A local-mode session has
    a single machine, so there an unset value is replaced by a new
    temporary folder, recorded in the session for later jobs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # no SparkContext in this client
            root = None
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running jobs that write intermediate tables")
        root = tempfile.mkdtemp(prefix="tallystream-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for the jobs in the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def finished_shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each job in the block as soon as it ends.

    Every job there writes its result to the checkpoint folder, so nothing reads them again.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def folders_written_side_by_side(spark: SparkSession, folders: int = 8) -> AbstractContextManager[None]:
    """Let tasks keep a file open for each of a few partition folders instead of sorting their rows by folder."""
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders))
