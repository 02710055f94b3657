"""Shared stages written once per application and read back by every report.

The reports share a few expensive stages: decoding the JSON log, assigning
event time, ordering usable ratings and building the changelog.  Each stage
is written once as Parquet under the shared checkpoint folder
(``spark.checkpoint.dir``) and read back by later queries, the usual way a
data team splits an ingest job from its reports.  Reading a written table
also cuts the lineage: a lost executor only recomputes the stage it was
running, never the JSON decode of the whole log.

A stage's folder name holds the application id and a hash of the input
folder and its current files, so a log that has grown gets new stages, two
applications never share a half-written stage, and a stage is registered only
after Spark has committed its write.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystream.session import checkpoint_root, folders_written_side_by_side

_lock = threading.Lock()
_building: dict[tuple[str, str, str, str], threading.Lock] = {}
_written: dict[tuple[str, str, str, str], tuple[str, StructType]] = {}


def _app_id(spark: SparkSession) -> str:
    return spark.conf.get("spark.app.id", None) or spark.sparkContext.applicationId


def _input_version(spark: SparkSession, data_dir: str) -> str:
    """Number, size and newest time of the files that stages are built from."""
    files = spark.read.format("binaryFile").load(f"{data_dir.rstrip('/')}/{{rating_log,checked_log,titles}}.parquet")
    return str(tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first()))


def _stage_path(spark: SparkSession, data_dir: str, version: str, name: str) -> str:
    app = _app_id(spark)
    digest = hashlib.sha1(f"{data_dir.rstrip('/')} {version}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tallystream-stages/{app}/{digest}/{name}"


def stage(spark: SparkSession, data_dir: str, name: str,
          build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
    """Return stage ``name`` for ``data_dir`` as it is now, writing it first if needed."""
    version = _input_version(spark, data_dir)
    key = (_app_id(spark), data_dir.rstrip("/"), version, name)
    with _lock:
        guard = _building.setdefault(key, threading.Lock())
    with guard:  # callers asking for the same stage at once wait for one write
        with _lock:
            entry = _written.get(key)
        if entry is None:
            path = _stage_path(spark, data_dir, version, name)
            df = build()
            writer = df.write.mode("overwrite").option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            with folders_written_side_by_side(spark):
                writer.parquet(path)
            entry = (path, df.schema)
            with _lock:
                _written[key] = entry
    path, schema = entry
    return spark.read.schema(schema).parquet(path)


def forget(spark: SparkSession, data_dir: str | None = None) -> None:
    """Drop the registry entries of this application (the files stay)."""
    app = _app_id(spark)
    with _lock:
        for key in [k for k in _written if k[0] == app
                    and (data_dir is None or k[1] == data_dir.rstrip("/"))]:
            del _written[key]
