"""Explicit schemas and readers for the tables the jobs consume.

Schemas are never inferred: the rating log is raw bytes, and every typed
column is produced by the decoders in ``tallystream.functions``.  Parquet
readers prune columns and push filters into the scan, so a query that needs
two columns of the log only reads those two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_LOG = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # Keyed rating records as appended to the rating log.
    "rating_log": RAW_LOG,
    # Rating records of a sender that validates them; its partitions are numbered as long.
    "checked_log": T.StructType([T.StructField("log_partition", T.LongType()), *RAW_LOG.fields[1:]]),
    # Keyed summary records exported by an earlier run of the table job.
    "summary_records": RAW_LOG,
    "titles": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("movie_name", T.StringType()),
    ]),
    "rating_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("sorted", T.BooleanType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("movie", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "lookup_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
    ]),
    "consumer_offsets": T.StructType([
        T.StructField("group_id", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_log")


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")
