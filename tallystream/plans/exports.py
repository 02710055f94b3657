"""Export and codec queries: keyed JSON records, audit lines, summary logs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import exports
from tallystream.operators.changelog import CHANGELOG_COLUMNS
from tallystream.plans import base, core
from tallystream.session import checkpoint_root
from tallystream.sources.tables import read_table


def publish_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings waiting in publish requests as keyed JSON records, with send order."""
    return exports.publish_records(read_table(spark, data_dir, "rating_requests")).select(
        "request_id", "seq", "position", "record_key", "record_value")


def sort_request_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's ratings ordered by movie id (nulls last), ties by creation order."""
    return exports.send_positions(read_table(spark, data_dir, "rating_requests")).select(
        "request_id", "seq", "movie_id", "position")


def time_roundtrip_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation times that the 12-hour wire format does not carry back intact."""
    return exports.wire_roundtrip(read_table(spark, data_dir, "rating_requests"))


def export_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-movie table as keyed JSON summary records."""
    return exports.summary_records(base.table(spark, data_dir)).select(
        "movie_id", "record_key", "record_value")


def decode_summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported summary records back as typed rows with a status."""
    return exports.decode_summaries(read_table(spark, data_dir, "summary_records"))


def compact_summary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of the summary log: latest record per key, nulls delete."""
    return exports.compact_summaries(decode_summary_records(spark, data_dir))


def stored_summary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries with a zero count or an average that disagrees with sum / count."""
    return exports.stale_summaries(compact_summary_records(spark, data_dir))


def export_typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ratings re-keyed by their payload movie id, as JSON records."""
    return exports.rating_records(base.typed(spark, data_dir), "time").select(
        "log_partition", "log_offset", "record_key", "record_value")


def publish_summary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every summary update as a keyed JSON record, numbered in append order."""
    return exports.summary_records(base.changelog(spark, data_dir)).select(
        F.col("arrival_rank").alias("seq"), "record_key", "record_value")


def _sink(spark: SparkSession, sink: str | None) -> str:
    return sink or f"{checkpoint_root(spark)}/audit-lines/{uuid.uuid4().hex}"


def update_log_lines(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Every summary update with its audit line; the lines are also written to ``sink``."""
    line = exports.update_line(F.col("movie_id"), F.col("rating_avg"), F.col("movie_name"))
    updates = base.changelog(spark, data_dir).select(*CHANGELOG_COLUMNS, line.alias("line"))
    return exports.tap(updates, F.col("line"), _sink(spark, sink))


def window_log_lines(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """The audit line of each closed window, which is also written to ``sink``."""
    lines = core.windowed_update_counts(spark, data_dir).select(
        "movie_id", "window_start",
        exports.window_line(F.col("movie_id"), F.col("window_start"), F.col("window_end"),
                            F.col("update_count")).alias("line"))
    return exports.tap(lines, F.col("line"), _sink(spark, sink))


def rewritten_ratings(spark: SparkSession, data_dir: str, lossless: bool = True) -> DataFrame:
    """Every decoded rating as a new record, its time moved to the right half of the day."""
    restored = exports.restore_half_days(base.records(spark, data_dir).where("good").drop("record_key"))
    return exports.rating_records(restored, "time", lossless).select(
        "log_partition", "log_offset", "movie_id", "time", "shifted", "record_key", "record_value")


def _write(spark: SparkSession, records: DataFrame, order: list[str], target: str | None) -> DataFrame:
    """Append records to the folder ``target``, or to a new one, and read the folder back."""
    target = target or f"{checkpoint_root(spark)}/record-logs/{uuid.uuid4().hex}"
    exports.write_records(records, target, order)
    return spark.read.schema(records.schema).parquet(target)


def write_published_ratings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append the publish requests' records to a log, in request, then sending, order."""
    return _write(spark, publish_ratings(spark, data_dir), ["request_id", "position"], target)


def write_summary_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every summary update record to a log in arrival order."""
    return _write(spark, publish_summary_updates(spark, data_dir), ["seq"], target)


def write_summaries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the current summary records, one per movie."""
    return _write(spark, export_summaries(spark, data_dir), ["movie_id"], target)


def write_typed_ratings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the re-keyed rating records in offset order within each log partition."""
    return _write(spark, export_typed_ratings(spark, data_dir), ["log_partition", "log_offset"], target)


def write_lossless_log(spark: SparkSession, data_dir: str, target: str | None = None,
                       lossless: bool = True) -> DataFrame:
    """Rewrite the rating log with exact times, or with ``lossless=False`` in the 12-hour format."""
    return _write(spark, rewritten_ratings(spark, data_dir, lossless), ["log_partition", "log_offset"], target)
