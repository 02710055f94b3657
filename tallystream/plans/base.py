"""Shared stages of the named queries, each built from the raw tables.

``records``, ``ratings``, ``timed``, ``ordered`` and ``changelog`` are written once per
application (see ``stages``) and read back; the other helpers are cheap
projections of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators.changelog import CHANGELOG_COLUMNS, rating_changelog
from tallystream.operators.event_time import (
    accepted_ratings,
    assign_event_time,
    is_usable,
    order_usable,
)
from tallystream.operators.ingest import bad_records, good_records, ingest_records, rating_numbers
from tallystream.operators.summary import summary_table
from tallystream.plans.stages import stage
from tallystream.sources.tables import read_table


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_log")


def records(spark: SparkSession, data_dir: str, log_table: str = "rating_log") -> DataFrame:
    """Every distinct record of a log, decoded; partitioned by ``good``."""
    name = "records" if log_table == "rating_log" else f"records-{log_table}"
    return stage(spark, data_dir, name,
                 lambda: ingest_records(read_table(spark, data_dir, log_table)), partition_by=["good"])


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good records, decoded, one row per record."""
    return good_records(records(spark, data_dir))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good records with their numbers and times only, one row per record.

    Read from the log rather than from ``records``, whose digests, keys and
    titles take several times the space.
    """
    numbers = stage(spark, data_dir, "ratings",
                    lambda: rating_numbers(ingest_records(log(spark, data_dir))), partition_by=["good"])
    return numbers.where("good").drop("good")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_records(records(spark, data_dir))


def timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good records with ``event_time`` and ``has_own_time``."""
    return stage(spark, data_dir, "timed", lambda: assign_event_time(ratings(spark, data_dir)))


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings for order-free jobs (no event time values needed)."""
    return accepted_ratings(ratings(spark, data_dir))


def timed_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings with event time values but no arrival rank."""
    return timed(spark, data_dir).where(is_usable())


def ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings with event time, ``arrival_rank`` and ``stream_time``."""
    return stage(spark, data_dir, "ordered", lambda: order_usable(
        timed(spark, data_dir).drop("time", "has_own_time")).drop("__slice"))


def changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rating running values of each movie, titled, with stream time."""
    return stage(spark, data_dir, "changelog",
                 lambda: rating_changelog(ordered(spark, data_dir), titles(spark, data_dir)).select(
                     *CHANGELOG_COLUMNS, "stream_time"))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog for jobs that use a few of its columns: worked out anew, without titles, and not stored.

    Spark then leaves out the running values that a job does not ask for.
    """
    return rating_changelog(ordered(spark, data_dir), order=["arrival_rank"])


def table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-time per-movie table."""
    return summary_table(accepted(spark, data_dir), titles(spark, data_dir))
