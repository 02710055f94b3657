"""Audit queries over the raw log, the decoded records and the commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import audits
from tallystream.plans import base
from tallystream.sources.tables import read_table


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key is missing or names another movie than the payload."""
    return audits.key_mismatches(base.records(spark, data_dir))


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records with the same key and value bytes at different offsets."""
    return audits.resent(base.records(spark, data_dir))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: rows, records, offsets, bad, undated and unusable records."""
    return audits.partition_profile(base.log(spark, data_dir), base.records(spark, data_dir),
                                    base.timed(spark, data_dir))


def rating_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality counts over decoded ratings."""
    return audits.quality_profile(base.timed(spark, data_dir), base.titles(spark, data_dir))


def late_rating_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per append day and log partition, the share of usable ratings over a day old on arrival."""
    return audits.late_share(base.accepted(spark, data_dir))


def untitled_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that receive usable ratings but have no title."""
    return audits.untitled(base.accepted(spark, data_dir), base.titles(spark, data_dir))


def partition_time_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: own, borrowed and missing event times and the final partition time."""
    return audits.partition_time(base.timed(spark, data_dir))


def commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated, backward and beyond-the-end offset commits."""
    return audits.commit_audit(read_table(spark, data_dir, "consumer_offsets"),
                               base.log(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consuming application is behind each log partition."""
    return audits.consumer_lag(read_table(spark, data_dir, "consumer_offsets"),
                               base.log(spark, data_dir), base.records(spark, data_dir))


def hot_movies_per_partition(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each log partition's most-rated movies and their share of its usable ratings."""
    return audits.hot_movies(base.accepted(spark, data_dir), k)
