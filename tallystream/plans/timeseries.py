"""Event-time series queries per movie and per log partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.wire_time import utc_day
from tallystream.operators import timeseries
from tallystream.operators.summary import attach_title
from tallystream.operators.windows import (
    GRACE_SECONDS,
    WINDOW_SECONDS,
    place_in_windows,
    reconcile,
    window_counts,
)
from tallystream.plans import base, core


def daily_movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and UTC day of event time: count, sum, average and title."""
    daily = timeseries.daily_summary(base.timed_usable(spark, data_dir))
    return attach_title(daily, base.titles(spark, data_dir)).select(
        "movie_id", "day", "ratings", "rating_sum", "rating_avg", "movie_name")


def cumulative_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's all-time average at the end of every arrival day."""
    last_day = base.log(spark, data_dir).select(F.max(utc_day(F.col("log_time")))).scalar()
    return timeseries.cumulative_daily(base.accepted(spark, data_dir), last_day)


def hourly_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, count and average in one-hour tumbling windows of event time."""
    hourly = timeseries.tumbling(base.timed_usable(spark, data_dir), "1 hour")
    return attach_title(hourly, base.titles(spark, data_dir)).select(
        "movie_id", "window_start", "window_end", "ratings", "rating_sum", "rating_avg",
        "movie_name")


def hopping_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, count and average in one-hour windows sliding every 15 minutes."""
    return timeseries.hopping(base.timed_usable(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each movie's ratings separated by ten quiet minutes."""
    return timeseries.bursts(base.timed_usable(spark, data_dir))


def rating_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a movie receives far more ratings than in its preceding day."""
    return timeseries.spikes(base.timed_usable(spark, data_dir))


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition, approximate quantiles of append delay after event time."""
    return timeseries.delay_quantiles(base.timed(spark, data_dir))


def event_time_window_counts(spark: SparkSession, data_dir: str, size_s: int = WINDOW_SECONDS,
                             grace_s: int = GRACE_SECONDS) -> DataFrame:
    """Closed 20-second windows of ratings placed by their own event time."""
    placed = place_in_windows(base.ordered(spark, data_dir), "event_time",
                              size_s=size_s, grace_s=grace_s)
    return window_counts(placed, "ratings", grace_s).where("closed").select(
        "movie_id", "window_start", "window_end", "ratings")


def window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: whether updates = closed window counts + open window counts + late updates."""
    return reconcile(core.rating_changelog(spark, data_dir), core.windowed_update_counts(spark, data_dir),
                     core.pending_windows(spark, data_dir), core.late_updates(spark, data_dir))
