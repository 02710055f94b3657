"""Event-time series per movie: days, hours, hopping windows, bursts and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.wire_time import floor_time, utc_day
from tallystream.operators.summary import average


def daily_summary(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC day of event time: count, sum and average."""
    return (ratings.groupBy("movie_id", utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
            .withColumn("rating_avg", average(F.col("rating_sum"), F.col("ratings"))))


def cumulative_daily(ratings: DataFrame, last_day) -> DataFrame:
    """Each movie's all-time values at the end of every arrival day.

    Daily partial aggregates are expanded to a dense day grid per movie
    (from its first arrival day to ``last_day``), then a running sum per
    movie runs over at most one row per day.
    """
    day = utc_day(F.col("log_time"))
    daily = (ratings.groupBy("movie_id", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("new_ratings"), F.sum("rating").alias("day_sum")))
    first = daily.groupBy("movie_id").agg(F.min("day").alias("first_day"))
    grid = first.select("movie_id", F.explode(F.sequence("first_day", last_day)).alias("day"))
    dense = grid.join(daily, ["movie_id", "day"], "left")
    w = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        "movie_id", "day",
        F.sum(F.coalesce("new_ratings", F.lit(0))).over(w).cast("bigint").alias("rating_count"),
        F.sum("day_sum").over(w).alias("rating_sum"),
        F.coalesce("new_ratings", F.lit(0)).cast("bigint").alias("new_ratings"),
    ).withColumn("rating_avg", average(F.col("rating_sum"), F.col("rating_count"))).select(
        "movie_id", "day", "rating_count", "rating_sum", "rating_avg", "new_ratings")


def tumbling(ratings: DataFrame, duration: str) -> DataFrame:
    """Per movie and epoch-aligned tumbling window of event time: count, sum, average."""
    return (ratings.groupBy("movie_id", F.window("event_time", duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum"))
            .select("movie_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "ratings", "rating_sum",
                    average(F.col("rating_sum"), F.col("ratings")).alias("rating_avg")))


def hopping(ratings: DataFrame, duration: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Per movie, count and average in overlapping windows of event time."""
    return (ratings.groupBy("movie_id", F.window("event_time", duration, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("rating_avg"))
            .select("movie_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "ratings", "rating_avg"))


def bursts(ratings: DataFrame, gap_minutes: int = 10, bucket_seconds: int = 60) -> DataFrame:
    """Bursts of a movie's ratings separated by at least ``gap_minutes`` of quiet.

    Spark's session windows join a rating that comes exactly one gap after
    the previous one, while a gap of exactly ``gap_minutes`` starts a new
    burst here, so sessions use a gap one microsecond shorter and the burst
    end is computed from the last rating.

    Two passes keep a hot movie from landing in one task: sessions are
    built inside each ``(movie, time bucket)`` of ``bucket_seconds``, then a
    movie's per-bucket sessions (at most one row per bucket and session) are
    merged by a second session window whose gap is each session's own
    reach, which joins sessions that continue across bucket edges.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    session_gap = f"{gap_us - 1} microseconds"
    first = (ratings.groupBy("movie_id", floor_time(F.col("event_time"), bucket_seconds).alias("__b"),
                             F.session_window("event_time", session_gap).alias("s"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"),
                  F.min("event_time").alias("t0"), F.max("event_time").alias("t1")))
    reach = F.concat((F.unix_micros("t1") + F.lit(gap_us - 1) - F.unix_micros("t0"))
                     .cast("string"), F.lit(" microseconds"))
    merged = (first.groupBy("movie_id", F.session_window("t0", reach).alias("m"))
              .agg(F.sum("n").alias("ratings"), F.sum("total").alias("total"),
                   F.min("t0").alias("burst_start"), F.max("t1").alias("last")))
    return merged.select(
        "movie_id", "burst_start",
        F.timestamp_micros(F.unix_micros("last") + F.lit(gap_us)).alias("burst_end"),
        F.col("ratings").cast("bigint").alias("ratings"),
        (F.col("total") / F.col("ratings")).alias("rating_avg"))


def spikes(ratings: DataFrame, min_count: int = 20, factor: float = 3.0,
           lookback_hours: int = 24) -> DataFrame:
    """Hours with at least ``min_count`` ratings and more than ``factor`` x the prior mean.

    The baseline is the mean count of the ``lookback_hours`` hours before,
    hours without ratings counting zero: a range window over each movie's
    hourly counts, at most one row per hour.
    """
    hourly = (ratings.groupBy("movie_id", floor_time(F.col("event_time"), 3600).alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("ratings")))
    secs = F.unix_seconds("hour_start")
    w = (Window.partitionBy("movie_id").orderBy(secs)
         .rangeBetween(-lookback_hours * 3600, -3600))
    with_base = hourly.withColumn(
        "baseline", F.coalesce(F.sum("ratings").over(w), F.lit(0)) / F.lit(float(lookback_hours)))
    return with_base.where((F.col("ratings") >= min_count)
                           & (F.col("ratings") > F.lit(factor) * F.col("baseline")))


def delay_quantiles(timed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per log partition, quantiles of append delay after the payload's own time."""
    delay = (F.unix_micros("log_time") - F.unix_micros("event_time")) / 1e6
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (timed.where("has_own_time").select("log_partition", delay.alias("delay"))
            .groupBy("log_partition")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("delay").alias("max"))
            .select("log_partition", "rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max"))


def first_days(ratings: DataFrame) -> DataFrame:
    """Each movie's first arrival day, first arrival and ratings arriving that day."""
    per_day = (ratings.groupBy("movie_id", utc_day(F.col("log_time")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("log_time").alias("first")))
    return (per_day.groupBy("movie_id")
            .agg(F.min_by(F.struct("day", "first", "n"), F.col("day")).alias("f"))
            .select("movie_id", F.col("f.day").alias("first_day"),
                    F.col("f.first").alias("first_arrival"),
                    F.col("f.n").alias("first_day_ratings")))
