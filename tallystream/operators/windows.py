"""Tumbling-window counts with the one-day closing rule of the window job.

Windows are epoch-aligned, start-inclusive and end-exclusive.  A row's
stream time is the highest time among all rows up to it in arrival order;
a row is late when ``window_end + grace <= stream_time`` and is left out of
the window counts.  A window is closed once ``window_end + grace`` is at or
below the highest time of all rows; only closed windows are emitted, each
once, with its final count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_SECONDS = 20
# Default grace: one day minus the window size.
GRACE_SECONDS = 86_400 - WINDOW_SECONDS


def _micros(seconds: int) -> Column:
    return F.lit(seconds * 1_000_000)


def place_in_windows(rows: DataFrame, time_col: str, stream_col: str = "stream_time",
                     size_s: int = WINDOW_SECONDS, grace_s: int = GRACE_SECONDS) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``late`` to each row."""
    t = F.unix_micros(F.col(time_col))
    start = t - F.pmod(t, _micros(size_s))
    return (rows
            .withColumn("window_start", F.timestamp_micros(start))
            .withColumn("window_end", F.timestamp_micros(start + _micros(size_s)))
            .withColumn("late", F.unix_micros("window_end") + _micros(grace_s)
                        <= F.unix_micros(F.col(stream_col))))


def window_counts(placed: DataFrame, count_name: str, grace_s: int = GRACE_SECONDS,
                  final_time: Column | None = None) -> DataFrame:
    """Per ``(movie_id, window)`` count of kept rows, with a ``closed`` flag.

    ``final_time`` is the highest stream time of the whole input; by default
    it is a scalar subquery over ``placed``, evaluated once, so no row is
    joined to anything to learn it.
    """
    if final_time is None:
        final_time = placed.select(F.max("stream_time")).scalar()
    counts = (placed.where(~F.col("late"))
              .groupBy("movie_id", "window_start", "window_end")
              .agg(F.count(F.lit(1)).alias(count_name)))
    return counts.withColumn(
        "closed", F.unix_micros("window_end") + _micros(grace_s) <= F.unix_micros(final_time))


def reconcile(updates: DataFrame, closed: DataFrame, pending: DataFrame, late: DataFrame) -> DataFrame:
    """Compare the outputs of the window jobs with the updates they counted, per movie."""
    one = F.lit(1).cast("bigint")
    parts = {"updates": (updates, one), "closed": (closed, F.col("update_count")),
             "pending": (pending, F.col("update_count")), "late": (late, one)}
    rows = [df.groupBy("movie_id").agg(F.sum(n).alias(name)) for name, (df, n) in parts.items()]
    both = rows[0]
    for other in rows[1:]:
        both = both.unionByName(other, allowMissingColumns=True)
    return (both.groupBy("movie_id").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in parts])
            .withColumn("balanced", F.col("updates") == F.col("closed") + F.col("pending") + F.col("late")))
