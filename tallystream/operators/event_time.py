"""Event time, usable ratings and arrival order.

A rating's event time is its own payload time when that is set and not
before the epoch; otherwise it borrows the highest such time seen so far in
its log partition (by offset).  Records that are later dropped for a missing
movie or rating still advance that partition time.

Arrival order -- ``log_time``, then ``log_partition``, then ``log_offset`` --
is the order every order-sensitive job uses.  ``arrival_rank`` numbers the
usable ratings in that order and ``stream_time`` is the highest event time
among the usable ratings up to and including the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.running import Measure, running_aggregates

# Offsets per bucket for the per-partition running maximum: bounds the rows
# one task sorts however large a log partition grows.
OFFSET_BUCKET = 1 << 20
# Width of the arrival-time slices used for global and per-movie running
# aggregates, in seconds.
ARRIVAL_SLICE_SECONDS = 60

ARRIVAL_ORDER = ["log_time", "log_partition", "log_offset"]


def own_time(time_col: str = "time"):
    """The payload time when it can serve as event time, else null."""
    return F.when(F.unix_micros(F.col(time_col)) >= 0, F.col(time_col))


def assign_event_time(typed: DataFrame, offset_bucket: int = OFFSET_BUCKET,
                      earlier: DataFrame | None = None) -> DataFrame:
    """Add ``event_time`` and ``has_own_time`` to typed ratings.

    ``typed`` holds one row per record.  The running maximum runs per
    ``(log_partition, offset bucket)`` with earlier buckets carried in, so
    a log partition of any size is spread over many tasks.  ``earlier`` has
    the ``partition_time`` that each ``log_partition`` had reached before.
    """
    if earlier is not None:
        earlier = earlier.select("log_partition", F.col("partition_time").alias("__partition_time"))
    bucketed = (typed
                .withColumn("__own", own_time())
                .withColumn("__bucket", F.floor(F.col("log_offset") / offset_bucket)))
    timed = running_aggregates(
        bucketed, ["log_partition"], "__bucket", ["log_offset"],
        [Measure("__partition_time", "max", "__own")], earlier=earlier)
    return (timed
            .withColumn("event_time", F.coalesce("__own", "__partition_time"))
            .withColumn("has_own_time", F.col("__own").isNotNull())
            .drop("__own", "__bucket", "__partition_time"))


def is_usable():
    return (F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
            & F.col("event_time").isNotNull())


def arrival_slice(seconds: int = ARRIVAL_SLICE_SECONDS):
    return F.floor(F.unix_micros("log_time") / (seconds * 1_000_000))


def order_usable(timed: DataFrame, slice_seconds: int = ARRIVAL_SLICE_SECONDS) -> DataFrame:
    """Usable ratings with ``arrival_rank``, ``stream_time`` and ``__slice``.

    The rank is a global running count, computed per arrival-time slice and
    carried across slices, so no task ever holds the whole log.
    """
    usable = timed.where(is_usable()).withColumn("__slice", arrival_slice(slice_seconds))
    return running_aggregates(
        usable, [], "__slice", ARRIVAL_ORDER,
        [Measure("arrival_rank", "count"), Measure("stream_time", "max", "event_time")])


def first_dated_offsets(typed: DataFrame) -> DataFrame:
    """Per log partition, the smallest offset whose own time is usable."""
    return (typed.where(own_time().isNotNull())
            .groupBy("log_partition")
            .agg(F.min("log_offset").alias("__first_dated")))


def accepted_ratings(typed: DataFrame) -> DataFrame:
    """The usable ratings without computing their event time values.

    A rating without its own time gets an event time exactly when an
    earlier record of its partition has one, i.e. when its offset is above
    the partition's first dated offset.  Order-free jobs (all-time tables,
    counts, statistics) use this: it needs one tiny aggregate instead of a
    running maximum.  The per-partition table has one row per log
    partition, so broadcasting it is bounded by the partition count.
    """
    first = F.broadcast(first_dated_offsets(typed))
    return (typed.join(first, "log_partition", "left")
            .where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
                   & (own_time().isNotNull() | (F.col("log_offset") > F.col("__first_dated"))))
            .drop("__first_dated"))

