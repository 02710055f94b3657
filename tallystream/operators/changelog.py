"""The per-rating update stream of the all-time table.

After every usable rating, in arrival order, the movie's running count,
sum and average, plus ``update_time``: the highest event time of the
movie's ratings so far, so a rating that arrives out of order carries its
movie's latest time rather than its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.operators.event_time import ARRIVAL_ORDER, OFFSET_BUCKET
from tallystream.operators.running import Measure, running_aggregates
from tallystream.operators.summary import attach_title, average

CHANGELOG_COLUMNS = ["log_partition", "log_offset", "arrival_rank", "movie_id", "rating_count",
                     "rating_sum", "rating_avg", "movie_name", "update_time"]
BLOCK_RATINGS = 1 << 20  # consecutive ratings whose running values one task can compute


def rating_changelog(ordered: DataFrame, titles: DataFrame | None = None,
                     order: list[str] = ARRIVAL_ORDER, block: Column | None = None,
                     earlier: DataFrame | None = None) -> DataFrame:
    """Running per-movie values after each rating, by default of ``order_usable`` output.

    Runs per movie and block of about a million consecutive ratings, with the
    totals of earlier blocks carried in: a movie holding a third of all
    ratings is still spread over many tasks, and the carried table stays
    small beside the log.  The title is looked up on that table.  ``block``
    must never decrease along ``order``.  Extra columns of ``ordered``
    (``stream_time``, ``event_time``) are kept.  ``earlier`` has the
    ``rating_count``, ``rating_sum`` and ``update_time`` that movies had
    reached before.
    """
    if block is None:
        block = F.floor((F.col("arrival_rank") - 1) / BLOCK_RATINGS)
    decorate = (lambda carry: attach_title(carry, titles)) if titles is not None else None
    out = running_aggregates(
        ordered.withColumn("__block", block), ["movie_id"], "__block", order,
        [Measure("rating_count", "count"), Measure("rating_sum", "sum", "rating"),
         Measure("update_time", "max", "event_time")],
        decorate_carry=decorate, earlier=earlier).drop("__block")
    if titles is None:
        out = out.withColumn("movie_name", F.lit(None).cast("string"))
    return out.withColumn("rating_avg", average(F.col("rating_sum"), F.col("rating_count")))


def partitioned_changelog(timed_usable: DataFrame, titles: DataFrame) -> DataFrame:
    """Running per-movie values with the log partitions taken one after another.

    Needs no order across partitions, so it neither depends on append times
    nor numbers the whole log.
    """
    block = F.struct("log_partition", F.floor(F.col("log_offset") / OFFSET_BUCKET).alias("part"))
    return rating_changelog(timed_usable, titles, ["log_partition", "log_offset"], block)


def latest_per_movie(changelog: DataFrame) -> DataFrame:
    """Fold update rows into one current row per movie: highest count wins.

    ``rating_count`` rises with every update of a movie, so it orders the
    versions; applying the same rows twice changes nothing.  ``max_by`` is
    an ordinary aggregate with map-side partial aggregation.
    """
    value = F.struct("rating_count", "rating_sum", "rating_avg", "movie_name")
    return (changelog.groupBy("movie_id")
            .agg(F.max_by(value, F.col("rating_count")).alias("v"))
            .select("movie_id", "v.rating_count", "v.rating_sum", "v.rating_avg", "v.movie_name"))
