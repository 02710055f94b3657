"""All-time summaries: count, sum and average rating per movie.

``rating_summary`` is an ordinary grouped aggregate, so Spark aggregates
partially on the map side and shuffles one row per movie and task; a hot
movie costs no more than a cold one.  The average is never rounded and a
NaN rating makes its movie's sum and average NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ["movie_id", "rating_count", "rating_sum", "rating_avg", "movie_name"]


def average(total, count):
    """``total / count``; null when the count is zero or null."""
    return F.when(count != 0, total / count)


def rating_summary(ratings: DataFrame, key: str = "movie_id", value: str = "rating") -> DataFrame:
    """One row per key: ``rating_count``, ``rating_sum``, ``rating_avg``."""
    return (ratings.groupBy(key)
            .agg(F.count(value).alias("rating_count"), F.sum(value).alias("rating_sum"))
            .withColumn("rating_avg", average(F.col("rating_sum"), F.col("rating_count"))))


def attach_title(df: DataFrame, titles: DataFrame, on_unknown: str = "null") -> DataFrame:
    """Add ``movie_name`` from the title table, by ``movie_id``.

    The name is taken exactly as stored.  ``on_unknown="null"`` leaves it
    null for ids without a title; ``"fail"`` stops the query at the first
    such id.  The title table grows with the catalogue, so no broadcast is
    forced: adaptive execution broadcasts it only when it is small.
    """
    named = titles.select("movie_id", "movie_name", F.lit(True).alias("__titled"))
    out = df.join(named, "movie_id", "left")
    if on_unknown == "fail":
        out = out.withColumn("movie_name", F.when(
            F.col("__titled").isNull(),
            F.raise_error(F.format_string("movie %s has no title", F.col("movie_id")))
        ).otherwise(F.col("movie_name")))
    elif on_unknown != "null":
        raise ValueError("on_unknown must be 'null' or 'fail'")
    return out.drop("__titled")


def summary_table(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """The per-movie table: summary plus title, in the table's column order."""
    return attach_title(rating_summary(ratings), titles).select(*SUMMARY_COLUMNS)


def merge_summaries(stored: DataFrame, delta: DataFrame, titles: DataFrame) -> DataFrame:
    """Add new per-movie counts and sums to stored ones without rereading history.

    Both inputs carry ``movie_id``, ``rating_count`` and ``rating_sum``; a
    movie missing on one side adds zero.  Stored averages are ignored, since
    they may be stale; the average is recomputed from the merged sum and
    count (null when the count is zero).
    """
    cols = ["movie_id", "rating_count", "rating_sum"]
    merged = (stored.select(*cols).unionByName(delta.select(*cols))
              .groupBy("movie_id")
              .agg(F.sum("rating_count").alias("rating_count"),
                   F.sum("rating_sum").alias("rating_sum"))
              .withColumn("rating_avg", average(F.col("rating_sum"), F.col("rating_count"))))
    return attach_title(merged, titles).select(*SUMMARY_COLUMNS)
