"""Audits of the raw log, the decoded records and the offset commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.keys import key_to_long
from tallystream.functions.wire_time import utc_day


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def key_mismatches(records: DataFrame) -> DataFrame:
    """Good records whose key is missing, malformed or names another movie."""
    key_id = key_to_long(F.col("record_key"))
    issue = (F.when(F.col("record_key").isNull(), F.lit("null_key"))
             .when(F.octet_length("record_key") != 8, F.lit("bad_key"))
             .when(key_id != F.col("movie_id"), F.lit("other_movie")))
    return (records.where(F.col("good") & F.col("movie_id").isNotNull())
            .select("log_partition", "log_offset", "movie_id", key_id.alias("key_movie_id"),
                    issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def resent(records: DataFrame) -> DataFrame:
    """Same key and value bytes appended again at a new offset of the same partition.

    ``records`` is the ingest output: one row per record, with the value's
    SHA-256 digest and byte length, so values are compared without reading
    the raw JSON again and the shuffle carries about 40 bytes per record.
    """
    grouped = (records.where(F.col("value_size").isNotNull())
               .groupBy("log_partition", "record_key", "value_digest", "value_size")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.min("log_offset").alias("first_offset"),
                    F.max("log_offset").alias("last_offset"),
                    F.min("log_time").alias("t0"), F.max("log_time").alias("t1")))
    return (grouped.where(F.col("copies") >= 2)
            .select("log_partition", "first_offset", "last_offset", "copies",
                    ((F.unix_micros("t1") - F.unix_micros("t0")) / 1e6).alias("span_seconds")))


def partition_profile(raw: DataFrame, records: DataFrame, timed: DataFrame) -> DataFrame:
    """Per log partition: rows, records, offsets, bad, undated and unusable counts.

    Distinct records are counted on the ingest output, which already holds
    one row per record, so no distinct over the raw log is needed; every
    part is a partial aggregate to one row per partition.
    """
    per_raw = (raw.groupBy("log_partition")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.min("log_offset").alias("min_offset"),
                    F.max("log_offset").alias("max_offset"),
                    F.min("log_time").alias("first_log_time"),
                    F.max("log_time").alias("last_log_time")))
    per_bad = (records.groupBy("log_partition")
               .agg(F.count(F.lit(1)).alias("records"),
                    _count_if(~F.col("good")).alias("bad")))
    usable = (F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
              & F.col("event_time").isNotNull())
    per_timed = (timed.groupBy("log_partition")
                 .agg(_count_if(F.col("event_time").isNull()).alias("undated"),
                      _count_if(~usable).alias("unusable")))
    out = (per_raw.join(per_bad, "log_partition", "left")
           .join(per_timed, "log_partition", "left"))
    return out.select(
        "log_partition", "rows", "records", (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("offset_gaps"),
        F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
        F.coalesce("undated", F.lit(0)).cast("bigint").alias("undated"),
        F.coalesce("unusable", F.lit(0)).cast("bigint").alias("unusable"),
        "first_log_time", "last_log_time")


def quality_profile(timed: DataFrame, titles: DataFrame) -> DataFrame:
    """Daily data-quality counts over decoded records.

    Counts are first reduced per ``(day, movie_id)``, so the title lookup
    joins one row per movie and day instead of one per record.
    """
    r = F.col("rating")
    own = F.col("has_own_time")
    per_movie_day = (timed.groupBy(utc_day(F.col("log_time")).alias("day"), "movie_id").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("movie_id").isNull()).alias("null_movie"),
        _count_if(r.isNull()).alias("null_rating"),
        _count_if(F.col("time").isNull()).alias("null_time"),
        _count_if(F.col("event_time").isNotNull() & ~own).alias("fallback_time"),
        _count_if(F.isnan(r)).alias("nan_rating"),
        _count_if(~F.isnan(r) & ((r < 0) | (r > 10))).alias("out_of_range"),
        _count_if(own & (F.unix_micros("time") < F.unix_micros("log_time") - F.lit(3_600_000_000)))
        .alias("late_payload")))
    known = titles.select("movie_id", F.lit(True).alias("__titled"))
    joined = per_movie_day.join(known, "movie_id", "left")
    untitled = F.when(F.col("movie_id").isNotNull() & F.col("__titled").isNull(),
                      F.col("records")).otherwise(0)
    cols = ["records", "null_movie", "null_rating", "null_time", "fallback_time", "nan_rating",
            "out_of_range", "late_payload"]
    return joined.groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols],
        F.sum(untitled).cast("bigint").alias("untitled"))


def untitled(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Movies with usable ratings but no title row: rating count and arrival span."""
    per_movie = (ratings.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("ratings"),
                      F.min("log_time").alias("first_arrival"),
                      F.max("log_time").alias("last_arrival")))
    return per_movie.join(titles.select("movie_id"), "movie_id", "left_anti")


def partition_time(timed: DataFrame) -> DataFrame:
    """Per log partition: how many records had their own, a borrowed or no event time."""
    own = F.col("has_own_time")
    return timed.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(own).alias("own_time"),
        _count_if(~own & F.col("event_time").isNotNull()).alias("borrowed"),
        _count_if(F.col("event_time").isNull()).alias("undated"),
        F.max(F.when(own, F.col("event_time"))).alias("partition_time"),
        F.min(F.when(own, F.col("log_offset"))).alias("first_dated_offset"))


def late_share(ratings: DataFrame, late_seconds: int = 86_400) -> DataFrame:
    """Per append day and log partition, the share of ratings made over ``late_seconds`` earlier.

    A rating without a payload time counts but is never late.
    """
    delay = F.unix_micros("log_time") - F.unix_micros("time")
    return (ratings.groupBy(utc_day(F.col("log_time")).alias("day"), "log_partition")
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.count_if(delay > late_seconds * 1_000_000).alias("late_ratings"))
            .withColumn("late_share", F.col("late_ratings") / F.col("ratings")))


def log_ends(raw: DataFrame) -> DataFrame:
    """Per log partition: end offset (largest + 1) and last append time."""
    return raw.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("end_offset"), F.max("log_time").alias("last_log_time"))


def commit_audit(commits: DataFrame, raw: DataFrame) -> DataFrame:
    """Repeated, backward and beyond-the-end commits per group and partition.

    The commit log is ordered per ``(group, partition)``; that is a small
    sort per group (commits are periodic, not per record).
    """
    counted = commits.groupBy("group_id", "log_partition", "committed_offset", "committed_at") \
        .agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy("group_id", "log_partition").orderBy("committed_at", "committed_offset")
    ordered = counted.withColumn("prev", F.lag("committed_offset").over(w))
    ends = log_ends(raw).select("log_partition", "end_offset")
    joined = ordered.join(ends, "log_partition", "left")
    return joined.groupBy("group_id", "log_partition").agg(
        F.count(F.lit(1)).alias("commits"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        _count_if(F.col("committed_offset") < F.col("prev")).alias("backwards"),
        _count_if(F.col("committed_offset") > F.col("end_offset")).alias("beyond_end"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per partition (latest time, ties by larger offset)."""
    return (commits.groupBy("group_id", "log_partition")
            .agg(F.max_by(F.struct("committed_offset", "committed_at"),
                          F.struct("committed_at", "committed_offset")).alias("c"))
            .select("group_id", "log_partition", "c.committed_offset", "c.committed_at"))


def consumer_lag(commits: DataFrame, raw: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """How far each group's last commit is behind the end of each partition.

    The latest-commit table has one row per group and partition, a bound
    that does not grow with the log, so it is broadcast to count the
    records at or after each commit in one pass.  ``records`` (one row per
    record, e.g. the ingest output) saves a distinct over the raw log.
    """
    latest = latest_commits(commits)
    offsets = (records.select("log_partition", "log_offset") if records is not None
               else raw.select("log_partition", "log_offset").distinct())
    behind = (offsets.join(F.broadcast(latest.select("group_id", "log_partition",
                                                     "committed_offset")), "log_partition")
              .where(F.col("log_offset") >= F.col("committed_offset"))
              .groupBy("group_id", "log_partition").agg(F.count(F.lit(1)).alias("lag_records")))
    ends = log_ends(raw)
    out = (latest.join(ends, "log_partition", "left")
           .join(behind, ["group_id", "log_partition"], "left"))
    seconds = (F.unix_micros("last_log_time") - F.unix_micros("committed_at")) / 1e6
    return out.select(
        "group_id", "log_partition", "committed_offset", "committed_at", "end_offset",
        F.coalesce("lag_records", F.lit(0)).cast("bigint").alias("lag_records"),
        F.greatest(seconds, F.lit(0.0)).alias("lag_seconds"))


def hot_movies(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Per log partition, the ``k`` movies with the most usable ratings and their share.

    A movie holding a large share of a partition makes that partition (and
    any per-movie task) a hot spot; this is the report to watch when sizing
    buckets and micro-batches.  Counts are partial aggregates, the top-k per
    partition uses a partial window group limit before its shuffle, and the
    partition totals are one row per partition.
    """
    per_movie = ratings.groupBy("log_partition", "movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    totals = per_movie.groupBy("log_partition").agg(F.sum("ratings").alias("__total"))
    w = Window.partitionBy("log_partition").orderBy(F.col("ratings").desc(), F.col("movie_id"))
    top = per_movie.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return (top.join(F.broadcast(totals), "log_partition")
            .select("log_partition", "rank", "movie_id", "ratings",
                    (F.col("ratings") / F.col("__total")).alias("share")))
