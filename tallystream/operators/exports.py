"""Keyed JSON exports, audit lines and the summary-record codec."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.json_codec import (
    is_whole,
    parse_whole,
    rating_record_value,
    summary_fields,
    summary_record_value,
)
from tallystream.functions.keys import key_to_long, long_to_key
from tallystream.functions.wire_time import format_wire_time, parse_wire_time


def summary_records(table: DataFrame) -> DataFrame:
    """A summary table as keyed JSON records: ``record_key``, ``record_value``."""
    return table.select(
        "*",
        long_to_key(F.col("movie_id")).alias("record_key"),
        summary_record_value(F.col("movie_id"), F.col("rating_count"), F.col("rating_sum"),
                             F.col("rating_avg"), F.col("movie_name")).alias("record_value"))


def rating_records(ratings: DataFrame, time_col: str, lossless: bool = False) -> DataFrame:
    """Ratings as keyed JSON records.

    The time is text on a 12-hour clock without marker, as the rating
    producers write it, or with ``lossless`` a number of epoch milliseconds.
    """
    time = F.unix_millis(time_col) if lossless else format_wire_time(F.col(time_col))
    return ratings.select(
        "*",
        long_to_key(F.col("movie_id")).alias("record_key"),
        rating_record_value(F.col("movie_id"), F.col("rating"), F.col("movie"), time).alias("record_value"))


def restore_half_days(records: DataFrame) -> DataFrame:
    """Move times of the 12-hour clock to the half day nearer to the append time; adds ``shifted``."""
    later = F.timestamp_micros(F.unix_micros("time") + 12 * 3_600_000_000)

    def distance(time: Column) -> Column:
        return F.abs(F.unix_micros("log_time") - F.unix_micros(time))

    shifted = F.col("twelve_hour") & (distance(later) < distance(F.col("time")))
    return (records.withColumn("shifted", F.coalesce(shifted, F.lit(False)))
            .withColumn("time", F.when(F.col("shifted"), later).otherwise(F.col("time"))))


def decode_summaries(raw: DataFrame) -> DataFrame:
    """Typed rows of a keyed summary log, with ``key_movie_id`` and ``status``."""
    text = F.col("record_value").cast("string")
    parsed = raw.withColumn("whole", parse_whole(text)).withColumn(
        "doc", F.when(is_whole(F.col("whole"), text), F.try_variant_get(F.col("whole"), "$[0]", "variant")))
    fields = summary_fields(F.col("doc"), F.col("record_value"))
    return parsed.select(
        "log_partition", "log_offset", "log_time",
        key_to_long(F.col("record_key")).alias("key_movie_id"),
        *[c.alias(n) for n, c in fields.items()])


def compact_summaries(decoded: DataFrame) -> DataFrame:
    """Latest record per key; a null value deletes the key, bad records are ignored.

    ``max_by`` over the record position is an ordinary aggregate, so the
    log is reduced on the map side before the shuffle.
    """
    latest = (decoded
              .where(F.col("key_movie_id").isNotNull() & F.col("status").isin("ok", "null_value"))
              .groupBy("key_movie_id")
              .agg(F.max_by(F.struct("status", "rating_count", "rating_sum", "rating_avg",
                                     "movie_name", "log_time"),
                            F.struct("log_partition", "log_offset")).alias("v")))
    return latest.where(F.col("v.status") == "ok").select(
        F.col("key_movie_id").alias("movie_id"), "v.rating_count", "v.rating_sum",
        "v.rating_avg", "v.movie_name", "v.log_time")


def stale_summaries(compacted: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Stored summaries whose count is zero or whose average disagrees with sum / count."""
    expected = F.when(F.col("rating_count") != 0, F.col("rating_sum") / F.col("rating_count"))
    avg, exp = F.col("rating_avg"), F.col("expected_avg")
    both_nan = F.isnan(avg) & F.isnan(exp)
    one_nan = F.isnan(avg) != F.isnan(exp)
    differs = ~both_nan & (one_nan | (F.abs(avg - exp) > F.lit(tolerance) * F.abs(exp)))
    return (compacted.withColumn("expected_avg", expected)
            .withColumn("issue", F.when(F.col("rating_count") == 0, F.lit("zero_count"))
                        .when(differs, F.lit("stale_average")))
            .where(F.col("issue").isNotNull())
            .select("movie_id", "rating_count", "rating_sum", "rating_avg", "expected_avg", "issue"))


def send_positions(requests: DataFrame) -> DataFrame:
    """Order of sending inside each publish request: by movie id, nulls last, then seq.

    A request holds a bounded number of ratings, so a window per request is
    a small sort per group.
    """
    w = Window.partitionBy("request_id").orderBy(F.col("movie_id").asc_nulls_last(), "seq")
    return requests.withColumn("position", F.row_number().over(w).cast("int"))


def publish_records(requests: DataFrame) -> DataFrame:
    """Publish requests as keyed rating records with their sending position."""
    positioned = send_positions(requests).withColumn(
        "position", F.when(F.col("sorted"), F.col("position"))
        .otherwise((F.col("seq") + 1).cast("int")))
    return rating_records(positioned, "created_at")


def wire_roundtrip(requests: DataFrame) -> DataFrame:
    """Creation times that change when written in the wire format and read back."""
    truncated = F.timestamp_seconds(F.unix_seconds("created_at"))
    back = parse_wire_time(format_wire_time(F.col("created_at")))
    return (requests.where(F.col("created_at").isNotNull())
            .select("request_id", "seq", "created_at", back.alias("read_back"),
                    truncated.alias("__truncated"))
            .where(~F.col("read_back").eqNullSafe(F.col("__truncated")))
            .withColumn("shift_hours", ((F.unix_seconds("read_back")
                                         - F.unix_seconds("__truncated")) / 3600).cast("int"))
            .drop("__truncated"))


def double_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a double; NaN as ``NaN``."""
    return F.when(F.isnan(value), F.lit("NaN")).otherwise(value.cast("string"))


def update_line(movie_id: Column, rating_avg: Column, movie_name: Column) -> Column:
    """The audit line of one summary update."""
    return F.format_string("Average Movie Rating Id %s, Average Rating: %s, Movie Name %s",
                           movie_id.cast("string"), double_text(rating_avg),
                           F.coalesce(movie_name, F.lit("null")))


def window_line(movie_id: Column, start: Column, end: Column, count: Column) -> Column:
    """The audit line of one closed window (the value is a count despite the label)."""
    return F.format_string(
        "After Tumbling Window Suppressed Movie Rating Id [%s@%s/%s], Average Rating:%s",
        movie_id.cast("string"), F.unix_millis(start).cast("string"),
        F.unix_millis(end).cast("string"), count.cast("string"))


def write_records(records: DataFrame, path: str, order: list[str],
                  fmt: str = "parquet", options: dict | None = None) -> None:
    """Append keyed records to a folder (or a Kafka topic) in ``order``.

    A global sort range-partitions the records, so the output files follow
    the order without funnelling everything through one task.  With
    ``fmt="kafka"``, ``options`` carry the broker and topic and the records'
    ``record_key`` / ``record_value`` become the message key and value.
    """
    ordered = records.orderBy(*order)
    if fmt == "kafka":
        (ordered.select(F.col("record_key").alias("key"), F.col("record_value").alias("value"))
         .write.format("kafka").options(**(options or {})).save())
    else:
        ordered.write.mode("append").format(fmt).options(**(options or {})).save(path)


def tap(rows: DataFrame, line: Column, sink: str, batch_id: int | None = None) -> DataFrame:
    """Write one audit line per row to ``sink`` and pass the rows on unchanged.

    The line count is published through ``DataFrame.observe`` (metrics
    name ``audit``), so callers can report updates per batch without a
    second pass.  With ``batch_id`` the lines go to that batch's folder, so
    a replayed batch overwrites its own lines.
    """
    lines = rows.select(line.alias("line")).observe("audit", F.count(F.lit(1)).alias("lines"))
    target = sink if batch_id is None else f"{sink}/batch_id={batch_id}"
    lines.write.mode("overwrite" if batch_id is not None else "append").text(target)
    return rows
