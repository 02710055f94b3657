"""Ingest: decode the raw rating log into typed ratings and a quarantine.

A record's key is ignored; the payload decides the movie.  Rows that are
equal in ``(log_partition, log_offset)`` are exact copies of one record and
count once, while the same bytes resent at a new offset are a new record.
Decoding a large log is a projection done before any shuffle, so the exchange
that removes copies carries a few typed columns instead of raw JSON that can
hold kilobytes of unknown fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.json_codec import decode_rating_values

RECORD_ID = ["log_partition", "log_offset"]
TYPED_COLUMNS = ["log_partition", "log_offset", "log_time", "movie_id", "rating", "movie", "time"]
NUMBER_COLUMNS = ["log_partition", "log_offset", "log_time", "movie_id", "rating", "time"]
QUARANTINE_COLUMNS = ["log_partition", "log_offset", "log_time", "reason", "raw_value"]


def decode_rating_log(raw: DataFrame) -> DataFrame:
    """Every raw row with its decoded fields and ``reason`` (null when good).

    Keeps ``record_key``, ``raw_value`` (the value as UTF-8 text) and the
    value's SHA-256 digest and byte length for the audits that need them.
    """
    text = raw.select(
        "log_partition", "log_offset", "log_time", "record_key",
        F.sha2("record_value", 256).alias("value_digest"),
        F.octet_length("record_value").alias("value_size"),
        F.col("record_value").cast("string").alias("raw_value"))
    return decode_rating_values(spread_scan(text), "raw_value")


def _splits_and_cores(df: DataFrame) -> tuple[int, int] | None:
    """Into how many tasks ``df`` falls and how many run at once; None if the session can't tell."""
    try:
        return df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    except Exception:  # sessions without RDD access (Spark Connect)
        return None


def by_record(df: DataFrame, sizes: tuple[int, int] | None) -> DataFrame:
    """Bring the copies of each record together, in tasks that stay small however large the log is."""
    return df.repartition(*([max(2 * sizes[0], sizes[1])] if sizes else []), *RECORD_ID)


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than cores over all cores.

    A large log has many more splits than cores and is left alone; a
    small one (or one written as a single row group) would otherwise
    decode in one task.  It is spread by record, so that removing the
    copies afterwards needs no second exchange.
    """
    sizes = None if df.isStreaming else _splits_and_cores(df)
    return by_record(df, sizes) if sizes and sizes[0] < sizes[1] else df


RECORD_COLUMNS = ["log_partition", "log_offset", "log_time", "record_key", "value_digest",
                  "value_size", "movie_id", "rating", "movie", "time", "twelve_hour", "reason", "raw_value",
                  "good"]


def ingest_records(raw: DataFrame) -> DataFrame:
    """Every distinct record, decoded, with ``reason`` and a ``good`` flag.

    The raw text is kept only for bad records, so the exchange that removes
    copies stays narrow.  Copies are rare, so they are looked for after the
    exchange only: before it, every task would sort or hash all its rows in
    vain.  They are removed by an aggregate on the
    record id *before* any filter on the decoded fields: a filter placed
    directly on the decoding projection would be pushed into the scan and
    repeat the JSON parse once per reference.
    """
    decoded = decode_rating_log(raw)
    return (decoded
            .withColumn("raw_value", F.when(F.col("reason").isNotNull(), F.col("raw_value")))
            .withColumn("good", F.col("reason").isNull())
            .select(*RECORD_COLUMNS)
            .transform(by_record, _splits_and_cores(raw))
            .dropDuplicates(RECORD_ID))


def good_records(records: DataFrame) -> DataFrame:
    """Typed ratings from ``ingest_records`` output."""
    return records.where(F.col("good")).select(*TYPED_COLUMNS)


def rating_numbers(records: DataFrame) -> DataFrame:
    """Records without titles, keys and digests, for jobs that only count, order and add up."""
    return records.select(*NUMBER_COLUMNS, "good")


def bad_records(records: DataFrame) -> DataFrame:
    """Quarantine rows from ``ingest_records`` output."""
    return records.where(~F.col("good")).select(*QUARANTINE_COLUMNS)


def typed_ratings(raw: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Good records as typed ratings, one row per record.

    ``on_error="quarantine"`` leaves bad records out (see
    ``quarantined_records``); ``"fail"`` makes the query fail on the first
    bad record it meets, naming it.
    """
    records = ingest_records(raw)
    if on_error == "fail":
        records = records.withColumn("good", F.when(
            F.col("good"), F.lit(True)).otherwise(F.raise_error(F.format_string(
                "record %s/%s cannot be decoded (%s)",
                F.col("log_partition"), F.col("log_offset"), F.col("reason")))).cast("boolean"))
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return good_records(records)


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Bad records with the first reason that applies, one row per record."""
    return bad_records(ingest_records(raw))
