"""Table-writing jobs: committed versions, idempotent upserts, strict mode, resume."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from tallystream.plans import exports, jobs
from tallystream.session import checkpoint_root
from tallystream.sources.tables import read_table


def _root(spark, name):
    return f"{checkpoint_root(spark)}/job-tests/{name}-{uuid.uuid4().hex}"


def _table(df):
    return sorted((r.movie_id, r.rating_count) for r in df.collect())


def test_record_writers(spark, data_dir):
    from tallystream.plans import exports
    root = _root(spark, "records")
    exports.write_summary_updates(spark, data_dir, root + "/updates")
    written = spark.read.parquet(root + "/updates")
    assert written.count() == exports.publish_summary_updates(spark, data_dir).count()
    seqs = [r.seq for r in written.orderBy("seq").collect()]
    assert seqs == list(range(1, len(seqs) + 1))
    lines = root + "/window-lines"
    windows = exports.window_log_lines(spark, data_dir, lines)
    assert spark.read.text(lines).count() == windows.count()


def test_lossless_records_keep_their_time(spark, data_dir):
    for r in exports.rewritten_ratings(spark, data_dir).limit(200).collect():
        value = json.loads(bytes(r.record_value))
        assert set(value) == {"movieId", "rating", "movie", "time"}
        assert value["time"] == (None if r.time is None else round(r.time.timestamp() * 1000))


def test_long_publish_requests_count_in_full(spark, data_dir):
    from pyspark.sql import functions as F
    folder = _root(spark, "long-requests")
    read_table(spark, data_dir, "titles").write.parquet(f"{folder}/titles.parquet")
    spark.range(700).select(  # made-up ratings: requests of 1 and 699
        F.when(F.col("id") == 0, 0).otherwise(1).cast("long").alias("request_id"), F.col("id").cast("int").alias("seq"),
        F.lit(False).alias("sorted"), F.lit(3).cast("long").alias("movie_id"), F.lit(5.0).alias("rating"),
        F.lit("t").alias("movie"), F.timestamp_seconds(F.lit(1780000000)).alias("created_at"),
    ).write.parquet(f"{folder}/rating_requests.parquet")
    found = {(r.request_id, r.new_ratings, r.rating_count) for r in jobs.publish_and_average(spark, folder).collect()}
    assert found == {(0, 1, 1), (1, 699, 700)}
