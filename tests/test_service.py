"""Publishing exactly once, and lookups answered from the stored table."""

import datetime as dt
import math
import uuid

from pyspark.sql import functions as F
from tallystream.plans import  service
from tallystream.session import setting
from tallystream.sources.tables import read_table


def test_a_lookup_reads_only_its_part(spark, scratch_dir):
    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = spark.range(2000).select(F.col("id").alias("movie_id"), F.lit(1).cast("long").alias("rating_count"),
                                    F.lit(5.0).alias("rating_sum"), F.lit(5.0).alias("rating_avg"), F.lit("t").alias("movie_name"))
    service.store_table(spark, root, rows)
    requests = spark.createDataFrame([(1, dt.datetime(2026, 5, 1), "/movie/getAverageRating/35")],
                                     "request_id long, requested_at timestamp, path string")
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    requests.write.parquet(path)
    answer = service.answer_lookups(spark, root, spark.read.parquet(path).where("request_id > 0"))
    assert [(r.outcome, r.movie_id) for r in answer.collect()] == [("found", 35)]
    plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_lookups_of_a_day_do_not_shuffle_the_table(spark, scratch_dir):
    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = spark.range(50_000).select(F.col("id").alias("movie_id"), F.col("id").alias("rating_count"),
                                      F.rand(1).alias("rating_sum"), F.rand(2).alias("rating_avg"), F.lit("t").alias("movie_name"))
    service.store_table(spark, root, rows)
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.range(30, 40, 1, 1).select(F.col("id").alias("request_id"), F.current_timestamp().alias("requested_at"), F.concat(
        F.lit("/movie/getAverageRating/"), "id").alias("path")).write.parquet(path)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50k"):
        answer = service.answer_lookups(spark, root, spark.read.parquet(path))
        assert {(r.movie_id, r.rating_count) for r in answer.collect()} == {(n, n) for n in range(30, 40)}
        plan = answer._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
