"""The read side: a stored summary table, brought up to date each day, answers all lookups.

The table is written in parts by movie id.  Lookups carry the part of their
movie, so Spark reads only the parts that were asked for, and the rating log is
never read to answer one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators.lookups import classify_paths
from tallystream.operators.summary import SUMMARY_COLUMNS, merge_summaries, rating_summary
from tallystream.plans import base, exports
from tallystream.session import checkpoint_root
from tallystream.sources.tables import read_table
from tallystream.streaming.batches import BatchFolders

PARTS = 16
DAY_US = 86_400_000_000
STORED = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("rating_count", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()), T.StructField("rating_avg", T.DoubleType()),
    T.StructField("movie_name", T.StringType()), T.StructField("part", T.IntegerType())])


def _part(movie_id: str = "movie_id"):
    return F.pmod(F.col(movie_id), F.lit(PARTS)).cast("int").alias("part")


def store_table(spark: SparkSession, root: str, table: DataFrame) -> int:
    """Write ``table`` as the next version; readers see it once it is complete."""
    folders = BatchFolders(root)
    last = folders.last(spark)
    version = 0 if last is None else last + 1
    (table.select(*SUMMARY_COLUMNS, _part()).repartition("part").sortWithinPartitions("part", "movie_id")
     .write.mode("overwrite").partitionBy("part").parquet(f"{folders.path('table')}/batch_id={version}"))
    folders.commit(spark, version, folders.at(spark, "table", STORED, version).count(), None)
    return version


def stored_table(spark: SparkSession, root: str) -> DataFrame:
    """The current version, with each row's ``part``."""
    folders = BatchFolders(root)
    return folders.at(spark, "table", STORED, folders.last(spark))


def answer_lookups(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Each request's outcome and, for a known movie, its row; for a full scan, the number of rows.

    The few rows asked for are picked from the table first, so that it is not
    shuffled to answer a day's requests.
    """
    size = BatchFolders(root).before(spark, 1 << 62).rows_total
    asked = classify_paths(requests)
    by_id = asked.where("kind = 'by_id'").select("request_id", "movie_id", _part())
    rows = stored_table(spark, root).join(by_id, ["part", "movie_id"], "left_semi")
    found = by_id.join(rows.withColumn("known", F.lit(True)), ["part", "movie_id"], "left")
    answers = found.select("request_id", F.when(F.col("known"), "found").otherwise("not_found").alias("outcome"),
                           *SUMMARY_COLUMNS, F.lit(None).cast("bigint").alias("table_rows"))
    rest = asked.where("kind <> 'by_id'").select(
        "request_id", F.col("kind").alias("outcome"), "movie_id",
        F.when(F.col("kind") == "all", F.lit(size).cast("bigint")).alias("table_rows"))
    return answers.unionByName(rest, allowMissingColumns=True)


def serve_lookups(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answer every lookup from the stored table as it stood at the start of the request's day.

    The stored summaries from before the log are the first version.  Before
    the lookups of a day, the ratings that came since the version before are
    added to it.
    """
    root = root or f"{checkpoint_root(spark)}/tables/served-{uuid.uuid4().hex}"
    titles, ratings = base.titles(spark, data_dir), base.accepted(spark, data_dir)
    requests = read_table(spark, data_dir, "lookup_requests")
    day_of = F.floor(F.unix_micros("requested_at") / DAY_US)
    days = sorted(r.day for r in requests.select(day_of.alias("day")).distinct().collect())

    since = None
    for day in days:
        start = F.timestamp_micros(F.lit(day * DAY_US))
        if since is None:
            new = ratings.where(F.col("log_time") < start)
            stored = exports.compact_summary_records(spark, data_dir)
        else:
            new = ratings.where((F.col("log_time") >= since) & (F.col("log_time") < start))
            stored = stored_table(spark, root)
        store_table(spark, root, merge_summaries(stored, rating_summary(new), titles))
        since = start
        answer_lookups(spark, root, requests.where(day_of == day)).write.parquet(f"{root}/answers/day={day}")
    if not days:
        store_table(spark, root, exports.compact_summary_records(spark, data_dir))
        return answer_lookups(spark, root, requests)
    return spark.read.parquet(f"{root}/answers").drop("day")
