"""The all-time table of each movie, kept current from a log that keeps growing.

Every micro-batch adds its ratings up per movie, adds those sums to the stored
ones and writes a row for each changed movie.  After some batches the whole
table is written as a new base, so that readers take one base and the changes
since.  A batch and its base become visible with one commit.

Files of the log may be delivered in any order and more than once: the end
result is that of the batch job.  A rating without a time of its own that
stands before every dated record of its log partition waits until a late file
brings an earlier one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.event_time import own_time
from tallystream.operators.ingest import RECORD_ID, ingest_records
from tallystream.operators.summary import SUMMARY_COLUMNS, attach_title, average, rating_summary
from tallystream.streaming.batches import BatchFolders, drop_handled, start_batches

_TABLE = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("rating_count", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()), T.StructField("rating_avg", T.DoubleType()),
    T.StructField("movie_name", T.StringType()), T.StructField("changed_in", T.LongType())])
_PARTITIONS = T.StructType([
    T.StructField("log_partition", T.IntegerType()), T.StructField("high_offset", T.LongType()),
    T.StructField("first_dated", T.LongType())])
_IDS = T.StructType([T.StructField("log_partition", T.IntegerType()), T.StructField("log_offset", T.LongType())])
_WAITING = T.StructType([*_IDS.fields, T.StructField("movie_id", T.LongType()), T.StructField("rating", T.DoubleType())])


def start_table(spark: SparkSession, log_stream: DataFrame, titles: DataFrame, out_root: str,
                checkpoint: str, poll: str | None = None) -> StreamingQuery:
    """Keep the per-movie table below ``out_root`` current from a stream of raw log records.

    With ``poll``, such as ``"10 seconds"``, the job keeps running and looks for
    new records that often; end it with ``stop_between_batches``.  Without, it
    stops when it has caught up.  Started again with the same folders, it goes
    on where it stopped.
    """
    out = BatchFolders(out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = out.before(spark, batch_id)
        partitions = out.at(spark, "_partitions", _PARTITIONS, before.batch_id)
        handled = out.rows(spark, "_ids", _IDS).where(F.col("batch_id") < batch_id)
        records = out.stored(spark, ingest_records(batch).select(
            *RECORD_ID, "movie_id", "rating", "good", own_time().isNotNull().alias("dated")), "_ids", batch_id)
        fresh = drop_handled(records, partitions, handled)
        waiting = out.at(spark, "_waiting", _WAITING, before.batch_id).withColumn("dated", F.lit(False))
        seen = fresh.groupBy("log_partition").agg(
            F.max("log_offset").alias("high_offset"),
            F.min(F.when(F.col("good") & F.col("dated"), F.col("log_offset"))).alias("first_dated"))
        partitions = partitions.unionByName(seen).groupBy("log_partition").agg(
            F.max("high_offset").alias("high_offset"), F.min("first_dated").alias("first_dated"))
        ratings = (fresh.where("good and movie_id is not null and rating is not null").drop("good")
                   .unionByName(waiting)
                   .join(F.broadcast(partitions.select("log_partition", "first_dated")), "log_partition", "left"))
        usable = F.coalesce(F.col("dated") | (F.col("log_offset") > F.col("first_dated")), F.lit(False))
        table = out.latest(spark, "table", _TABLE, before.batch_id)
        new = rating_summary(ratings.where(usable)).drop("rating_avg")
        stored = table.select("movie_id", F.col("rating_count").alias("n"), F.col("rating_sum").alias("total"))
        changed = new.join(stored, "movie_id", "left").select(
            "movie_id", (F.col("rating_count") + F.coalesce("n", F.lit(0))).alias("rating_count"),
            (F.col("rating_sum") + F.coalesce("total", F.lit(0.0))).alias("rating_sum"))
        changed = attach_title(changed.withColumn("rating_avg", average(F.col("rating_sum"), F.col("rating_count"))),
                               titles).withColumn("changed_in", F.lit(batch_id).cast("bigint"))
        out.write_changes(spark, changed, "table", _TABLE, batch_id)
        out.write(ratings.where(~usable).select(*_WAITING.names), "_waiting", batch_id)
        out.write(partitions, "_partitions", batch_id)
        out.commit(spark, batch_id, before.rows_total, None)

    return start_batches(log_stream, sink, checkpoint, "average_rating_table", poll=poll)


def stop_between_batches(query: StreamingQuery) -> None:
    """Stop a running job once its current batch is committed, so that nothing has to be repeated."""
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(0.05)
    query.stop()


def read_table_updates(spark: SparkSession, out_root: str) -> DataFrame:
    """Every committed batch's changed rows, with the ``batch_id`` that wrote them."""
    out = BatchFolders(out_root)
    return out.committed(spark, "table", _TABLE).select("batch_id", *SUMMARY_COLUMNS)


def read_summary_table(spark: SparkSession, out_root: str, changed_after: int | None = None) -> DataFrame:
    """The table after the last committed batch; with ``changed_after`` only rows changed by later batches."""
    out = BatchFolders(out_root)
    table = out.latest(spark, "table", _TABLE, out.last(spark))
    if changed_after is not None:
        table = table.where(F.col("changed_in") > changed_after)
    return table.select(*SUMMARY_COLUMNS)
