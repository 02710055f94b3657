"""The updates of one micro-batch, continued from where earlier batches ended.

The running values are those of the batch jobs: computed per log partition or
movie and block of rows, so that a partition or movie with most of a batch is
spread over many tasks.  What they continue from -- the highest time of each
log partition, the totals of each movie -- is stored with every batch and
joined to one row per key and block, never to the ratings.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators.changelog import CHANGELOG_COLUMNS, rating_changelog
from tallystream.operators.event_time import assign_event_time, order_usable, own_time
from tallystream.operators.ingest import NUMBER_COLUMNS, RECORD_ID, ingest_records
from tallystream.streaming.batches import BatchFolders, drop_handled

OFFSETS_PER_TASK = 1 << 16  # of a log partition, when its running time is worked out

_RECORD = [*NUMBER_COLUMNS, "good"]
_IDS = T.StructType([T.StructField("log_partition", T.IntegerType()), T.StructField("log_offset", T.LongType())])
_PARTITIONS = T.StructType([
    T.StructField("log_partition", T.IntegerType()), T.StructField("high_offset", T.LongType()),
    T.StructField("partition_time", T.TimestampType())])
_TOTALS = T.StructType([
    T.StructField("movie_id", T.LongType()), T.StructField("rating_count", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()), T.StructField("update_time", T.TimestampType())])


@contextmanager
def batch_updates(spark: SparkSession, out: BatchFolders, batch: DataFrame, batch_id: int,
                  titles: DataFrame | None = None, name: str = "_updates") -> Iterator[DataFrame]:
    """One row per usable rating of a batch of raw records, as ``rating_changelog`` gives them.

    They are stored as the batch's rows of ``name`` and read from there;
    without ``titles`` only with their movie, running values and times.

    Leaving the block stores the state below ``out`` and commits the batch; an
    error inside it leaves the batch uncommitted, to be repeated.

    Records of earlier batches are left out.  A file that comes late is taken
    up when it comes: its ratings follow those already handled, and borrow the
    time that their log partition has reached by then.
    """
    before = out.before(spark, batch_id)
    partitions = out.at(spark, "_partitions", _PARTITIONS, before.batch_id)
    handled = out.rows(spark, "_ids", _IDS).where(F.col("batch_id") < batch_id)
    records = out.stored(spark, ingest_records(batch).select(*_RECORD), "_ids", batch_id)
    fresh = drop_handled(records, partitions, handled)
    timed = assign_event_time(fresh.where("good"), OFFSETS_PER_TASK, partitions)
    ordered = out.stored(spark, order_usable(timed).select(
        *RECORD_ID, "log_time", "movie_id", "rating", "event_time", "arrival_rank", "stream_time"), "_ordered", batch_id)
    continued = ordered.withColumn("arrival_rank", F.col("arrival_rank") + before.rows_total).withColumn(
        "stream_time", F.greatest("stream_time", F.timestamp_micros(F.lit(before.stream_us).cast("bigint"))))
    totals = out.latest(spark, "_totals", _TOTALS, before.batch_id)
    columns = _TOTALS.names if titles is None else CHANGELOG_COLUMNS
    updates = out.stored(spark, rating_changelog(continued, titles, ["arrival_rank"], earlier=totals).select(
        *columns, "stream_time"), name, batch_id)
    yield updates

    seen = fresh.groupBy("log_partition").agg(
        F.max("log_offset").alias("high_offset"),
        F.max(F.when(F.col("good"), own_time())).alias("partition_time"))
    out.write(partitions.unionByName(seen).groupBy("log_partition").agg(
        F.max("high_offset").alias("high_offset"), F.max("partition_time").alias("partition_time")),
        "_partitions", batch_id)
    last = F.max_by(F.struct("rating_sum", "update_time"), "rating_count").alias("last")
    out.write_changes(spark, updates.groupBy("movie_id").agg(F.max("rating_count").alias("rating_count"), last)
                      .select("movie_id", "rating_count", "last.*"), "_totals", _TOTALS, batch_id)
    n, stream = updates.agg(F.count(F.lit(1)), F.unix_micros(F.max("stream_time"))).first()
    out.commit(spark, batch_id, before.rows_total + n, before.stream_us if stream is None else stream)
