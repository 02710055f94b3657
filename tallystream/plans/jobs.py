"""Jobs that write tables: ingest, the all-time table, strict mode, upserts, resume.

Tables are written as numbered versions (``<root>/<name>/batch_id=N``) and a
version becomes visible only when its row lands in ``<root>/_progress``, so
readers never see a half-written version and a failed run leaves the
previous version in place.  Re-running a job writes the same rows again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators import audits, exports
from tallystream.operators.changelog import latest_per_movie
from tallystream.operators.event_time import accepted_ratings
from tallystream.operators.ingest import good_records, typed_ratings
from tallystream.operators.running import Measure, global_row_number, running_aggregates
from tallystream.operators.summary import SUMMARY_COLUMNS, attach_title, average, merge_summaries, summary_table
from tallystream.plans import base, tables
from tallystream.session import checkpoint_root
from tallystream.sources.tables import read_table
from tallystream.streaming.batches import BatchFolders

SUMMARY_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("rating_sum", T.DoubleType()),
    T.StructField("rating_avg", T.DoubleType()),
    T.StructField("movie_name", T.StringType()),
])
POSITIONS = T.StructType([T.StructField("log_partition", T.IntegerType()),
                          T.StructField("next_offset", T.LongType())])
APPENDED = T.StructType([
    *SUMMARY_SCHEMA.fields,
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
])
REQUEST_BLOCK = 1 << 16    # publish requests whose running totals one task computes


def _new_root(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/tables/{name}-{uuid.uuid4().hex}"


def _next_version(spark: SparkSession, folders: BatchFolders) -> int:
    last = folders.before(spark, 1 << 62).batch_id
    return 0 if last is None else last + 1


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of a summary table (empty if none)."""
    folders = BatchFolders(root)
    last = folders.before(spark, 1 << 62).batch_id
    if last is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return folders.committed(spark, "table", SUMMARY_SCHEMA, only_batch=last).select(
        *SUMMARY_COLUMNS)


def publish_table(spark: SparkSession, root: str, table: DataFrame) -> int:
    """Write ``table`` as the next version and commit it; returns the version."""
    folders = BatchFolders(root)
    version = _next_version(spark, folders)
    folders.write(table.select(*SUMMARY_COLUMNS), "table", version)
    folders.commit(spark, version, 0, None)
    return version


def upsert_summary(spark: SparkSession, root: str, updates: DataFrame) -> int:
    """Fold summary updates into the stored table: per movie, the highest count wins.

    ``updates`` has the summary columns (changelog rows qualify).  Applying
    the same rows twice, or in any grouping, gives the same table.
    """
    merged = latest_per_movie(current_table(spark, root).unionByName(
        updates.select(*SUMMARY_COLUMNS)))
    return publish_table(spark, root, merged)


def ingest_job(spark: SparkSession, data_dir: str, out_root: str) -> None:
    """Write the typed ratings and the quarantine as committed tables."""
    folders = BatchFolders(out_root)
    version = _next_version(spark, folders)
    folders.write(base.typed(spark, data_dir), "typed", version)
    folders.write(base.quarantine(spark, data_dir), "quarantine", version)
    folders.commit(spark, version, 0, None)


def average_table_job(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write the all-time table and a report of untitled movies in one new version.

    Returns the report of movie ids that have ratings but no title.
    """
    folders = BatchFolders(out_root)
    version = _next_version(spark, folders)
    untitled = audits.untitled(base.accepted(spark, data_dir), base.titles(spark, data_dir))
    folders.write(untitled, "untitled_movies", version)
    folders.write(base.table(spark, data_dir).select(*SUMMARY_COLUMNS), "table", version)
    folders.commit(spark, version, 0, None)
    return folders.committed(spark, "untitled_movies", untitled.schema,
                             only_batch=version).drop("batch_id")


def average_rating_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the all-time table and the report of untitled movies; returns the table as written."""
    root = out_root or _new_root(spark, "averages")
    average_table_job(spark, data_dir, root)
    return current_table(spark, root)


def strict_average_rating_table(spark: SparkSession, data_dir: str, out_root: str | None = None,
                                log_table: str = "checked_log") -> DataFrame:
    """Validate every record and title of a log, then write its table; on failure nothing is written."""
    root = out_root or _new_root(spark, "strict")
    publish_table(spark, root, tables.strict_average_rating_table(spark, data_dir, log_table))
    return current_table(spark, root)


def materialize_summary(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fold the per-rating update stream into a table with one current row per movie."""
    root = out_root or _new_root(spark, "materialize")
    upsert_summary(spark, root, base.changelog(spark, data_dir))
    return current_table(spark, root)


def merge_summary(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Store the summaries from before the rating log with its ratings added, one row per movie."""
    root = out_root or _new_root(spark, "merged")
    publish_table(spark, root, tables.merge_summary(spark, data_dir))
    return current_table(spark, root)


def _positions(records: DataFrame) -> DataFrame:
    """Per log partition, the first offset that a later run has to read."""
    return audits.log_ends(records).select("log_partition", F.col("end_offset").alias("next_offset"))


def resume_job(spark: SparkSession, data_dir: str, table_root: str,
               group: str = "avg-table-app") -> int:
    """Resume the table job after a stop; record the new positions with the table.

    The first run starts from ``group``'s latest commits: the table at the
    stop is built from the records before them and only the records at or
    after them are folded in.  Each run writes the merged table and the end
    of each log partition as its new positions into one version with one
    commit, so a run that fails half-way leaves the previous version in
    force, and a second run on the same log finds no new records.
    """
    folders = BatchFolders(table_root)
    titles = base.titles(spark, data_dir)
    last = folders.before(spark, 1 << 62).batch_id
    if last is None:
        starts = tables.start_offsets(spark, data_dir, group).withColumnRenamed("__start", "next")
    else:
        starts = folders.committed(spark, "positions", POSITIONS, only_batch=last).select(
            "log_partition", F.col("next_offset").alias("next"))
    records = base.records(spark, data_dir)  # ratings and new positions come from one state of the log
    ratings = accepted_ratings(good_records(records)).join(F.broadcast(starts), "log_partition", "left")
    tail = ratings.where(F.col("next").isNull() | (F.col("log_offset") >= F.col("next")))
    if last is None:
        head = ratings.where(F.col("next").isNotNull() & (F.col("log_offset") < F.col("next")))
        stored = summary_table(head, titles)
    else:
        stored = current_table(spark, table_root)
    merged = merge_summaries(stored, summary_table(tail, titles), titles)
    ends = _positions(records)
    version = _next_version(spark, folders)
    folders.write(merged.select(*SUMMARY_COLUMNS), "table", version)
    folders.write(ends, "positions", version)
    folders.commit(spark, version, 0, None)
    return version


def resume_after_stop(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """The full-history table after resuming the table job from its last commits."""
    root = table_root or _new_root(spark, "resumed")
    resume_job(spark, data_dir, root)
    return current_table(spark, root)


def _place_in_log(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Give each movie's new record a free place after all records of ``log`` with its key.

    A movie stays in the last partition that holds it; new movies go to the first one.
    """
    homes = (log.groupBy(exports.key_to_long(F.col("record_key")).alias("movie_id"))
             .agg(F.max("log_partition").alias("__home")).where("movie_id is not null"))
    first = log.select(F.coalesce(F.min("log_partition"), F.lit(0))).scalar()
    ends = audits.log_ends(log).select("log_partition", "end_offset")  # one row per partition
    numbered = global_row_number(rows, [("movie_id", True)], "__n")
    return (numbered.join(homes, "movie_id", "left")
            .withColumn("log_partition", F.coalesce("__home", first).cast("int"))
            .join(F.broadcast(ends), "log_partition", "left")
            .withColumn("log_offset", F.coalesce("end_offset", F.lit(0)) + F.col("__n") - 1))


def update_stored_summaries(spark: SparkSession, data_dir: str, log_root: str | None = None) -> DataFrame:
    """Append the new state of every movie rated since the last run to the summary log.

    ``log_root`` holds the records appended to the stored summary log and how
    far the rating log was read, committed together: readers see a whole
    update or none of it.  Returns the records appended by this run, none if
    there are no new ratings.
    """
    folders = BatchFolders(log_root or _new_root(spark, "summary-log"))
    last = folders.before(spark, 1 << 62).batch_id
    version = 0 if last is None else last + 1
    columns = ["log_partition", "log_offset", "log_time", "record_key", "record_value"]
    log = read_table(spark, data_dir, "summary_records").select(*columns).unionByName(
        folders.committed(spark, "appended", APPENDED).select(*columns))
    done = (spark.createDataFrame([], POSITIONS) if last is None else
            folders.committed(spark, "positions", POSITIONS, only_batch=last).drop("batch_id"))
    records = base.records(spark, data_dir)
    new = (accepted_ratings(good_records(records)).join(F.broadcast(done), "log_partition", "left")
           .where("next_offset is null or log_offset >= next_offset"))
    if not new.isEmpty():
        titles = base.titles(spark, data_dir)
        added = summary_table(new, titles)
        stored = exports.compact_summaries(exports.decode_summaries(log))
        merged = merge_summaries(stored.join(added, "movie_id", "left_semi"), added, titles)
        rows = exports.summary_records(_place_in_log(merged, log)).withColumn("log_time", F.current_timestamp())
        folders.write(rows.select(*APPENDED.names), "appended", version)
        folders.write(_positions(records), "positions", version)
        folders.commit(spark, version, 0, None)
    return folders.committed(spark, "appended", APPENDED).where(F.col("batch_id") == version).drop(
        "batch_id", "log_time")


def publish_and_average(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish all requests to a new log, then average what stands in that log.

    Returns each rated movie's totals after every request that rates it.  The
    log, these totals and the table of current averages are written below
    ``root``.  The log has one partition; every request gets its own range of
    offsets there, wide enough for the longest request, so appending needs no
    global numbering.
    """
    root = root or _new_root(spark, "published")
    requests = read_table(spark, data_dir, "rating_requests")
    sent = exports.publish_records(requests)
    longest = requests.groupBy("request_id").agg(F.greatest(F.count(F.lit(1)), F.max("seq") + 1).alias("n"))
    width = longest.agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    exports.write_records(
        sent.select(F.lit(0).alias("log_partition"),
                    (F.col("request_id") * width + F.col("position") - 1).alias("log_offset"),
                    F.current_timestamp().alias("log_time"), "record_key", "record_value"),
        f"{root}/log", ["log_offset"])

    ratings = accepted_ratings(typed_ratings(spark.read.parquet(f"{root}/log")))
    per_request = (ratings.groupBy(F.expr(f"(log_offset - pmod(log_offset, {width}L)) div {width}L").alias("request_id"), "movie_id")
                   .agg(F.count(F.lit(1)).alias("new_ratings"), F.sum("rating").alias("new_sum"))
                   .withColumn("block", F.floor(F.col("request_id") / REQUEST_BLOCK)))
    totals = running_aggregates(per_request, ["movie_id"], "block", ["request_id"], [
        Measure("rating_count", "sum", "new_ratings"), Measure("rating_sum", "sum", "new_sum")])
    titled = attach_title(totals.withColumn("rating_avg", average(F.col("rating_sum"), F.col("rating_count"))),
                          base.titles(spark, data_dir))
    titled.select("request_id", "movie_id", "new_ratings", *SUMMARY_COLUMNS[1:]).write.parquet(f"{root}/totals")
    history = spark.read.parquet(f"{root}/totals")
    upsert_summary(spark, f"{root}/averages", history)
    return history
