"""Per-batch folders and the progress table of a streaming job's output.

Every micro-batch writes its rows to ``<root>/<name>/batch_id=N`` (a
replayed batch overwrites its own folder) and then appends one row to
``<root>/_progress/batch_id=N``.  That last write is the commit: readers
and later batches only use batches listed in the progress table, so a
batch that failed half-way is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.ingest import RECORD_ID

BATCHES_PER_BASE = 16

PROGRESS = T.StructType([
    T.StructField("rows_total", T.LongType()),
    T.StructField("stream_us", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system Spark uses."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)
    except Exception:  # no JVM gateway (Spark Connect): ask the reader instead
        try:
            spark.read.format("binaryFile").load(path).limit(0).collect()
            return True
        except Exception:
            return False


class BatchFolders:
    """Output folders of one streaming job, one sub-folder per micro-batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def progress(self, spark: SparkSession) -> DataFrame:
        if not _exists(spark, self.path("_progress")):
            return spark.createDataFrame([], PROGRESS)
        return spark.read.schema(PROGRESS).parquet(self.path("_progress"))

    def before(self, spark: SparkSession, batch_id: int) -> Row:
        """Totals of the committed batches before ``batch_id`` (one small row).

        Micro-batches run one after another and every progress row carries
        running totals, so batch N normally needs only batch N-1's row; the
        whole table is scanned only when that row is missing.
        """
        previous = f"{self.path('_progress')}/batch_id={batch_id - 1}"
        if 0 < batch_id < (1 << 62) and _exists(spark, previous):
            row = spark.read.schema(PROGRESS).parquet(previous).collect()
            if row:
                return Row(rows_total=row[0].rows_total, stream_us=row[0].stream_us,
                           batch_id=batch_id - 1)
        return (self.progress(spark).where(F.col("batch_id") < batch_id)
                .agg(F.coalesce(F.max("rows_total"), F.lit(0)).alias("rows_total"),
                     F.max("stream_us").alias("stream_us"),
                     F.max("batch_id").alias("batch_id"))
                .collect()[0])

    def commit(self, spark: SparkSession, batch_id: int, rows_total: int,
               stream_us: int | None) -> None:
        row = spark.createDataFrame([(rows_total, stream_us)], "rows_total long, stream_us long")
        self.write(row.coalesce(1), "_progress", batch_id)

    def committed(self, spark: SparkSession, name: str, schema: T.StructType,
                  only_batch: int | None = None) -> DataFrame:
        """Rows of ``name`` from committed batches (or one committed batch)."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not _exists(spark, self.path(name)):
            return spark.createDataFrame([], full)
        rows = spark.read.schema(full).parquet(self.path(name))
        # Batches run one after another, so every batch up to the last
        # committed one is committed; the filter prunes folders by name.
        last = self.before(spark, 1 << 62).batch_id
        if last is None:
            return rows.where(F.lit(False))
        if only_batch is not None:
            return rows.where((F.col("batch_id") == only_batch) & F.lit(only_batch <= last))
        return rows.where(F.col("batch_id") <= last)

    def last(self, spark: SparkSession) -> int | None:
        """The last committed batch."""
        return self.before(spark, 1 << 62).batch_id

    def rows(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        """All rows of ``name`` with their ``batch_id``, committed or not."""
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        if not _exists(spark, self.path(name)):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path(name))

    def at(self, spark: SparkSession, name: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
        """The rows that one batch wrote; none for ``None``."""
        rows = self.rows(spark, name, schema)
        return rows.where(F.lit(False) if batch_id is None else F.col("batch_id") == batch_id).drop("batch_id")

    def latest(self, spark: SparkSession, name: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
        """The newest row of each key after ``batch_id``, of a table kept by ``write_changes``."""
        if batch_id is None:
            return spark.createDataFrame([], schema)
        until = F.col("batch_id") <= batch_id
        bases = self.rows(spark, f"{name}_base", schema).where(until)
        base = bases.agg(F.max("batch_id")).first()[0]
        changes = self.rows(spark, name, schema).where(until)
        if base is not None:
            changes = changes.where(F.col("batch_id") > base).unionByName(bases.where(F.col("batch_id") == base))
        row = F.struct(*schema.names)
        return changes.groupBy(schema.names[0]).agg(F.max_by(row, "batch_id").alias("row")).select("row.*")

    def stored(self, spark: SparkSession, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write ``df`` as one batch's rows of ``name`` and read them back as an ordinary table.

        Spark plans the jobs of a streaming query without adapting them to their
        data: few large tasks, and no help for uneven ones.  Jobs that read the
        stored rows are planned like any batch job of ``spark``.
        """
        self.write(df, name, batch_id)
        return self.at(spark, name, df.schema, batch_id)

    def write_changes(self, spark: SparkSession, rows: DataFrame, name: str, schema: T.StructType,
                      batch_id: int) -> None:
        """Write the changed rows of a table with one row per key, the schema's first column.

        After some batches the whole table is written as a new base, so that
        readers take one base and the changes since.
        """
        self.write(rows.select(*schema.names), name, batch_id)
        if batch_id % BATCHES_PER_BASE == BATCHES_PER_BASE - 1:
            self.write(self.latest(spark, name, schema, batch_id), f"{name}_base", batch_id)


def drop_handled(records: DataFrame, partitions: DataFrame, handled: DataFrame) -> DataFrame:
    """``records`` without those of earlier batches.

    ``partitions`` has the ``high_offset`` of each log partition so far (one
    row each, so it is broadcast).  Only records at or below it can have been
    handled, and only then is ``handled`` read, which lists the records of all
    earlier batches.
    """
    highs = F.broadcast(partitions.select("log_partition", F.col("high_offset").alias("__high")))
    marked = records.join(highs, "log_partition", "left")
    late = marked.where("log_offset <= __high").drop("__high")
    first, last = late.agg(F.min("log_offset"), F.max("log_offset")).first()
    new = marked.where("__high is null or log_offset > __high").drop("__high")
    if first is None:
        return new
    known = handled.where(F.col("log_offset").between(first, last)).select(*RECORD_ID)
    return new.unionByName(late.join(known, RECORD_ID, "left_anti"))


def start_batches(frame: DataFrame, sink, checkpoint: str, name: str,
                  partitions: int | None = None, poll: str | None = None) -> StreamingQuery:
    """Start ``frame`` into ``sink`` until the available input is drained.

    With ``poll`` (a time such as ``"10 seconds"``) the query keeps running and
    looks for new input that often.

    Batches are shuffled into ``partitions``, by default the cluster's
    parallelism rather than the session's setting (often sized for large batch
    jobs).  The query takes its own copy of the session settings when it
    starts, so the session's setting is restored right after.
    """
    spark = frame.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions or _parallelism(spark)))
    try:
        return (frame.writeStream.queryName(name).foreachBatch(sink)
                .option("checkpointLocation", checkpoint)
                .trigger(**({"processingTime": poll} if poll else {"availableNow": True})).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _parallelism(spark: SparkSession) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # no SparkContext in this client: keep the session's value
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
