"""Incremental ingest, merging of corrected records and continuously updated monthly totals.

All jobs read a landing folder of exports as a file stream.  Progress lives
in a checkpoint folder, so a stopped job resumes where it left off: a file
is never loaded twice and never skipped.

* ``ingest_exports`` appends new lines to a Parquet table through Spark's
  file sink, whose commit log makes each micro-batch land exactly once.
* ``merge_exports`` keeps a table of records that later exports correct.  Each
  micro-batch adds the newest version of every record it holds, and rejected
  lines go to a table of their own.  Readers take the newest version of all,
  so neither the order of arrival nor a repeated micro-batch matters.
* ``monthly_totals_stream`` keeps a running sum per calendar month in
  streaming state (no watermark, so a late line still updates its month --
  the state holds one row per month) and writes each micro-batch's changed
  months to a folder named by batch id; rewriting a batch after a restart
  overwrites the same folder, so the table stays exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from statframe.functions.scalar import month_bucket


def export_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet exports under ``landing`` as a stream, a few files per micro-batch.

    ``landing`` may be a glob such as ``folder/*`` when each export arrives as
    its own sub-folder of part files.  No file is too old: one that arrives late
    is read even if its time lies long before those already taken.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d").parquet(landing))


def _finish(query: StreamingQuery, timeout_s: float | None) -> None:
    """Wait until the files present are drained; stop the query and fail if that takes too long."""
    ended = query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    if ended is False:
        query.stop()
        raise TimeoutError(f"the stream was not drained within {timeout_s} s; run it again to go on")


def ingest_exports(spark: SparkSession, landing: str, target: str, checkpoint: str, schema: StructType,
                   files_per_batch: int = 1, timeout_s: float | None = None) -> None:
    """Append every export in ``landing`` not yet ingested to the Parquet table ``target``.

    Runs until the files present are drained (available-now trigger), then stops.
    """
    q = (export_stream(spark, landing, schema, files_per_batch).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start(target))
    _finish(q, timeout_s)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table (only committed micro-batches are visible)."""
    return spark.read.parquet(target)


def newest_versions(versions: DataFrame, key: Sequence[str], newest_by: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one with the highest ``newest_by``, compared column by column.

    Partial maxima are taken before the shuffle, so a record sent very often stays cheap.
    """
    rest = [c for c in versions.columns if c not in key and c not in newest_by]
    best = versions.groupBy(*key).agg(F.max(F.struct(*newest_by, *rest)).alias("_best"))
    return best.select(*[c if c in key else F.col(f"_best.{c}").alias(c) for c in versions.columns])


def merge_exports(exports: DataFrame, target: str, checkpoint: str, judge: Callable[[DataFrame], DataFrame],
                  key: Sequence[str], newest_by: Sequence[str], timeout_s: float | None = None) -> None:
    """Merge the stream ``exports`` into the table of records under ``target`` until all present files are taken.

    ``judge`` turns raw lines into typed ones with ``problems``, null for a line
    that can be loaded; the others end in ``target/rejected``.  Read the merged
    records with ``read_merged``.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Reading fields costs far more than reading the file, which one task does: all tasks share that work, and do it once.
        lines = judge(batch.repartition(batch.sparkSession.sparkContext.defaultParallelism)).persist()
        good = newest_versions(lines.where("problems is null").drop("problems"), key, newest_by)
        # A batch that is repeated after a stop overwrites what it wrote before.
        good.write.mode("overwrite").parquet(f"{target}/accepted/batch_id={batch_id}")
        lines.where("problems is not null").write.mode("overwrite").parquet(f"{target}/rejected/batch_id={batch_id}")
        lines.unpersist()

    # Both tables exist from the start, even if no export ever arrives.
    none = judge(exports.sparkSession.createDataFrame([], exports.schema))
    none.drop("problems").write.mode("ignore").parquet(f"{target}/accepted/batch_id=-1")
    none.write.mode("ignore").parquet(f"{target}/rejected/batch_id=-1")
    q = exports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge).trigger(availableNow=True).start()
    _finish(q, timeout_s)


def read_merged(spark: SparkSession, target: str, key: Sequence[str], newest_by: Sequence[str]) -> DataFrame:
    """The current version of every record merged into ``target``."""
    return newest_versions(spark.read.parquet(f"{target}/accepted").drop("batch_id"), key, newest_by)


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    """The lines that could not be loaded, with their ``problems``."""
    return spark.read.parquet(f"{target}/rejected").drop("batch_id")


def monthly_totals_stream(spark: SparkSession, landing: str, target: str, checkpoint: str, schema: StructType,
                          ts: str = "InvoiceDate", value: str = "Quantity", files_per_batch: int = 1,
                          timeout_s: float | None = None) -> None:
    """Keep per-month totals of ``value`` current as exports arrive (see module notes)."""
    stream = export_stream(spark, landing, schema, files_per_batch)
    totals = stream.groupBy(month_bucket(ts).alias("month")).agg(F.sum(value).cast("long").alias("total_quantity"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch id; partition discovery reads it back as a column.
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    q = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write_batch).trigger(availableNow=True).start())
    _finish(q, timeout_s)


def read_monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    """Latest total per month across the written micro-batches."""
    d = spark.read.parquet(target)
    w = Window.partitionBy("month").orderBy(F.col("batch_id").desc())
    return d.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("month", "total_quantity")
