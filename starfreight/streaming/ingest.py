"""Structured Streaming over arriving order-line files.

Every job reads a folder (or file) of order-line Parquet files as a stream,
processes what is available, and keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off.

* :func:`ingest_staging` appends cleaned lines to a staging table through
  Spark's file sink, which commits each micro-batch exactly once.
* :func:`stream_daily_sales` and :func:`stream_daily_sales_with_lateness` write each
  batch's own totals per day, tagged with the batch and the attempt, and reading
  sums them.  A batch that is replayed after a stop counts by its last attempt
  only.  No state is kept between batches, so lines count in whatever order and
  however late their files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfreight import schemas
from starfreight.operators.clean import clean_order_lines, surviving_lines
from starfreight.sources.storage import exists, new_version

DAY_MICROS = 86_400_000_000
# Tasks among which the lines of a batch are dealt.
TASKS_PER_CORE = 4
BATCH_TOTALS = ("full_date date, lines long, total_sales double, dropped_late long, "
                "batch_id long, attempt string")


def order_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """Order lines as a stream, files taken oldest first."""
    reader = spark.readStream.schema(schemas.ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def _dated_sales(lines: DataFrame) -> DataFrame:
    """What daily totals need of the surviving lines of a stream, parsed by all cores however few row groups its files have.

    The parsed values leave as the row of an array, so that Spark parses them once: a filter
    on plain columns would be moved before the parsing and repeat it.
    """
    tasks = TASKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    cleaned = clean_order_lines(lines, prepare=lambda kept: kept.repartition(tasks, "line_no"))
    return surviving_lines(cleaned.select(F.inline(F.array(F.struct("order_ts", "ship_ts", "sales", "ingest_ts")))))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_staging(spark: SparkSession, source: str, out: str,
                   max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Clean every available line into the staging table at ``out``/table.

    Returns the staging table as a batch DataFrame (committed files only).
    """
    cleaned = clean_order_lines(order_line_stream(spark, source, max_files_per_trigger, glob))
    query = (
        cleaned.writeStream.format("parquet")
        .option("path", f"{out}/table")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(schemas.STAGING).parquet(f"{out}/table")


def _stream_totals(lines: DataFrame, accepted: Column, out: str) -> None:
    """Write the totals per day of every available batch to ``out``/totals."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(F.to_date("order_ts").alias("full_date")).agg(
            F.count_if(accepted).alias("lines"),
            F.sum(F.when(accepted, F.col("sales"))).alias("total_sales"),
            F.count_if(~accepted).alias("dropped_late"),
        ).withColumns({
            "batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(new_version()),
        }).write.mode("append").parquet(f"{out}/totals")

    _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    """Lines, sales and late lines per day over all batches below ``out``."""
    if not exists(spark, f"{out}/totals"):
        return spark.createDataFrame([], "full_date date, lines long, total_sales double, dropped_late long")
    batches = spark.read.schema(BATCH_TOTALS).parquet(f"{out}/totals")
    last = batches.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return batches.join(last, ["batch_id", "attempt"]).groupBy("full_date").agg(
        F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales"),
        F.sum("dropped_late").alias("dropped_late"))


def stream_daily_sales(spark: SparkSession, source: str, out: str,
                       max_files_per_trigger: int | None = None,
                       glob: str | None = None) -> DataFrame:
    """Per-day lines and sales of all surviving lines, late ones included."""
    lines = _dated_sales(order_line_stream(spark, source, max_files_per_trigger, glob))
    _stream_totals(lines, F.lit(True), out)
    return read_totals(spark, out).where(F.col("total_sales").isNotNull()).drop("dropped_late")


def stream_daily_sales_with_lateness(
    spark: SparkSession, source: str, out: str, accept_days: int = 30,
    max_files_per_trigger: int | None = None, glob: str | None = None,
) -> DataFrame:
    """Per-day sales of lines arriving at most ``accept_days`` after their order.

    A line counts when ingest_ts - order_ts <= accept_days; other surviving
    lines are rejected and counted per day as dropped_late.  A line without an
    arrival time is rejected.
    """
    lines = _dated_sales(order_line_stream(spark, source, max_files_per_trigger, glob))
    lag = F.expr("timestampdiff(MICROSECOND, order_ts, ingest_ts)")
    _stream_totals(lines, F.coalesce(lag <= accept_days * DAY_MICROS, F.lit(False)), out)
    return read_totals(spark, out)
