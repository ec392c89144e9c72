"""Streams over arriving files: results equal the batch ones, restarts and
replays change nothing."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_result
from starfreight import duckdb_sql, jobs, schemas
from starfreight.streaming import ingest
from starfreight.streaming.progress import progress_dir


@pytest.fixture(scope="module")
def arriving(spark, data_root, tmp_path_factory):
    """The sf0.001 order lines cut by ingest time into four arriving files."""
    source = f"{data_root}/sf0.001"
    lines = spark.read.schema(schemas.ORDER_LINES).parquet(f"{source}/order_lines.parquet")
    cuts = lines.select(F.percentile_approx("ingest_ts", [0.25, 0.5, 0.75])).first()[0]
    bounds = [None, *cuts, None]
    folder = tmp_path_factory.mktemp("arriving")
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("ingest_ts") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("ingest_ts") < F.lit(bounds[i + 1]))
        parts.append(lines.where(cond))
    return source, folder, parts


def _land(parts, folder, upto):
    """Drop the first ``upto`` parts into ``folder`` as single files, oldest first."""
    for i in range(upto):
        target = folder / f"part{i}.parquet"
        if not target.exists():
            pq.write_table(parts[i].toArrow(), str(target))


def test_daily_sales_stream_survives_restart(spark, arriving, tmp_path):
    source, folder, parts = arriving
    landing = folder / "daily"
    landing.mkdir()
    out = str(tmp_path / "out")
    _land(parts, landing, 2)
    ingest.stream_daily_sales(spark, str(landing), out, max_files_per_trigger=1,
                              glob="*.parquet").count()
    _land(parts, landing, 4)
    got = ingest.stream_daily_sales(spark, str(landing), out, max_files_per_trigger=1,
                                    glob="*.parquet")
    expected = duckdb_result(source, duckdb_sql.STREAMING_DAILY_SALES)
    assert_same_rows(got, expected)
    again = ingest.stream_daily_sales(spark, str(landing), out, glob="*.parquet")
    assert_same_rows(again, expected)


def test_lateness_stream_counts_rejected_lines(spark, arriving, tmp_path):
    source, folder, parts = arriving
    landing = folder / "late"
    landing.mkdir()
    _land(parts, landing, 4)
    got = ingest.stream_daily_sales_with_lateness(
        spark, str(landing), str(tmp_path / "out"), max_files_per_trigger=1, glob="*.parquet")
    assert_same_rows(got, duckdb_result(source, duckdb_sql.STREAMING_DAILY_SALES_WITH_LATENESS))


def test_staging_stream_writes_each_line_once(spark, arriving, tmp_path):
    source, folder, parts = arriving
    landing = folder / "staging"
    landing.mkdir()
    out = str(tmp_path / "out")
    _land(parts, landing, 3)
    ingest.ingest_staging(spark, str(landing), out, glob="*.parquet").count()
    _land(parts, landing, 4)
    got = ingest.ingest_staging(spark, str(landing), out, glob="*.parquet")
    assert got.count() == got.select("line_no").distinct().count()
    cols = ["line_no", "ingest_ts", "order_ts", "ship_ts", "sales", "profit", "customer_id",
            "product_id", "shipping_delay", "is_late", "order_month"]
    assert_same_rows(got.select(*cols), duckdb_result(source, duckdb_sql.STREAMING_STAGING_INGEST))


def _by_day(df):
    return {str(r.full_date): tuple(r)[1:] for r in df.collect()}


@pytest.fixture
def dated_lines(spark, data_root):
    """Makes order lines for the test from (line_no, order time, arrival time, sales)."""
    like = spark.read.schema(schemas.ORDER_LINES).parquet(f"{data_root}/sf0.001/order_lines.parquet").limit(1)

    def make(rows):
        given = spark.createDataFrame(rows, "line_no long, order_ts string, ingest_ts string, sales string").withColumns(
            {"ingest_ts": F.col("ingest_ts").cast("timestamp_ntz"), "ship_ts": F.lit("1/9/2015 0:00")})
        rest = like.drop(*given.columns)
        return given.crossJoin(rest).select(*[F.col(f.name).cast(f.dataType) for f in schemas.ORDER_LINES])
    return make


def test_a_future_order_and_files_out_of_order_lose_no_line(spark, dated_lines, tmp_path):
    landing = tmp_path / "landing"
    files = [[(1, "1/5/2051 8:00", "2015-03-01 00:00:00", "10")],
             [(2, "1/5/2015 8:00", "2015-01-20 00:00:00", "5"), (3, "1/5/2015 9:00", "2015-06-01 00:00:00", "7")],
             [(4, "1/5/2015 8:00", "2015-01-06 00:00:00", "2.5"), (5, "1/4/2015 8:00", "2015-09-01 00:00:00", "1")]]
    for rows in files:
        dated_lines(rows).coalesce(1).write.mode("append").parquet(str(landing))
        got = ingest.stream_daily_sales_with_lateness(spark, str(landing), str(tmp_path / "out"))
    assert _by_day(got) == {"2051-01-05": (1, 10.0, 0), "2015-01-05": (2, 7.5, 1), "2015-01-04": (0, None, 1)}


def test_a_replayed_batch_counts_once(spark, dated_lines, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    dated_lines([(1, "1/5/2015 8:00", "2015-01-06 00:00:00", "5")]).write.parquet(landing)
    ingest.stream_daily_sales(spark, landing, out).count()
    # As after a stop between writing the totals and recording the batch.
    again = spark.read.parquet(f"{out}/totals").withColumn("attempt", F.lit("w"))
    again.write.mode("append").parquet(f"{out}/totals")
    assert _by_day(ingest.read_totals(spark, out)) == {"2015-01-05": (1, 5.0, 0)}


def test_jobs_stream_a_table_of_many_files_and_read_only_new_ones(spark, dated_lines, tmp_path):
    table = tmp_path / "order_lines.parquet"
    dated_lines([(1, "1/5/2015 8:00", "2015-01-06 00:00:00", "5")]).write.parquet(str(table))
    assert _by_day(jobs.streaming_daily_sales(spark, str(tmp_path))) == {"2015-01-05": (1, 5.0)}
    first = progress_dir(spark, str(table), "daily-sales")
    dated_lines([(2, "1/5/2015 8:00", "2015-01-07 00:00:00", "6")]).write.mode("append").parquet(str(table))
    assert _by_day(jobs.streaming_daily_sales(spark, str(tmp_path))) == {"2015-01-05": (2, 11.0)}
    assert progress_dir(spark, str(table), "daily-sales") == first
    assert jobs.streaming_staging_ingest(spark, str(tmp_path)).count() == 2
    # Replacing a file that was read starts afresh.
    dated_lines([(3, "1/6/2015 8:00", "2015-01-07 00:00:00", "1")]).write.mode("overwrite").parquet(str(table))
    assert _by_day(jobs.streaming_daily_sales(spark, str(tmp_path))) == {"2015-01-06": (1, 1.0)}


def test_lines_of_one_row_group_are_parsed_once_and_by_all_cores(spark, dated_lines):
    lines = dated_lines([(1, "1/5/2015 8:00", "2015-01-06 00:00:00", "5")]).coalesce(1)
    dated = ingest._dated_sales(lines)
    assert dated.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    plan = dated._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert [line for line in plan if "Filter" in line] and not [line for line in plan if "Filter" in line and "make_timestamp" in line]
