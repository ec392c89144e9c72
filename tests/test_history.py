"""The dashboard's past totals equal those computed from the lines that had arrived."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starfreight import jobs
from starfreight.operators.dashboard import Dashboard
from starfreight.operators.history import kpi_history
from starfreight.plans.star import current_staging, dated_star


def test_each_past_day_equals_a_refresh_of_that_day(spark, data_root):
    source = f"{data_root}/sf0.001"
    history = jobs.dashboard_history(spark, source).orderBy("refresh_date").collect()
    assert tuple(history[-1])[1:] == pytest.approx(tuple(jobs.summary_kpis(spark, source).first()))
    lines = current_staging(spark, source)
    for row in (history[0], history[len(history) // 3]):
        then = dated_star(lines.where(F.to_date("ingest_ts") <= F.lit(row.refresh_date)))
        assert tuple(row)[1:] == pytest.approx(tuple(Dashboard(then).summary_kpis().first()))


def test_days_before_any_surviving_line_have_zeros(spark):
    # Made-up lines: the first lacks its order time, the last arrives late for an old day.
    lines = spark.createDataFrame(
        [("2015-01-01 10:00:00", None, "2015-01-01 09:00:00", 5.0, 1.0, 1.0),
         ("2015-01-03 10:00:00", "2015-01-02 09:00:00", "2015-01-03 09:00:00", 8.0, None, 2.0),
         ("2015-01-05 10:00:00", "2015-01-01 09:00:00", "2015-01-03 09:00:00", 4.0, None, None)],
        "ingest string, ordered string, shipped string, sales double, profit double, shipping_delay double").select(
        *[F.col(a).cast("timestamp_ntz").alias(b) for a, b in (("ingest", "ingest_ts"), ("ordered", "order_ts"), ("shipped", "ship_ts"))],
        "sales", "profit", "shipping_delay")
    rows = [tuple(r)[1:] for r in kpi_history(lines).orderBy("refresh_date").collect()]
    # Last: sales of 4 and then 8 rise by 4 a day, to 12, 16, ..., 40.
    assert rows == [(0, 0, 0, 0, 0, 0, 0), (8, 0, 2, 1, 64, 0, 16), (12, 0, 2, 2, pytest.approx(208), 0, 16)]


def test_trends_of_scattered_late_days_equal_fits_of_each_past_series(spark):
    # Made-up lines: order days of eight years that arrive in any order, some of them twice.
    random = np.random.default_rng(7)
    order = random.integers(0, 3000, 150)
    arrival = random.integers(0, 40, 150)
    sales = random.integers(1, 1000, 150).astype(float)
    start = datetime(2011, 1, 1, 12)
    lines = spark.createDataFrame(
        [(start + timedelta(days=4000 + int(a)), start + timedelta(days=int(d)), float(s)) for a, d, s in zip(arrival, order, sales)],
        "ingest_ts timestamp_ntz, order_ts timestamp_ntz, sales double").select(
        "*", F.col("order_ts").alias("ship_ts"), F.lit(None).cast("double").alias("profit"), F.lit(2.0).alias("shipping_delay"))
    rows = kpi_history(lines).orderBy("refresh_date").collect()
    assert len(rows) == len(set(arrival))
    for row, until in zip(rows, sorted(set(arrival))):
        there = arrival <= until
        series = [sales[there & (order == d)].sum() for d in sorted(set(order[there]))]
        steps = np.arange(len(series))
        slope, intercept = np.polyfit(steps, series, 1) if len(series) > 1 else (0.0, series[0])
        ahead = len(series) + np.arange(8)
        assert row.total_sales_prediction == pytest.approx((intercept + slope * ahead).sum())
        assert (row.total_profit_prediction, row.total_delay_prediction) == (0, pytest.approx(16))
