"""Approximate aggregates within their error bounds; the late-delivery model
beats chance clearly on held-out later orders."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from frames import duckdb_result
from starfreight import duckdb_sql, jobs


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_customers_within_five_percent(spark, source):
    got = jobs.approx_distinct_customers_daily(spark, source).toPandas()
    exact = duckdb_result(source, duckdb_sql._LINES + (
        "SELECT CAST(order_ts AS DATE) AS full_date, count(DISTINCT customer_id) AS c "
        "FROM alive GROUP BY 1"))
    got["full_date"] = pd.to_datetime(got.full_date)
    exact["full_date"] = pd.to_datetime(exact.full_date)
    m = got.merge(exact, on="full_date", how="outer")
    assert len(m) == len(exact) == len(got)
    rel = (m.customers - m.c).abs() / m.c
    assert (rel <= 0.05).mean() >= 0.95 and rel.max() <= 0.15


@pytest.mark.parametrize("name,col,by,qs", [
    ("approx_delay_quantiles_by_mode", "shipping_delay", "shipping_mode",
     {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    ("approx_sales_median_by_category", "sales", "category_name", {"median": 0.5, "p95": 0.95}),
])
def test_quantiles_are_values_near_the_exact_rank(spark, source, name, col, by, qs):
    got = getattr(jobs, name)(spark, source).toPandas()
    values = duckdb_result(source, duckdb_sql._LINES + (
        f"SELECT {by} AS k, {col} AS v FROM alive WHERE {col} IS NOT NULL"))
    for _, row in got.iterrows():
        group = values[values.k.isna()] if row[by] is None else values[values.k == row[by]]
        ordered = np.sort(group.v.to_numpy())
        n = len(ordered)
        assert row["lines"] == n
        for field, q in qs.items():
            ranks = np.flatnonzero(ordered == row[field]) + 1
            assert len(ranks) > 0
            # Half a rank is the least any value can miss a fractional rank by.
            assert np.min(np.abs(ranks - q * n)) <= max(0.01 * n, 0.5)


def test_late_model_auc_on_later_orders(spark, source):
    scored = jobs.late_delivery_model(spark, source).toPandas()
    labels = duckdb_result(source, duckdb_sql._LINES + (
        "SELECT line_no, is_late FROM alive WHERE order_ts >= TIMESTAMP '2017-07-01'"))
    m = scored.merge(labels, on="line_no")
    assert len(m) == len(labels) == len(scored)
    assert m.late_probability.between(0, 1).all()
    ranks = m.late_probability.rank().to_numpy()
    pos = m.is_late.to_numpy()
    n_pos, n_neg = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc >= 0.75
