"""Customer segments against many plain k-means runs, and running totals over many tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starfreight import jobs
from starfreight.operators import planning
from starfreight.operators.numbering import total_before


def plain_cost(points: np.ndarray, k: int, seed: int) -> float:
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)]
    for _ in range(100):
        own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[own == j].mean(axis=0) if (own == j).any() else centres[j] for j in range(k)])
    return ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum()


def test_segments_are_as_tight_as_the_best_of_many_runs(spark, data_root):
    got = jobs.customer_segments(spark, f"{data_root}/sf0.01").toPandas()
    points = np.log1p(got[list(planning.MEASURES)].to_numpy(float).clip(0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    own = got.segment.to_numpy()
    assert set(own) == {1, 2, 3, 4}
    centres = np.array([points[own == s].mean(axis=0) for s in (1, 2, 3, 4)])
    distance = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (distance.argmin(axis=1) + 1 == own).mean() >= 0.99
    cost = distance[np.arange(len(own)), own - 1].sum()
    assert cost <= 1.02 * min(plain_cost(points, 4, seed) for seed in range(20))


@pytest.mark.parametrize("distinct", [1, 3])
def test_few_different_customers_get_a_segment_each(spark, distinct):
    rows = [(k, k % distinct, 1, float(k % distinct)) for k in range(12)]
    customers = spark.createDataFrame(rows, "customer_id long, recency_days int, orders long, total_sales double")
    got = planning.assign_segments(customers, planning.fit_segments(customers)).collect()
    assert len({(r.recency_days, r.segment) for r in got}) == len({r.segment for r in got}) == distinct
    assert planning.fit_segments(customers.limit(0)) is None


def test_running_totals(spark):
    rows = spark.range(0, 1000, numPartitions=5).select((F.col("id") * 7 % 1000).alias("k"), F.col("id").alias("v"))
    got = {r.k: r.t for r in total_before(rows, "v", "t", ["k"]).collect()}
    value, total = {r.k: r.v for r in rows.collect()}, 0
    for k in range(1000):
        assert got[k] == total
        total += value[k]
