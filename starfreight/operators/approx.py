"""Approximate aggregates: sketches that merge across partitions.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary
of ``percentile_approx``; both build per-partition sketches that are merged
after the shuffle, so memory per group stays fixed however large it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch, and the accuracy
# parameter of the quantile summary (rank error at most n / accuracy).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def distinct_customers_daily(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return lines.groupBy(F.to_date("order_ts").alias("full_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def _quantiles(lines: DataFrame, value: str, by: str, qs: dict[str, float],
               accuracy: int) -> DataFrame:
    present = lines.where(F.col(value).isNotNull())
    summary = F.percentile_approx(value, list(qs.values()), accuracy)
    grouped = present.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"), summary.alias("_q"))
    return grouped.select(
        by, "lines", *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])


def delay_quantiles_by_mode(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return _quantiles(lines, "shipping_delay", "shipping_mode",
                      {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def sales_quantiles_by_category(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return _quantiles(lines, "sales", "category_name",
                      {"median": 0.5, "p95": 0.95}, accuracy)
