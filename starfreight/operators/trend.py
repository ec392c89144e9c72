"""Straight-line trends and forecasts of a series.

The trend is the unweighted least-squares line of value on 0-based position,
computed by Spark's ``regr_slope`` / ``regr_intercept`` aggregates, so fitting
is one partial-plus-final aggregate and never collects the series.  With a
single point the slope is 0 and the intercept that point's value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfreight.functions.calendar import FORECAST_HORIZON, FORECAST_LABELS, forecast_label


def fit_trend(series: DataFrame, x: str = "step", y: str = "value",
              by: list[str] | None = None) -> DataFrame:
    """One row per group (or one row): n, slope, intercept.

    Groups without points have no row, as an empty series has no trend.
    """
    by = by or []
    n = F.count(y)
    aggs = [
        n.alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_intercept"),
        F.avg(y).alias("_mean"),
    ]
    fitted = series.groupBy(*by).agg(*aggs) if by else series.agg(*aggs)
    one = F.col("n") == 1
    return fitted.where(F.col("n") > 0).select(
        *by,
        F.col("n").cast("long").alias("n"),
        F.when(one, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(one, F.col("_mean")).otherwise(F.col("_intercept")).alias("intercept"),
    )


def forecast(model: DataFrame, value_name: str, horizon: int = FORECAST_HORIZON,
             labels: tuple[str, ...] | None = FORECAST_LABELS,
             by: list[str] | None = None) -> DataFrame:
    """Predictions at steps n .. n+horizon-1 of each fitted line.

    Returns the grouping columns, ``step``, ``label`` (the fixed dashboard
    labels by position, if given) and ``value_name`` = intercept + slope*step.
    """
    by = by or []
    offsets = F.sequence(F.lit(0), F.lit(horizon - 1))
    exploded = model.select(*by, "n", "slope", "intercept",
                            F.posexplode(offsets).alias("_pos", "_off"))
    step = (F.col("n") + F.col("_off")).cast("long")
    cols = [*by, step.alias("step")]
    if labels is not None:
        cols.append(forecast_label(F.col("_pos"), labels).alias("label"))
    cols.append((F.col("intercept") + F.col("slope") * step).alias(value_name))
    return exploded.select(*cols)


def backtest(series: DataFrame, horizon: int = FORECAST_HORIZON, min_origin: int = 2) -> DataFrame:
    """Rolling-origin error of the trend forecast over a positioned series.

    For every origin t with min_origin <= t <= n - horizon the line is fitted
    on positions 0..t-1 and compared with the actual values at t..t+horizon-1;
    the mean absolute error is reported per origin.  The fits come from running
    sums (count, sum x, sum y, sum xy, sum x^2) and the actuals from ``lead``,
    so every origin costs O(horizon) rather than a refit.
    """
    order = Window.orderBy("step")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    x, y = F.col("step").cast("double"), F.col("value")
    sums = series.select(
        "step", "value",
        F.count(F.lit(1)).over(before).alias("k"),
        F.sum(x).over(before).alias("sx"),
        F.sum(y).over(before).alias("sy"),
        F.sum(x * y).over(before).alias("sxy"),
        F.sum(x * x).over(before).alias("sxx"),
        *[F.lead("value", i).over(order).alias(f"_y{i}") for i in range(horizon)],
    )
    k = F.col("k").cast("double")
    denom = k * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (k * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
    intercept = (F.col("sy") - slope * F.col("sx")) / k
    errors = [
        F.abs(intercept + slope * (F.col("step") + i) - F.col(f"_y{i}")) for i in range(horizon)
    ]
    mae = sum(errors[1:], errors[0]) / horizon
    return sums.where(
        (F.col("step") >= min_origin) & F.col(f"_y{horizon - 1}").isNotNull()
    ).select(F.col("step").cast("long").alias("origin"), mae.alias("mae"))
