"""What the dashboard totals were after each past daily refresh.

Lines are first summed by arrival date and order day.  The trends then come from a
tree over the calendar: each node keeps the regression sums of its stretch of days,
one row for each refresh date that changed them.  A day that changes only adds rows
on its path to the root, so the work follows the changes, not the calendar squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfreight.functions.calendar import FORECAST_HORIZON

METRICS = ("sales", "profit", "delay")
# Stretches of days that one node of the tree joins.
BRANCHES = 8


def _joined(stretches: list[Column]) -> Column:
    """Regression sums of neighbouring stretches as one: positions go on where the last stretch ended."""
    n, y, xy = (F.lit(0.0) for _ in range(3))
    for stretch in stretches:
        own = {name: F.coalesce(stretch[name], F.lit(0.0)) for name in ("n", "y", "xy")}
        xy = xy + own["xy"] + n * own["y"]
        n, y = n + own["n"], y + own["y"]
    return F.struct(n.alias("n"), y.alias("y"), xy.alias("xy"))


def _next_values(trend: Column) -> Column:
    """Sum of the next values on the least-squares line through ``n`` values at positions 0, 1, ...; null if none."""
    n, y = trend["n"], trend["y"]
    slope = F.when(n > 1, (trend["xy"] - (n - 1) / 2 * y) / (n * (n * n - 1) / 12)).otherwise(0.0)
    return F.when(n > 0, FORECAST_HORIZON * (y / n + slope * (n + FORECAST_HORIZON) / 2))


def trend_history(days: DataFrame, span: int) -> DataFrame:
    """Regression sums of whole series after each change: refresh_date and a struct for each metric.

    ``days`` has the sums of each single day (``node``, from 0 to ``span`` - 1) from each
    ``refresh_date`` that changed them.
    """
    while span > 1:
        parent = F.floor(F.col("node") / BRANCHES)
        so_far = Window.partitionBy(parent).orderBy("refresh_date")
        latest = [F.last(F.when(F.col("node") % BRANCHES == k, F.struct(*METRICS)), ignorenulls=True).over(so_far).alias(f"part{k}")
                  for k in range(BRANCHES)]
        days = days.select(parent.alias("node"), "refresh_date", *latest).dropDuplicates(["node", "refresh_date"]).select(
            "node", "refresh_date", *[_joined([F.col(f"part{k}")[m] for k in range(BRANCHES)]).alias(m) for m in METRICS])
        span = -(-span // BRANCHES)
    return days.drop("node")


def kpi_history(lines: DataFrame) -> DataFrame:
    """The seven dashboard totals for each calendar date of ``ingest_ts``, over the lines that had arrived.

    ``lines`` are cleaned order lines.  Those without both timestamps add to no total,
    but the date they arrived on has its row.  The sums are checkpointed once built.
    """
    alive = F.col("order_ts").isNotNull() & F.col("ship_ts").isNotNull()
    measures = {"sales": "sales", "profit": "profit", "delay": "shipping_delay"}
    sums = [f"{m}{end}" for m in METRICS for end in ("", "_n")]
    arrived = lines.select(
        F.to_date("ingest_ts").alias("refresh_date"), F.when(alive, F.to_date("order_ts")).alias("day"),
        *[F.when(alive, F.col(c)).alias(m) for m, c in measures.items()],
    ).groupBy("refresh_date", "day").agg(
        F.count("day").alias("lines"), *[f(m).alias(f"{m}{end}") for m in METRICS for end, f in (("", F.sum), ("_n", F.count))],
    ).checkpoint()

    first, last = arrived.agg(F.min(F.unix_date("day")), F.max(F.unix_date("day"))).first()
    by_day = Window.partitionBy("day").orderBy("refresh_date")
    totals = arrived.where("day is not null").select("day", "refresh_date", *[F.sum(c).over(by_day).alias(c) for c in sums])

    def single(m: str) -> Column:
        value = F.try_divide(m, "delay_n") if m == "delay" else F.col(m)
        held = F.col(f"{m}_n") > 0
        return F.struct(held.cast("double").alias("n"), F.when(held, value).otherwise(0.0).cast("double").alias("y"), F.lit(0.0).alias("xy"))

    days = totals.select((F.unix_date("day") - F.lit(first or 0)).alias("node"), "refresh_date", *[single(m).alias(m) for m in METRICS])
    trends = trend_history(days, 1 if first is None else last - first + 1).select(
        "refresh_date", *[_next_values(F.col(m)).alias(f"total_{m}_prediction") for m in METRICS])

    so_far = Window.orderBy("refresh_date")
    known = arrived.groupBy("refresh_date").agg(F.sum("lines").alias("lines"), *[F.sum(c).alias(c) for c in sums]).join(
        trends, "refresh_date", "left").select(
        "refresh_date", *[F.sum(c).over(so_far).alias(c) for c in ("lines", *sums)],
        *[F.last(f"total_{m}_prediction", ignorenulls=True).over(so_far).alias(f"total_{m}_prediction") for m in METRICS])

    def filled(value, name: str):
        return F.coalesce(value, F.lit(0.0)).alias(name)

    return known.select(
        "refresh_date", filled(F.col("sales"), "total_sales"), filled(F.col("profit"), "total_profit"),
        filled(F.try_divide("delay", "delay_n"), "avg_delay"), F.col("lines").alias("total_shipments"),
        *[filled(F.col(f"total_{m}_prediction"), f"total_{m}_prediction") for m in METRICS])
