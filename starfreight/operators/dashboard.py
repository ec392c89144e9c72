"""The dashboard: three daily series, their trends and forecasts, seven KPIs.

Everything is computed from the star's facts and date dimension.  Series are
one row per day, so the single-row results (KPIs, the nested payload) only
ever gather calendar-sized data, never line-sized data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfreight.operators.facts import DAILY_TOTALS
from starfreight.operators.series import daily_series, indexed, with_labels
from starfreight.operators.trend import fit_trend, forecast

METRICS = ("sales", "profit", "delay")

# metric: (fact table, value column, aggregate, series column, forecast column)
METRIC_SPECS = {
    "sales": ("fact_sales", "sales_value", "sum", "total_sales", "predicted_sales"),
    "profit": ("fact_profit", "profit_value", "sum", "total_profit", "predicted_profit"),
    "delay": ("fact_shipping", "shipping_delay", "avg", "avg_delay", "predicted_delay"),
}


@dataclass
class Dashboard:
    """Dashboard pieces over a star (facts plus dim_date).

    A star that carries its daily totals is read through them alone, so every
    chart, trend, forecast and total costs a scan of one row per day and merge.
    Otherwise each series is read from its own fact table.  With
    ``grain="month"`` every series has one point per month (dated on its first
    day) instead of one per day, matching the dashboard's month labels.
    """

    star: dict[str, DataFrame]
    grain: str = "day"

    def __post_init__(self) -> None:
        if self.grain not in ("day", "month"):
            raise ValueError(f"grain must be 'day' or 'month', not {self.grain!r}")

    def _period(self) -> Column:
        """The period of a date: its day, or the first day of its month."""
        return F.trunc("full_date", "month") if self.grain == "month" else F.col("full_date")

    def series(self, metric: str) -> DataFrame:
        table, value, how, name, _ = METRIC_SPECS[metric]
        if DAILY_TOTALS not in self.star:
            dates = self.star["dim_date"].select("date_id", self._period().alias("full_date"))
            return daily_series(self.star[table], dates, value, how, name)
        count = F.sum(f"{metric}_n")
        total = F.sum(metric) / count if how == "avg" else F.sum(metric)
        return self.star[DAILY_TOTALS].where(F.col(f"{metric}_n") > 0).groupBy(
            self._period().alias("full_date")).agg(total.cast("double").alias(name))

    def _totals(self) -> list[DataFrame]:
        """One-row frames of the totals over all lines."""
        if DAILY_TOTALS in self.star:
            return [self.star[DAILY_TOTALS].agg(
                F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"),
                F.try_divide(F.sum("delay"), F.sum("delay_n")).alias("avg_delay"),
                F.sum("lines").alias("total_shipments"))]
        return [
            self.star["fact_sales"].agg(F.sum("sales_value").alias("total_sales")),
            self.star["fact_profit"].agg(F.sum("profit_value").alias("total_profit")),
            self.star["fact_shipping"].agg(F.avg("shipping_delay").alias("avg_delay"),
                                           F.count(F.lit(1)).alias("total_shipments")),
        ]

    def positioned(self, metric: str) -> DataFrame:
        name = METRIC_SPECS[metric][3]
        return with_labels(indexed(self.series(metric), "full_date", name))

    def trend(self, metric: str) -> DataFrame:
        return fit_trend(self.positioned(metric))

    def forecast(self, metric: str) -> DataFrame:
        return forecast(self.trend(metric), METRIC_SPECS[metric][4])

    def trend_models(self) -> DataFrame:
        parts = [
            self.trend(m).select(F.lit(m).alias("metric"), "n", "slope", "intercept")
            for m in METRICS
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def actual_vs_predicted(self) -> DataFrame:
        parts = []
        for m in METRICS:
            pred = METRIC_SPECS[m][4]
            parts.append(self.positioned(m).select(
                F.lit(m).alias("metric"), F.lit("actual").alias("kind"),
                "step", "label", "value"))
            parts.append(self.forecast(m).select(
                F.lit(m).alias("metric"), F.lit("predicted").alias("kind"),
                "step", "label", F.col(pred).alias("value")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def summary_kpis(self) -> DataFrame:
        """One row of the seven dashboard totals, zeros where nothing adds up."""
        pieces = self._totals()
        for m in METRICS:
            pred = METRIC_SPECS[m][4]
            pieces.append(self.forecast(m).agg(F.sum(pred).alias(f"total_{m}_prediction")))
        row = side_by_side(pieces)
        return row.select(
            F.coalesce("total_sales", F.lit(0.0)).cast("double").alias("total_sales"),
            F.coalesce("total_profit", F.lit(0.0)).cast("double").alias("total_profit"),
            F.coalesce("avg_delay", F.lit(0.0)).cast("double").alias("avg_delay"),
            F.coalesce("total_shipments", F.lit(0)).cast("long").alias("total_shipments"),
            *[
                F.coalesce(f"total_{m}_prediction", F.lit(0.0)).cast("double")
                .alias(f"total_{m}_prediction")
                for m in METRICS
            ],
        )

    def prediction_record(self, metric: str) -> DataFrame:
        """One row: a struct of historical and predicted labels and values."""
        hist = self.positioned(metric).agg(
            F.array_sort(F.collect_list(F.struct("step", "label", "value"))).alias("h"))
        pred_col = METRIC_SPECS[metric][4]
        fut = self.forecast(metric).agg(
            F.array_sort(F.collect_list(
                F.struct("step", "label", F.col(pred_col).alias("value")))).alias("f"))
        both = side_by_side([hist, fut])
        field = {"sales": "sales", "profit": "profit", "delay": "delay"}[metric]
        return both.select(F.struct(
            F.transform("h", lambda e: e["label"]).alias("historical_months"),
            F.transform("h", lambda e: e["value"]).alias(f"historical_{field}"),
            F.transform("f", lambda e: e["label"]).alias("predicted_months"),
            F.transform("f", lambda e: e["value"]).alias(f"predicted_{field}"),
        ).alias(f"{metric}_prediction"))

    def payload(self) -> DataFrame:
        kpis = self.summary_kpis()
        summary = kpis.select(F.struct(*kpis.columns).alias("summary_stats"))
        parts = [summary] + [self.prediction_record(m) for m in METRICS]
        row = side_by_side(parts)
        return row.select(
            "summary_stats", "sales_prediction", "profit_prediction",
            F.col("delay_prediction").alias("shipping_delay_prediction"),
        )


def side_by_side(rows: list[DataFrame]) -> DataFrame:
    """Combine one-row frames into one row holding all their columns.

    Each frame is widened with typed nulls for the others' columns, the frames
    are stacked, and a global first-non-null aggregate folds them into one row;
    this never pairs rows the way a join would.
    """
    fields = [f for r in rows for f in r.schema.fields]
    widened = []
    for r in rows:
        own = set(r.columns)
        widened.append(r.select(*[
            F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name)
            for f in fields
        ]))
    stacked = widened[0]
    for w in widened[1:]:
        stacked = stacked.unionByName(w)
    return stacked.agg(*[F.first(f.name, ignorenulls=True).alias(f.name) for f in fields])
