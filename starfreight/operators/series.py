"""Daily and monthly series of the dashboard.

A series has one row per observed day (or month), ordered by date, with
``step`` its 0-based position: calendar gaps are skipped, not filled.  A
series is at most one row per calendar day, so numbering it in a single
window partition is bounded by the length of the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfreight.functions.calendar import month_label


def daily_series(
    fact: DataFrame, dim_date: DataFrame, value_col: str, how: str, name: str,
) -> DataFrame:
    """Sum or mean of ``value_col`` per ``full_date`` of the fact's date.

    The fact is joined to its date dimension on ``date_id`` (facts whose date
    is unknown drop out), nulls are skipped, and a day whose values are all
    null has no row.  Returns ``full_date`` and ``name``.
    """
    agg = {"sum": F.sum, "avg": F.avg}[how]
    dates = dim_date.select("date_id", "full_date")
    joined = fact.select("date_id", value_col).join(dates, "date_id")
    return (
        joined.groupBy("full_date")
        .agg(agg(value_col).alias(name), F.count(value_col).alias("_values"))
        .where(F.col("_values") > 0)
        .select("full_date", F.col(name).cast("double").alias(name))
    )


def indexed(series: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``step`` (0-based position by ``order_col``) and ``value``."""
    position = F.row_number().over(Window.orderBy(order_col)) - 1
    return series.select(
        "*", position.cast("long").alias("step"), F.col(value_col).cast("double").alias("value")
    )


def with_labels(series: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Add the month label ('Mar 2015') of each day."""
    return series.withColumn("label", month_label(date_col))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Lines and summed sales per order month of surviving lines."""
    return lines.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("total_sales")
    )
