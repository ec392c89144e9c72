"""Date labels used by the dashboard series and forecasts."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed labels the dashboard shows under its eight forecast points, by
# position.  They are constants and do not follow the data.
FORECAST_LABELS = (
    "Mar 2015", "Apr 2015", "Mar 2016", "Apr 2016",
    "Mar 2017", "Apr 2017", "Mar 2018", "Apr 2018",
)

FORECAST_HORIZON = 8


# English month abbreviations, January first.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(date_col: Column | str) -> Column:
    """English month abbreviation and year, such as 'Mar 2015'.

    Built from the calendar fields rather than a formatter, so neither the
    session time zone nor the JVM locale can change it.
    """
    c = _col(date_col)
    name = F.get(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(c) - 1)
    return F.concat(name, F.lit(" "), F.lpad(F.year(c).cast("string"), 4, "0"))


def order_month(ts_col: Column | str) -> Column:
    """yyyy-MM text of a time-zone-free timestamp; null stays null.

    It names the timestamp once: Spark may put the whole parsing in for each mention.
    """
    return F.substring(_col(ts_col).cast("string"), 1, 7)


def forecast_label(position: Column, labels: tuple[str, ...] = FORECAST_LABELS) -> Column:
    """Label of a forecast point by its 0-based position among the eight."""
    return F.get(F.array(*[F.lit(x) for x in labels]), position.cast("int"))


def ntz_literal(value: datetime.datetime) -> Column:
    """A time-zone-free timestamp literal of a naive datetime.

    Built from its ISO text, so neither the machine's zone nor the session's
    can shift it (a datetime literal would pass through both).
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
