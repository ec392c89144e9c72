"""Cleaning of raw order lines into the typed staging layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starfreight import schemas
from starfreight.functions.calendar import order_month
from starfreight.functions.parsing import null_if_missing, parse_number, parse_timestamp

TIMESTAMP_COLUMNS = ("order_ts", "ship_ts")
MEASURE_COLUMNS = ("days_real", "days_scheduled", "sales", "profit")


def require_columns(df: DataFrame, columns: tuple[str, ...], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing columns {', '.join(missing)}")


def is_late(delay: F.Column) -> F.Column:
    """Delay strictly above zero; an unknown delay counts as on time."""
    return F.coalesce(delay > 0, F.lit(False))


def clean_order_lines(raw: DataFrame, prepare=None) -> DataFrame:
    """Raw export rows to staging rows, one for one.

    Drops the personal and redundant columns (all must be present) and parses
    the rest.  ``prepare``, if given, is applied to the remaining columns before
    parsing (for example to spread the rows out).
    """
    require_columns(raw, schemas.DROPPED_COLUMNS, "order-line export")
    kept = raw.drop(*schemas.DROPPED_COLUMNS)
    return parse_order_lines(kept if prepare is None else prepare(kept))


def parse_order_lines(kept: DataFrame) -> DataFrame:
    """Export rows without their personal columns to staging rows, one for one.

    Turns missing-value tokens into nulls in every text column, parses the two
    timestamps and four measures, and derives shipping delay, lateness and the
    order month.  No row is removed.
    """
    types = {f.name: f.dataType for f in kept.schema}
    parsed = []
    for name in kept.columns:
        if name in TIMESTAMP_COLUMNS:
            parsed.append(parse_timestamp(name).alias(name))
        elif name in MEASURE_COLUMNS:
            parsed.append(parse_number(name).alias(name))
        elif isinstance(types[name], StringType):
            parsed.append(null_if_missing(name).alias(name))
        else:
            parsed.append(F.col(name))
    # Derived columns refer to the parsed ones in a second projection, so
    # each text value is parsed once and no single expression grows too large
    # for whole-stage code generation.
    delay = F.col("days_real") - F.col("days_scheduled")
    derived = kept.select(*parsed).select(
        "*",
        delay.alias("shipping_delay"),
        is_late(delay).alias("is_late"),
        order_month(F.col("order_ts")).alias("order_month"),
    )
    staged = [f.name for f in schemas.STAGING]
    extra = [c for c in derived.columns if c not in staged]
    return derived.select(
        *[F.col(c).cast(schemas.STAGING[c].dataType).alias(c) for c in staged],
        *[F.col(c) for c in extra],
    )


def surviving_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines whose order and ship timestamps both parsed."""
    return lines.where(F.col("order_ts").isNotNull() & F.col("ship_ts").isNotNull())


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Raw lines a refresh drops, with the timestamp(s) that failed and the raw text."""
    bad_order = parse_timestamp("order_ts").isNull()
    bad_ship = parse_timestamp("ship_ts").isNull()
    reason = (
        F.when(bad_order & bad_ship, "both").when(bad_order, "order_ts").otherwise("ship_ts")
    )
    return raw.where(bad_order | bad_ship).select(
        "line_no",
        reason.alias("reason"),
        F.col("order_ts").alias("raw_order_ts"),
        F.col("ship_ts").alias("raw_ship_ts"),
    )
