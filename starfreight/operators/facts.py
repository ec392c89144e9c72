"""Fact tables: one row per surviving line with its dimension keys.

All three facts are projections of one keyed-line table, so the same line
carries the same id and keys in each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfreight.operators.dimensions import CUSTOMER_GRAIN, PRODUCT_GRAIN
from starfreight.operators.joins import common_values, lookup_common_key, lookup_key
from starfreight.operators.numbering import dense_number

# Name of the table of keyed lines, stored beside the star: every fact column
# of every line, from which the three facts are projected.
KEYED_LINES = "_keyed_lines"

# Name of the table of totals per order day, stored beside the star.  A merge adds a
# part with the totals of its own lines, so a day may have several rows to add up.
DAILY_TOTALS = "_daily_totals"

KEYED_COLUMNS = (
    "fact_id", "line_no", "date_id", "customer_id", "customer_key", "product_id",
    "product_key", "shipping_mode_id", "order_region_id", "category_name_id",
    "sales", "profit", "shipping_delay", "is_late",
)

# Dimensions of up to this many members are sent to every task, so that no line is shuffled for them.
SMALL_DIMENSION = 100_000
# The same for the date dimension, whose members are two numbers each.
SMALL_DATES = 1_000_000

_KEYS = (
    "date_id", "customer_id", "customer_key", "product_id", "product_key",
    "shipping_mode_id", "order_region_id",
)


def attach_keys(
    lines: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_shipping_mode: DataFrame,
    category_lookup: DataFrame,
    region_lookup: DataFrame,
    common: dict[str, list[int]] | None = None,
) -> DataFrame:
    """Surviving lines with every dimension key.

    Dimensions marked for broadcast are looked up where the lines are.  ``common``
    names, for a key of a large one, the values that many lines share.  Customer and
    product are matched on their whole grain, null equal to null, so no line is duplicated.
    """
    common = common or {}
    needed = sorted(
        {"line_no", "order_ts", "shipping_mode", "region", "sales", "profit",
         "shipping_delay", "is_late", *CUSTOMER_GRAIN, *PRODUCT_GRAIN}
        | ({"fact_id"} & set(lines.columns))
    )
    keyed = lines.select(*needed)
    # Small tables come first: the text that they turn into keys is not shuffled for the large ones.
    keyed = lookup_key(keyed, dim_date, [("order_ts", "date_time")], "date_id")
    keyed = lookup_key(
        keyed, dim_shipping_mode, [("shipping_mode", "shipping_mode_name")],
        "shipping_mode_id",
    )
    keyed = lookup_key(
        keyed, region_lookup, [("region", "order_region_name")], "order_region_id",
        null_safe=False,
    )
    keyed = lookup_key(
        keyed, category_lookup, [("category_name", "category_name")], "category_name_id",
        null_safe=False,
    )
    for dimension, grain, key in ((dim_product, PRODUCT_GRAIN, "product_key"), (dim_customer, CUSTOMER_GRAIN, "customer_key")):
        keyed = lookup_common_key(keyed, dimension, [(c, c) for c in grain], key, "line_no", common.get(key, []))
    return keyed


def number_lines(lines: DataFrame, start: F.Column | int = 0, counted: DataFrame | None = None) -> DataFrame:
    """Give surviving lines their fact ids start+1.. in ascending line_no.

    Lines are shuffled for it, so it comes after the key joins, when they hold
    numbers alone.  The joins keep every line exactly once; ``counted``, the lines
    before them, gives the bucket sizes from a scan of line numbers.
    """
    return dense_number(lines, "line_no", "fact_id", start, counted)


def keyed_facts(
    lines: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
    dim_shipping_mode: DataFrame, category_lookup: DataFrame, region_lookup: DataFrame,
    start: F.Column | int = 0,
) -> DataFrame:
    """Numbered surviving lines with every key: the table the three facts project."""
    common, dimensions = {}, {"customer_key": dim_customer, "product_key": dim_product}
    for key, grain in (("customer_key", CUSTOMER_GRAIN), ("product_key", PRODUCT_GRAIN)):
        if dimensions[key].count() > SMALL_DIMENSION:
            common[key] = common_values(lines, grain)
        else:
            dimensions[key] = F.broadcast(dimensions[key])
    if dim_date.count() <= SMALL_DATES:
        dim_date = F.broadcast(dim_date.select("date_time", "date_id"))
    keyed = attach_keys(lines, dim_date, dimensions["customer_key"], dimensions["product_key"], dim_shipping_mode,
                        category_lookup, region_lookup, common)
    return number_lines(keyed.select(*[c for c in KEYED_COLUMNS if c != "fact_id"]), start, lines).select(*KEYED_COLUMNS)


def daily_totals(keyed: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per order day: lines, and the sum and non-null count of each measure."""
    measures = {"sales": "sales", "profit": "profit", "delay": "shipping_delay"}
    # Totals per date member first, so that no line is shuffled to find its day.
    totals = keyed.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[f(column).alias(f"{name}{end}") for name, column in measures.items()
          for end, f in (("", F.sum), ("_n", F.count))])
    return totals.join(dim_date.select("date_id", "full_date"), "date_id").groupBy("full_date").agg(
        *[F.sum(c).alias(c) for c in totals.columns if c != "date_id"])


def fact_sales(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        F.col("fact_id").alias("sales_fact_id"), *_KEYS, "category_name_id",
        F.col("sales").alias("sales_value"),
    )


def fact_profit(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        F.col("fact_id").alias("profit_fact_id"), *_KEYS, "category_name_id",
        F.col("profit").alias("profit_value"),
    )


def fact_shipping(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        F.col("fact_id").alias("shipping_fact_id"), *_KEYS, "shipping_delay", "is_late",
    )


FACT_BUILDERS = {
    "fact_sales": fact_sales,
    "fact_profit": fact_profit,
    "fact_shipping": fact_shipping,
}
