"""Dimension tables of the star schema.

Data-built dimensions hold one row per distinct tuple of their grain among the
surviving lines, keyed 1..n in the order of the first line carrying each
tuple.  The category and order-region dimensions come from supplied lookups,
with names kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfreight.operators.numbering import first_seen_members

# Grain of each data-built dimension and the name of its key.
CUSTOMER_GRAIN = ["customer_id", "segment", "city", "state", "country"]
PRODUCT_GRAIN = ["category_name", "product_id", "department", "price"]
GEOGRAPHY_GRAIN = ["region", "country", "state"]

DATA_DIMENSIONS = {
    # name: (grain in the lines, key, column renames in the dimension)
    "dim_date": (["order_ts"], "date_id", {"order_ts": "date_time"}),
    "dim_customer": (CUSTOMER_GRAIN, "customer_key", {}),
    "dim_product": (PRODUCT_GRAIN, "product_key", {}),
    "dim_shipping_mode": (["shipping_mode"], "shipping_mode_id",
                          {"shipping_mode": "shipping_mode_name"}),
    "dim_geography": (GEOGRAPHY_GRAIN, "geography_id", {}),
}


def with_calendar_parts(dim: DataFrame) -> DataFrame:
    """Add full_date, day, month and year of ``date_time``."""
    t = F.col("date_time")
    return dim.select(
        "date_id", "date_time",
        F.to_date(t).alias("full_date"),
        F.dayofmonth(t).alias("day"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
    )


def shape_dimension(name: str, members: DataFrame) -> DataFrame:
    """Rename a member table (key, grain..., _first) to the dimension's layout."""
    _, key, renames = DATA_DIMENSIONS[name]
    cols = [F.col(c).alias(renames.get(c, c)) for c in members.columns if c != "_first"]
    dim = members.select(*cols)
    return with_calendar_parts(dim) if name == "dim_date" else dim


def data_dimension(lines: DataFrame, name: str) -> DataFrame:
    """Build data-built dimension ``name`` from surviving lines."""
    grain, key, _ = DATA_DIMENSIONS[name]
    return shape_dimension(name, first_seen_members(lines, grain, key))


def dim_date(lines: DataFrame) -> DataFrame:
    return data_dimension(lines, "dim_date")


def dim_customer(lines: DataFrame) -> DataFrame:
    return data_dimension(lines, "dim_customer")


def dim_product(lines: DataFrame) -> DataFrame:
    return data_dimension(lines, "dim_product")


def dim_shipping_mode(lines: DataFrame) -> DataFrame:
    return data_dimension(lines, "dim_shipping_mode")


def dim_geography(lines: DataFrame) -> DataFrame:
    return data_dimension(lines, "dim_geography")


def dim_category(category_lookup: DataFrame) -> DataFrame:
    """The category lookup as a dimension; names untouched."""
    return category_lookup.select("category_name_id", "category_name")


def dim_order_region(region_lookup: DataFrame) -> DataFrame:
    """The region lookup as a dimension; names untouched."""
    return region_lookup.select("order_region_id", "order_region_name")
