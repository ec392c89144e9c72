"""Declared constraints checked table-wide.

Parquet enforces no key or reference rule, so each rule is a job that counts
the rows breaking it.  Every check is one aggregate or one anti join, never a
row-by-row lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 255


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_id_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Rows whose ``id_col`` value occurs in more than one row (every copy)."""
    counts = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_copies"))
    return counts.where(F.col("_copies") > 1)


def check_unique(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """(table_name, column_name, violations): rows sharing their id with another row."""
    return _union([
        repeated_id_rows(df, col).agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long")
                                      .alias("violations"))
        .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "violations")
        for name, df, col in tables
    ])


def dangling(df: DataFrame, col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``col`` matches no ``target_col`` value."""
    keys = target.select(F.col(target_col).alias("_key")).distinct()
    present = df.where(F.col(col).isNotNull())
    return present.join(keys, present[col] == keys["_key"], "left_anti")


def check_foreign_keys(
    references: list[tuple[str, DataFrame, str]], target: DataFrame, target_col: str
) -> DataFrame:
    """(table_name, column_name, violations) for references into ``target``."""
    return _union([
        dangling(df, col, target, target_col).agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "violations")
        for name, df, col in references
    ])


def check_max_length(
    columns: list[tuple[str, DataFrame, str]], limit: int = MAX_NAME_LENGTH
) -> DataFrame:
    """Names longer than ``limit`` characters (report only) and the longest length."""
    return _union([
        df.agg(
            F.count_if(F.length(col) > limit).alias("violations"),
            F.max(F.length(col)).cast("int").alias("max_length"),
        ).select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                 "violations", "max_length")
        for name, df, col in columns
    ])


# Star keys: each dimension key and fact id must be unique.
STAR_KEYS = {
    "dim_date": "date_id", "dim_customer": "customer_key", "dim_product": "product_key",
    "dim_shipping_mode": "shipping_mode_id", "dim_geography": "geography_id",
    "dim_category": "category_name_id", "dim_order_region": "order_region_id",
    "fact_sales": "sales_fact_id", "fact_profit": "profit_fact_id",
    "fact_shipping": "shipping_fact_id",
}

# Fact key -> (dimension, dimension key) it must exist in.
STAR_REFERENCES = {
    "fact_sales": {"date_id": ("dim_date", "date_id"),
                   "customer_key": ("dim_customer", "customer_key"),
                   "product_key": ("dim_product", "product_key"),
                   "shipping_mode_id": ("dim_shipping_mode", "shipping_mode_id"),
                   "order_region_id": ("dim_order_region", "order_region_id"),
                   "category_name_id": ("dim_category", "category_name_id")},
    "fact_profit": {"date_id": ("dim_date", "date_id"),
                    "customer_key": ("dim_customer", "customer_key"),
                    "product_key": ("dim_product", "product_key"),
                    "shipping_mode_id": ("dim_shipping_mode", "shipping_mode_id"),
                    "order_region_id": ("dim_order_region", "order_region_id"),
                    "category_name_id": ("dim_category", "category_name_id")},
    "fact_shipping": {"date_id": ("dim_date", "date_id"),
                      "customer_key": ("dim_customer", "customer_key"),
                      "product_key": ("dim_product", "product_key"),
                      "shipping_mode_id": ("dim_shipping_mode", "shipping_mode_id"),
                      "order_region_id": ("dim_order_region", "order_region_id")},
}


def check_star_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Rows sharing their key with another row, per star table."""
    return check_unique([(name, star[name], key) for name, key in STAR_KEYS.items()])


def check_star_references(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null key matches no row of its dimension."""
    return check_references(star, STAR_REFERENCES)


def check_references(star: dict[str, DataFrame], references: dict[str, dict[str, tuple[str, str]]]) -> DataFrame:
    """As ``check_star_references``, for the facts and keys of ``references`` alone.

    Each fact is read once: its keys are stacked and counted per value, and only
    these counts are joined to the keys of all dimensions.
    """
    counts = _union([
        star[fact].select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(dim).alias("dimension"), F.col(col).alias("key"))
            for col, (dim, _) in refs.items()])).alias("k"))
        .select(F.lit(fact).alias("table_name"), "k.*").where(F.col("key").isNotNull())
        .groupBy("table_name", "column_name", "dimension", "key").agg(F.count(F.lit(1)).alias("rows"))
        for fact, refs in references.items()
    ])
    targets = {target for refs in references.values() for target in refs.values()}
    keys = _union([star[dim].select(F.lit(dim).alias("dimension"), F.col(key).alias("key"))
                   for dim, key in sorted(targets)]).distinct()
    broken = counts.join(keys, ["dimension", "key"], "left_anti").select("table_name", "column_name", "rows")
    checked = counts.sparkSession.createDataFrame(
        [(fact, col, 0) for fact, refs in references.items() for col in refs],
        "table_name string, column_name string, rows bigint")
    return broken.unionByName(checked).groupBy("table_name", "column_name").agg(F.sum("rows").alias("violations"))
