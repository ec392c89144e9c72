"""Business reports over surviving order lines and the star's facts.

Each report is a grouping whose partial aggregate runs before the shuffle, so
a hot key (one customer may hold a large share of all lines) is folded to one
row per task before any data moves.  Reports that need a dimension join do
the grouping first and join the small grouped result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfreight.operators.dimensions import GEOGRAPHY_GRAIN
from starfreight.operators.joins import lookup_key

DAY_MICROS = 86_400_000_000


def rows() -> F.Column:
    """Count of rows, nulls included."""
    return F.count(F.lit(1))


def micros_between(start: str, end: str) -> F.Column:
    """Exact microseconds from ``start`` to ``end`` of two time-zone-free timestamps."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def sales_by_category_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy("category_name", "order_month").agg(
        rows().alias("lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
    )


def delay_by_region(lines: DataFrame) -> DataFrame:
    return lines.groupBy("region").agg(
        rows().alias("lines"),
        F.count("shipping_delay").alias("delay_lines"),
        F.avg("shipping_delay").alias("avg_delay"),
        (F.count_if(F.col("is_late")) / rows()).alias("late_rate"),
    )


def shipping_delay_by_mode_month(lines: DataFrame) -> DataFrame:
    """Per shipping mode (exact text, null its own group) and order month."""
    return lines.groupBy("shipping_mode", "order_month").agg(
        rows().alias("lines"),
        F.count_if(F.col("is_late")).alias("late_lines"),
        (F.count_if(F.col("is_late")) / rows()).alias("late_rate"),
        F.avg("shipping_delay").alias("avg_delay"),
    )


def loss_making_products(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("product_id")
        .agg(
            rows().alias("lines"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
        )
        .where(F.col("total_profit") < 0)
    )


def top_customers_by_sales(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest sales; share is of all customers' sales.

    The top k come from Spark's per-partition top-k followed by one small
    merge, and the grand total is a scalar subquery, so neither step gathers
    the customer table in one place.
    """
    per_customer = (
        lines.groupBy("customer_id")
        .agg(rows().alias("lines"), F.sum("sales").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    grand_total = per_customer.agg(F.sum("total_sales")).scalar()
    ranked = per_customer.orderBy(F.desc("total_sales"), F.asc("customer_id")).limit(k)
    order = Window.orderBy(F.desc("total_sales"), F.asc("customer_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("sales_rank"),
        "customer_id", "lines", "total_sales",
        F.try_divide("total_sales", grand_total).alias("share"),
    )


def sales_by_geography(lines: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Lines and sales per geography member; grouped before the join."""
    grouped = lines.groupBy(*GEOGRAPHY_GRAIN).agg(
        rows().alias("lines"), F.sum("sales").alias("total_sales"))
    keyed = lookup_key(grouped, dim_geography, [(c, c) for c in GEOGRAPHY_GRAIN],
                       "geography_id")
    return keyed.select("geography_id", *GEOGRAPHY_GRAIN, "lines", "total_sales")


def customer_state_drift(lines: DataFrame) -> DataFrame:
    """Customers whose lines ship to more than one state.

    dim_rows counts the distinct customer tuples of the customer, which is
    exactly the number of customer-dimension rows it has.
    """
    tuples = lines.groupBy("customer_id", "segment", "city", "state", "country").agg(
        rows().alias("_lines"))
    return (
        tuples.groupBy("customer_id")
        .agg(
            F.countDistinct("state").alias("states"),
            F.sum("_lines").alias("lines"),
            rows().alias("dim_rows"),
        )
        .where(F.col("states") > 1)
        .select("customer_id", "states", F.col("lines").cast("long").alias("lines"), "dim_rows")
    )


def product_price_changes(lines: DataFrame) -> DataFrame:
    """Every (product, price) of products sold at more than one non-null price."""
    per_price = lines.groupBy("product_id", "price").agg(
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        rows().alias("lines"),
    )
    prices = F.count("price").over(Window.partitionBy("product_id"))
    return (
        per_price.withColumn("_prices", prices)
        .where((F.col("_prices") > 1) & F.col("price").isNotNull())
        .drop("_prices")
    )


def late_arrival_report(lines: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per order month: lines arriving more than ``grace_days`` after shipping."""
    lag = micros_between("ship_ts", "ingest_ts")
    return lines.groupBy("order_month").agg(
        rows().alias("lines"),
        F.count_if(lag > grace_days * DAY_MICROS).alias("late_arrivals"),
        F.max(F.floor(lag / F.lit(DAY_MICROS))).cast("long").alias("max_lag_days"),
    )


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Order line ids exported more than once, with their first and last copy."""
    return (
        raw.groupBy("order_item_id")
        .agg(
            rows().alias("copies"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("copies") > 1)
    )


def lookup_coverage(lines: DataFrame, column: str, lookup: DataFrame, lookup_col: str,
                    dimension: str) -> DataFrame:
    """Names on exactly one side of data and lookup, with their line counts."""
    data = (
        lines.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("name"))
        .agg(rows().alias("lines"))
    )
    known = lookup.select(F.col(lookup_col).alias("name"), F.lit(True).alias("_in_lookup"))
    both = data.join(known, "name", "full_outer")
    in_data = F.col("lines").isNotNull()
    in_lookup = F.col("_in_lookup").isNotNull()
    return both.where(in_data != in_lookup).select(
        F.lit(dimension).alias("dimension"), "name",
        in_data.alias("in_data"), in_lookup.alias("in_lookup"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
    )


def late_rate_by_shipping_mode(fact_shipping: DataFrame, dim_shipping_mode: DataFrame) -> DataFrame:
    grouped = fact_shipping.groupBy("shipping_mode_id").agg(
        rows().alias("lines"),
        F.count_if(F.col("is_late")).alias("late_lines"),
        F.avg("shipping_delay").alias("avg_delay"),
    )
    named = grouped.join(dim_shipping_mode, "shipping_mode_id")
    return named.select(
        "shipping_mode_name", "lines", "late_lines",
        (F.col("late_lines") / F.col("lines")).alias("late_rate"), "avg_delay",
    )


def profit_by_region_month(keyed_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per lookup region and calendar month: sales, profit and loss lines.

    Sales and profit facts share their id, so they are read from the one
    keyed-line table both are projected from, instead of joining them.
    """
    per_date = keyed_lines.groupBy("order_region_id", "date_id").agg(
        F.sum("sales").alias("_s"), F.sum("profit").alias("_p"),
        F.count_if(F.col("profit") < 0).alias("_loss"),
    )
    months = dim_date.select("date_id", "year", "month")
    return (
        per_date.join(months, "date_id")
        .groupBy("order_region_id", "year", "month")
        .agg(
            F.sum("_s").alias("total_sales"),
            F.sum("_p").alias("total_profit"),
            F.sum("_loss").cast("long").alias("loss_lines"),
        )
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """Customers and sales of each cohort by whole months since its first order.

    A customer belongs to the month of its earliest order.  Lines are folded to
    one row per customer and month before anything is joined.
    """
    month = F.year("order_ts") * 12 + F.month("order_ts") - 1
    monthly = lines.where("customer_id is not null").groupBy("customer_id", month.alias("month")).agg(
        F.sum("sales").alias("sales"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(rows().alias("cohort_size"))
    active = monthly.join(first, "customer_id").groupBy("cohort", "month").agg(
        rows().alias("active_customers"), F.sum("sales").alias("total_sales"))
    return active.join(sizes, "cohort").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_sales")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of products with a common order: orders together and alone, and their lift.

    Pairs are made inside each order's set of products, which stays small, and
    counted before the single products' counts are joined.
    """
    baskets = lines.where("order_id is not null and product_id is not null").groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("items"))
    single = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(rows().alias("orders"))
    pairs = (
        baskets.select("items", F.posexplode("items").alias("at", "product_a"))
        .select("product_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("product_b"))
        .groupBy("product_a", "product_b").agg(rows().alias("orders_together"))
    )
    total = lines.where("order_id is not null").agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * total / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
    )
