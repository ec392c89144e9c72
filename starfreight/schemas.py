"""Declared schemas of every table the engine reads or writes.

Inputs are read with these schemas rather than inferred ones, so a changed
export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I, B = StringType(), LongType(), DoubleType(), IntegerType(), BooleanType()
TS, DT = TimestampNTZType(), DateType()

# Raw order-line export: dates and measures are text exactly as exported.
ORDER_LINES = _schema(
    ("line_no", L), ("ingest_ts", TS), ("order_id", L), ("order_item_id", L),
    ("order_ts", S), ("ship_ts", S), ("days_real", S), ("days_scheduled", S),
    ("sales", S), ("profit", S), ("customer_id", L), ("segment", S), ("city", S),
    ("state", S), ("country", S), ("category_name", S), ("product_id", L),
    ("department", S), ("price", D), ("shipping_mode", S), ("region", S),
    ("order_status", S), ("payment_type", S), ("quantity", I), ("discount_rate", D),
    ("customer_email", S), ("customer_password", S), ("customer_street", S),
    ("product_image", S), ("product_description", S), ("latitude", D),
    ("longitude", D), ("order_item_cardprod_id", L), ("product_card_id", L),
    ("order_customer_id", L),
)

# Personal or redundant columns the extract step removes; all must be present.
DROPPED_COLUMNS = (
    "customer_email", "customer_password", "customer_street", "product_image",
    "product_description", "latitude", "longitude", "order_item_cardprod_id",
    "order_item_id", "product_card_id", "order_customer_id",
)

# Cleaned order lines, as written to the staging table.
STAGING = _schema(
    ("line_no", L), ("ingest_ts", TS), ("order_id", L), ("order_ts", TS), ("ship_ts", TS),
    ("days_real", D), ("days_scheduled", D), ("sales", D), ("profit", D),
    ("customer_id", L), ("segment", S), ("city", S), ("state", S), ("country", S),
    ("category_name", S), ("product_id", L), ("department", S), ("price", D),
    ("shipping_mode", S), ("region", S), ("order_status", S), ("payment_type", S),
    ("quantity", I), ("discount_rate", D), ("shipping_delay", D), ("is_late", B),
    ("order_month", S),
)

CATEGORY_LOOKUP = _schema(("category_name", S), ("category_name_id", L))
REGION_LOOKUP = _schema(("order_region_name", S), ("order_region_id", L))
SHIP_MODE_LOOKUP = _schema(("shipping_mode_name", S), ("shipping_mode_id", L))

# Loader files of the warehouse load.
LOAD_DATE = _schema(("id_date", L), ("full_date", S))
LOAD_SALES = _schema(("id_sales", L), ("id_date", L), ("sales_value", D))
LOAD_PROFIT = _schema(("id_profit", L), ("id_date", L), ("profit_value", D))
LOAD_SHIPPING = _schema(("id_shipping", L), ("id_date", L), ("shipping_delay", D))

# Star schema built from order lines.
DIM_DATE = _schema(
    ("date_id", L), ("date_time", TS), ("full_date", DT), ("day", I), ("month", I), ("year", I),
)
DIM_CUSTOMER = _schema(
    ("customer_key", L), ("customer_id", L), ("segment", S), ("city", S), ("state", S),
    ("country", S),
)
DIM_PRODUCT = _schema(
    ("product_key", L), ("category_name", S), ("product_id", L), ("department", S), ("price", D),
)
DIM_SHIPPING_MODE = _schema(("shipping_mode_id", L), ("shipping_mode_name", S))
DIM_GEOGRAPHY = _schema(("geography_id", L), ("region", S), ("country", S), ("state", S))
DIM_CATEGORY = _schema(("category_name_id", L), ("category_name", S))
DIM_ORDER_REGION = _schema(("order_region_id", L), ("order_region_name", S))

_FACT_KEYS = (
    ("date_id", L), ("customer_id", L), ("customer_key", L), ("product_id", L),
    ("product_key", L), ("shipping_mode_id", L), ("order_region_id", L),
)
FACT_SALES = _schema(
    ("sales_fact_id", L), *_FACT_KEYS, ("category_name_id", L), ("sales_value", D),
)
FACT_PROFIT = _schema(
    ("profit_fact_id", L), *_FACT_KEYS, ("category_name_id", L), ("profit_value", D),
)
FACT_SHIPPING = _schema(
    ("shipping_fact_id", L), *_FACT_KEYS, ("shipping_delay", D), ("is_late", B),
)

STAR_SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_shipping_mode": DIM_SHIPPING_MODE,
    "dim_geography": DIM_GEOGRAPHY,
    "dim_category": DIM_CATEGORY,
    "dim_order_region": DIM_ORDER_REGION,
    "fact_sales": FACT_SALES,
    "fact_profit": FACT_PROFIT,
    "fact_shipping": FACT_SHIPPING,
}
STAR_TABLES = tuple(STAR_SCHEMAS)

# Warehouse layout filled by the loader files: the facts carry only the keys
# the files hold, the others stay null.
WAREHOUSE_FACT_SALES = _schema(
    ("sales_fact_id", L), ("date_id", L), ("shipping_mode_id", L), ("order_region_id", L),
    ("category_name_id", L), ("sales_value", D),
)
WAREHOUSE_FACT_PROFIT = _schema(
    ("profit_fact_id", L), ("date_id", L), ("shipping_mode_id", L), ("order_region_id", L),
    ("category_name_id", L), ("profit_value", D),
)
WAREHOUSE_FACT_SHIPPING = _schema(
    ("shipping_fact_id", L), ("date_id", L), ("shipping_mode_id", L), ("order_region_id", L),
    ("shipping_delay", D), ("is_late", B),
)
WAREHOUSE_SCHEMAS = {
    "dim_date": DIM_DATE,
    "fact_sales": WAREHOUSE_FACT_SALES,
    "fact_profit": WAREHOUSE_FACT_PROFIT,
    "fact_shipping": WAREHOUSE_FACT_SHIPPING,
}

INPUT_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "category_lookup": CATEGORY_LOOKUP,
    "region_lookup": REGION_LOOKUP,
    "ship_mode_lookup": SHIP_MODE_LOOKUP,
    "load_date": LOAD_DATE,
    "load_sales": LOAD_SALES,
    "load_profit": LOAD_PROFIT,
    "load_shipping": LOAD_SHIPPING,
}
