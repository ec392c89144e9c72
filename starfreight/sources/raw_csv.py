"""Reading the raw order-line export: a ';'-separated UTF-8 CSV with a header.

The export's headers are mapped to the engine's column names, every field is
read as text, and each row gets ``line_no``, its position in the export.  CSV
has no row index, so the position is rebuilt from the file, the split offset
and Spark's per-partition row id: rows of one split are consecutive, and the
splits in file order are numbered through the small table of split sizes.
``ingest_ts`` is the time the file arrived (its modification time, in UTC).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfreight import schemas

# Headers of each column; exports name some columns in two ways.
ORDER_HEADERS = {
    "order_ts": ("order date (DateOrders)",),
    "ship_ts": ("shipping date (DateOrders)",),
    "days_real": ("Days for shipping (real)",),
    "days_scheduled": ("Days for shipment (scheduled)",),
    "sales": ("Sales",),
    "profit": ("Order Profit Per Order",),
    "customer_id": ("Customer Id",),
    "segment": ("Segment",),
    "city": ("cust City",),
    "state": ("order State",),
    "country": ("cust Country",),
    "category_name": ("Category Name",),
    "product_id": ("Product Id",),
    "department": ("Department",),
    "price": ("Price",),
    "shipping_mode": ("Shipping Mode",),
    "region": ("Order Region",),
    "customer_email": ("Customer Email",),
    "customer_password": ("Customer Password",),
    "customer_street": ("Customer Street",),
    "product_image": ("Product Image",),
    "product_description": ("Product Description",),
    "latitude": ("Latitude",),
    "longitude": ("Longitude",),
    "order_item_cardprod_id": ("Order Item Cardprod Id",),
    "order_item_id": ("Order Item Id",),
    "product_card_id": ("Product Card Id",),
    "order_customer_id": ("Order Customer Id",),
    "order_id": ("Order Id",),
    "order_status": ("Order Status",),
    "payment_type": ("Type", "Payment Type"),
    "quantity": ("Order Item Quantity", "Quantity"),
    "discount_rate": ("Order Item Discount Rate", "Discount Rate"),
}
# An export must have these; the others may be absent.
OPTIONAL_COLUMNS = ("order_id", "order_status", "payment_type", "quantity", "discount_rate")
NAMED_HEADERS = frozenset(h for c, names in ORDER_HEADERS.items() if c not in OPTIONAL_COLUMNS for h in names)
_COLUMN_OF = {h: c for c, names in ORDER_HEADERS.items() for h in names}

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def engine_name(header: str) -> str:
    """The engine's name for an export header; unknown headers are snake-cased."""
    header = header.lstrip("\ufeff")
    return _COLUMN_OF.get(header) or re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``line_no`` 1..n in file order (file path, then offset in the file).

    The tagged scan is checkpointed before it is read twice, so both reads
    see the same row ids.
    """
    tagged = df.select(
        *[c for c in df.columns if c != "_metadata"],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    ).checkpoint()
    splits = tagged.groupBy("_file", "_block").agg(
        F.min("_rid").alias("_first_rid"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first_rid",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(offsets, ["_file", "_block"])
    line_no = F.col("_offset") + (F.col("_rid") - F.col("_first_rid")) + 1
    return numbered.withColumn("line_no", line_no.cast("long")).drop(
        "_file", "_block", "_rid", "_first_rid", "_offset")


def read_order_line_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The export at ``path`` (file or folder) as order lines without their personal and redundant columns.

    Fails if one of ``NAMED_HEADERS`` is absent; other absent columns are null.  The
    personal columns are dropped before the rows are checkpointed to fix their
    positions.  Text columns keep their text byte for byte (missing-value tokens are
    handled by parsing); id and number columns that do not parse are null.

    Set ``multi_line`` if quoted fields may hold line breaks.  Each file is then read
    by one task.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line).csv(path)
    missing = NAMED_HEADERS - {c.lstrip("\ufeff") for c in raw.columns}
    if missing:
        raise ValueError(f"{path} lacks the headers {', '.join(sorted(missing))}")
    kept = [c for c in raw.columns if engine_name(c) not in schemas.DROPPED_COLUMNS]
    arrived = F.col("_metadata.file_modification_time")
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    tagged = with_file_order(raw.select(
        *[F.col(f"`{c}`").alias(engine_name(c)) for c in kept],
        F.convert_timezone(F.lit(session_tz), F.lit("UTC"), arrived.cast("timestamp_ntz")).alias("ingest_ts"),
        "_metadata"))
    expected = [f for f in schemas.ORDER_LINES if f.name not in schemas.DROPPED_COLUMNS]
    types = {f.name: f.dataType for f in tagged.schema}
    cols = [
        F.lit(None).cast(f.dataType).alias(f.name) if f.name not in types
        else F.col(f.name) if types[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType).alias(f.name)
        for f in expected]
    extra = [c for c in tagged.columns if c not in schemas.ORDER_LINES.fieldNames()]
    return tagged.select(*cols, *extra)
