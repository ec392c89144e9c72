"""Export of the star schema as the four comma-separated loader files.

Files carry the loader's headers (ID_Date, Full_Date, ID_Sales, ...).  Text
is written exactly (no trimming), quoted where needed, and nulls as empty
fields.  Each export is a new version folder, so an export replaces the
previous one for readers without deleting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfreight import schemas
from starfreight.sources.storage import VersionedStore, new_version, run_concurrently

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# file name: (star table, [(loader header, star column)])
LOADER_FILES = {
    "dim_date.csv": ("dim_date", [("ID_Date", "date_id"), ("Full_Date", "full_date")]),
    "fact_sales.csv": ("fact_sales", [
        ("ID_Sales", "sales_fact_id"), ("ID_Date", "date_id"), ("Sales_Value", "sales_value")]),
    "fact_profit.csv": ("fact_profit", [
        ("ID_Profit", "profit_fact_id"), ("ID_Date", "date_id"), ("Profit_Value", "profit_value")]),
    "fact_shipping.csv": ("fact_shipping", [
        ("ID_Shipping", "shipping_fact_id"), ("ID_Date", "date_id"),
        ("Shipping_Delay", "shipping_delay")]),
}

# Loader headers to the loader table layout (load_date, load_sales, ...).  The
# same files written with the star's own column names are accepted as well.
STAR_HEADERS = {
    "dim_date.csv": {"date_id": "id_date", "full_date": "full_date"},
    "fact_sales.csv": {"sales_fact_id": "id_sales", "date_id": "id_date",
                       "sales_value": "sales_value"},
    "fact_profit.csv": {"profit_fact_id": "id_profit", "date_id": "id_date",
                        "profit_value": "profit_value"},
    "fact_shipping.csv": {"shipping_fact_id": "id_shipping", "date_id": "id_date",
                          "shipping_delay": "shipping_delay"},
}

LOADER_READ = {
    "dim_date.csv": ("load_date", {"ID_Date": "id_date", "Full_Date": "full_date"}),
    "fact_sales.csv": ("load_sales", {
        "ID_Sales": "id_sales", "ID_Date": "id_date", "Sales_Value": "sales_value"}),
    "fact_profit.csv": ("load_profit", {
        "ID_Profit": "id_profit", "ID_Date": "id_date", "Profit_Value": "profit_value"}),
    "fact_shipping.csv": ("load_shipping", {
        "ID_Shipping": "id_shipping", "ID_Date": "id_date", "Shipping_Delay": "shipping_delay"}),
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_loader_csv(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Read a loader CSV back into the loader table layout, by header name."""
    table, renames = LOADER_READ[file_name]
    target = schemas.INPUT_SCHEMAS[table]
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    if not all(h in raw.columns for h in renames):
        renames = STAR_HEADERS[file_name]
    missing = [h for h in renames if h not in raw.columns]
    if missing:
        raise ValueError(f"{file_name}: missing headers {', '.join(missing)}")
    return raw.select(*[
        F.col(h).cast(target[c].dataType).alias(c) for h, c in renames.items()
    ])


def export_loader_files(spark: SparkSession, star: dict[str, DataFrame],
                        store: VersionedStore) -> tuple[str, DataFrame]:
    """Write the four loader files as one new version; returns it and row counts."""
    version = new_version()
    run_concurrently([
        (lambda f=file_name, t=table, cols=columns: write_csv(
            star[t].select(*[F.col(c).alias(h) for h, c in cols]), store.path(version, f)))
        for file_name, (table, columns) in LOADER_FILES.items()
    ])
    store.commit(version)
    counts = [
        read_loader_csv(spark, store.path(version, f), f)
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f).alias("file_name"), "rows")
        for f in LOADER_FILES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return version, out


def export_star_csv(spark: SparkSession, star: dict[str, DataFrame],
                    store: VersionedStore) -> tuple[str, DataFrame]:
    """Write all ten star tables as CSV files with headers, as one new version.

    Returns the version and the data rows of each file, read back from it.
    """
    version = new_version()
    names = list(schemas.STAR_TABLES)
    run_concurrently([
        (lambda n=name: write_csv(star[n], store.path(version, f"{n}.csv"))) for name in names
    ])
    store.commit(version)
    counts = [
        spark.read.options(**CSV_OPTIONS).csv(store.path(version, f"{n}.csv"))
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(f"{n}.csv").alias("file_name"), "rows")
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return version, out


def read_lookup_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a name lookup CSV (name, id) with its names exactly as written.

    ``table`` is category_lookup, region_lookup or ship_mode_lookup; spaces
    around and inside names are kept, so 'Books ' stays a name of its own.
    """
    schema = schemas.INPUT_SCHEMAS[table]
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
