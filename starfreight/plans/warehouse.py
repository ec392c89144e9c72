"""The warehouse load: loader files into the warehouse tables, checked first.

The loader files hold a date file and three fact files keyed by ``id_date``.
Each target is loaded only while it is empty, dates first, and only when none
of its input rows breaks a rule (repeated id, null value, unknown date).  A
refused table is not written at all; a loaded one is never touched again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfreight import config, schemas
from starfreight.functions.parsing import parse_date_strict
from starfreight.operators.clean import is_late
from starfreight.operators.dimensions import with_calendar_parts
from starfreight.operators.integrity import repeated_id_rows
from starfreight.sources.storage import VersionedStore, fingerprint, new_version
from starfreight.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

LOADER_INPUTS = ("load_date", "load_sales", "load_profit", "load_shipping")

# target: (loader table, id column, value column)
FACT_LOADS = {
    "fact_sales": ("load_sales", "id_sales", "sales_value"),
    "fact_profit": ("load_profit", "id_profit", "profit_value"),
    "fact_shipping": ("load_shipping", "id_shipping", "shipping_delay"),
}


def load_dim_date(load_date: DataFrame) -> DataFrame:
    """Loader dates as warehouse date rows; a bad date text fails the job."""
    dated = load_date.select(
        F.col("id_date").alias("date_id"), parse_date_strict("full_date").alias("_d"))
    return with_calendar_parts(dated.select(
        "date_id", F.col("_d").cast("timestamp_ntz").alias("date_time")))


def _null_long(name: str) -> F.Column:
    return F.lit(None).cast("long").alias(name)


def load_fact_sales(load_sales: DataFrame) -> DataFrame:
    return load_sales.select(
        F.col("id_sales").alias("sales_fact_id"), F.col("id_date").alias("date_id"),
        _null_long("shipping_mode_id"), _null_long("order_region_id"),
        _null_long("category_name_id"), "sales_value",
    )


def load_fact_profit(load_profit: DataFrame) -> DataFrame:
    return load_profit.select(
        F.col("id_profit").alias("profit_fact_id"), F.col("id_date").alias("date_id"),
        _null_long("shipping_mode_id"), _null_long("order_region_id"),
        _null_long("category_name_id"), "profit_value",
    )


def load_fact_shipping(load_shipping: DataFrame) -> DataFrame:
    return load_shipping.select(
        F.col("id_shipping").alias("shipping_fact_id"), F.col("id_date").alias("date_id"),
        _null_long("shipping_mode_id"), _null_long("order_region_id"),
        "shipping_delay", is_late(F.col("shipping_delay")).alias("is_late"),
    )


FACT_MAPPERS = {
    "fact_sales": load_fact_sales,
    "fact_profit": load_fact_profit,
    "fact_shipping": load_fact_shipping,
}


def fact_violations(rows: DataFrame, id_col: str, value_col: str, load_date: DataFrame) -> DataFrame:
    """One row, ``violations``: rows with a repeated id, a null value or an unknown date.

    A row breaking several rules counts once; every copy of a repeated id
    counts.  Rows are flagged against the known dates, then grouped by id:
    an id held by several rows contributes all of them, a single row counts
    when it is flagged.  The grouping aggregates partially before its shuffle,
    so one id copied into a large share of the rows is folded early.
    """
    known = load_date.select("id_date").distinct().select("id_date", F.lit(True).alias("_known"))
    flagged = rows.join(known, "id_date", "left").select(
        id_col, (F.col(value_col).isNull() | F.col("_known").isNull()).alias("_bad"))
    per_id = flagged.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_bad").alias("_bad_rows"))
    counted = F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(F.col("_bad_rows"))
    return per_id.agg(F.coalesce(F.sum(counted), F.lit(0)).cast("long").alias("violations"))


def date_violations(load_date: DataFrame) -> DataFrame:
    repeated = repeated_id_rows(load_date, "id_date")
    return repeated.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("violations"))


class Warehouse:
    """The four warehouse tables, each a versioned table below ``root``."""

    TABLES = ("dim_date", "fact_sales", "fact_profit", "fact_shipping")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _store(self, table: str) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.root}/{table}")

    def table(self, table: str) -> DataFrame:
        schema = schemas.WAREHOUSE_SCHEMAS[table]
        version = self._store(table).latest()
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self._store(table).read(version, "data", schema)

    def has_rows(self, table: str) -> bool:
        """Whether the target holds rows; a target never written has none."""
        if self._store(table).latest() is None:
            return False
        return not self.table(table).isEmpty()

    def write(self, table: str, rows: DataFrame) -> int:
        store = self._store(table)
        version = new_version()
        store.write(version, "data", rows)
        store.commit(version)
        return store.read(version, "data").count()

    def tables(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in self.TABLES}


def loader_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four loader files of ``source_dir`` by table name."""
    return {name: read_table(spark, source_dir, name) for name in LOADER_INPUTS}


def load_if_empty(spark: SparkSession, loader: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Load each empty target from the loader tables; report what happened.

    Returns (table_name, action, rows_written, violations) with action
    'loaded', 'refused' (rules broken, nothing written) or 'kept' (the target
    already had rows and was left untouched).
    """
    load_date = loader["load_date"]
    dates = load_dim_date(load_date)
    # Every date text is parsed before anything is written, so a bad date
    # stops the whole load even when the date table itself is refused.
    dates.agg(F.max("full_date")).collect()

    plan = [("dim_date", dates, date_violations(load_date))]
    for target, (source, id_col, value_col) in FACT_LOADS.items():
        rows = loader[source]
        plan.append((target, FACT_MAPPERS[target](rows),
                     fact_violations(rows, id_col, value_col, load_date)))

    # All rule checks run as one job: four one-row counts stacked together.
    checks = None
    for target, _, violations in plan:
        row = violations.select(F.lit(target).alias("table_name"),
                                F.col("violations").cast("long").alias("violations"))
        checks = row if checks is None else checks.unionByName(row)
    counts = {r["table_name"]: int(r["violations"]) for r in checks.collect()}

    results = []
    for target, rows, _ in plan:
        count = counts[target]
        if warehouse.has_rows(target):
            results.append((target, "kept", 0, count))
        elif count == 0:
            results.append((target, "loaded", warehouse.write(target, rows), count))
        else:
            log.warning("%s not loaded: %d rows break its rules", target, count)
            results.append((target, "refused", 0, count))
    return spark.createDataFrame(
        results, "table_name string, action string, rows_written bigint, violations bigint")


def warehouse_root(spark: SparkSession, source_dir: str, inputs: tuple[str, ...] = LOADER_INPUTS) -> str:
    """The warehouse of ``source_dir``'s loader files, keyed by their fingerprint."""
    fp = fingerprint(spark, [table_path(source_dir, t) for t in inputs])
    return f"{config.shared_dir(spark)}/starfreight/warehouse-{fp}"


def loader_daily_series(
    load_date: DataFrame, load_sales: DataFrame, load_profit: DataFrame,
    load_shipping: DataFrame,
) -> DataFrame:
    """Daily sales, profit and mean delay from the loader files.

    The three files are stacked into one frame and joined to the dates once,
    then grouped by calendar date; rows with an unknown date drop out.
    """
    stacked = (
        load_sales.select("id_date", F.col("sales_value").alias("s"),
                          F.lit(None).cast("double").alias("p"),
                          F.lit(None).cast("double").alias("d"))
        .unionByName(load_profit.select(
            "id_date", F.lit(None).cast("double").alias("s"),
            F.col("profit_value").alias("p"), F.lit(None).cast("double").alias("d")))
        .unionByName(load_shipping.select(
            "id_date", F.lit(None).cast("double").alias("s"),
            F.lit(None).cast("double").alias("p"), F.col("shipping_delay").alias("d")))
    )
    dates = load_date.select("id_date", parse_date_strict("full_date").alias("full_date"))
    return stacked.join(dates, "id_date").groupBy("full_date").agg(
        F.sum("s").alias("total_sales"), F.sum("p").alias("total_profit"),
        F.avg("d").alias("avg_delay"),
    )


# Per fact table: its measure, and the keys that a row needs besides.
REQUIRED = {
    "fact_sales": ("sales_value", ("date_id", "shipping_mode_id", "order_region_id", "category_name_id")),
    "fact_profit": ("profit_value", ("date_id", "shipping_mode_id", "order_region_id", "category_name_id")),
    "fact_shipping": ("shipping_delay", ("date_id", "shipping_mode_id", "order_region_id")),
}


def load_star(star: dict[str, DataFrame], store: VersionedStore) -> DataFrame:
    """Load a star into new warehouse tables; per fact table and set of lacking columns, the rows and their total.

    Dimensions come first.  A shipping mode without a name is not loaded, so its facts
    lack their mode.  Facts that lack a required value go to ``rejected_<table>`` with
    the names of what they lack.  All tables are published together at the end.
    """
    version = new_version()
    modes = star["dim_shipping_mode"].where("shipping_mode_name is not null")
    store.write_all(version, {**{name: star[name] for name in ("dim_date", "dim_order_region", "dim_category")}, "dim_shipping_mode": modes})
    known = store.read(version, "dim_shipping_mode").select(F.col("shipping_mode_id").alias("_mode"))
    tables, results = {}, None
    for name, (measure, keys) in REQUIRED.items():
        facts = star[name].join(known, F.col("shipping_mode_id") == F.col("_mode"), "left").withColumn("shipping_mode_id", F.col("_mode")).select(
            schemas.WAREHOUSE_SCHEMAS[name].names)
        lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted((measure, *keys))]))
        judged = facts.withColumn("missing", F.array_join(lacking, ","))
        tables |= {name: judged.where("missing = ''").drop("missing"), f"rejected_{name}": judged.where("missing <> ''")}
    store.write_all(version, tables)
    store.commit(version)
    for name, (measure, _) in REQUIRED.items():
        written = store.read(version, name).withColumn("missing", F.lit("")).unionByName(store.read(version, f"rejected_{name}"))
        found = written.groupBy(F.lit(name).alias("table_name"), "missing").agg(
            F.count("*").alias("rows"), F.sum(measure).cast("double").alias("total_value"))
        results = found if results is None else results.unionByName(found)
    return results
