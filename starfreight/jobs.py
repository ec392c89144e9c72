"""Ready-to-run jobs: each takes a session and the folder of input tables.

``source_dir`` holds the input tables as ``<name>.parquet`` (order_lines, the
three name lookups and the four loader files).  Each job returns a DataFrame;
jobs that build tables also write them into the engine's workspace below
``spark.checkpoint.dir`` (see :mod:`starfreight.config`).
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfreight import config, schemas
from starfreight.functions.calendar import ntz_literal
from starfreight.operators import approx, integrity, late_model, planning, quality, reports
from starfreight.operators import series as series_ops
from starfreight.operators.clean import parse_order_lines, quarantined_lines, surviving_lines
from starfreight.operators.dashboard import Dashboard, side_by_side
from starfreight.operators.history import kpi_history
from starfreight.operators.trend import backtest, fit_trend, forecast
from starfreight.plans import export, warehouse
from starfreight.plans import star as star_plan
from starfreight.plans.shared_star import SharedStar, described_facts
from starfreight.sources.csv_texts import read_order_texts, read_table_texts
from starfreight.sources.quoted_csv import read_order_files
from starfreight.sources.storage import VersionedStore, is_dir, list_files, new_version, run_concurrently
from starfreight.sources.tables import read_table, table_path
from starfreight.streaming import ingest as streaming
from starfreight.streaming.progress import progress_dir


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines: the staging table of ``source_dir``'s export."""
    return star_plan.current_staging(spark, source_dir)


def _alive(spark: SparkSession, source_dir: str) -> DataFrame:
    return surviving_lines(_lines(spark, source_dir))


def _dashboard(spark: SparkSession, source_dir: str) -> Dashboard:
    return Dashboard(star_plan.current_star(spark, source_dir))


# --- star schema -----------------------------------------------------------

def refresh_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild: staging, seven dimensions and three facts; row counts."""
    ws = star_plan.workspace(spark, source_dir)
    version = star_plan.refresh(ws)
    return star_plan.row_counts(star_plan.read_star(ws, version))


def star_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return star_plan.current_star(spark, source_dir)[name]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct order timestamp, keyed in first-seen order."""
    return star_table(spark, source_dir, "dim_date")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct customer tuple (including the order's state)."""
    return star_table(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct category, product id, department and price."""
    return star_table(spark, source_dir, "dim_product")


def dim_shipping_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct shipping-mode name in the data."""
    return star_table(spark, source_dir, "dim_shipping_mode")


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct order region, customer country and order state."""
    return star_table(spark, source_dir, "dim_geography")


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category lookup as a dimension, names as written."""
    return star_table(spark, source_dir, "dim_category")


def dim_order_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """The region lookup as a dimension, names as written."""
    return star_table(spark, source_dir, "dim_order_region")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and sales value of every surviving line."""
    return star_table(spark, source_dir, "fact_sales")


def fact_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and profit value of every surviving line."""
    return star_table(spark, source_dir, "fact_profit")


def fact_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys, shipping delay and lateness of every surviving line."""
    return star_table(spark, source_dir, "fact_shipping")


# --- dashboard -------------------------------------------------------------

def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per order day, through the date dimension."""
    return _dashboard(spark, source_dir).series("sales")


def daily_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total profit per order day, losses included."""
    return _dashboard(spark, source_dir).series("profit")


def daily_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean shipping delay per order day; early shipments count negative."""
    return _dashboard(spark, source_dir).series("delay")


def trend_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line (n, slope, intercept) of each daily series."""
    return _dashboard(spark, source_dir).trend_models()


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next eight points of the daily sales trend."""
    return _dashboard(spark, source_dir).forecast("sales")


def profit_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next eight points of the daily profit trend."""
    return _dashboard(spark, source_dir).forecast("profit")


def delay_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next eight points of the daily mean-delay trend."""
    return _dashboard(spark, source_dir).forecast("delay")


def summary_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven dashboard totals."""
    return _dashboard(spark, source_dir).summary_kpis()


def dashboard_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven dashboard totals as they were after each day on which lines arrived."""
    return kpi_history(_lines(spark, source_dir))


def actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each daily series and its eight predictions in one long table."""
    return _dashboard(spark, source_dir).actual_vs_predicted()


def dashboard_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole dashboard as one nested record."""
    return _dashboard(spark, source_dir).payload()


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling-origin mean absolute error of the eight-step daily sales forecast."""
    return backtest(_dashboard(spark, source_dir).positioned("sales"))


def _forecasts_by(facts: DataFrame, dates: DataFrame, key: str, value: Column, predicted: str) -> DataFrame:
    """Eight-step forecast of each ``key`` member's own daily series of ``value``.

    The per-member daily series are numbered in windows partitioned by the
    member, each at most one row per calendar day.
    """
    per_day = (
        facts.join(dates.select("date_id", "full_date"), "date_id")
        .groupBy(key, "full_date").agg(value.alias("value")).where(F.col("value").isNotNull())
    )
    position = F.row_number().over(Window.partitionBy(key).orderBy("full_date")) - 1
    model = fit_trend(per_day.withColumn("step", position.cast("long")), by=[key])
    return forecast(model, predicted, labels=None, by=[key])


def _sales_forecasts_by(spark: SparkSession, source_dir: str, key: str) -> DataFrame:
    star = star_plan.current_star(spark, source_dir)
    sales = star["fact_sales"].where(F.col(key).isNotNull()).select(key, "date_id", "sales_value")
    return _forecasts_by(sales, star["dim_date"], key, F.sum("sales_value"), "predicted_sales")


def delay_forecast_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-step trend of the mean daily shipping delay of each shipping mode."""
    star = star_plan.current_star(spark, source_dir)
    modes = star["dim_shipping_mode"].select("shipping_mode_id", "shipping_mode_name")
    delays = star["fact_shipping"].select("shipping_mode_id", "date_id", "shipping_delay").join(modes, "shipping_mode_id")
    return _forecasts_by(delays, star["dim_date"], "shipping_mode_name", F.avg("shipping_delay"), "predicted_delay")


def category_sales_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-step sales forecast of each lookup category's own daily series."""
    return _sales_forecasts_by(spark, source_dir, "category_name_id")


def region_sales_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-step sales forecast of each lookup order region's own daily series."""
    return _sales_forecasts_by(spark, source_dir, "order_region_id")


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and total sales per order month."""
    return series_ops.monthly_sales(_alive(spark, source_dir))


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight-step trend forecast of the monthly sales series."""
    months = series_ops.monthly_sales(_alive(spark, source_dir)).where(
        F.col("total_sales").isNotNull())
    positioned = series_ops.indexed(months, "order_month", "total_sales")
    return forecast(fit_trend(positioned), "predicted_sales")


# --- reports over lines and facts -----------------------------------------

def sales_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales and profit per category and order month."""
    return reports.sales_by_category_month(_alive(spark, source_dir))


def delay_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delay and late share per order region as written in the lines."""
    return reports.delay_by_region(_alive(spark, source_dir))


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose summed profit is negative."""
    return reports.loss_making_products(_alive(spark, source_dir))


def top_customers_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest sales and their share of all sales."""
    return reports.top_customers_by_sales(_alive(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month come back later, and what they spend."""
    return reports.customer_retention(_alive(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than chance."""
    return reports.products_bought_together(_alive(spark, source_dir))


def stock_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by their part in all sales and by how steady their weekly demand is."""
    return planning.stock_classes(_alive(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit, orders and customers for every combination of month, region, category and shipping mode."""
    return planning.sales_cube(_alive(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in four groups by how recently, how often and for how much they order.

    The groups' centres and the scaling are kept, so that ``planning.assign_segments``
    can place new customers later.
    """
    ws = star_plan.workspace(spark, source_dir)
    store, version = ws.store("customer_segments"), new_version()
    store.write(version, "customers", planning.customer_measures(_alive(spark, source_dir)))
    customers = store.read(version, "customers")
    model = planning.fit_segments(customers)
    store.commit(version, {"model": json.dumps(model)})
    return customers.withColumn("segment", F.lit(None).cast("int")) if model is None else planning.assign_segments(customers, model)


def sales_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and sales per geography member."""
    star = star_plan.current_star(spark, source_dir)
    return reports.sales_by_geography(_alive(spark, source_dir), star["dim_geography"])


def customer_state_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose orders ship to more than one state."""
    return reports.customer_state_drift(_alive(spark, source_dir))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold at more than one price, per price."""
    return reports.product_price_changes(_alive(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month, lines that arrived more than a week after shipping."""
    return reports.late_arrival_report(_alive(spark, source_dir))


def shipping_delay_by_mode_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, late share and mean delay per shipping mode and order month."""
    return reports.shipping_delay_by_mode_month(_alive(spark, source_dir))


def late_rate_by_shipping_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share and mean delay per shipping mode, from the shipping fact."""
    star = star_plan.current_star(spark, source_dir)
    return reports.late_rate_by_shipping_mode(star["fact_shipping"], star["dim_shipping_mode"])


def profit_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit and loss-making lines per lookup region and month."""
    star = star_plan.current_star(spark, source_dir)
    return reports.profit_by_region_month(star[star_plan.KEYED_LINES], star["dim_date"])


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order line ids exported more than once."""
    config.configure(spark)
    return reports.duplicate_line_report(read_table(spark, source_dir, "order_lines"))


def lookup_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names found only in the lines or only in the matching lookup."""
    config.configure(spark)
    lines = read_table(spark, source_dir, "order_lines")
    pairs = [
        ("category", "category_name", "category_lookup", "category_name"),
        ("region", "region", "region_lookup", "order_region_name"),
        ("shipping_mode", "shipping_mode", "ship_mode_lookup", "shipping_mode_name"),
    ]
    parts = [
        reports.lookup_coverage(lines, col, read_table(spark, source_dir, table), lcol, dim)
        for dim, col, table, lcol in pairs
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raw_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unparseable values per raw date or measure column."""
    config.configure(spark)
    raw = read_table(spark, source_dir, "order_lines")
    return quality.raw_quality_report(
        star_plan.spread(raw.select("line_no", *quality.RAW_COLUMNS)))


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped for an unparseable date, written to their own table."""
    ws = star_plan.workspace(spark, source_dir, inputs=("order_lines",))
    store = ws.store("quarantine")
    version = new_version()
    raw = read_table(spark, source_dir, "order_lines").select(
        "line_no", "order_ts", "ship_ts")
    store.write(version, "lines", quarantined_lines(star_plan.spread(raw)))
    store.commit(version)
    return store.read(version, "lines")


# --- staging and star jobs -------------------------------------------------

def extract_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract task: raw export to a new staging version, returned as written."""
    ws = star_plan.workspace(spark, source_dir)
    return star_plan.read_staging(ws, star_plan.extract(ws))


def transform_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transform task: the newest staging table to a new star version; row counts."""
    ws = star_plan.workspace(spark, source_dir)
    if ws.staging.latest() is None:
        star_plan.extract(ws)
    version = star_plan.transform(ws, star_plan.read_staging(ws))
    return star_plan.row_counts(star_plan.read_star(ws, version))


def refresh_from_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full rebuild from delivered CSV texts of the export and its lookups; the facts of every line."""
    ws = star_plan.workspace(spark, source_dir, inputs=("csv_files",))
    files = read_table(spark, source_dir, "csv_files")
    lines = read_order_texts(files.where("kind = 'order_export'"))
    staged = star_plan.read_staging(ws, star_plan.stage(ws, parse_order_lines(lines)))
    version = star_plan.transform(
        ws, staged, read_table_texts(files, "category_lookup"), read_table_texts(files, "region_lookup"))
    return star_plan.read_star(ws, version, keyed=True)[star_plan.KEYED_LINES].select(
        "fact_id", "date_id", "customer_id", "customer_key", "product_id", "product_key", "shipping_mode_id",
        "order_region_id", "category_name_id", F.col("sales").alias("sales_value"),
        F.col("profit").alias("profit_value"), "shipping_delay", "is_late")


INCREMENTAL_CUTOFF = datetime.datetime(2017, 7, 1)


def incremental_refresh(spark: SparkSession, source_dir: str,
                        cutoff: datetime.datetime = INCREMENTAL_CUTOFF) -> DataFrame:
    """Star over lines ingested before ``cutoff``, then the later lines merged in.

    The star stays while files are only added, and a later run opens the new files alone.
    """
    config.configure(spark)
    path = table_path(source_dir, "order_lines")
    lookups = ("category_lookup", "region_lookup")
    root = progress_dir(spark, path, f"merge-{cutoff:%Y%m%dT%H%M%S}", tuple(table_path(source_dir, name) for name in lookups))
    star, files = SharedStar(spark, f"{root}/star"), sorted(list_files(spark, path))
    for period, due in (("before", F.col("ingest_ts") < ntz_literal(cutoff)), ("from", F.col("ingest_ts") >= ntz_literal(cutoff))):
        label = f"{period} {cutoff.isoformat()}: "

        def read(names: list[str], due: Column = due, label: str = label) -> DataFrame:
            new = read_table(spark, source_dir, "order_lines", [name.removeprefix(label) for name in names])
            return new.where(due).drop(*schemas.DROPPED_COLUMNS)

        star.merge([label + file for file in files], read, *[read_table(spark, source_dir, name) for name in lookups])
    star.tidy()
    tables = star.tables()
    return star_plan.row_counts({name: tables[name] for name in schemas.STAR_TABLES})


def backfill_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new star filled by one merge for each year in which lines arrived, all at the same time; its facts in words.

    Each merge takes the lines of its year alone, and none is lost or doubled whichever ends first.
    """
    config.configure(spark)
    root = f"{config.shared_dir(spark)}/starfreight/backfill/{new_version()}"
    raw = read_table(spark, source_dir, "order_lines").drop(*schemas.DROPPED_COLUMNS)
    lookups = [read_table(spark, source_dir, name) for name in ("category_lookup", "region_lookup")]
    arrived = F.year("ingest_ts")
    years = [r.year for r in raw.select(arrived.alias("year")).distinct().collect()]
    run_concurrently([
        lambda y=year: SharedStar(spark, root).merge([f"arrived {y}"], lambda _: raw.where(arrived.eqNullSafe(F.lit(y))), *lookups)
        for year in years])
    return described_facts(SharedStar(spark, root).tables())


def extract_export_file(spark: SparkSession, path: str) -> DataFrame:
    """Extract task over a raw export file (or a folder of them), which may be of any size; staging as written.

    ``record_no`` is the position of each record, from 1.  The staging table replaces that of the run before.
    """
    config.configure(spark)
    root = progress_dir(spark, path, "export")
    store = VersionedStore(spark, f"{root}/staging")
    version = new_version()
    store.write(version, "staging", parse_order_lines(read_order_files(spark, [path])))
    store.commit(version, {"source": path})
    staged = store.read(version, "staging", schemas.STAGING)
    return staged.select((F.col("line_no") + 1).alias("record_no"), *staged.drop("line_no", "ingest_ts").columns)


CASCADE_CATEGORY = "Tents & Shelters"


def cascade_delete_category(spark: SparkSession, source_dir: str,
                            category: str = CASCADE_CATEGORY) -> DataFrame:
    """Remove one lookup category with its sales and profit facts; row counts."""
    ws = star_plan.workspace(spark, source_dir)
    version = ws.star.latest() or star_plan.refresh(ws)
    star = star_plan.read_star(ws, version)
    store = ws.store("cascade")
    out = star_plan.remove_members(
        store, star_plan.star_parts(ws, version), star["dim_category"].where(F.col("category_name") == category), "category_name_id",
        ("dim_category", "fact_sales", "fact_profit"), {"removed_category": category, "from_version": version})
    left = star_plan.read_parts(store, out)
    rows = [
        side_by_side([star[name].agg(F.count(F.lit(1)).alias("rows_before")), left[name].agg(F.count(F.lit(1)).alias("rows_after"))])
        .select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
        for name in ("dim_category", "fact_sales", "fact_profit", "fact_shipping")]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])


def export_loader_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star written as the four loader CSV files; data rows per file."""
    ws = star_plan.workspace(spark, source_dir)
    star = star_plan.current_star(spark, source_dir)
    _, counts = export.export_loader_files(spark, star, ws.store("loader_files"))
    return counts


def export_star_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ten star tables written as CSV files with headers; data rows per file."""
    ws = star_plan.workspace(spark, source_dir)
    star = star_plan.current_star(spark, source_dir)
    _, counts = export.export_star_csv(spark, star, ws.store("star_csv"))
    return counts


# --- integrity -------------------------------------------------------------

def check_star_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each star table whose key is shared with another row."""
    return integrity.check_star_keys(star_plan.current_star(spark, source_dir))


def check_star_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose key points to no dimension row, per fact key."""
    return integrity.check_star_references(star_plan.current_star(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the loader files whose id is shared with another row."""
    config.configure(spark)
    return integrity.check_unique([
        (t, read_table(spark, source_dir, t), c)
        for t, c in [("load_date", "id_date"), ("load_sales", "id_sales"),
                     ("load_profit", "id_profit"), ("load_shipping", "id_shipping")]
    ])


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loader fact rows whose id_date the date file lacks."""
    config.configure(spark)
    dates = read_table(spark, source_dir, "load_date")
    return integrity.check_foreign_keys(
        [(t, read_table(spark, source_dir, t), "id_date")
         for t in ("load_sales", "load_profit", "load_shipping")],
        dates, "id_date",
    )


def check_max_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup names longer than the declared 255 characters."""
    config.configure(spark)
    return integrity.check_max_length([
        ("category_lookup", read_table(spark, source_dir, "category_lookup"), "category_name"),
        ("region_lookup", read_table(spark, source_dir, "region_lookup"), "order_region_name"),
        ("ship_mode_lookup", read_table(spark, source_dir, "ship_mode_lookup"),
         "shipping_mode_name"),
    ])


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count of every column of the ten star tables."""
    star = star_plan.current_star(spark, source_dir)
    return quality.null_counts({name: star[name] for name in schemas.STAR_TABLES})


# --- warehouse -------------------------------------------------------------

def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loader dates as warehouse date rows (strict date parse)."""
    config.configure(spark)
    return warehouse.load_dim_date(read_table(spark, source_dir, "load_date"))


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loader sales rows in the warehouse sales-fact layout."""
    config.configure(spark)
    return warehouse.load_fact_sales(read_table(spark, source_dir, "load_sales"))


def load_fact_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loader profit rows in the warehouse profit-fact layout."""
    config.configure(spark)
    return warehouse.load_fact_profit(read_table(spark, source_dir, "load_profit"))


def load_fact_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loader shipping rows in the warehouse shipping-fact layout."""
    config.configure(spark)
    return warehouse.load_fact_shipping(read_table(spark, source_dir, "load_shipping"))


def load_warehouse_if_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of a new, empty warehouse; what was loaded or refused."""
    config.configure(spark)
    root = f"{warehouse.warehouse_root(spark, source_dir)}/{new_version()}"
    return warehouse.load_if_empty(
        spark, warehouse.loader_tables(spark, source_dir), warehouse.Warehouse(spark, root))


def load_star_into_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star loaded into new warehouse tables; facts loaded and rejected, by what they lack."""
    ws = star_plan.workspace(spark, source_dir)
    return warehouse.load_star(star_plan.current_star(spark, source_dir), ws.store("star_warehouse"))


def warehouse_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales, profit and mean delay straight from the loader files."""
    config.configure(spark)
    t = {n: read_table(spark, source_dir, n) for n in warehouse.LOADER_INPUTS}
    return warehouse.loader_daily_series(
        t["load_date"], t["load_sales"], t["load_profit"], t["load_shipping"])


def warehouse_dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard request: load the warehouse if empty, then its seven KPIs."""
    config.configure(spark)
    wh = warehouse.Warehouse(spark, warehouse.warehouse_root(spark, source_dir))
    warehouse.load_if_empty(spark, warehouse.loader_tables(spark, source_dir), wh)
    return Dashboard(wh.tables()).summary_kpis()


def dashboard_from_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart data of a warehouse that is loaded, while it is empty, from delivered CSV files.

    Tables that break a rule are refused and logged.  Once a load has ended, later
    requests read the warehouse alone.
    """
    config.configure(spark)
    root = warehouse.warehouse_root(spark, source_dir, ("csv_files",))
    wh = warehouse.Warehouse(spark, root)
    store, version = VersionedStore(spark, f"{root}/delivered"), new_version()
    if store.latest() is None:
        files = read_table(spark, source_dir, "csv_files")
        store.write_all(version, {name: read_table_texts(files, name) for name in warehouse.LOADER_INPUTS})
        warehouse.load_if_empty(spark, {name: store.read(version, name) for name in warehouse.LOADER_INPUTS}, wh)
        store.commit(version)
    return Dashboard(wh.tables()).actual_vs_predicted()


# --- approximate aggregates ------------------------------------------------

def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order day (HyperLogLog++)."""
    return approx.distinct_customers_daily(_alive(spark, source_dir))


def approx_delay_quantiles_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of shipping delay per shipping mode."""
    return approx.delay_quantiles_by_mode(_alive(spark, source_dir))


def approx_sales_median_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and p95 of line sales per category."""
    return approx.sales_quantiles_by_category(_alive(spark, source_dir))


# --- streaming -------------------------------------------------------------

def _stream_source(spark: SparkSession, source_dir: str) -> tuple[str, str | None]:
    """Folder to stream and, for a table of one file, the filter that selects it.

    A table stored as a folder of files is streamed as it is; a table stored
    as one file is streamed through its folder.
    """
    path = table_path(source_dir, "order_lines")
    if is_dir(spark, path):
        return path, None
    return tuple(path.rsplit("/", 1))


def _stream_dir(spark: SparkSession, source_dir: str, name: str) -> str:
    return progress_dir(spark, table_path(source_dir, "order_lines"), name)


def streaming_staging_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging kept current by a stream over the order-line files."""
    config.configure(spark)
    folder, glob = _stream_source(spark, source_dir)
    staged = streaming.ingest_staging(
        spark, folder, _stream_dir(spark, source_dir, "staging"), glob=glob)
    return staged.select(
        "line_no", "ingest_ts", "order_ts", "ship_ts", "sales", "profit", "customer_id",
        "product_id", "shipping_delay", "is_late", "order_month")


def streaming_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales kept current by a stream, late lines included."""
    config.configure(spark)
    folder, glob = _stream_source(spark, source_dir)
    return streaming.stream_daily_sales(
        spark, folder, _stream_dir(spark, source_dir, "daily-sales"), glob=glob)


def streaming_daily_sales_with_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales of lines arriving within 30 days of their order, by stream."""
    config.configure(spark)
    folder, glob = _stream_source(spark, source_dir)
    return streaming.stream_daily_sales_with_lateness(
        spark, folder, _stream_dir(spark, source_dir, "daily-sales-30d"), glob=glob)


# --- learning --------------------------------------------------------------

def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a late shipment for orders after the training cutoff.

    The model is kept while order-line files are only added.
    """
    cutoff = f"{late_model.CUTOFF:%Y%m%dT%H%M%S}"
    kept = progress_dir(spark, table_path(source_dir, "order_lines"), f"late-model-{cutoff}")
    return late_model.train_and_score(_alive(spark, source_dir), f"{kept}/model")
