"""Daily full rebuild of the star schema from the raw order-line export.

extract:   raw order lines -> cleaned staging table (a new version each run)
transform: staging -> surviving lines -> seven dimensions -> three facts,
           all written into one new version of the star, committed last.

Dimensions are written first and read back for the key joins, and the keyed
lines are written once and projected into the three facts, so no part of the
plan is computed twice and each stage's lineage is cut at a written table.
Keys depend only on line order, so a rerun or a restart gives identical
tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfreight import config, schemas
from starfreight.operators import dimensions as dims
from starfreight.operators import facts
from starfreight.operators.clean import clean_order_lines, is_late, surviving_lines
from starfreight.operators.joins import lookup_key
from starfreight.operators.numbering import dense_number
from starfreight.sources.storage import VersionedStore, fingerprint, new_version
from starfreight.sources.tables import read_table, table_path

STAR_INPUTS = ("order_lines", "category_lookup", "region_lookup")
KEYED_LINES = facts.KEYED_LINES
DAILY_TOTALS = facts.DAILY_TOTALS
STORED_TABLES = (*schemas.STAR_TABLES, KEYED_LINES, DAILY_TOTALS)


@dataclass
class Workspace:
    """Where the engine keeps its tables for one set of inputs."""

    spark: SparkSession
    source_dir: str
    root: str

    @property
    def staging(self) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.root}/staging")

    @property
    def star(self) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.root}/star")

    def store(self, name: str) -> VersionedStore:
        return VersionedStore(self.spark, f"{self.root}/{name}")


def workspace(spark: SparkSession, source_dir: str, inputs=STAR_INPUTS) -> Workspace:
    """The workspace of ``source_dir``, keyed by a fingerprint of its inputs.

    Changed inputs get a new workspace, so tables built from older inputs are
    never mistaken for current ones.
    """
    config.configure(spark)
    fp = fingerprint(spark, [table_path(source_dir, t) for t in inputs])
    return Workspace(spark, source_dir, f"{config.shared_dir(spark)}/starfreight/{fp}")


def spread(df: DataFrame, key: str = "line_no") -> DataFrame:
    """Spread an input held in fewer splits than the cluster has cores.

    An export stored as one large row group is read by a single task; before
    the heavy parsing such an input is hash-partitioned on its unique ``key``
    over all cores (deterministic on retry, without the sort a round-robin
    repartition needs).  An input that already has enough splits is returned
    untouched, so large inputs gain no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    if key in df.columns:
        return df.repartition(cores, key)
    return df.repartition(cores)


def stage(ws: Workspace, staged: DataFrame) -> str:
    """Write cleaned order lines as a new committed staging version; returns it."""
    version = new_version()
    ws.staging.write(version, "staging", staged)
    ws.staging.commit(version, {"source": ws.source_dir})
    return version


def extract(ws: Workspace) -> str:
    """Clean the raw export into a new committed staging version; returns it."""
    return stage(ws, clean_order_lines(read_table(ws.spark, ws.source_dir, "order_lines"), prepare=spread))


def read_staging(ws: Workspace, version: str | None = None) -> DataFrame:
    """The staging table (newest committed version) with its declared types."""
    version = version or ws.staging.latest()
    if version is None:
        raise FileNotFoundError(f"no staging table under {ws.staging.root}")
    return ws.staging.read(version, "staging", schemas.STAGING)


def transform(ws: Workspace, staged: DataFrame, category_lookup: DataFrame | None = None,
              region_lookup: DataFrame | None = None) -> str:
    """Build and write the ten star tables from ``staged`` as one new version.

    The two name lookups are read from the source folder unless given.
    """
    spark = ws.spark
    store = ws.star
    version = new_version()
    alive = surviving_lines(staged)
    if category_lookup is None:
        category_lookup = read_table(spark, ws.source_dir, "category_lookup")
    if region_lookup is None:
        region_lookup = read_table(spark, ws.source_dir, "region_lookup")

    dimension_tables = {name: dims.data_dimension(alive, name) for name in dims.DATA_DIMENSIONS}
    dimension_tables["dim_category"] = dims.dim_category(category_lookup)
    dimension_tables["dim_order_region"] = dims.dim_order_region(region_lookup)
    store.write_all(version, dimension_tables)
    written = {
        name: store.read(version, name, schemas.STAR_SCHEMAS[name])
        for name in dims.DATA_DIMENSIONS
    }

    keyed = facts.keyed_facts(
        alive, written["dim_date"], written["dim_customer"], written["dim_product"],
        written["dim_shipping_mode"], category_lookup, region_lookup,
    )
    # Sorted within each task by line number (a local sort, no shuffle), so
    # every row group covers a narrow line range and range reads skip the rest.
    store.write(version, KEYED_LINES, keyed.sortWithinPartitions("line_no"))
    keyed_back = store.read(version, KEYED_LINES)
    store.write_all(version, {
        **{name: build(keyed_back) for name, build in facts.FACT_BUILDERS.items()},
        DAILY_TOTALS: facts.daily_totals(keyed_back, written["dim_date"]),
    })
    parts = {name: [store.path(version, name)] for name in STORED_TABLES}
    commit_star(store, version, parts, {"source": ws.source_dir})
    return version


def commit_star(store: VersionedStore, version: str, parts: dict[str, list[str]],
                info: dict[str, str] | None = None) -> None:
    """Commit a star version whose tables are unions of the listed part folders.

    A full refresh lists one part per table; an incremental merge lists the
    previous parts plus the new members and facts, so appends copy nothing.
    """
    manifest = {f"parts:{name}": ";".join(paths) for name, paths in parts.items()}
    store.commit(version, {**(info or {}), **manifest})


def star_parts(ws: Workspace, version: str) -> dict[str, list[str]]:
    info = ws.star.info(version)
    return {name: info[f"parts:{name}"].split(";") for name in STORED_TABLES}


def refresh(ws: Workspace) -> str:
    """Extract then transform; returns the new star version."""
    staging_version = extract(ws)
    return transform(ws, read_staging(ws, staging_version))


def current_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest committed staging table of ``source_dir``, extracted if there is none.

    Reports over cleaned lines read it, so the export is parsed once per
    input rather than once per report.
    """
    ws = workspace(spark, source_dir)
    return read_staging(ws, ws.staging.latest() or extract(ws))


def read_star(ws: Workspace, version: str, keyed: bool = False) -> dict[str, DataFrame]:
    """The star tables of ``version``; with ``keyed`` also the keyed lines and daily totals.

    The keyed lines hold every fact column plus ``line_no`` and both measures,
    so reports needing sales and profit together read one table.  The daily
    totals are all that the dashboard needs.
    """
    return read_parts(ws.star, version, STORED_TABLES if keyed else schemas.STAR_TABLES)


def read_parts(store: VersionedStore, version: str, names: tuple[str, ...] = schemas.STAR_TABLES) -> dict[str, DataFrame]:
    """Tables of a star version, each without the rows whose key was removed from it."""
    info, tables = store.info(version), {}
    for name in names:
        reader = store.spark.read
        if name in schemas.STAR_SCHEMAS:
            reader = reader.schema(schemas.STAR_SCHEMAS[name])
        tables[name] = reader.parquet(*info[f"parts:{name}"].split(";"))
        if f"removed:{name}" in info:
            removed = store.spark.read.parquet(info[f"removed:{name}"])
            tables[name] = tables[name].join(removed, removed.columns[0], "left_anti").select(tables[name].columns)
    return tables


def remove_members(store: VersionedStore, parts: dict[str, list[str]], members: DataFrame, key: str, tables: tuple[str, ...],
                   info: dict[str, str] | None = None) -> str:
    """Remove ``members`` of a dimension from it and from every fact that points to them; the new version.

    Only their keys are written, next to the parts, and left out on reading, so the cost
    does not depend on how large the facts are.  Facts with a null key stay.
    """
    version = new_version()
    path = store.write(version, "_removed", members.select(key).distinct())
    commit_star(store, version, parts, {**(info or {}), **{f"removed:{name}": path for name in tables}})
    return version


def current_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The newest committed star of ``source_dir``'s inputs, built if there is none.

    This is how analytics read the warehouse: the refresh materialises the
    star once, and every report reads its tables.
    """
    ws = workspace(spark, source_dir)
    version = ws.star.latest() or refresh(ws)
    return read_star(ws, version, keyed=True)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count (a union of counts)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dated_star(lines: DataFrame) -> dict[str, DataFrame]:
    """Date dimension and the three facts' measures of typed lines.

    For lines that carry no lookups: ``lines`` needs line_no, order_ts,
    ship_ts, sales, profit, days_real and days_scheduled; delay and lateness
    are derived when absent.  Enough for every dashboard series, trend and KPI.
    The date dimension and the totals per day, which all dashboard queries read, are
    checkpointed; the facts are built when they are read.
    """
    if "shipping_delay" not in lines.columns:
        lines = lines.withColumn("shipping_delay", F.col("days_real") - F.col("days_scheduled"))
    if "is_late" not in lines.columns:
        lines = lines.withColumn("is_late", is_late(F.col("shipping_delay")))
    alive = surviving_lines(lines)
    dim_date = dims.dim_date(alive).checkpoint()
    dates = dim_date.select("date_time", "date_id")
    # Spark guesses the size of the dates from that of the lines, and would shuffle many lines to find their date.
    if dim_date.count() <= facts.SMALL_DATES:
        dates = F.broadcast(dates)
    keyed = lookup_key(
        alive.select("line_no", "order_ts", "sales", "profit", "shipping_delay", "is_late"),
        dates, [("order_ts", "date_time")], "date_id")
    ids = dense_number(keyed, "line_no", "fact_id", counted=alive)
    return {
        "dim_date": dim_date,
        DAILY_TOTALS: facts.daily_totals(keyed, dim_date).checkpoint(),
        "fact_sales": ids.select(F.col("fact_id").alias("sales_fact_id"), "date_id",
                                 F.col("sales").alias("sales_value")),
        "fact_profit": ids.select(F.col("fact_id").alias("profit_fact_id"), "date_id",
                                  F.col("profit").alias("profit_value")),
        "fact_shipping": ids.select(F.col("fact_id").alias("shipping_fact_id"), "date_id",
                                    "shipping_delay", "is_late"),
    }
