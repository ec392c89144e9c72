"""Edge cases: empty and one-day series, null days, missing columns, whitespace
names, bad loader dates, load-if-empty rules and cascading deletes.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starfreight import schemas
from starfreight.operators import integrity
from starfreight.operators.clean import clean_order_lines
from starfreight.operators.dashboard import Dashboard
from starfreight.plans import export, warehouse
from starfreight.sources.storage import VersionedStore, new_version

D0 = dt.date(2015, 3, 1)


def _star(spark, rows):
    """A tiny star: rows are (date_id, full_date, sales, profit, delay)."""
    dim = spark.createDataFrame(
        sorted({(r[0], r[1]) for r in rows}), "date_id bigint, full_date date")
    facts = spark.createDataFrame(
        [(i + 1, r[0], r[2], r[3], r[4]) for i, r in enumerate(rows)],
        "id bigint, date_id bigint, s double, p double, d double")
    return {
        "dim_date": dim,
        "fact_sales": facts.select(F.col("id").alias("sales_fact_id"), "date_id",
                                   F.col("s").alias("sales_value")),
        "fact_profit": facts.select(F.col("id").alias("profit_fact_id"), "date_id",
                                    F.col("p").alias("profit_value")),
        "fact_shipping": facts.select(F.col("id").alias("shipping_fact_id"), "date_id",
                                      F.col("d").alias("shipping_delay"),
                                      F.coalesce(F.col("d") > 0, F.lit(False)).alias("is_late")),
    }


def test_empty_facts_give_no_series_and_zero_kpis(spark):
    empty = {
        "dim_date": spark.createDataFrame([], "date_id bigint, full_date date"),
        "fact_sales": spark.createDataFrame([], "sales_fact_id bigint, date_id bigint, sales_value double"),
        "fact_profit": spark.createDataFrame([], "profit_fact_id bigint, date_id bigint, profit_value double"),
        "fact_shipping": spark.createDataFrame(
            [], "shipping_fact_id bigint, date_id bigint, shipping_delay double, is_late boolean"),
    }
    dash = Dashboard(empty)
    assert dash.forecast("sales").count() == 0
    assert dash.trend_models().count() == 0
    assert tuple(dash.summary_kpis().first()) == (0.0, 0.0, 0.0, 0, 0.0, 0.0, 0.0)
    p = dash.payload().first()
    assert p.sales_prediction.historical_months == []
    assert p.shipping_delay_prediction.predicted_delay == []


def test_one_day_forecasts_its_value(spark):
    dash = Dashboard(_star(spark, [(1, D0, 7.0, 1.0, 2.0)]))
    preds = [r.predicted_sales for r in dash.forecast("sales").orderBy("step").collect()]
    assert preds == [7.0] * 8
    assert [r.step for r in dash.forecast("sales").orderBy("step").collect()] == list(range(1, 9))


def test_all_null_day_is_left_out_before_indexing(spark):
    rows = [(1, D0, 1.0, 1.0, 1.0), (2, D0 + dt.timedelta(days=1), None, None, None),
            (3, D0 + dt.timedelta(days=5), 3.0, 3.0, 3.0)]
    series = Dashboard(_star(spark, rows)).positioned("sales").orderBy("step").collect()
    assert [(r.full_date, r.step, r.value) for r in series] == [
        (D0, 0, 1.0), (D0 + dt.timedelta(days=5), 1, 3.0)]


def test_missing_dropped_column_is_an_error(spark):
    row = {f.name: None for f in schemas.ORDER_LINES}
    df = spark.createDataFrame([row], schemas.ORDER_LINES).drop("latitude")
    with pytest.raises(ValueError, match="latitude"):
        clean_order_lines(df)


def test_trailing_space_names_survive_a_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "Books "), (2, "Books"), (3, "Kids'  Jackets"),
                                (4, 'say "hi"'), (5, None)], "id bigint, name string")
    path = str(tmp_path / "names.csv")
    export.write_csv(df, path)
    back = spark.read.options(**export.CSV_OPTIONS).csv(path).orderBy(F.col("id").cast("int"))
    assert [r.name for r in back.collect()] == ["Books ", "Books", "Kids'  Jackets", 'say "hi"', None]


def _loader_dir(spark, tmp_path, dates, sales, profit=None, shipping=None):
    folder = tmp_path / "loader"
    spark.createDataFrame(dates, schemas.LOAD_DATE).write.parquet(str(folder / "load_date.parquet"))
    spark.createDataFrame(sales, schemas.LOAD_SALES).write.parquet(str(folder / "load_sales.parquet"))
    spark.createDataFrame(profit or [(1, 1, 1.0)], schemas.LOAD_PROFIT).write.parquet(
        str(folder / "load_profit.parquet"))
    spark.createDataFrame(shipping or [(1, 1, 1.0)], schemas.LOAD_SHIPPING).write.parquet(
        str(folder / "load_shipping.parquet"))
    return str(folder)


def test_bad_loader_date_fails_the_whole_load(spark, tmp_path):
    source = _loader_dir(spark, tmp_path, [(1, "2015-13-01")], [(1, 1, 1.0)])
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(Exception):
        warehouse.load_if_empty(spark, warehouse.loader_tables(spark, source), wh)
    assert wh.table("dim_date").count() == 0


def test_load_if_empty_loads_refuses_and_keeps(spark, tmp_path):
    source = _loader_dir(
        spark, tmp_path, [(1, "2015-3-1"), (2, "2015-03-02")],
        sales=[(1, 1, 5.0), (1, 1, 5.0), (2, 9, 1.0), (3, 2, None)],
        profit=[(1, 1, 2.0), (2, 2, -1.0)],
    )
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    first = {r.table_name: (r.action, r.rows_written, r.violations)
             for r in warehouse.load_if_empty(spark, warehouse.loader_tables(spark, source), wh).collect()}
    assert first == {
        "dim_date": ("loaded", 2, 0),
        "fact_sales": ("refused", 0, 4),
        "fact_profit": ("loaded", 2, 0),
        "fact_shipping": ("loaded", 1, 0),
    }
    assert wh.table("fact_sales").count() == 0
    again = {r.table_name: r.action for r in warehouse.load_if_empty(spark, warehouse.loader_tables(spark, source), wh).collect()}
    assert again == {"dim_date": "kept", "fact_sales": "refused",
                     "fact_profit": "kept", "fact_shipping": "kept"}
    assert wh.table("dim_date").count() == 2
    kpis = Dashboard(wh.tables()).summary_kpis().first()
    assert (kpis.total_sales, kpis.total_profit, kpis.total_shipments) == (0.0, 1.0, 1)


def test_existing_but_empty_target_is_loaded(spark, tmp_path):
    source = _loader_dir(spark, tmp_path, [(1, "2015-03-01")], [(1, 1, 5.0)])
    root = str(tmp_path / "wh")
    store = VersionedStore(spark, f"{root}/dim_date")
    v = new_version()
    store.write(v, "data", spark.createDataFrame([], schemas.DIM_DATE))
    store.commit(v)
    wh = warehouse.Warehouse(spark, root)
    got = {r.table_name: r.action for r in warehouse.load_if_empty(spark, warehouse.loader_tables(spark, source), wh).collect()}
    assert got["dim_date"] == "loaded" and wh.table("dim_date").count() == 1


def test_removing_a_category_writes_its_key_alone(spark, data_root, tmp_path):
    from starfreight.plans import star as star_plan

    source = f"{data_root}/sf0.001"
    star = star_plan.current_star(spark, source)
    ws = star_plan.workspace(spark, source)
    store = VersionedStore(spark, str(tmp_path))
    chosen = star["dim_category"].where(F.col("category_name_id") == star["fact_sales"].agg(F.min("category_name_id")).scalar())
    version = star_plan.remove_members(store, star_plan.star_parts(ws, ws.star.latest()), chosen, "category_name_id", ("dim_category", "fact_sales"))
    left = star_plan.read_parts(store, version)
    key = chosen.first().category_name_id
    other = F.col("category_name_id").isNull() | (F.col("category_name_id") != key)
    assert left["fact_sales"].count() == star["fact_sales"].where(other).count() < star["fact_sales"].count()
    assert left["fact_sales"].where("category_name_id is null").count() == star["fact_sales"].where("category_name_id is null").count()
    assert left["dim_category"].where(~other).isEmpty() and left["fact_profit"].count() == star["fact_profit"].count()
    assert spark.read.parquet(store.path(version, "_removed")).collect() == [(key,)]


def test_unique_and_reference_checks_count_every_copy(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, 7), (3, None)], "id bigint, id_date bigint")
    dates = spark.createDataFrame([(1,)], "id_date bigint")
    u = integrity.check_unique([("t", df, "id")]).first()
    f = integrity.check_foreign_keys([("t", df, "id_date")], dates, "id_date").first()
    assert (u.violations, f.violations) == (2, 1)


def test_star_checks_find_injected_violations(spark, data_root):
    from starfreight.plans.star import current_star

    star = dict(current_star(spark, f"{data_root}/sf0.001"))
    # Inject a repeated customer key and a sales fact pointing to no date.
    star["dim_customer"] = star["dim_customer"].unionByName(star["dim_customer"].limit(1))
    star["fact_sales"] = star["fact_sales"].unionByName(
        star["fact_sales"].limit(1).withColumn("date_id", F.lit(-5).cast("long"))
        .withColumn("sales_fact_id", F.lit(-1).cast("long")))
    keys = {(r.table_name, r.column_name): r.violations
            for r in integrity.check_star_keys(star).collect()}
    refs = {(r.table_name, r.column_name): r.violations
            for r in integrity.check_star_references(star).collect()}
    assert keys[("dim_customer", "customer_key")] == 2
    assert sum(keys.values()) == 2
    assert refs[("fact_sales", "date_id")] == 1
    assert refs[("fact_profit", "date_id")] == 0


def test_month_grain_series_match_monthly_totals(spark, data_root):
    from starfreight import jobs
    from starfreight.plans.star import current_star

    source = f"{data_root}/sf0.001"
    dash = Dashboard(current_star(spark, source), grain="month")
    got = {r.full_date.strftime("%Y-%m"): r.total_sales for r in dash.series("sales").collect()}
    want = {r.order_month: r.total_sales for r in jobs.monthly_sales(spark, source).collect()
            if r.total_sales is not None}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in got)
    assert dash.forecast("sales").count() == 8
