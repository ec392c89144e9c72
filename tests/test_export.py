"""Loader files written from the star read back to the same ids, dates and values."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows
from starfreight.plans import export, warehouse
from starfreight.plans.star import current_star
from starfreight.sources.storage import VersionedStore


def test_loader_files_round_trip(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    star = current_star(spark, source)
    store = VersionedStore(spark, str(tmp_path / "files"))
    version, counts = export.export_loader_files(spark, star, store)
    assert {r.file_name: r.rows for r in counts.collect()} == {
        "dim_date.csv": star["dim_date"].count(),
        "fact_sales.csv": star["fact_sales"].count(),
        "fact_profit.csv": star["fact_profit"].count(),
        "fact_shipping.csv": star["fact_shipping"].count(),
    }
    dates = warehouse.load_dim_date(
        export.read_loader_csv(spark, store.path(version, "dim_date.csv"), "dim_date.csv"))
    assert_same_rows(dates.select("date_id", "full_date"),
                     star["dim_date"].select("date_id", "full_date").toPandas())
    sales = warehouse.load_fact_sales(
        export.read_loader_csv(spark, store.path(version, "fact_sales.csv"), "fact_sales.csv"))
    assert_same_rows(sales.select("sales_fact_id", "date_id", "sales_value"),
                     star["fact_sales"].select("sales_fact_id", "date_id", "sales_value")
                     .toPandas(), rel=0, abs_=0)
    shipping = warehouse.load_fact_shipping(export.read_loader_csv(
        spark, store.path(version, "fact_shipping.csv"), "fact_shipping.csv"))
    assert_same_rows(shipping.select("shipping_fact_id", "date_id", "shipping_delay", "is_late"),
                     star["fact_shipping"].select("shipping_fact_id", "date_id",
                                                  "shipping_delay", "is_late").toPandas())


def test_star_headers_are_accepted_too(spark, tmp_path):
    df = spark.createDataFrame([(1, 3, 2.5)], "sales_fact_id bigint, date_id bigint, sales_value double")
    path = str(tmp_path / "fact_sales.csv")
    export.write_csv(df, path)
    back = export.read_loader_csv(spark, path, "fact_sales.csv").first()
    assert tuple(back) == (1, 3, 2.5)


def test_lookup_csv_keeps_spaces(spark, tmp_path):
    # Made-up lookup rows with a trailing and a doubled inner space.
    path = tmp_path / "lookup.csv"
    path.write_text("category_name,category_name_id\nBooks ,2\nKids'  Jackets,3\n"
                    "\"Tents & Shelters\",4\n", encoding="utf-8")
    rows = export.read_lookup_csv(spark, str(path), "category_lookup").orderBy(
        F.col("category_name_id")).collect()
    assert [(r.category_name, r.category_name_id) for r in rows] == [
        ("Books ", 2), ("Kids'  Jackets", 3), ("Tents & Shelters", 4)]
