"""Eight hand-written dirty export rows through the whole pipeline.

The rows, names and numbers are made up for the test; expected values are
worked out by hand.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from starfreight.operators.clean import parse_order_lines
from starfreight.operators.dashboard import Dashboard
from starfreight.operators.quality import null_counts
from starfreight.plans import star as star_plan
from starfreight.sources.raw_csv import read_order_line_csv

USED = [
    "order date (DateOrders)", "shipping date (DateOrders)", "Days for shipping (real)",
    "Days for shipment (scheduled)", "Sales", "Order Profit Per Order", "Customer Id",
    "Segment", "cust City", "order State", "cust Country", "Category Name", "Product Id",
    "Department", "Price", "Shipping Mode", "Order Region",
]
DROPPED = [
    "Customer Email", "Customer Password", "Customer Street", "Product Image",
    "Product Description", "Latitude", "Longitude", "Order Item Cardprod Id",
    "Order Item Id", "Product Card Id", "Order Customer Id",
]
FILLER = ["x@example.test", "XXXX", "1 Test Road", "img.jpg", "", "1.5", "2.5", "1", "1", "1", "1"]

# Made-up export rows; the space after 'Books' is deliberate.
ROWS = """\
3/2/2015 10:30;3/7/2015 10:30;5;4;20;4;7;Consumer;CityA;StateX;CountryA;Boots;100;Apparel;20;Standard Class;North
3/1/2015 0:00;3/3/2015 0:00;2;4;4;-1;8;Corporate;CityB;StateY;CountryA;Books ;200;Media;4;Standard Class;Central
3/1/2015 9:15;3/3/2015 9:15;2;1;6;2;7;Consumer;CityA;StateY;CountryA;Books ;200;Media;6;First Class;Central
3/2/2015 10:30;3/6/2015 10:30;4;4;10;3;7;Consumer;CityA;StateX;CountryA;Boots;100;Apparel;20;Standard Class;North
4/5/2015 8:00;4/8/2015 8:00;3;0;20;-2;9;Consumer;;StateX;CountryB;Boots;100;Apparel;20;Same Day;North
4/5/2015 8:00;4/7/2015 8:00;abc;2;1,5;NA;9;Consumer;;StateX;CountryB;Boots;100;Apparel;20;Second Class;North
bad;4/9/2015 8:00;1;1;99;9;10;Consumer;CityC;StateZ;CountryB;Toys;300;Play;99;First Class;South
4/6/2015 8:00;;1;1;99;9;10;Consumer;CityC;StateZ;CountryB;Toys;300;Play;99;First Class;South
"""


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    lines = [";".join(USED + DROPPED)]
    lines += [row + ";" + ";".join(FILLER) for row in ROWS.strip().splitlines()]
    (folder / "export.csv").write_text("﻿" + "\n".join(lines) + "\n", encoding="utf-8")
    raw = read_order_line_csv(spark, str(folder / "export.csv"))
    lines_df = parse_order_lines(raw)
    categories = spark.createDataFrame([("Boots", 1), ("Books ", 2)],
                                       "category_name string, category_name_id bigint")
    regions = spark.createDataFrame([("North", 1), ("Central", 2)],
                                    "order_region_name string, order_region_id bigint")
    ws = star_plan.Workspace(spark, str(folder), str(folder / "workspace"))
    staged = star_plan.read_staging(ws, star_plan.stage(ws, lines_df))
    version = star_plan.transform(ws, staged, categories, regions)
    return {"lines": staged, **star_plan.read_star(ws, version, keyed=True)}


def test_staging_keeps_every_row_in_file_order(star):
    rows = star["lines"].orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 9))
    assert rows[0].order_ts == datetime.datetime(2015, 3, 2, 10, 30)
    assert rows[5].days_real is None and rows[5].sales is None and rows[5].profit is None
    assert rows[6].order_ts is None and rows[7].ship_ts is None
    assert rows[4].city is None and rows[1].category_name == "Books "


def test_facts_match_hand_worked_keys(star):
    got = [
        tuple(r) for r in star["fact_sales"].join(
            star["fact_shipping"].select(
                F.col("shipping_fact_id").alias("sales_fact_id"), "shipping_delay", "is_late"),
            "sales_fact_id",
        ).join(star["fact_profit"].select(
            F.col("profit_fact_id").alias("sales_fact_id"), "profit_value"), "sales_fact_id")
        .select("sales_fact_id", "date_id", "customer_key", "product_key", "shipping_mode_id",
                "order_region_id", "category_name_id", "sales_value", "profit_value",
                "shipping_delay", "is_late")
        .orderBy("sales_fact_id").collect()
    ]
    assert got == [
        (1, 1, 1, 1, 1, 1, 1, 20.0, 4.0, 1.0, True),
        (2, 2, 2, 2, 1, 2, 2, 4.0, -1.0, -2.0, False),
        (3, 3, 3, 3, 2, 2, 2, 6.0, 2.0, 1.0, True),
        (4, 1, 1, 1, 1, 1, 1, 10.0, 3.0, 0.0, False),
        (5, 4, 4, 1, 3, 1, 1, 20.0, -2.0, 3.0, True),
        (6, 4, 4, 1, 4, 1, 1, None, None, None, False),
    ]


def test_dimension_sizes(star):
    sizes = {name: star[name].count() for name in
             ("dim_date", "dim_customer", "dim_product", "dim_shipping_mode", "dim_geography")}
    assert sizes == {"dim_date": 4, "dim_customer": 4, "dim_product": 3,
                     "dim_shipping_mode": 4, "dim_geography": 3}


def test_series_trends_and_kpis(star):
    dash = Dashboard(star)
    trends = {r.metric: (r.n, r.slope, r.intercept) for r in dash.trend_models().collect()}
    assert trends["sales"] == pytest.approx((3, 5.0, 15.0))
    assert trends["profit"] == pytest.approx((3, -1.5, 3.5))
    assert trends["delay"] == pytest.approx((3, 1.75, -0.75))
    sales = dash.forecast("sales").orderBy("step").collect()
    assert [r.step for r in sales] == list(range(3, 11))
    assert sales[0].predicted_sales == pytest.approx(30.0)
    assert sales[-1].predicted_sales == pytest.approx(65.0)
    assert [r.label for r in sales][:2] == ["Mar 2015", "Apr 2015"]
    k = dash.summary_kpis().first()
    assert (k.total_sales, k.total_profit, k.avg_delay, k.total_shipments) == pytest.approx(
        (60.0, 6.0, 0.6, 6))
    assert k.total_sales_prediction == pytest.approx(380.0)
    assert k.total_profit_prediction == pytest.approx(-50.0)
    assert k.total_delay_prediction == pytest.approx(85.0)
    labels = [r.label for r in dash.positioned("sales").orderBy("step").collect()]
    assert labels == ["Mar 2015", "Mar 2015", "Apr 2015"]


def test_null_measures_are_reported(star):
    counts = {(r.table_name, r.column_name): r.nulls for r in null_counts(
        {n: star[n] for n in ("fact_sales", "fact_profit", "fact_shipping")}).collect()}
    assert counts[("fact_sales", "sales_value")] == 1
    assert counts[("fact_profit", "profit_value")] == 1
    assert counts[("fact_shipping", "shipping_delay")] == 1
    assert counts[("fact_sales", "date_id")] == 0


def test_dashboard_record_holds_each_series_in_order(star):
    record = Dashboard(star).payload().first()
    assert record.summary_stats.total_shipments == 6
    assert record.sales_prediction.historical_months == ["Mar 2015", "Mar 2015", "Apr 2015"]
    assert record.sales_prediction.historical_sales == pytest.approx([10.0, 30.0, 20.0])
    assert record.sales_prediction.predicted_months[:2] == ["Mar 2015", "Apr 2015"]
    assert record.sales_prediction.predicted_sales == pytest.approx([30.0, 35.0, 40.0, 45.0, 50.0, 55.0, 60.0, 65.0])
    assert record.shipping_delay_prediction.historical_delay == pytest.approx([-0.5, 0.5, 3.0])


def test_monthly_points_add_up_the_days(star):
    months = [tuple(r)[1] for r in Dashboard(star, grain="month").series("delay").orderBy("full_date").collect()]
    assert months == pytest.approx([0.0, 3.0])
