"""Every report over seven made-up order lines, with results worked out by hand.

The lines hold a repeated line, names that differ by a trailing space, missing names
and measures, an arrival exactly seven days after shipping, and two lines whose dates
do not parse.
"""

from __future__ import annotations

import datetime

import pytest

from starfreight import jobs, schemas
from starfreight.operators.reports import top_customers_by_sales
from starfreight.operators.trend import backtest

LONG = "x" * 256


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


FIELDS = ("line_no", "order_id", "order_item_id", "order_ts", "ship_ts", "ingest_ts", "days_real", "days_scheduled", "sales",
          "profit", "customer_id", "state", "category_name", "product_id", "price", "shipping_mode", "region")
JANUARY, FEBRUARY = ("1/5/2015 0:00", "1/7/2015 0:00"), ("2/1/2015 10:00", "2/2/2015 10:00")
LINES = [
    (1, 1, 11, *JANUARY, at("2015-01-14"), "4", "2", "10", "1", 1, "S1", "Books", 1, 5.0, "Air", "North"),
    (2, 1, 12, *JANUARY, at("2015-01-14 00:00:01"), "2", "2", "20", "-5", 1, "S2", "Books ", 2, 7.0, "Air", "North"),
    (3, 1, 12, *JANUARY, at("2015-01-20"), "2", "2", "20", "-5", 1, "S2", "Books ", 2, 7.0, "Air", "North"),
    (4, 2, 13, *FEBRUARY, at("2015-02-01 10:00"), "NA", "1", "12,50", "3", 2, "S1", None, 1, 6.0, "Sea", None),
    (5, 3, 14, "bad", None, at("2015-02-03"), "1", "1", "99", "9", 9, "S9", "NA", 9, 9.0, "Air", "North"),
    (6, 3, 15, "", "2/3/2015 1:00", at("2015-02-03"), "1", "1", "99", "9", 9, "S9", "Books", 9, 9.0, "Air", "North"),
    (7, 4, 16, "2/1/2015 11:00", "2/2/2015 11:00", at("2015-02-05"), "0", "3", "30", "0", 3, "S3", "Books", 1, 5.0, "Air", "South"),
]
TABLES = {
    "category_lookup": [("Books", 1), ("Toys", 2), (LONG, 3)],
    "region_lookup": [("North", 1), ("West", 2)],
    "ship_mode_lookup": [("Air", 1), ("Rail ", 2)],
    "load_date": [(1, "2015-3-1"), (2, "2015-03-01"), (3, "2015-03-02")],
    "load_sales": [(1, 1, 5.0), (1, 1, 5.0), (2, 2, None), (3, 9, 7.0)],
    "load_profit": [(1, 3, -2.0)],
    "load_shipping": [(1, 2, 4.0), (2, 1, 1.0)],
}


def steps(first: int, start: float, slope: float) -> list[tuple[int, float]]:
    return [(first + k, start + slope * k) for k in range(8)]


EXPECTED = {
    "sales_by_category_month": [
        ("Books", "2015-01", 1, 10.0, 1.0), ("Books ", "2015-01", 2, 40.0, -10.0),
        (None, "2015-02", 1, None, 3.0), ("Books", "2015-02", 1, 30.0, 0.0)],
    "profit_by_region_month": [(1, 2015, 1, 50.0, -9.0, 2), (None, 2015, 2, 30.0, 3.0, 0)],
    "late_rate_by_shipping_mode": [("Air", 4, 1, 0.25, -0.25), ("Sea", 1, 0, 0.0, None)],
    "shipping_delay_by_mode_month": [
        ("Air", "2015-01", 3, 1, 1 / 3, 2 / 3), ("Sea", "2015-02", 1, 0, 0.0, None), ("Air", "2015-02", 1, 0, 0.0, -3.0)],
    "delay_by_region": [("North", 3, 3, 2 / 3, 1 / 3), (None, 1, 0, None, 0.0), ("South", 1, 1, -3.0, 0.0)],
    "loss_making_products": [(2, 2, 40.0, -10.0)],
    "top_customers_by_sales": [(1, 1, 3, 50.0, 0.625), (2, 3, 1, 30.0, 0.375)],
    "sales_by_geography": [
        (1, "North", "C", "S1", 1, 10.0), (2, "North", "C", "S2", 2, 40.0), (3, None, "C", "S1", 1, None), (4, "South", "C", "S3", 1, 30.0)],
    "customer_state_drift": [(1, 2, 3, 2)],
    "product_price_changes": [
        (1, 5.0, at("2015-01-05"), at("2015-02-01 11:00"), 2), (1, 6.0, at("2015-02-01 10:00"), at("2015-02-01 10:00"), 1)],
    "late_arrival_report": [("2015-01", 3, 2, 13), ("2015-02", 2, 0, 2)],
    "duplicate_line_report": [(12, 2, 2, 3, at("2015-01-14 00:00:01"), at("2015-01-20"))],
    "lookup_coverage_report": [
        ("category", "Books ", True, False, 2), ("category", "NA", True, False, 1), ("category", "Toys", False, True, 0),
        ("category", LONG, False, True, 0), ("region", "South", True, False, 1), ("region", "West", False, True, 0),
        ("shipping_mode", "Sea", True, False, 1), ("shipping_mode", "Rail ", False, True, 0)],
    "raw_quality_report": [
        ("order_ts", 7, 1, 1), ("ship_ts", 7, 1, 0), ("days_real", 7, 1, 0), ("days_scheduled", 7, 0, 0),
        ("sales", 7, 0, 1), ("profit", 7, 0, 0)],
    "quarantine_bad_lines": [(5, "both", "bad", None), (6, "order_ts", "", "2/3/2015 1:00")],
    "check_max_length": [
        ("category_lookup", "category_name", 1, 256), ("region_lookup", "order_region_name", 0, 5),
        ("ship_mode_lookup", "shipping_mode_name", 0, 5)],
    "warehouse_daily_series": [
        (datetime.date(2015, 3, 1), 10.0, None, 2.5), (datetime.date(2015, 3, 2), None, -2.0, None)],
    "monthly_sales": [("2015-01", 3, 50.0), ("2015-02", 2, 30.0)],
    "category_sales_forecasts": [(1, *s) for s in steps(2, 50.0, 20.0)],
    "region_sales_forecasts": [(1, *s) for s in steps(1, 50.0, 0.0)],
    "delay_forecast_by_mode": [("Air", *s) for s in steps(2, 2 / 3 - 22 / 3, -11 / 3)],
    "monthly_sales_forecast": [
        (step, f"{month} {2015 + k // 2}", value)
        for k, ((step, value), month) in enumerate(zip(steps(2, 10.0, -20.0), ["Mar", "Apr"] * 4))],
    "forecast_backtest": [],
    "customer_retention": [("2015-01", 0, 1, 1, 1.0, 50.0), ("2015-02", 0, 2, 2, 1.0, 30.0)],
    "products_bought_together": [(1, 2, 1, 3, 1, 1.0)],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("source")
    same = {"segment": "A", "city": "X", "country": "C", "product_card_id": 1, "order_customer_id": 1, "order_item_cardprod_id": 1}
    rows = [same | dict(zip(FIELDS, line)) for line in LINES]
    tables = {"order_lines": [tuple(r.get(f.name) for f in schemas.ORDER_LINES) for r in rows], **TABLES}
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.INPUT_SCHEMAS[name]).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _order(row: tuple) -> list[str]:
    return [f"{v:.6f}" if isinstance(v, float) else str(v) for v in row]


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(spark, source, name):
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, source).collect()), key=_order)
    expected = sorted(EXPECTED[name], key=_order)
    assert len(got) == len(expected)
    for row, right in zip(got, expected):
        assert [v if not isinstance(v, float) else pytest.approx(v) for v in row] == list(right)


def test_shares_of_zero_sales_are_null(spark):
    lines = spark.createDataFrame([(2, 0.0), (1, 0.0)], "customer_id bigint, sales double")
    assert [tuple(r) for r in top_customers_by_sales(lines).collect()] == [(1, 1, 1, 0.0, None), (2, 2, 1, 0.0, None)]


def test_backtest_compares_each_forecast_with_what_followed(spark):
    # On the line y = x but for the last point, which is 10 too high.
    series = spark.createDataFrame([(x, float(x + 10 * (x == 9))) for x in range(10)], "step bigint, value double")
    assert [tuple(r) for r in backtest(series).collect()] == [(2, pytest.approx(1.25))]
