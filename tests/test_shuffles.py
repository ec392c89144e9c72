"""What is shuffled: lines only as narrow as a step needs them, and no more often than it must."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from starfreight.operators import planning
from starfreight.operators.clean import surviving_lines
from starfreight.operators.dashboard import Dashboard
from starfreight.operators.facts import DAILY_TOTALS, daily_totals, keyed_facts
from starfreight.operators.numbering import dense_number_composite
from starfreight.plans.star import current_staging, current_star, dated_star
from starfreight.sources.tables import read_table


def _shuffled(table) -> list[str]:
    """What each shuffle of ``table`` reads: the plan line right below it."""
    plan = table._jdf.queryExecution().executedPlan().toString().split("\n")
    return [plan[k + 1] for k, line in enumerate(plan) if "Exchange hashpartitioning" in line]


@pytest.fixture(scope="module")
def source(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_text_of_lines_is_not_shuffled_for_their_keys(spark, source):
    star, lines = current_star(spark, source), surviving_lines(current_staging(spark, source))
    keyed = keyed_facts(lines, *[star[f"dim_{name}"] for name in ("date", "customer", "product", "shipping_mode")],
                        read_table(spark, source, "category_lookup"), read_table(spark, source, "region_lookup"))
    shuffled = _shuffled(keyed)
    assert shuffled and not [line for line in shuffled if "city#" in line or "department#" in line]


def test_lines_are_not_shuffled_for_totals_per_day(spark, source):
    star = current_star(spark, source)
    days = star["dim_date"].hint("merge")
    assert not [line for line in _shuffled(daily_totals(star["_keyed_lines"], days)) if "Scan parquet" in line or "Filter" in line and "sales#" in line]


def test_dashboard_of_dated_lines_reads_totals_per_day(spark, source):
    lines = surviving_lines(current_staging(spark, source))
    star = dated_star(lines)
    facts = {name: table for name, table in star.items() if name != DAILY_TOTALS}
    assert DAILY_TOTALS in star and star[DAILY_TOTALS].count() == lines.select(F.to_date("order_ts")).distinct().count()
    for found, expected in zip(Dashboard(star).summary_kpis().first(), Dashboard(facts).summary_kpis().first()):
        assert found == pytest.approx(expected)


def test_dated_lines_are_not_shuffled_to_find_their_date(spark, source):
    lines = surviving_lines(current_staging(spark, source))
    # With many lines, Spark takes their dates for a large table too.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = dated_star(lines)["fact_sales"]._jdf.queryExecution().executedPlan().toString().split("\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [line for line in plan if "Exchange hashpartitioning" in line and "order_ts#" in line]


def test_numbering_shuffles_joined_keys_once_to_count_them(spark):
    keys, texts = (spark.createDataFrame([(k * 2**17, k) for k in range(500)], f"a long, {c} long") for c in "bc")
    numbered = dense_number_composite(keys.join(texts.hint("merge"), "a"), ["a", "b"], "n")
    assert [r.n for r in numbered.orderBy("a").collect()] == list(range(1, 501))
    numbered.collect()
    plan = numbered._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].split("\n")
    # Each side of the join is shuffled once with its columns, and once as keys alone.
    assert len([line for line in plan if "- Exchange hashpartitioning(a#" in line]) == 4


def test_rows_that_a_join_left_together_are_numbered_in_place(spark):
    rows = [(k * 37 % 101 * 2**17, k % 7, f"t{k}") for k in range(500)]
    df = spark.createDataFrame(rows, "a long, b int, text string").repartition(8, "a")
    numbered = dense_number_composite(df, ["a", "b", "text"], "n")
    assert len([line for line in _shuffled(numbered) if "text#" in line]) == 0
    assert [tuple(r)[:3] for r in numbered.orderBy("n").collect()] == sorted(rows)
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 501))


def test_cube_counts_orders_once_and_in_many_tasks(spark, monkeypatch):
    # Made-up lines, some without a region or an order.
    rows = [(f"2017-0{k % 3 + 1}", None if k % 5 == 0 else f"r{k % 2}", f"c{k % 4}", "m", None if k % 11 == 0 else k // 3, k % 13, 1.0, 1.0, False)
            for k in range(300)]
    lines = spark.createDataFrame(rows, "order_month string, region string, category_name string, shipping_mode string, order_id long, "
                                        "customer_id long, sales double, profit double, is_late boolean")
    monkeypatch.setattr(planning, "CUBE_ROWS", 20)
    cube = planning.sales_cube(lines)
    assert cube._jdf.queryExecution().executedPlan().toString().count("Expand") == 1
    expected = Counter()
    for by in product((True, False), repeat=4):
        for *levels, order in {(*[v if on else None for on, v in zip(by, r)], r[4]) for r in rows if r[4] is not None}:
            expected[(*by, *levels)] += 1
    assert {tuple(r)[:8]: r.orders for r in cube.collect() if r.orders} == expected
