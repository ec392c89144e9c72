"""A customer holding a third of all lines: keys stay dense, every line is one
fact, and only small tables pass through a single partition."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from starfreight.operators.clean import surviving_lines
from starfreight.operators.dimensions import data_dimension
from starfreight.operators import facts
from starfreight.operators.facts import number_lines
from starfreight.operators.joins import common_values, lookup_common_key, lookup_key
from starfreight.plans.star import Workspace, current_staging, read_star, transform


def _hot_lines(spark, source):
    lines = current_staging(spark, source)
    hot = (F.col("line_no") % 3) == 0
    # Every third line is moved to one made-up customer, with its state kept.
    return lines.withColumn("customer_id", F.when(hot, F.lit(424242)).otherwise(F.col("customer_id"))) \
        .withColumn("segment", F.when(hot, F.lit("Retail")).otherwise(F.col("segment")))


def test_hot_customer_keeps_keys_dense_and_lines_whole(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    lines = _hot_lines(spark, source)
    ws = Workspace(spark, source, str(tmp_path / "ws"))
    star = read_star(ws, transform(ws, lines))
    alive = surviving_lines(lines)
    assert star["fact_sales"].count() == alive.count()
    keys = [r[0] for r in star["dim_customer"].select("customer_key").orderBy("customer_key").collect()]
    assert keys == list(range(1, len(keys) + 1))
    hot_facts = star["fact_sales"].where(F.col("customer_id") == 424242).count()
    assert hot_facts == alive.where(F.col("customer_id") == 424242).count() > 0
    assert star["fact_sales"].where(F.col("customer_key").isNull()).count() == 0
    ids = star["fact_sales"].agg(F.min("sales_fact_id"), F.max("sales_fact_id"),
                                 F.countDistinct("sales_fact_id")).first()
    assert tuple(ids) == (1, alive.count(), alive.count())


def test_single_partition_exchanges_only_over_bucket_sizes(spark, data_root):
    source = f"{data_root}/sf0.001"
    lines = surviving_lines(current_staging(spark, source))
    numbered = {"lines": number_lines(lines), **{n: data_dimension(lines, n) for n in ("dim_customer", "dim_date")}}
    for name, table in numbered.items():
        plan = table._jdf.queryExecution().executedPlan().toString().split("\n")
        singles = [i for i, line in enumerate(plan) if "Exchange SinglePartition" in line]
        assert singles, name
        for i in singles:
            below = "\n".join(plan[i + 1:i + 4])
            assert "keys=[_bucket" in below, (name, below)


def test_rows_of_one_common_value_are_spread_over_all_tasks(spark):
    # Made-up rows: half belong to one member and a tenth to the member without a name.
    rows = spark.range(40_000).select(
        F.col("id").alias("row"), F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") % 10 != 1, F.col("id").cast("string")).alias("name"))
    members = rows.select(F.col("name").alias("member")).distinct().withColumn("key", F.xxhash64("member"))
    common = common_values(rows, ["name"])
    assert len(common) == 2
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = lookup_common_key(rows, members, [("name", "member")], "key", "row", common)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 16 and max(sizes) < 1.3 * statistics.median(sizes)
        plain = lookup_key(rows, members, [("name", "member")], "key")
        assert found.columns == plain.columns and found.exceptAll(plain).isEmpty() and found.count() == 40_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_large_dimensions_give_the_same_facts(spark, data_root, tmp_path, monkeypatch):
    source = f"{data_root}/sf0.001"
    lines = _hot_lines(spark, source)
    tables = []
    for name, limit in (("small", facts.SMALL_DIMENSION), ("large", 0)):
        monkeypatch.setattr(facts, "SMALL_DIMENSION", limit)
        ws = Workspace(spark, source, str(tmp_path / name))
        tables.append(read_star(ws, transform(ws, lines))["fact_sales"])
    assert tables[0].count() == tables[1].count() and tables[0].exceptAll(tables[1]).isEmpty()
