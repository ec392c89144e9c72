"""Merges into a shared star: new files only, at the same time, checked before they show."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

from starfreight import jobs, schemas
from starfreight.plans.shared_star import BATCHES, KEYED_LINES, SET_ASIDE, RulesBroken, SharedStar, merge_new_files
from starfreight.sources.commit_log import CommitLog
from starfreight.sources.raw_csv import ORDER_HEADERS
from starfreight.sources.tables import read_table


@pytest.fixture(scope="module")
def source(spark, data_root):
    """Few lines, the lookups, and the star of a full refresh to compare with."""
    folder = f"{data_root}/sf0.001"
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    raw = read_table(spark, folder, "order_lines").where("line_no <= 400").drop(*schemas.DROPPED_COLUMNS).cache()
    return raw, *[read_table(spark, folder, name) for name in ("category_lookup", "region_lookup")]


def write_export(path, raw, low, high):
    """Lines of the export as a ';'-separated file; its personal columns are left empty."""
    names = [h[0] for h in ORDER_HEADERS.values()]
    rows = raw.where(F.col("line_no").between(low, high)).orderBy("line_no").toPandas()
    table = {h: rows[c] if c in rows else "" for c, h in zip(ORDER_HEADERS, names)}
    type(rows)(table).to_csv(path, sep=";", index=False, columns=names)


def test_merges_open_new_files_alone_and_equal_one_load(spark, source, tmp_path):
    raw, *lookups = source
    (tmp_path / "in").mkdir()
    star, whole = SharedStar(spark, str(tmp_path / "star")), SharedStar(spark, str(tmp_path / "whole"))
    write_export(tmp_path / "in/1.csv", raw, 1, 100)
    assert merge_new_files(star, str(tmp_path / "in"), *lookups) == 1
    first = {name: set(map(tuple, df.collect())) for name, df in star.tables().items() if name.startswith(("dim", "fact"))}
    # The file that was taken can no longer be read, so a merge that opened it would fail.
    stamp = os.stat(tmp_path / "in/1.csv")
    (tmp_path / "in/1.csv").write_text("no longer an export")
    os.utime(tmp_path / "in/1.csv", (stamp.st_atime, stamp.st_mtime))
    write_export(tmp_path / "in/2.csv", raw, 101, 250)
    write_export(tmp_path / "in/3.csv", raw, 251, 400)
    assert merge_new_files(star, str(tmp_path / "in"), *lookups) == 2
    assert merge_new_files(star, str(tmp_path / "in"), *lookups) is None
    assert whole.merge(["all"], lambda _: raw, *lookups) == 1
    got, want = star.tables(), whole.tables()
    for name in first:
        rows = set(map(tuple, got[name].collect()))
        assert first[name] <= rows and rows == set(map(tuple, want[name].collect())), name
        assert got[name].columns == list(schemas.STAR_SCHEMAS[name].names)
    assert got[KEYED_LINES].count() + got[SET_ASIDE].count() == 400


def test_merges_at_the_same_time_lose_and_double_nothing(spark, source, tmp_path):
    raw, *lookups = source
    root, ready = str(tmp_path / "star"), threading.Barrier(3)

    def run(part):
        def read(_):
            ready.wait(60)  # All have seen the same star before any of them goes on.
            return raw.where(F.col("line_no") % 3 == part)
        SharedStar(spark, root).merge([f"part {part}"], read, *lookups)

    runs = [threading.Thread(target=run, args=(part,)) for part in range(3)]
    for r in runs:
        r.start()
    for r in runs:
        r.join()
    star = SharedStar(spark, root)
    whole = SharedStar(spark, str(tmp_path / "whole"))
    whole.merge(["all"], lambda _: raw, *lookups)
    got, want = star.tables(), whole.tables()
    assert star.log.latest() == 3 and {r.name for r in got[BATCHES].collect()} == {"part 0", "part 1", "part 2"}
    for name, key in (("dim_customer", "customer_key"), ("dim_date", "date_id"), ("dim_product", "product_key"), ("fact_sales", "sales_fact_id")):
        keys = sorted(r[0] for r in got[name].select(key).collect())
        assert keys == list(range(1, want[name].count() + 1))
    measures = ["sales_value", "customer_id", "product_id"]
    assert sorted(map(str, got["fact_sales"].select(measures).collect())) == sorted(map(str, want["fact_sales"].select(measures).collect()))
    # A batch that is merged again after a stop adds nothing.
    assert star.merge(["part 1"], lambda _: pytest.fail("read again"), *lookups) is None


def test_a_broken_rule_is_never_published(spark, source, tmp_path):
    raw, categories, regions = source
    star = SharedStar(spark, str(tmp_path / "star"))
    star.merge(["a"], lambda _: raw.where("line_no <= 50"), categories, regions)
    for lookup in (categories.unionByName(categories.limit(1)), categories.withColumn("category_name_id", F.lit(1).cast("long"))):
        with pytest.raises(RulesBroken):
            star.merge(["b"], lambda _: raw.where("line_no > 50"), lookup, regions)
    assert star.log.latest() == 1 and star.taken() == {"a"}
    assert star.merge(["b"], lambda _: raw.where("line_no > 50"), categories, regions) == 2


def test_files_stay_few_and_readers_keep_theirs(spark, source, tmp_path):
    raw, *lookups = source
    star = SharedStar(spark, str(tmp_path / "star"))
    star.merge(["0"], lambda _: raw.where("line_no <= 20"), *lookups)
    with star.reading() as tables:
        for k in range(1, 7):
            star.merge([str(k)], lambda _, k=k: raw.where(F.col("line_no").between(20 * k + 1, 20 * k + 20)), *lookups)
            star.tidy()
        assert tables["fact_sales"].count() <= 20
        held = len(list((tmp_path / "star/data").rglob("part-*")))
    star.tidy()
    left = len(list((tmp_path / "star/data").rglob("part-*")))
    parts = star.log.read(7)["parts"]
    assert left < held and max(map(len, parts.values())) <= 3
    assert star.tables()["fact_sales"].count() + star.tables()[SET_ASIDE].count() == 140
    # Another session's files are not for this one to remove.
    assert SharedStar(spark, str(tmp_path / "star")).tidy() == []


def test_only_one_writer_makes_a_commit(spark, tmp_path):
    log, won = CommitLog(spark, str(tmp_path)), []
    writers = [threading.Thread(target=lambda k=k: log.commit(1, {"by": k}) and won.append(k)) for k in range(8)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    assert log.latest() == 1 and [log.read(1)["by"]] == won
    with log.lease(1, seconds=-1):
        assert log.leased() == set()
