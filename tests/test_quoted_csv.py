"""Quoted CSV files cut into many splits: the same records as a plain CSV parser."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest

from starfreight.sources.quoted_csv import read_order_files, read_records
from starfreight.sources.raw_csv import NAMED_HEADERS, ORDER_HEADERS


@pytest.fixture
def small_splits(spark):
    """Splits of 200 bytes, each read in batches of seven lines."""
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    settings = {"spark.sql.files.maxPartitionBytes": "200b", "spark.sql.files.openCostInBytes": "1b",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def plain_rows(text: str) -> list[list[str]]:
    return [r for r in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""), delimiter=";") if r]


def written(draw: random.Random, records: int, end: str) -> str:
    """Made-up records whose fields hold separators, quotes and line breaks, some of them over many splits."""
    out = io.StringIO(newline="")
    writer = csv.writer(out, delimiter=";", lineterminator=end)
    writer.writerow(["a", 'head\n"er', "c"])
    for k in range(records):
        parts = ["x", " ", ";", '"', "\n", "\r\n", "é", "\n\n"]
        text = "".join(draw.choices(parts, k=draw.choice([0, 1, 5, 20])))
        writer.writerow([k, text if k % 40 else text + "long\n" * 150, draw.choice(["", "z"])])
        if draw.random() < 0.1:
            out.write(end)
    return out.getvalue()


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_equal_a_serial_parser(small_splits, tmp_path, end):
    draw, want = random.Random(7), {}
    for k in range(3):
        text = "\ufeff" * (k % 2) + written(draw, 150, end)
        text = text.removesuffix(end) if k else text
        (tmp_path / f"{k}.csv").write_text(text, encoding="utf-8", newline="")
        want[f"{k}.csv"] = plain_rows(text)
    records, headers = read_records(small_splits, [str(tmp_path)])
    assert records.select("file").rdd.getNumPartitions() > 20
    got = {name: [] for name in want}
    for r in records.orderBy("file", "record").collect():
        rows = got[r.file.rsplit("/", 1)[1]]
        assert r.record == len(rows)
        rows += [next(csv.reader(io.StringIO(r.text, newline=""), delimiter=";"))]
    assert got == {name: rows[1:] for name, rows in want.items()}
    assert {plain_rows(h.header)[0][1] for h in headers.collect()} == {'head\n"er'}


def test_odd_files(small_splits, tmp_path):
    texts = {"empty": "", "blank": "\n\r\n\n", "header": "a;b", "open": 'a;b\n1;"never\nclosed\n' + "x;y\n" * 200, "after": 'a;b\n"x" ;y\n'}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    records, headers = read_records(small_splits, [str(tmp_path)])
    got = {}
    for r in records.collect():
        got.setdefault(r.file.rsplit("/", 1)[1], []).append(r.text)
    assert got == {"open": [texts["open"][4:-1]], "after": ['"x" ;y']}
    assert {h.file.rsplit("/", 1)[1]: h.header for h in headers.collect()}["header"] == "a;b"


def test_order_files_find_their_columns_by_header(small_splits, tmp_path):
    names = [h[0] for h in ORDER_HEADERS.values()]
    for k, order in enumerate((names, names[::-1])):
        row = {"Customer Id": "5", "cust City": '"Bad\n;Ems" x', "Price": "2.5", "order date (DateOrders)": f" {k}"}
        (tmp_path / f"{k}.csv").write_text("\ufeff" + ";".join(order) + "\r\n" + ";".join(row.get(h, "") for h in order) + "\r\n", newline="")
    got = read_order_files(small_splits, [str(tmp_path / "0.csv"), str(tmp_path / "1.csv")]).orderBy("line_no").collect()
    assert [(r.customer_id, r.city, r.price, r.order_ts, r.segment) for r in got] == [(5, "Bad\n;Ems x", 2.5, f" {k}", "") for k in (0, 1)]
    assert "customer_email" not in got[0]
    (tmp_path / "2.csv").write_text(";".join(sorted(NAMED_HEADERS - {"Latitude"})))
    with pytest.raises(ValueError, match="2.csv lacks the headers Latitude"):
        read_order_files(small_splits, [str(tmp_path / "2.csv")])


def test_records_of_one_file_stay_in_many_tasks(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(";".join(names[0] for names in ORDER_HEADERS.values()) + "\n" + (";" * (len(ORDER_HEADERS) - 1) + "\n") * 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = read_order_files(spark, [str(path)])
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert lines.count() == 50 and not re.search(r"Exchange hashpartitioning\(file#\d+, \d+\)", plan)
