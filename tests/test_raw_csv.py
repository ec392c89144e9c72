"""The CSV export reader keeps file order across files and splits."""

from __future__ import annotations

import pytest

from starfreight.sources.raw_csv import NAMED_HEADERS, engine_name, read_order_line_csv

HEADER = ["Order Id", "Extra Column", "Sales", *sorted(NAMED_HEADERS - {"Sales"})]


def _text(rows: list[list[str]], header: list[str] = HEADER) -> str:
    filled = [header] + [row + ["1"] * (len(header) - len(row)) for row in rows]
    return "\ufeff" + "\n".join(";".join(row) for row in filled) + "\n"


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    # Made-up export rows; each carries its expected position in its order id.
    folder = tmp_path / "export"
    folder.mkdir()
    n = 0
    for part in ("a", "b"):
        rows = []
        for _ in range(400):
            n += 1
            rows.append([str(n), "x", f"{n}.5"])
        (folder / f"{part}.csv").write_text(_text(rows), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
        df = read_order_line_csv(spark, str(folder))
        got = [(r.line_no, r.order_id, r.sales) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [g[0] for g in got] == list(range(1, 801))
    assert all(line == oid for line, oid, _ in got)
    assert got[0][2] == "1.5"
    assert "extra_column" in df.columns and "customer_email" not in df.columns


def test_an_absent_header_stops_the_read(spark, tmp_path):
    (tmp_path / "export.csv").write_text(_text([["1"]], [h for h in HEADER if h != "Latitude"]), encoding="utf-8")
    with pytest.raises(ValueError, match="Latitude"):
        read_order_line_csv(spark, str(tmp_path / "export.csv"))


def test_quoted_line_breaks_stay_in_their_row(spark, tmp_path):
    # Made-up rows; the first has a line break and a separator in a quoted field.
    (tmp_path / "export.csv").write_text(_text([["1", '"a;b\nc"', "2.5"], ["2", "x", "3.5"]]), encoding="utf-8")
    rows = read_order_line_csv(spark, str(tmp_path / "export.csv"), multi_line=True).orderBy("line_no").collect()
    assert [(r.line_no, r.order_id, r.extra_column, r.sales) for r in rows] == [(1, 1, "a;b\nc", "2.5"), (2, 2, "x", "3.5")]


def test_header_names():
    assert engine_name("﻿order date (DateOrders)") == "order_ts"
    assert engine_name("Order Item Discount Rate") == "discount_rate"
    assert engine_name("Some New Field") == "some_new_field"
