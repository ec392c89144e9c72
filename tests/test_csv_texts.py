"""Delivered CSV texts: the same fields as a plain CSV parser, by header, in file order."""

from __future__ import annotations

import csv
import datetime
import io

import pytest
from pyspark.sql import functions as F

from starfreight import jobs
from starfreight.sources.csv_texts import read_order_texts, read_table_texts, read_texts
from starfreight.sources.raw_csv import NAMED_HEADERS, ORDER_HEADERS
from starfreight.sources.tables import read_table

ARRIVED = datetime.datetime(2015, 1, 5)
FILES = "file_no bigint, kind string, file_name string, arrived_ts timestamp_ntz, content string"


def _files(spark, texts: list[str], kind: str = "order_export"):
    return spark.createDataFrame([(n, kind, f"f{n}.csv", ARRIVED, t) for n, t in enumerate(texts, 1)], FILES)


def test_delivered_exports_match_a_plain_parser(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.001", "csv_files").where("kind = 'order_export'")
    expected = []
    for row in files.orderBy("file_no").collect():
        for k, record in enumerate(csv.DictReader(io.StringIO(row.content.lstrip("\ufeff"), newline=""), delimiter=";")):
            expected.append((row.file_no, k, *[next(record[h] for h in names if h in record) for names in ORDER_HEADERS.values()]))
    got = read_texts(files, ";", ORDER_HEADERS, set()).drop("arrived_ts").orderBy("file_no", "position").collect()
    assert [tuple(r) for r in got] == expected and expected


def test_quotes_breaks_blank_lines_and_empty_fields(spark):
    # Made-up texts.
    text = '\ufeffb,"a"\r\n1,"x, ""y""\r\nz"\r\n\r\n,\n" 2 ",""\n'
    rows = read_texts(_files(spark, [text, "a", ""]), ",", {"a": ("a",), "b": ("b",), "c": ("c",)}, set()).orderBy("position").collect()
    assert [(r.a, r.b, r.c) for r in rows] == [('x, "y"\r\nz', "1", None), ("", "", None), ("", " 2 ", None)]


def test_long_texts_need_no_deep_stack(spark):
    text = "a,b\n" + '"' + 'x""\n' * 300_000 + '",' + "y" * 1_000_000 + "\n" + "1,2\n" * 100_000
    rows = read_texts(_files(spark, [text]), ",", {"a": ("a",), "b": ("b",)}, {"a"})
    assert tuple(rows.agg(F.count("*"), F.max(F.length("a")), F.max(F.length("b"))).first()) == (100_001, 900_000, 1_000_000)


def test_an_absent_header_stops_the_read(spark):
    header = ";".join(sorted(NAMED_HEADERS - {"Product Image"}))
    with pytest.raises(ValueError, match="f1.csv lacks the headers Product Image"):
        read_order_texts(_files(spark, [header]))


def test_loader_texts_turn_empty_fields_into_nulls(spark):
    files = _files(spark, ["ID_Profit,ID_Date,Profit_Value\n1,5,-2.5\n2,5,", "Profit_Value,ID_Date,ID_Profit\n7,6,3"], "load_profit")
    rows = read_table_texts(files, "load_profit").orderBy("id_profit").collect()
    assert [tuple(r) for r in rows] == [(1, 5, -2.5), (2, 5, None), (3, 6, 7.0)]


def test_splitting_an_export_file_changes_no_fact(spark, data_root, tmp_path):
    files = read_table(spark, f"{data_root}/sf0.001", "csv_files")
    files = files.where("kind <> 'order_export' or file_no <= 12 + (select min(file_no) from {f} where kind = 'order_export')".format(
        f=f"parquet.`{data_root}/sf0.001/csv_files.parquet`"))
    rows = [r.asDict() for r in files.collect()]
    halved = []
    for r in rows:
        r["file_no"] *= 2
        if r["kind"] == "order_export":
            records = list(csv.reader(io.StringIO(r["content"].lstrip("\ufeff"), newline=""), delimiter=";"))
            middle = 1 + len(records) // 2
            for k, part in enumerate((records[:middle], records[:1] + records[middle:])):
                out = io.StringIO()
                csv.writer(out, delimiter=";", lineterminator="\n").writerows(part)
                halved.append(r | {"file_no": r["file_no"] + k, "file_name": f"{k}-{r['file_name']}", "content": out.getvalue()})
        else:
            halved.append(r)
    results = []
    for name, given in (("whole", rows), ("halved", halved)):
        spark.createDataFrame(given, files.schema).write.parquet(str(tmp_path / name / "csv_files.parquet"))
        results.append(sorted(map(str, jobs.refresh_from_csv_files(spark, str(tmp_path / name)).collect())))
    assert results[0] == results[1] and results[0]


def test_dashboard_of_delivered_files_leaves_refused_facts_out(spark, tmp_path):
    # Made-up loader files; the profit file has a row without its value.
    texts = {"load_date": "ID_Date,Full_Date\n1,2015-3-1\n2,2015-03-02\n3,2015-03-02",
             "load_sales": "ID_Sales,ID_Date,Sales_Value\n1,1,10\n2,2,5\n3,3,7",
             "load_profit": "ID_Profit,ID_Date,Profit_Value\n1,1,1\n2,2,",
             "load_shipping": "ID_Shipping,ID_Date,Shipping_Delay\n1,1,2\n2,2,-1\n3,3,0"}
    spark.createDataFrame([(n, k, k, ARRIVED, t) for n, (k, t) in enumerate(texts.items())], FILES).write.parquet(
        str(tmp_path / "csv_files.parquet"))
    first, second = [sorted(tuple(r) for r in jobs.dashboard_from_csv_files(spark, str(tmp_path)).collect()) for _ in range(2)]
    assert first == second
    assert [r for r in first if r[1] == "actual"] == [
        ("delay", "actual", 0, "Mar 2015", 2.0), ("delay", "actual", 1, "Mar 2015", -0.5),
        ("sales", "actual", 0, "Mar 2015", 10.0), ("sales", "actual", 1, "Mar 2015", 12.0)]
    assert [r[4] for r in first if r[:2] == ("sales", "predicted")] == pytest.approx([14.0 + 2 * k for k in range(8)])
