"""Parsing of exported text, including odd values made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starfreight.functions.calendar import month_label, ntz_literal, order_month
from starfreight.functions.parsing import (
    null_if_missing, parse_date_strict, parse_number, parse_timestamp,
)

TIMESTAMPS = [
    ("3/2/2015 10:30", dt.datetime(2015, 3, 2, 10, 30)),
    ("03/02/2015 01:05", dt.datetime(2015, 3, 2, 1, 5)),
    ("1/1/2015 0:00:59", dt.datetime(2015, 1, 1, 0, 0, 59)),
    ("12/31/2017", dt.datetime(2017, 12, 31)),
    ("2016-03-07 23:59:00", dt.datetime(2016, 3, 7, 23, 59)),
    ("2016-3-7", dt.datetime(2016, 3, 7)),
    ("2/29/2016 12:00", dt.datetime(2016, 2, 29, 12, 0)),
    ("2/29/2015 12:00", None),
    ("2016-13-40 10:00:00", None),
    ("00/00/0000 0:00", None),
    ("1/1/2015 24:00", None),
    ("1/1/2015 0:00:60", None), ("1/1/2015 0:60", None), ("1/1/0000 0:00", None), ("3/2/2015 10:30\n", None),
    ("2016-03-07 10:00", None),
    (" 3/2/2015 10:30", None),
    ("3/2/2015 10:30 ", None),
    ("bad", None), ("TBD", None), ("#######", None), ("", None), ("NaN", None), (None, None),
]

NUMBERS = [
    ("12", 12.0), ("-3.5", -3.5), ("+0.25", 0.25), (".5", 0.5), ("7.", 7.0), ("-0.00", 0.0),
    ("12,50", None), ("NaN", None), ("nan", None), ("1d", None), ("2f", None), ("abc", None),
    ("3 days", None), ("-", None), ("1e5", None), ("", None), ("Infinity", None), ("12\n", None), (None, None),
]


@pytest.mark.parametrize("text,expected", TIMESTAMPS)
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_timestamp("s").alias("t")).first().t == expected


@pytest.mark.parametrize("text,expected", NUMBERS)
def test_parse_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_number("s").alias("v")).first().v == expected


def test_missing_tokens_become_null_and_other_text_is_kept(spark):
    values = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "#NA",
              "<NA>", "na", " NA", "Books ", "Café"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(null_if_missing("s").alias("v")).collect()]
    assert got == [None] * 12 + ["na", " NA", "Books ", "Café"]


def test_strict_date_accepts_unpadded_and_rejects_impossible(spark):
    ok = spark.createDataFrame([("2016-3-7",), ("2016-03-07",)], "s string")
    assert [r.d for r in ok.select(parse_date_strict("s").alias("d")).collect()] == [
        dt.date(2016, 3, 7), dt.date(2016, 3, 7)]
    bad = spark.createDataFrame([("2015-13-01",)], "s string")
    with pytest.raises(Exception):
        bad.select(parse_date_strict("s")).collect()


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    # 2:30 on 8 March 2015 does not exist in New York; it must still parse.
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("3/8/2015 2:30",)], "s string")
        got = df.select(parse_timestamp("s").alias("t"),
                        F.hour(parse_timestamp("s")).alias("h"),
                        order_month(parse_timestamp("s")).alias("m"),
                        month_label(F.to_date(parse_timestamp("s"))).alias("label")).first()
        assert got.t == dt.datetime(2015, 3, 8, 2, 30)
        assert (got.h, got.m, got.label) == (2, "2015-03", "Mar 2015")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_cutoff_literal_is_not_shifted_by_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(ntz_literal(dt.datetime(2017, 7, 1)).alias("t")).first().t
        assert got == dt.datetime(2017, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_the_text_of_a_timestamp_is_split_once(spark):
    parsed = spark.range(3).select(F.concat(F.lit("1/2/2015 3:4"), F.col("id").cast("string")).alias("t")).select(parse_timestamp("t"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    code = parsed._jdf.queryExecution().explainString(mode)
    assert 1 <= code.count(".split(") <= 2
