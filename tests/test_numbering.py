"""Dense numbering against a brute-force sort, across buckets and partitionings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starfreight.operators.numbering import dense_number, first_seen_members


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_number_matches_sorted_positions(spark, partitions):
    rng = random.Random(partitions)
    values = rng.sample(range(0, 5_000_000), 3000) + [0, 2**40 + 17, 2**21, 2**21 + 1]
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(partitions)
    got = {r.v: r.k for r in dense_number(df, "v", "k").collect()}
    expected = {v: i + 1 for i, v in enumerate(sorted(values))}
    assert got == expected


def test_dense_number_start_offset(spark):
    df = spark.createDataFrame([(5,), (1,), (9,)], "v bigint")
    got = sorted((r.v, r.k) for r in dense_number(df, "v", "k", start=100).collect())
    assert got == [(1, 101), (5, 102), (9, 103)]


def test_first_seen_members_null_equals_null_and_text_exact(spark):
    # Made-up lines: repeated tuples, nulls and a trailing space.
    rows = [(4, "a", None), (2, "b ", "x"), (3, "a", None), (1, "b", "x"), (5, "b ", "x"),
            (6, None, None)]
    df = spark.createDataFrame(rows, "line_no bigint, p string, q string")
    got = sorted((r.key, r.p, r.q, r._first) for r in
                 first_seen_members(df, ["p", "q"], "key").collect())
    assert got == [(1, "b", "x", 1), (2, "b ", "x", 2), (3, "a", None, 3), (4, None, None, 6)]


def test_keys_do_not_depend_on_split_size(spark):
    rows = [(i, f"c{i % 37}", (i * 7) % 11) for i in range(1, 2000)]
    df = spark.createDataFrame(rows, "line_no bigint, c string, n int")
    one = {(r.c, r.n): r.key for r in first_seen_members(df.coalesce(1), ["c", "n"], "key").collect()}
    many = {(r.c, r.n): r.key for r in
            first_seen_members(df.repartition(13, F.col("n")), ["c", "n"], "key").collect()}
    assert one == many and sorted(one.values()) == list(range(1, len(one) + 1))
