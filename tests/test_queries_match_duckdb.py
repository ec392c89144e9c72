"""Every job with a DuckDB statement gives the same rows as DuckDB.

Run over the sf0.01 tables and over the small tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows, duckdb_result
from starfreight import duckdb_sql, jobs

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
def test_job_matches_duckdb(spark, data_root, dataset, name):
    source = f"{data_root}/{dataset}"
    if not os.path.isdir(source):
        pytest.skip(f"no {dataset} tables")
    got = getattr(jobs, name)(spark, source)
    assert_same_rows(got, duckdb_result(source, duckdb_sql.QUERIES[name]))
