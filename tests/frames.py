"""Comparison of Spark results with DuckDB results, row order ignored."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

INPUT_TABLES = (
    "order_lines", "category_lookup", "region_lookup", "ship_mode_lookup",
    "load_date", "load_sales", "load_profit", "load_shipping",
    "lineitem", "orders", "customer", "nation", "part", "supplier", "region",
)


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, bool):
            key.append((1, int(v)))
        elif isinstance(v, (int, float)):
            f = float(v)
            key.append((1, f if f.is_integer() else float(f"{f:.6g}")))
        elif isinstance(v, datetime.date):
            key.append((3, _as_datetime(v).isoformat()))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        return _as_datetime(a) == _as_datetime(b)
    return a == b


def _as_datetime(v: datetime.date) -> datetime.datetime:
    if isinstance(v, datetime.datetime):
        return v
    return datetime.datetime(v.year, v.month, v.day)


def assert_same_rows(spark_df, duck: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Equal multisets of rows, columns by name, floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck.columns), (list(got.columns), list(duck.columns))
    cols = list(got.columns)
    a = sorted(_rows(got, cols), key=_sort_key)
    b = sorted(_rows(duck, cols), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)), f"{ra} != {rb}"
