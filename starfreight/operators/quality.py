"""Data-quality reports over the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfreight.functions.parsing import MISSING_TOKENS, parse_number, parse_timestamp
from starfreight.operators.clean import MEASURE_COLUMNS, TIMESTAMP_COLUMNS


def unpivot_counts(row: DataFrame, names: list[str], prefixes: list[str],
                   key: str = "column_name") -> DataFrame:
    """Turn one row of ``<prefix>_<name>`` counts into one row per name."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias(key), *[F.col(f"{p}_{n}").alias(p) for p in prefixes])
        for n in names
    ])).alias("_r")
    return row.select(stacked).select(
        F.col(f"_r.{key}").alias(key), *[F.col(f"_r.{p}").cast("long").alias(p) for p in prefixes]
    )


RAW_COLUMNS = (*TIMESTAMP_COLUMNS, *MEASURE_COLUMNS)


def raw_quality_report(raw: DataFrame) -> DataFrame:
    """Per date or measure column: rows, missing values and unparseable values.

    One pass over the export computes every count.
    """
    parsers = {c: parse_timestamp for c in TIMESTAMP_COLUMNS}
    parsers.update({c: parse_number for c in MEASURE_COLUMNS})
    aggs = []
    for name, parse in parsers.items():
        c = F.col(name)
        missing = c.isNull() | c.isin(*MISSING_TOKENS)
        aggs += [
            F.count(F.lit(1)).alias(f"rows_{name}"),
            F.count_if(missing).alias(f"missing_{name}"),
            F.count_if(~missing & parse(c).isNull()).alias(f"invalid_{name}"),
        ]
    return unpivot_counts(raw.agg(*aggs), list(parsers), ["rows", "missing", "invalid"])


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every table: (table_name, column_name, nulls).

    Each table is read once, with one conditional count per column.
    """
    parts = []
    for name, df in tables.items():
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in df.columns])
        parts.append(
            unpivot_counts(row, df.columns, ["nulls"]).select(
                F.lit(name).alias("table_name"), "column_name", "nulls")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
