"""Join helpers: null-safe multi-column lookups, also of keys that very many rows share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values that at least this share of the rows have count as common, so there are few of them.
COMMON_SHARE = 0.01


def common_values(rows: DataFrame, columns: list[str]) -> list[int]:
    """Hashes (``xxhash64``) of the values of ``columns`` that a large share of ``rows`` have.

    They come from a sketch of frequent items, built in one pass and merged like any
    aggregate.  It may count an item too often, by far less than the share asked for.
    """
    most = round(1 / COMMON_SHARE)
    found, count = rows.select(F.xxhash64(*columns).alias("value")).agg(
        F.expr(f"approx_top_k(value, {most}, {most * 40})"), F.count("*")).first()
    return [item["item"] for item in found if item["count"] >= COMMON_SHARE * count]


def lookup_common_key(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], key: str,
                      row_id: str, common: list[int]) -> DataFrame:
    """``lookup_key``, null-safe, where many rows of ``left`` share the values in ``common``.

    The few members with common values go to every task.  Rows that find theirs there are
    dealt by ``row_id`` in the join with all members, so no task gets all rows of one value.
    """
    if not common:
        return lookup_key(left, right, on, key)
    value, member = F.xxhash64(*[a for a, _ in on]), F.xxhash64(*[b for _, b in on])
    few = right.where(member.isin(common)).withColumnRenamed(key, "_common")
    found = lookup_key(left, F.broadcast(few), on, "_common").withColumn(
        "_place", F.when(F.col("_common").isNull(), value).otherwise(F.xxhash64(row_id)))
    return lookup_key(found, right.withColumn("_place", member), [("_place", "_place"), *on], key).withColumn(
        key, F.coalesce("_common", key)).drop("_common", "_place")


def lookup_key(
    left: DataFrame, right: DataFrame, on: list[tuple[str, str]], key: str,
    null_safe: bool = True,
) -> DataFrame:
    """Left join that adds ``right[key]`` to ``left`` where ``on`` columns match.

    ``on`` pairs a left column with a right column.  With ``null_safe`` a null
    matches a null, as dimension members with null fields must still be found.
    ``right`` must be unique on its ``on`` columns, so every left row stays
    exactly once.  Adaptive execution broadcasts ``right`` if it measures it as small.
    """
    renamed = right.select(
        F.col(key).alias(key), *[F.col(r).alias(f"_r_{i}") for i, (_, r) in enumerate(on)]
    )
    cond = None
    for i, (lcol, _) in enumerate(on):
        c = left[lcol].eqNullSafe(renamed[f"_r_{i}"]) if null_safe else (
            left[lcol] == renamed[f"_r_{i}"]
        )
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{i}" for i in range(len(on))])
