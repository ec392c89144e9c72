"""Dense 1..n numbering in the order of a unique column, without one big partition.

``row_number()`` over an unpartitioned window moves every row to a single
task.  Instead, rows are cut into buckets of consecutive order values
(``value >> BUCKET_BITS``); each bucket is numbered on its own, and a bucket's
starting offset is the running total of the sizes of all earlier buckets.
Only the small table of bucket sizes passes through one partition, and since
the order column is unique a bucket never holds more than 2**BUCKET_BITS rows,
so no task can be swamped by a hot value.  That small table is sent to every task,
so the rows themselves are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 18


def dense_number(
    df: DataFrame, order_col: str, name: str, start: F.Column | int = 0, counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, 2, ... in ascending ``order_col``.

    ``order_col`` must be a unique, non-null integral column.  ``start`` may be
    a literal or a column that is constant over ``df`` (for example the
    previous maximum key as a scalar subquery).  ``counted``, if given, has the
    same values of ``order_col`` and is cheaper to read than ``df``.
    """
    bucket = F.shiftright(F.col(order_col), BUCKET_BITS)
    keyed = df.withColumn("_bucket", bucket)
    counted = keyed if counted is None else counted.withColumn("_bucket", bucket)
    sizes = counted.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(order_col)
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (start_col + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )


def first_seen_members(
    lines: DataFrame, grain: list[str], key: str, order_col: str = "line_no",
    start: F.Column | int = 0,
) -> DataFrame:
    """Distinct ``grain`` tuples numbered by the first line that carries them.

    Grouping treats null as equal to null and compares text exactly.  The
    grouping runs as a partial aggregate before the shuffle, so a tuple held
    by a large share of all lines collapses to one row per task early.
    Returns ``key``, the grain columns and ``_first`` (the smallest order value).
    """
    groups = lines.groupBy(*grain).agg(F.min(order_col).alias("_first"))
    return dense_number(groups, "_first", key, start).select(key, *grain, "_first")


def dense_number_composite(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Dense 1..n numbering by several columns whose first is integral and holds few rows for each value.

    Rows are numbered within their first value, after the rows of all smaller ones.  So
    they are shuffled by that value alone, or not at all if a join on it went before.
    """
    first = order_cols[0]
    # Both uses of the sizes skip missing buckets, as the join on them does; then they share one count.
    sizes = df.groupBy(first).agg(F.count(F.lit(1)).alias("_size")).withColumn(
        "_bucket", F.shiftright(first, BUCKET_BITS)).where("_bucket IS NOT NULL")
    buckets = sizes.groupBy("_bucket").agg(F.sum("_size").alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy("_bucket").orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.join(F.broadcast(offsets), "_bucket").select(
        first, (F.col("_offset") + F.coalesce(F.sum("_size").over(smaller), F.lit(0))).alias("_before"))
    within = Window.partitionBy(first).orderBy(*order_cols[1:])
    return df.join(before, first).withColumn(name, F.col("_before") + F.row_number().over(within)).drop("_before")


def total_before(df: DataFrame, value: str, name: str, order: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in the ascending ``order``.

    Rows are sorted across the cluster; a task adds up its own stretch, and only the
    sums of whole stretches pass through one task.  ``order`` must be unique.
    """
    placed = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("_part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(offsets, "_part").withColumn(
        name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_part", "_offset")
