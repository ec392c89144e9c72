"""Connected components of an edge table, by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starfreight.config import shared_dir

# Rows of a few numbers that one task works on at least, if there are so many.
TASK_ROWS = 100_000


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut."""
    shared_dir(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def gather(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which holds about ``rows`` rows, in no more partitions than they fill.

    Every task leaves files behind for each shuffle after it, and the driver keeps a record
    of it.  Over many passes those of nearly empty tasks would outgrow the data.
    """
    return df.coalesce(1 + rows // TASK_ROWS)


def join_counted(rows: DataFrame, values: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``values`` (unique on ``keys``), where a few keys may hold most rows.

    ``values`` tells in ``count`` how many of the ``total`` rows have its keys.  Those of more
    than a thousandth are at most a thousand; they go to every task, so their rows stay in place.
    """
    heavy = F.broadcast(values.where(F.col(count) * 1000 > total).drop(count))
    light = values.where(F.col(count) * 1000 <= total).drop(count)
    return rows.join(heavy, keys).unionByName(rows.join(heavy, keys, "left_anti").join(light, keys))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: (node, component).

    Every pass links the neighbours of a node to the smallest node among them,
    first the larger neighbours and then the smaller ones, until the edges are
    stars around their smallest nodes.  The number of passes grows with the
    logarithm of the longest path.  Self loops give a component of one node;
    edges with a null end are left out; an empty table gives an empty result.
    """
    both = edges.where("a is not null and b is not null")
    edges = keep(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size, signature = edges.count(), None
    while True:
        edges = gather(edges, size)
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n"))
        large = (join_counted(around.where("b > a"), least, ["a"], "n", 2 * size).select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))))
        large = gather(gather(large, 2 * size).distinct(), 2 * size)
        # Each node now points to smaller nodes or to itself; link those to the smallest.
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        linked = large.join(below, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = keep(gather(gather(linked, 2 * size).distinct(), 2 * size))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == signature:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        size, signature = now[0], now
