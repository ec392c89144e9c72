"""Shards of bounded size by extendible hashing.

Every row has a string of hash bits.  A shard is named by a prefix of these bits,
and only a shard over the limit is split, on its next bit.  The bits of the key
come first and are followed by those of the row's position, so rows that share a
key, however many, can still be split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from starfreight.llm.components import keep

KEY_BITS, ALL_BITS = 40, 80


def assign_shards(table: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Add shard, depth and shard_bytes to each row.

    ``key`` names the column to hash and ``size`` one with the row's bytes.  shard is
    a string of ``depth`` bits; no shard is a prefix of another, and each holds at
    most ``limit`` bytes unless it is a single row that is larger by itself.  A null
    key is hashed like any other, and a null size counts as 0.  An empty table gives
    an empty result.  Columns of ``table`` named like the added ones are replaced.

    The directory is built on sizes summed by prefix, a few levels at a time, and
    only prefixes over the limit go on to the next levels.
    """
    def bits(value, count: int):
        return F.substring(F.lpad(F.bin(value), 64, "0"), 25, count)

    kept = [c for c in table.columns if c not in ("shard", "depth", "shard_bytes")]
    added = table.withColumns({
        "_bits": F.concat(bits(F.xxhash64(F.col(key)), KEY_BITS),
                          bits(F.xxhash64(F.monotonically_increasing_id()), ALL_BITS - KEY_BITS)),
        "_size": F.coalesce(F.col(size), F.lit(0)).cast("long")})
    rows = keep(added.select(*kept, "_bits", "_size"))
    total, count = rows.agg(F.sum("_size"), F.count("*")).first()
    # The first levels are about as many as an even split needs.
    step = min(KEY_BITS, max(4, math.ceil(math.log2(max(total or 0, 1) / limit + 1)) + 3))
    waiting, done, depth = rows.select("_bits", "_size"), None, 0
    while count:
        last = min(depth + step, ALL_BITS)
        fine = keep(waiting.groupBy(F.substring("_bits", 1, last).alias("prefix"))
                    .agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")))
        levels = fine.select(F.explode(F.sequence(F.lit(depth), F.lit(last))).alias("depth"), "prefix", "bytes", "rows")
        sizes = levels.groupBy("depth", F.expr("substring(prefix, 1, depth)").alias("shard")).agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
        fits = (F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == ALL_BITS)
        # The shortest prefix that fits is the shard; a longer one lies inside it.
        marked = levels.withColumn("shard", F.expr("substring(prefix, 1, depth)")).select("prefix", "depth", "shard").join(
            sizes.where(fits), ["depth", "shard"])
        chosen = keep(marked.groupBy("prefix").agg(F.min_by(F.struct("shard", "depth", "bytes"), "depth").alias("s"))
                      .select("s.*").distinct())
        done = chosen if done is None else done.union(chosen)
        over = keep(sizes.where(~fits & (F.col("depth") == last)).select(F.col("shard").alias("_over")))
        count = over.count()
        waiting = waiting.join(over, F.substring("_bits", 1, last) == F.col("_over"), "left_semi")
        depth, step = last, 8
    if done is None:
        return table.select(*kept).withColumns({"shard": F.lit(""), "depth": F.lit(0), "shard_bytes": F.lit(0).cast("long")})
    depths = [r.depth for r in done.select("depth").distinct().orderBy("depth").collect()]
    # A row belongs to the one shard that is a prefix of its bits.
    found = rows.withColumn("_prefix", F.explode(F.array(*[F.substring("_bits", 1, d) if d else F.lit("") for d in depths]))).join(
        done.select(F.col("shard").alias("_prefix"), F.col("depth").alias("_depth"), F.col("bytes").alias("_bytes")), "_prefix")
    return found.select(*kept, F.col("_prefix").alias("shard"), F.col("_depth").alias("depth"), F.col("_bytes").alias("shard_bytes"))


def write_shards(table: DataFrame, key: str, size: str, limit: int, path: str) -> None:
    """Write ``table`` as Parquet below the new folder ``path``, one sub-folder for each shard."""
    assign_shards(table, key, size, limit).drop("depth", "shard_bytes").repartition("shard").write.partitionBy("shard").parquet(path)
