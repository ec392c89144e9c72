"""Near-duplicate documents by fast similarity sketching.

1. Every text becomes its set of word shingles, and the set a sketch of hashed
   bins (``sketch``).  Bands of sketch coordinates that agree propose documents
   as alike.  Equal sets are one class and go on as one document.
2. Proposals are joined into clusters, which are compared on the full sets, so a
   link rests on exact counts.  The members of a cluster are dealt to blocks of
   bounded size, and the first block is compared with all of them.  That links a
   group of copies as a whole; only what stays outside a cluster's largest group
   is then compared with the other members too.
3. Links are joined into components.

A group of copies of any size costs work in proportion to its size: bands link to
their smallest member, and comparisons return a spanning star, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starfreight.llm.components import connected_components, gather, join_counted, keep
from starfreight.llm.words import blocks, mix, shingles

# 40 bands of 7 coordinates propose a pair of similarity 0.85 with probability
# 1 - 2e-7 and one of similarity 0.8 with probability 1 - 8e-5; pairs below 0.3
# are hardly ever proposed.
BANDS, ROWS = 40, 7
# Rounds of random bin placement before each open bin gets a round of its own.
RANDOM_ROUNDS = 16
# Members of a cluster in one block, and shingles of all of them; a comparison takes about
# 120 bytes for each shingle of its two blocks.
BLOCK, BLOCK_SHINGLES = 1024, 2_000_000
_PLACES = "array<struct<one:int,two:int,block:int>>"


def sketch(row: np.ndarray, items: np.ndarray, rows: int, size: int) -> np.ndarray:
    """One sketch of ``size`` coordinates for each row of items (ascending by row).

    In each round every item of a row falls into one random bin, and a bin keeps
    the smallest hash of the first round that reached it.  A row is done once all
    its bins are filled.  Bins still open after the random rounds each take the
    smallest hash over all items, so every coordinate of a non-empty row is filled.
    Two rows agree in a coordinate with the probability of their sets' similarity.
    """
    empty = np.uint64(2**64 - 1)
    bins = np.full(rows * size, empty, dtype=np.uint64)
    for k in range(RANDOM_ROUNDS):
        if not len(items):
            break
        h = mix(items + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = row * size + ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(bins, place, np.uint64(k << 56) | (h >> np.uint64(8)))
        open_rows = (bins.reshape(rows, size) == empty).any(axis=1)
        left = open_rows[row]
        row, items = row[left], items[left]
    if len(items):
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        table = bins.reshape(rows, size)
        for j in range(size):
            todo = table[row[starts], j] == empty
            if todo.any():
                own = np.minimum.reduceat(mix(items ^ np.uint64((j + 1) * 0xD1342543DE82EF95 % 2**64)), starts)
                table[row[starts][todo], j] = own[todo] | np.uint64(255 << 56)
    return bins.reshape(rows, size)


def _digests(row: np.ndarray, items: np.ndarray, rows: int) -> list[np.ndarray]:
    """Two digests of the set of items of each row."""
    sums = [np.zeros(rows, np.uint64) for _ in range(2)]
    for total, seed in zip(sums, (1, 2)):
        np.add.at(total, row, mix(items * np.uint64(2 * seed + 1) + np.uint64(seed)))
    return [total.view(np.int64) for total in sums]


def _sketched(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for block in blocks(batch.column("text")):
            row, items = shingles(block, size)
            count = np.bincount(row, minlength=block.rows)
            coordinates = sketch(row, items, block.rows, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), coordinates.shape[:2])
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, k])
            full = count > 0
            ends = np.r_[0, np.cumsum(np.where(full, BANDS, 0))].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c).slice(at, block.rows) for c in ("doc_id", "text_hash")),
                pa.array(count.astype(np.int64)),
                *(pa.array(total, mask=~full) for total in _digests(row, items, block.rows)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].reshape(-1).view(np.int64))),
            ], ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"])
            at += block.rows


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each text that has the digests asked for; others only share its doc_id."""
    for batch in batches:
        at = 0
        for block in blocks(batch.column("text")):
            row, items = shingles(block, size)
            edges = np.r_[0, np.cumsum(np.bincount(row, minlength=block.rows)) * 8].astype(np.int64)
            packed = pa.Array.from_buffers(pa.large_binary(), block.rows,
                                           [None, pa.py_buffer(edges), pa.py_buffer(items)])
            own = np.ones(block.rows, dtype=bool)
            for name, total in zip(("set_a", "set_b"), _digests(row, items, block.rows)):
                own &= batch.column(name).slice(at, block.rows).to_numpy() == total
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(at, block.rows) for c in ("node", "cluster", "places")]
                + [packed.cast(pa.binary())], ["node", "cluster", "places", "items"]).filter(pa.array(own))
            at += block.rows


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many items each set of ``left`` shares with each set of ``right``."""
    values = np.concatenate(left + right)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in left + right])
    known, code, times = np.unique(values, return_inverse=True, return_counts=True)
    # Items of one set alone are shared with nothing.
    number = np.cumsum(times > 1) - 1
    common = times[code] > 1
    owner, code = owner[common], number[code[common]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    result = np.zeros((len(left), len(right)), dtype=np.int64)
    width = 2048
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, [start, start + width])
        held = np.zeros((len(left) + len(right), width), dtype=np.float32)
        held[owner[a:b], code[a:b] - start] = 1
        result += np.rint(held[:len(left)] @ held[len(left):].T).astype(np.int64)
    return result


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) of one comparison: a star around the smallest node of each linked group.

    Members of block 0 are compared with all.  A member of another block that is not
    linked to the largest group of block 0 is also returned with b null.
    """
    node = table.column("node").to_numpy()
    first = table.column("block").to_numpy() == 0
    sets = [np.frombuffer(x, np.uint64) for x in table.column("items").to_pylist()]
    size = np.array([len(s) for s in sets], dtype=np.int64)
    one = np.flatnonzero(first)
    shared = shared_counts([sets[i] for i in one], sets) if len(one) else np.zeros((0, len(sets)), np.int64)
    a, b = np.nonzero((100 * shared >= percent * (size[one][:, None] + size - shared)) & (shared > 0))
    a = one[a]

    def smallest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The smallest node that each member reaches."""
        label = node.copy()
        while True:
            least = label.copy()
            np.minimum.at(least, a, label[b])
            np.minimum.at(least, b, least[a])
            if (least == label).all():
                return label
            label = least

    label, apart = smallest(a, b), ~first
    if len(one):
        own = smallest(a[first[b]], b[first[b]])
        names, times = np.unique(own[one], return_counts=True)
        apart &= label != label[one[own[one] == names[times.argmax()]][0]]
    moved = label != node
    return pa.table({"a": pa.array(np.r_[node[moved], node[apart]], pa.int64()),
                     "b": pa.array(np.r_[label[moved], node[apart]], pa.int64(),
                                   mask=np.repeat([False, True], [moved.sum(), apart.sum()]))})


def _compared(source: DataFrame, placed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the members of ``placed`` (node, own, cluster, places).

    ``own`` tells a member's text by its doc_id and digests.  Each of its ``places`` (one, two, block) takes it to the comparison
    (cluster, one, two), as a member of ``block``.  See ``_linked`` for null ends.
    """
    wanted = placed.select("node", "cluster", "places", "own.*")
    sets = source.join(wanted, "doc_id").select("node", "cluster", "places", "set_a", "set_b", "text").mapInArrow(
        lambda batches: _sets(batches, shingle_words), f"node long, cluster long, places {_PLACES}, items binary")
    return sets.select("node", "cluster", "items", F.inline("places")).groupBy("cluster", "one", "two").applyInArrow(
        lambda table: _linked(table, percent), "a long, b long")


def _place(one: Column, two: Column, block: Column) -> Column:
    return F.struct(*[c.cast("int").alias(n) for c, n in ((one, "one"), (two, "two"), (block, "block"))])


def _blocks() -> Column:
    """Into how many blocks a group of members is dealt."""
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _links(source: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Exact links (a, b) that join the members of each of ``clusters`` (node, component, own, n_shingles) as all their pairs would."""
    zero, block, blocks = F.lit(0), F.col("block"), F.col("blocks")
    sizes = clusters.groupBy("component").agg(_blocks().alias("blocks"))
    members = clusters.join(sizes, "component").select(
        "node", "own", "n_shingles", F.col("component").alias("cluster"), "blocks", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
    first = members.select("node", "own", "cluster", F.when(
        block == 0, F.transform(F.sequence(zero, blocks - 1), lambda k: _place(zero, k, zero))).otherwise(
        F.array(_place(zero, block, block))).alias("places"))
    links = keep(_compared(source, first, shingle_words, percent))

    # Members of block 0 have met all others by now.
    apart = links.where("b is null").select(F.col("a").alias("node"))
    if apart.isEmpty():
        return links
    apart = keep(members.join(apart, "node", "left_semi"))
    parts = apart.groupBy("cluster").agg(_blocks().alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.col("parts"))
    ones = apart.join(parts, "cluster").select("node", "own", "cluster", F.transform(
        F.sequence(F.lit(1), blocks - 1), lambda k: _place(part, k, zero)).alias("places"))
    others = members.where("block > 0").join(parts, "cluster").select("node", "own", "cluster", F.transform(
        F.sequence(zero, F.col("parts") - 1), lambda k: _place(k, block, block)).alias("places"))
    return links.union(_compared(source, ones.union(others), shingle_words, percent))


def _grouped(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` with the hash of each text and a number for its group (null: linked with nothing)."""
    source = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    drawn = keep(source.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        lambda batches: _sketched(batches, shingle_words),
        "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>"))
    usable = drawn.where("doc_id is not null and n_shingles > 0")
    # Texts of equal sets are one node, known by its number: different texts may share a doc_id.
    classes = keep(usable.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()))
    nodes, rows = classes.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    usable, classes = gather(usable, rows * BANDS), gather(classes, nodes)
    members = (usable.select("set_a", "set_b", "doc_id", "bands").join(classes.select("set_a", "set_b", "doc_id", "node"), ["set_a", "set_b", "doc_id"])
               .select("node", F.explode("bands").alias("band")))
    members = gather(members, nodes * BANDS)
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"), F.count("*").alias("n")).where("hub < last").drop("last")
    proposed = join_counted(members, hubs, ["band"], "n", nodes * BANDS).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = gather(keep(connected_components(proposed).join(
        classes.select("node", "n_shingles", F.struct("doc_id", "set_a", "set_b").alias("own")), "node")), nodes)
    joined = connected_components(_links(source, clusters, shingle_words, percent))
    groups = gather(keep(classes.join(joined, "node", "left").withColumn("group", F.coalesce("component", "node"))), nodes)
    leaders = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    known = join_counted(groups.select("set_a", "set_b", "copies", "group"), leaders, ["group"], "n", nodes)
    linked = join_counted(usable.drop("bands"), known, ["set_a", "set_b"], "copies", rows)
    alone = drawn.where("doc_id is null or n_shingles = 0").withColumns({"group": F.lit(None).cast("long"), "component_id": F.col("doc_id")})
    columns = ["doc_id", "text_hash", "n_shingles", "component_id", "group"]
    return linked.select(columns).union(alone.select(columns)).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Texts are compared as sets of ``shingle_words``-word shingles, A-Z lower-cased.
    Two documents are linked when their sets share at least ``percent`` per cent of
    their union.  Returns one row per row of ``documents`` (doc_id, text, ...):
    doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and
    kept (whether that is the row's own).

    A null, empty or blank text has no shingles and is linked with nothing.  Different
    texts that share a doc_id are judged each by its own links.  A row without doc_id is
    linked with nothing: its component_id is null and it is kept.  Other columns are ignored.
    """
    return _grouped(documents, shingle_words, percent).select("doc_id", "n_shingles", "component_id", "kept")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, one of the smallest doc_id; all columns stay.

    Of repeated rows one stays, but different texts that share a doc_id all do.  So do
    rows without doc_id.
    """
    grouped = _grouped(documents, shingle_words, percent).where("kept and doc_id is not null")
    kept = grouped.groupBy("doc_id", "group").agg(F.min("text_hash").alias("text_hash")).select(
        F.struct("doc_id", "text_hash").alias("_kept"))
    known = documents.where("doc_id is not null").select(
        F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("text_hash")).alias("_kept"))
    return known.join(kept, "_kept", "left_semi").dropDuplicates(["_kept"]).select("row.*").union(documents.where("doc_id is null"))
