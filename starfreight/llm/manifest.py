"""A Merkle manifest of a table: one hash for all rows, and a proof for each row.

The leaves of each group form a tree in which every three neighbours share a parent,
and the groups' own roots form a tree of the same kind, whose root stands for the
whole table.  A row's proof lists the nodes beside its way to that root.

Proofs are made for whole leaf partitions at once (an octopus multiproof): each
partition works out the smallest set of nodes that its leaves' ways to the root lack,
fetches each of them once, derives the nodes that the leaves share, and expands one
proof for each leaf on the spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from starfreight.llm.components import keep

ARITY = 3
# Levels that are climbed at once: a leaf partition holds up to 3**7 leaves.
CLIMB = 7

# The tree over the roots of all groups; the groups' trees are numbered from 1.
TOP = 0
_NODES = "tree long, level int, size long, position long, node string"
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """The hash of a row: each value as its UTF-8 byte count, ':' and its text, or '-' for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parents(nodes: dict[int, str]) -> dict[int, str]:
    """The level above ``nodes`` (position: digest), which holds whole runs of neighbours."""
    runs: dict[int, list[str]] = {}
    for position in sorted(nodes):
        runs.setdefault(position // ARITY, []).append(nodes[position])
    return {run: digest(children) for run, children in runs.items()}


def missing_nodes(known: Iterable[int], size: int) -> list[tuple[int, int]]:
    """(level, position) of the fewest nodes that ``known`` leaves need to reach the root of a tree of ``size`` leaves.

    Nodes that the leaves themselves derive are not among them.
    """
    found, level, known = [], 0, set(known)
    while size > 1:
        above = {position // ARITY for position in known}
        found += [(level, p) for run in sorted(above) for p in range(ARITY * run, min(ARITY * (run + 1), size)) if p not in known]
        known, level, size = above, level + 1, -(-size // ARITY)
    return found


def positioned(rows: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``position`` (from 0) by ``order`` within each ``tree``, and the tree's ``size``.

    Rows are sorted across the cluster, and only the row counts of each partition are
    gathered, so a tree of any size needs no task of its own.  Equal rows keep the
    order in which they were read.
    """
    keys = [*tree, *order, "_seq"]
    placed = keep(rows.withColumn("_seq", F.monotonically_increasing_id()).repartitionByRange(*keys)
                  .sortWithinPartitions(*keys).drop("_seq").withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    runs = placed.groupBy(part.alias("_part"), *[F.col(c).alias(f"_{c}") for c in tree]).agg(
        F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*[f"_{c}" for c in tree])
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumns({"_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)), "size": F.sum("_rows").over(whole)})
    same = part == F.col("_part")
    for c in tree:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return placed.join(runs, same).withColumn("position", F.col("_before") + F.col("_id") - F.col("_first")).drop(
        "_id", "_part", "_first", "_rows", "_before", *[f"_{c}" for c in tree])


def _block(climb: int) -> Column:
    return F.floor(F.col("position") / ARITY**climb).alias("block")


def _climbed(nodes: pa.Table, climb: int, only_last: bool) -> pa.Table:
    """All nodes above a run of nodes, up to ``climb`` levels; or those of the last level alone."""
    tree, level, size = (nodes.column(c)[0].as_py() for c in ("tree", "level", "size"))
    known = dict(zip(nodes.column("position").to_pylist(), nodes.column("node").to_pylist()))
    found = []
    for _ in range(climb):
        if size == 1:
            break
        known, level, size = parents(known), level + 1, -(-size // ARITY)
        found += [(tree, level, size, p, n) for p, n in known.items()]
    if only_last:
        found = [(tree, level, size, p, n) for p, n in known.items()]
    return _table(found, tree=pa.int64(), level=pa.int32(), size=pa.int64(), position=pa.int64(), node=pa.string())


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, types.values())], list(types))


def _climb(nodes: DataFrame, climb: int, only_last: bool = False) -> DataFrame:
    runs = nodes.select("tree", "level", "size", "position", "node", _block(climb)).groupBy("tree", "block")
    return keep(runs.applyInArrow(lambda run: _climbed(run, climb, only_last), _NODES))


def _all_above(nodes: DataFrame, climb: int) -> DataFrame:
    """``nodes`` of one level of each tree, with every node above them."""
    found = nodes
    while (nodes.agg(F.max("size")).first()[0] or 1) > 1:
        above = _climb(nodes.where("size > 1"), climb)
        found = found.unionByName(above)
        nodes = above.where(F.col("level") % climb == 0)
    return found


def _lacking(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """The coordinates of the nodes that each leaf partition must fetch, in its own tree and in the top tree."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            first = row["block"] * span
            own = missing_nodes(range(first, min(first + span, row["size"])), row["size"])
            above = missing_nodes([row["tree"] - 1], row["trees"])
            out += [(row["tree"], row["block"], t, level, p) for t, found in ((row["tree"], own), (TOP, above)) for level, p in found]
        yield from _table(out, to_tree=pa.int64(), to_block=pa.int64(), tree=pa.int64(), level=pa.int32(), position=pa.int64()).to_batches()


class Partition:
    """The nodes that a leaf partition knows: its own leaves, those it fetched, and all that follow from them."""

    def __init__(self, leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]):
        self.levels = [dict(leaves)]
        while size > 1:
            level = len(self.levels) - 1
            self.levels[level] |= {p: n for (at, p), n in fetched.items() if at == level}
            self.levels.append(parents(self.levels[level]))
            size = -(-size // ARITY)

    @property
    def root(self) -> str:
        return next(iter(self.levels[-1].values()))

    def proof(self, position: int) -> list[dict[str, str]]:
        """For each level, the digests left and right of the way from leaf ``position`` to the root."""
        steps = []
        for nodes in self.levels[:-1]:
            run = position - position % ARITY
            steps.append({"left": "".join(nodes[p] for p in range(run, position)),
                          "right": "".join(nodes[p] for p in range(position + 1, run + ARITY) if p in nodes)})
            position //= ARITY
        return steps


def _expanded(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The rows of a leaf partition with their proofs, from its leaves and the nodes fetched for it."""
    tree, size, trees = (leaves.column(c)[0].as_py() for c in ("tree", "size", "trees"))
    beside: dict[int, dict] = {TOP: {}, tree: {}}
    for node in fetched.to_pylist():
        beside[node["tree"]][node["level"], node["position"]] = node["node"]
    places = leaves.column("position").to_pylist()
    own = Partition(dict(zip(places, leaves.column("node").to_pylist())), size, beside[tree])
    top = Partition({tree - 1: own.root}, trees, beside[TOP])
    rest = top.proof(tree - 1)
    return pa.table([leaves.column("row"), pa.repeat(own.root, len(places)), pa.repeat(top.root, len(places)),
                     pa.array([own.proof(p) + rest for p in places], _STEPS)], ["row", "subroot", "root", "proof"])


def prove(rows: DataFrame, group: str, order: str, leaf: str, climb: int = CLIMB) -> DataFrame:
    """A proof for each row that it belongs to the table.

    ``group`` and ``order`` name the columns whose values divide the rows into trees
    and sort them within one (null first), ``leaf`` the column with each row's hash.
    Returns ``row`` (a struct with all columns of ``rows``), ``subroot`` (the root of
    its group), ``root`` (of the whole table) and ``proof``: for each level from the
    leaf upwards the hashes to the left and to the right of the row's own node.  A
    level whose run has one node gives two empty texts.  A task proves up to 3**climb
    leaves at once.

    Rows of equal order are sorted by their hash; repeated rows are leaves of their
    own.  A null group is a group like any other, and an empty table gives no rows.
    """
    named = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(group).alias("group"),
                        F.col(order).alias("order"), F.col(leaf).alias("node"))
    ordered = positioned(named, ["group"], ["order", "node"])
    groups = keep(positioned(ordered.select("group").distinct(), [], ["group"]).select(
        F.col("group").alias("_group"), (F.col("position") + 1).alias("tree"), F.col("size").alias("trees")))
    leaves = keep(ordered.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "row", "tree", "trees", F.lit(0).alias("level"), "size", "position", "node"))

    inner = _all_above(_climb(leaves, climb, only_last=True), climb)
    roots = inner.where("size = 1").select((F.col("tree") - 1).alias("position"), "node")
    sizes = groups.select((F.col("tree") - 1).alias("position"), F.col("trees").alias("size"))
    top = _all_above(roots.join(sizes, "position").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), "size", "position", "node"), climb)
    nodes = inner.unionByName(top).select("tree", "level", "position", "node")

    partitions = leaves.select("tree", "size", "trees", _block(climb)).distinct()
    lacking = partitions.mapInArrow(lambda batches: _lacking(batches, ARITY**climb), "to_tree long, to_block long, tree long, level int, position long")
    fetched = lacking.join(nodes, ["tree", "level", "position"])
    schema = StructType([leaves.schema["row"], *StructType.fromDDL(
        "subroot string, root string, proof array<struct<left:string,right:string>>").fields])
    return leaves.withColumn("block", _block(climb)).groupBy("tree", "block").cogroup(fetched.groupBy("to_tree", "to_block")).applyInArrow(_expanded, schema)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` gives with ``proof``: the table's root, if the leaf belongs to it."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
