"""The Merkle manifest against a tree built plainly on one machine."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from starfreight.llm import queries
from starfreight.llm.manifest import folded_root, leaf_digest, missing_nodes, prove
from starfreight.llm.queries import document_proofs


def hashed(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and the joined siblings of each leaf."""
    beside, at, nodes = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, p in enumerate(at):
            run = p // 3 * 3
            beside[k] += "".join(n for q, n in enumerate(nodes[run:run + 3], run) if q != p)
        nodes = [hashed(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        at = [p // 3 for p in at]
    return nodes[0], beside


def by_hand(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, hash of the siblings) of each row (doc_id, source, lang, n_chars, text)."""
    def leaf(row):
        return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(groups[s]), *tree([g[2] for g in sorted(groups[s])])) for s in order]
    root, above = tree([t[1] for t in trees])
    return [(member[3], member[2], subroot, root, hashed(beside, top))
            for (members, subroot, besides), top in zip(trees, above) for member, beside in zip(members, besides)]


def table(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn(
        "root", F.lit("extra")).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("climb", [7, 1])
def test_proofs_equal_plain_trees(spark, tmp_path, monkeypatch, climb):
    monkeypatch.setattr(queries, "prove", lambda *args: prove(*args, climb=climb))
    draw = random.Random(3)
    sources = ["hot"] * 60 + ["a", "B", "é", "", None, "two", "two"]
    rows = [(k * 7 - 90, draw.choice(sources), draw.choice(["en", None]), draw.choice([None, 5]), f"té\nxt {k}") for k in range(150)]
    # Texts without a value, without content and very long; repeated rows and ids; no id.
    rows += [(2000, "two", "en", 0, None), (2001, "two", "en", 0, ""), (2002, "hot", "en", 1, "long\n" * 50_000),
             (3000, "hot", "en", 1, "x"), (3000, "hot", "en", 1, "x"), (3000, "hot", "en", 1, "y"), (None, "hot", None, None, "z\n")]
    got = document_proofs(spark, table(spark, tmp_path, rows)).collect()
    assert sorted(tuple(r)[:5] for r in got if r.doc_id is not None) == sorted(r for r in by_hand(rows) if r[0] is not None)
    assert len(got) == len(rows) and len({r.root for r in got}) == 1
    texts = {r[0]: r[4] for r in rows}
    for r in got:
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (texts[r.doc_id] or "")
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_one_row_and_none(spark, tmp_path):
    one = document_proofs(spark, table(spark, tmp_path / "one", [(1, None, None, None, None)])).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == hashed("1:1", "-" * 4) and one.proof_sha256 == hashed()
    assert document_proofs(spark, table(spark, tmp_path / "none", [])).count() == 0


def test_leaves_share_what_they_fetch():
    # Leaves 3 to 5 derive their parent, which lacks its two neighbours; then the upper level is complete.
    assert missing_nodes([3, 4, 5], 20) == [(1, 0), (1, 2), (2, 1), (2, 2)]
    assert missing_nodes([4], 20) == [(0, 3), (0, 5), (1, 0), (1, 2), (2, 1), (2, 2)]
    assert missing_nodes(range(20), 20) == []


def test_any_table_can_be_proved(spark):
    rows = spark.range(10).select(F.col("id").alias("position"), (F.col("id") % 2).alias("tree"), leaf_digest(F.col("id")).alias("node"))
    got = prove(rows, "tree", "position", "node")
    assert got.where(folded_root(F.col("row.node"), F.col("proof")) == F.col("root")).count() == 10
