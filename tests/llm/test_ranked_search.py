"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starfreight.llm import ranked_search
from starfreight.llm.queries import documents_of_items
from starfreight.llm.ranked_search import rank_documents
from starfreight.llm.words import blocks

WORDS = [a + b for a in "ka lo MI né ru sa 日".split() for b in "bar den Fil gor 7".split()]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(documents, items, best=20):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 100 - 25 + 25 * c.total() * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:best], 1)]
    return out


def key(row):
    return tuple(-1 if v is None else v for v in row)


@pytest.mark.parametrize("seed", [1, 2])
def test_ranks_equal_scoring_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 4000)
    draw = random.Random(seed)
    documents = [(k, " ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=draw.choice([1, 5, 40, 300])))) for k in range(900)]
    # Ties, repeated rows, odd texts and a document without id.
    documents += documents[:40] + [(5000 + k, documents[7][1]) for k in range(40)]
    documents += [(None, "kabar kaden"), (9001, None), (9002, ""), (9003, "_-!"), (9004, "kabar, " * 30_000)]
    items = [(k, " ".join(draw.choices(WORDS, k=draw.choice([2, 12, 30])))) for k in range(70)]
    items += [(100, None), (101, ""), (102, "unheard"), (103, "kabar KABAR kabar"), (103, "kaden")]
    got = rank_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(by_hand(documents, items), key=key)


def test_empty_tables(spark):
    documents, items = (spark.createDataFrame([(1, "ka lo")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert rank_documents(documents.limit(0), items).count() == 0
    assert rank_documents(documents, items.limit(0)).count() == 0


def test_real_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    rows = {t: list(map(tuple, spark.read.parquet(f"{source}/{t}.parquet").select(c, "text").collect()))
            for t, c in (("documents", "doc_id"), ("benchmark", "item_id"))}
    assert sorted(map(tuple, documents_of_items(spark, source).collect())) == sorted(by_hand(rows["documents"], rows["benchmark"]))


def test_bounds_leave_most_pairs_out():
    draw = random.Random(4)
    topics = [[f"t{t}w{k}" for k in range(30)] for t in range(40)]
    texts = [" ".join(draw.choices(topics[k % 40], k=40)) for k in range(4000)]
    items = ranked_search.Items.of([" ".join(draw.choices(topics[k], k=20)) for k in range(40)])
    search = ranked_search.Search(items, np.full(len(items.vocabulary), 1000), 4000, 160_000, 20)
    for block in blocks(pa.array(texts)):
        search.add(block, np.arange(block.rows))
    assert (search.scores > 0).all() and search.compared < 40 * 4000 / 4
