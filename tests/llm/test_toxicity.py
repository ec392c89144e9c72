"""Toxicity scores: held-out accuracy, features counted by hand, and odd rows.

All texts and labels are made up for the test.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starfreight.llm.queries import document_toxicity
from starfreight.llm.toxicity import FEATURES, Lexicon, features, isotonic, plain_words, score_toxicity
from starfreight.llm.words import blocks

WORDS = [a + b for a in "ka lo mi ne ru sa to vi".split() for b in "bar den fil gor hus".split()]


def block(*texts):
    return next(blocks(pa.array(texts)))


def test_held_out_documents_are_judged_right(spark, data_root):
    source = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    got = document_toxicity(spark, source)
    held = got.where("held_out").join(labels.where("toxic is not null"), "doc_id").toPandas()
    assert got.count() == spark.read.parquet(f"{source}/documents.parquet").count()
    assert ((held.predicted == 1) == (held.toxic == 1)).mean() > 0.95
    assert not held[held.toxic == 0].predicted.any()


def test_disguised_words_are_restored():
    text, disguises = plain_words(block("An 1d!ot, s.c.u.m!! don't", "5tupid $$$ 100 é_e", ""))
    words = [bytes(text.data[a:b]).decode() for a, b in zip(*text.words())]
    assert words == ["An", "idiot", "scum", "dont", "stupid", "ée"]
    assert disguises.tolist() == [4, 1, 0]


def test_features_equal_counts_by_hand():
    texts = "You are a moron, MORON!", "moron a b c d e f you", "moron", "you?", ""
    got = dict(zip(FEATURES, features(block(*texts), Lexicon.of([])).T))
    assert got["listed"].tolist() == [2 / 5, 1 / 8, 1, 0, 0]
    assert got["close"].tolist() == [2 / 5, 0, 0, 0, 0]
    assert got["person"].tolist() == [1 / 5, 1 / 8, 0, 1, 0]
    assert got["capitals"].tolist() == [6 / 23, 0, 0, 0, 0]
    assert got["asks"].tolist() == [0, 0, 0, 1 / 4, 0]
    assert (got["learned"] == 0).all() and (got["most"] == 0).all()


def test_isotonic_fit_is_the_closest_rising_one():
    draw = np.random.default_rng(1)
    scores, labels = np.round(draw.random(60), 1), draw.integers(0, 2, 60).astype(float)
    edges, chances = isotonic(scores, labels)
    assert (np.diff(edges) > 0).all() and (np.diff(chances) > 0).all()
    # The best rising fit at x is the largest, over starts up to x, of the least mean over ends from x.
    for x in np.unique(scores):
        want = max(min(labels[(scores >= a) & (scores <= b)].mean() for b in scores[scores >= x]) for a in scores[scores <= x])
        assert np.isclose(chances[np.searchsorted(edges, x)], want)


def test_words_are_learned_in_any_language(spark):
    draw = random.Random(2)
    rows = []
    for k in range(600):
        words = draw.choices(WORDS, k=60)
        if k % 5 == 0:
            words[draw.randrange(60)] = "zorgu" + draw.choice(WORDS)
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = score_toxicity(documents.drop("toxic"), documents.select("doc_id", "toxic").where("doc_id < 400"))
    assert {r.doc_id for r in got.where("score >= 0.7").collect()} == set(range(0, 600, 5))


def test_odd_rows_and_missing_labels(spark):
    documents = spark.createDataFrame(
        [(None, "you idiot"), (1, None), (2, ""), (3, "ka " * 50_000), (4, "idiot"), (4, "idiot"), (4, "kabar")],
        "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(None, 1), (1, None), (99, 1), (4, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        got = score_toxicity(documents, known).collect()
        assert sorted((r.doc_id or 0, r.score >= 0.7) for r in got) == [
            (0, True), (1, False), (2, False), (3, False), (4, False), (4, True), (4, True)]
    assert score_toxicity(documents.limit(0), labels).count() == 0
