"""Toxicity scores: boosted trees over dense features of a text, calibrated by isotonic regression.

The features are densities of offensive words, how often such words stand close to a
word for "you", the shares of capitals and of exclamation and question marks, and how
often words are disguised ("1d!ot", "s.c.u.m").  Offensive words come from a short list
and from the labelled documents themselves: word beginnings and whole words that toxic
documents hold far more often than others.

So that the trees learn how much such words tell about unseen documents, a labelled
document's features rest on the words of the other half of the labelled documents only.
The calibration likewise uses scores of trees that were fitted on the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starfreight.llm.boosted_trees import BoostedTrees, fit
from starfreight.llm.components import keep
from starfreight.llm.words import WHITE, Block, blocks

# Labelled documents that the model is fitted on, drawn evenly by a hash of their id.
LABELLED_ROWS = 20_000
# Words and word beginnings that are learned, and the least advantage (in log-odds, less
# its standard error) that toxic documents must show for each.
LEARNED_WORDS, LEAST_ADVANTAGE = 4096, 2.0
# Bytes of the word beginnings that are learned besides whole words.
BEGINNINGS = (4, 5, 6)
# Words between an offensive word and a word for "you".
CLOSE = 5

OFFENSIVE = """
    clown disgusting dumb fool freak idiot jerk loser moron pathetic scum stupid trash ugly worthless
    abruti crétin débile imbécile minable ordure répugnant
    abschaum depp dumm erbärmlich trottel versager widerlich
    asqueroso basura escoria estúpido idiota imbécil inútil patético payaso""".split()
SECOND_PERSON = """
    you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer
    tú ti tus usted ustedes vosotros""".split()

FEATURES = ("words", "listed", "learned", "advantage", "most", "count", "close", "person", "capitals", "exclaims", "asks", "disguised")
# How the score may move with each feature: more offensive words never lower it.
MONOTONE = np.array([0, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0])

_LETTER = np.zeros(256, dtype=bool)
_LETTER[128:] = True
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True
# Signs that stand for a letter, where a letter follows.
_MEANT = np.arange(256, dtype=np.uint8)
_MEANT[list(b"013457@$!")] = list(b"oieastasi")
_JOINS = np.zeros(256, dtype=bool)
_JOINS[list(b"'-")] = True


def plain_words(block: Block) -> tuple[Block, np.ndarray]:
    """The text with letters and white space only, disguised letters restored; and the disguises in each row."""
    data = block.data
    follows = np.zeros(len(data), dtype=bool)
    follows[:-1] = _LETTER[data[1:]]
    follows[block.edges[1:][block.edges[1:] > 0] - 1] = False
    meant = follows & ~_LETTER[data] & (_MEANT[data] != np.arange(256)[data])
    kept = _LETTER[data] | WHITE[data] | meant
    inside = follows & ~_LETTER[data] & ~WHITE[data] & ~_JOINS[data]
    inside[1:] &= _LETTER[data[:-1]]
    inside[block.edges[:-1][block.edges[:-1] < len(data)]] = False
    disguises = np.diff(np.r_[0, np.cumsum(inside)][block.edges])
    edges = np.r_[0, np.cumsum(kept)][block.edges]
    return Block(np.where(meant, _MEANT[data], data)[kept], edges), disguises


def _hashes(words: list[str]) -> np.ndarray:
    block = next(blocks(pa.array([" ".join(words)])))
    return np.sort(block.hashes(*block.words(), fold=True))


_OFFENSIVE, _SECOND_PERSON = _hashes(OFFENSIVE), _hashes(SECOND_PERSON)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def stems(block: Block, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """A hash of each whole word, then of its beginnings; a shorter word counts as its own beginning."""
    yield block.hashes(starts, ends, fold=True)
    for length in BEGINNINGS:
        yield block.hashes(starts, np.minimum(starts + length, ends), fold=True) ^ np.uint64(length)


@dataclass
class Lexicon:
    """Learned words and beginnings by ascending hash, with the advantage of each."""

    stems: np.ndarray
    advantage: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, float]]) -> Lexicon:
        hashes = np.array([h for h, _ in rows] or [0], dtype=np.int64).view(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], np.array([a for _, a in rows] or [0.0])[order])

    def best(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The largest advantage of each word and its beginnings; 0 where none was learned."""
        best = np.zeros(len(starts))
        for hashes in stems(block, starts, ends):
            place = np.minimum(np.searchsorted(self.stems, hashes), len(self.stems) - 1)
            np.maximum(best, np.where(self.stems[place] == hashes, self.advantage[place], 0), out=best)
        return best


def features(block: Block, lexicon: Lexicon) -> np.ndarray:
    """The columns named in ``FEATURES`` for each row of ``block``."""
    text, disguises = plain_words(block)
    starts, ends = text.words()
    row = text.row_of(starts)
    words = text.hashes(starts, ends, fold=True)
    advantage = lexicon.best(text, starts, ends)
    listed, person = _among(words, _OFFENSIVE), _among(words, _SECOND_PERSON)
    hit = listed | (advantage > 0)

    # The nearest word for "you" before and after each word, in the same row.
    place = np.arange(len(words))
    before = np.maximum.accumulate(np.where(person, place, -1)) if len(words) else place
    after = np.minimum.accumulate(np.where(person, place, len(words))[::-1])[::-1] if len(words) else place
    close = np.zeros(len(words), dtype=bool)
    for other in (before, after):
        there = np.clip(other, 0, max(0, len(words) - 1))
        close |= (other == there) & (abs(there - place) <= CLOSE) & (row[there] == row) if len(words) else False

    def total(x: np.ndarray) -> np.ndarray:
        return np.bincount(row, x, block.rows)

    def marked(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(mask)][block.edges])

    most = np.zeros(block.rows)
    np.maximum.at(most, row, advantage)
    n = np.bincount(row, minlength=block.rows)
    words_, size = np.maximum(n, 1), np.maximum(np.diff(block.edges), 1)
    return np.stack([
        np.log1p(n), total(listed) / words_, total(advantage > 0) / words_, total(advantage) / words_, most,
        np.log1p(total(hit)), total(hit & close) / words_, total(person) / words_, marked(_CAPITAL[block.data]) / size,
        marked(block.data == ord("!")) / size, marked(block.data == ord("?")) / size, disguises / words_], axis=1)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising line that fits ``labels`` best, by pooling neighbours that fall."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []
    for x, y in zip(scores[order], labels[order]):
        pools.append([x, y, 1.0])
        while len(pools) > 1 and (pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2] or pools[-2][0] == pools[-1][0]):
            x_, y_, n_ = pools.pop()
            pools[-1] = [x_, pools[-1][1] + y_, pools[-1][2] + n_]
    edge, positive, n = np.array(pools).T
    return edge, positive / n


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees | None
    edges: np.ndarray | None = None
    chances: np.ndarray | None = None

    def scores(self, block: Block) -> np.ndarray:
        """The chance that each row of ``block`` is toxic."""
        table = features(block, self.lexicon)
        if self.trees is None:
            return 1 - np.exp(-100 * table[:, FEATURES.index("listed")])
        return np.interp(self.trees.probability(table), self.edges, self.chances)


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each stem, by half and label."""
    for batch in batches:
        group = 2 * batch.column("half").to_numpy() + batch.column("toxic").to_numpy()
        at = 0
        for block in blocks(batch.column("text")):
            text, _ = plain_words(block)
            starts, ends = text.words()
            row = text.row_of(starts)
            pairs = np.unique(np.stack([np.tile(row, 1 + len(BEGINNINGS)).astype(np.uint64),
                                        np.concatenate(list(stems(text, starts, ends)))], axis=1), axis=0)
            stem, place = np.unique(pairs[:, 1], return_inverse=True)
            counts = np.zeros((4, len(stem)), dtype=np.int64)
            np.add.at(counts, (group[at + pairs[:, 0].astype(np.int64)], place), 1)
            yield pa.RecordBatch.from_arrays([pa.array(stem.view(np.int64)), *map(pa.array, counts)], ["stem", "n0", "n1", "n2", "n3"])
            at += block.rows


def _learned(counts: DataFrame, sizes: dict[int, int], halves: tuple[int, ...]) -> Lexicon:
    """The words that tell toxic documents in ``halves`` from others there."""
    def share(toxic: int) -> tuple[Column, Column]:
        n = sum((F.col(f"n{2 * h + toxic}") for h in halves), F.lit(0.5))
        return F.log(n / (1 + sum(sizes.get(2 * h + toxic, 0) for h in halves))), 1 / n

    (toxic, spread), (other, other_spread) = share(1), share(0)
    found = counts.select("stem", (toxic - other - F.sqrt(spread + other_spread)).alias("advantage")).where(F.col("advantage") >= LEAST_ADVANTAGE)
    return Lexicon.of([tuple(r) for r in found.orderBy(F.desc("advantage"), "stem").limit(LEARNED_WORDS).collect()])


def _described(batches: Iterator[pa.RecordBatch], lexicons: list[Lexicon]) -> Iterator[pa.RecordBatch]:
    """Features of labelled documents, by the words of the half that they are not in."""
    for batch in batches:
        half, at = batch.column("half").to_numpy(), 0
        for block in blocks(batch.column("text")):
            own = half[at:at + block.rows]
            table = np.where((own == 0)[:, None], features(block, lexicons[1]), features(block, lexicons[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(at, block.rows) for c in ("half", "toxic")] + [pa.array(c) for c in table.T], ["half", "toxic", *FEATURES])
            at += block.rows


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic 0 or 1), fitted on up to ``LABELLED_ROWS`` of the labelled documents.

    Without documents of both labels in both halves, the listed words alone decide.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = keep(known.orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS)).withColumn(
        "half", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)).cast("int"))
    sample = keep(documents.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("half", "toxic", "text"))
    sizes = {2 * r.half + r.toxic: r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    if len(sizes) < 4:
        return ToxicityModel(Lexicon.of([]), None)
    counts = keep(sample.mapInArrow(_stem_counts, "stem long, n0 long, n1 long, n2 long, n3 long")
                  .groupBy("stem").agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(4)]).where("n1 + n3 > 1"))
    lexicons = [_learned(counts, sizes, halves) for halves in ((0,), (1,), (0, 1))]
    kinds = ", ".join(f"{c} double" for c in FEATURES)
    described = keep(sample.mapInArrow(lambda batches: _described(batches, lexicons), f"half int, toxic int, {kinds}"))
    table = described.orderBy(F.xxhash64(*FEATURES), *described.columns).limit(LABELLED_ROWS).toPandas()
    half, toxic, x = table.pop("half").to_numpy(), table.pop("toxic").to_numpy(float), table.to_numpy()
    apart = np.zeros(len(toxic))
    for h in (0, 1):
        apart[half == h] = fit(x[half != h], toxic[half != h], MONOTONE).probability(x[half == h])
    return ToxicityModel(lexicons[2], fit(x, toxic, MONOTONE), *isotonic(apart, toxic))


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.scores(block) for block in blocks(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["row", "score"])


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score, the chance that the text is toxic, for each row of ``documents``.

    Only the text decides.  Null and empty texts get the score of a text without
    words.  Labels that are null or belong to no document are left out; an id with
    several labels counts as toxic if one of them says so.  Other columns are ignored.
    """
    model = learn_toxicity(documents, labels)
    rows = documents.select(F.struct("doc_id").alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _scored(batches, model), f"row {kind}, score double").select("row.doc_id", "score")
