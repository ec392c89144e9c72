"""Ranked lexical search by two trees.

Every item of a query set is ranked against all documents.  A document's score for an
item adds up, over the item's terms, the term's weight (rare terms weigh more) times
its impact (how often the document holds it, against the document's length).

The items form a tree, and so do the documents that a task holds at a time.  A node
keeps, for each term, the largest weight or impact below it, so the product of two
nodes bounds every score between their items and documents.  Where that bound stays
below the weakest score that any of the node's items still lets into its list, the
whole pair of branches is left out.  Nothing that belongs into a list is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from starfreight.llm.components import keep
from starfreight.llm.words import Block, blocks

BEST = 20
# Bytes of item text that are searched for in one pass over the documents.
ITEM_BYTES = 4 << 20
# Items below a leaf of their tree, and branches of a node.
LEAF_ITEMS, BRANCHES = 8, 8
# Documents that one tree holds, the documents below its lowest nodes, and cells of its table of impacts.
TREE_DOCUMENTS, LEAF_DOCUMENTS, TREE_CELLS = 512, 8, 1 << 23

_TERM = np.ones(256, dtype=bool)
_TERM[:128] = [chr(c).isalnum() for c in range(128)]
NO_ID = np.iinfo(np.int64).max


def terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every term: runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased."""
    starts, ends = block.runs(_TERM[block.data])
    return block.row_of(starts), block.hashes(starts, ends, fold=True)


def counted(rows: np.ndarray, columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, column) pairs in order, with how often each occurs."""
    cells, count = np.unique(rows * width + columns, return_counts=True)
    return cells // width, cells % width, count


def leading_terms(rows: np.ndarray, columns: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row that has terms, with its heaviest widespread term.

    Rows sorted by it have neighbours of like content, so the peaks of their nodes stay low.
    """
    shared = weight * np.bincount(columns, minlength=len(weight))
    order = np.lexsort((columns, shared[columns], rows))
    last = order[np.r_[rows[order][1:] != rows[order][:-1], True][:len(order)]]
    return rows[last], columns[last]


@dataclass
class Items:
    """The terms of the items: item ``row[k]`` holds ``vocabulary[column[k]]`` ``count[k]`` times."""

    vocabulary: np.ndarray
    row: np.ndarray
    column: np.ndarray
    count: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: list[str]) -> Items:
        rows, hashes, at = [], [], 0
        for block in blocks(pa.array(texts, pa.string())):
            row, found = terms(block)
            rows.append(row + at)
            hashes.append(found)
            at += block.rows
        vocabulary, column = np.unique(np.concatenate(hashes), return_inverse=True)
        return cls(vocabulary, *counted(np.concatenate(rows), column, max(1, len(vocabulary))), len(texts))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are in the vocabulary, and their columns there."""
        if not len(self.vocabulary):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        column = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[column] == hashes)
        return known, column[known]


def _statistics(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """A task's share of the corpus counts: documents with a term (-2), all terms (-1), documents with each vocabulary term."""
    total = np.zeros(len(items.vocabulary) + 2, dtype=np.int64)
    for batch in batches:
        for block in blocks(batch.column("text")):
            row, hashes = terms(block)
            known, column = items.find(hashes)
            total[0] += len(np.unique(row))
            total[1] += len(row)
            total[2:] += np.bincount(counted(row[known], column, max(1, len(items.vocabulary)))[1], minlength=len(items.vocabulary))
    place = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(place - 2), pa.array(total[place])], ["term", "n"])


@dataclass
class ItemNode:
    """A branch of the items' tree: its columns in ascending order, and the largest weight in each."""

    items: np.ndarray
    columns: np.ndarray
    peaks: np.ndarray
    children: list[ItemNode]
    # For a leaf: the weights of its items in ``columns``.
    weights: np.ndarray | None = None


def item_tree(items: Items, weight: np.ndarray) -> ItemNode:
    """The tree over all items, whose leaves hold ``LEAF_ITEMS`` of them each."""
    value = weight[items.column] * items.count
    # Sums of products below 2**53 are exact in doubles, for which products of tables are fastest.
    most = np.bincount(items.row, value.astype(float), items.size).max() * 1e6
    kind = np.float64 if most < 2**53 else np.int64
    key = np.full(items.size, -1)
    row, column = leading_terms(items.row, items.column, weight)
    key[row] = column
    order = np.argsort(key, kind="stable")
    edges = np.searchsorted(items.row, np.arange(items.size + 1))
    nodes = []
    for first in range(0, items.size, LEAF_ITEMS):
        members = order[first:first + LEAF_ITEMS]
        entries = np.concatenate([np.arange(edges[k], edges[k + 1]) for k in members])
        columns, place = np.unique(items.column[entries], return_inverse=True)
        weights = np.zeros((len(members), len(columns)), dtype=kind)
        weights[np.repeat(np.arange(len(members)), edges[members + 1] - edges[members]), place] = value[entries]
        nodes.append(ItemNode(members, columns, weights.max(axis=0), [], weights))
    while len(nodes) > 1:
        nodes = [_joined(nodes[k:k + BRANCHES]) for k in range(0, len(nodes), BRANCHES)]
    return nodes[0]


def _joined(children: list[ItemNode]) -> ItemNode:
    columns, place = np.unique(np.concatenate([c.columns for c in children]), return_inverse=True)
    peaks = np.zeros(len(columns), dtype=children[0].peaks.dtype)
    np.maximum.at(peaks, place, np.concatenate([c.peaks for c in children]))
    return ItemNode(np.concatenate([c.items for c in children]), columns, peaks, children)


class Search:
    """The best documents of each item among those added so far."""

    def __init__(self, items: Items, weight: np.ndarray, documents: int, length: int, best: int):
        self.items, self.weight, self.root = items, weight, item_tree(items, weight)
        self.documents, self.length, self.best = documents, max(1, length), best
        self.scores = np.zeros((items.size, best), dtype=np.int64)
        self.ids = np.full((items.size, best), NO_ID)
        # Pairs of an item and a document that no bound left out.
        self.compared = 0

    def add(self, block: Block, ids: np.ndarray) -> None:
        row, hashes = terms(block)
        size = np.bincount(row, minlength=block.rows)
        known, column = self.items.find(hashes)
        row, column, count = counted(row[known], column, max(1, len(self.items.vocabulary)))
        m = 75 + 25 * size * self.documents // self.length
        impact = 1_000_000_000 * count // (1000 * count + 12 * m[row])
        held, leading = leading_terms(row, column, self.weight)
        held = held[np.argsort(leading, kind="stable")]
        first, end = np.searchsorted(row, [held, held + 1])
        at = 0
        while at < len(held):
            # As many documents as the table of impacts has room for.
            entries = np.cumsum(end[at:at + TREE_DOCUMENTS] - first[at:at + TREE_DOCUMENTS])
            room = np.arange(1, len(entries) + 1) * np.minimum(entries, len(self.items.vocabulary)) <= TREE_CELLS
            n = max(1, int(room.sum()))
            chosen = np.concatenate([np.arange(a, b) for a, b in zip(first[at:at + n], end[at:at + n])])
            place = np.repeat(np.arange(n), end[at:at + n] - first[at:at + n])
            columns, where = np.unique(column[chosen], return_inverse=True)
            impacts = np.zeros((n, len(columns)), dtype=self.root.peaks.dtype)
            impacts[place, where] = impact[chosen]
            self._compare(impacts, columns, ids[held[at:at + n]])
            at += n

    def _compare(self, impacts: np.ndarray, columns: np.ndarray, ids: np.ndarray) -> None:
        levels = [np.maximum.reduceat(impacts, np.arange(0, len(impacts), LEAF_DOCUMENTS))]
        while len(levels[-1]) > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), BRANCHES)))

        def below(places: np.ndarray, branches: int, size: int) -> np.ndarray:
            found = (places[:, None] * branches + np.arange(branches)).ravel()
            return found[found < size]

        def descend(node: ItemNode, level: int, places: np.ndarray) -> None:
            """Compare the items below ``node`` with the documents below ``places`` of ``level``."""
            common, of_node, of_documents = np.intersect1d(node.columns, columns, True, return_indices=True)
            if not len(common):
                return
            while True:
                bounds = levels[level][np.ix_(places, of_documents)] @ node.peaks[of_node]
                places = places[bounds >= max(1, self.scores[node.items, -1].min())]
                if not len(places) or node.children or not level:
                    break
                level, places = level - 1, below(places, BRANCHES, len(levels[level - 1]))
            if not len(places):
                return
            if node.children:
                if level:
                    level, places = level - 1, below(places, BRANCHES, len(levels[level - 1]))
                for child in node.children:
                    descend(child, level, places)
                return
            documents = below(places, LEAF_DOCUMENTS, len(impacts))
            scores = (node.weights[:, of_node] @ impacts[np.ix_(documents, of_documents)].T).astype(np.int64)
            self.compared += scores.size
            enters = scores >= np.maximum(1, self.scores[node.items, -1])[:, None]
            for k in np.flatnonzero(enters.any(axis=1)):
                self._enter(node.items[k], scores[k, enters[k]], ids[documents[enters[k]]])

        descend(self.root, len(levels) - 1, np.zeros(1, dtype=np.int64))

    def _enter(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores[item], scores], np.r_[self.ids[item], ids]
        order = np.lexsort((ids, -scores))[:self.best]
        self.scores[item], self.ids[item] = scores[order], ids[order]


def _searched(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        for block in blocks(batch.column("text")):
            search.add(block, ids[at:at + block.rows])
            at += block.rows
    item, place = np.nonzero(search.scores)
    ids = search.ids[item, place]
    yield pa.RecordBatch.from_arrays(
        [pa.array(item), pa.array(ids, mask=ids == NO_ID), pa.array(search.scores[item, place])], ["item", "doc_id", "score"])


def _passes(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in lists of at most ``ITEM_BYTES`` of text, read one after another."""
    group, size = [], 0
    for item in items.toLocalIterator():
        length = len((item.text or "").encode())
        if group and size + length > ITEM_BYTES:
            yield group
            group, size = [], 0
        group.append(tuple(item))
        size += length
    if group:
        yield group


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank (from 1), doc_id and score.

    Documents of equal score are ranked by doc_id, those without one last.  Only
    scores above 0 count, so an item without a term that any document holds gets no
    row; null and empty texts hold no terms.  Every row is a document or an item of
    its own, also where rows or ids repeat; other columns are ignored.

    The items are the query set: they go to the workers a few megabytes at a time, and
    the documents are read twice for each such share, to count and to rank.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item_type = items.schema["item_id"].dataType.simpleString()
    found = items.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for group in _passes(items.select("item_id", F.col("text").cast("string"))):
        wanted = Items.of([text or "" for _, text in group])
        counts = dict(texts.select("text").mapInArrow(lambda batches, wanted=wanted: _statistics(batches, wanted), "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect())
        n = counts.get(-2, 0)
        weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(k, 0) + 1)))
                           for k in range(len(wanted.vocabulary))], dtype=np.int64)
        search = Search(wanted, weight, n, counts.get(-1, 0), best)
        ranked = texts.mapInArrow(lambda batches, search=search: _searched(batches, search), "item long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        names = items.sparkSession.createDataFrame(
            [(k, item_id) for k, (item_id, _) in enumerate(group)], f"item long, item_id {item_type}")
        found = found.unionByName(keep(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")))
    return found
