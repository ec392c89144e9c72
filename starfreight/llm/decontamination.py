"""Benchmark passages inside documents, edited ones included.

1. A count of shared byte sequences of eight leaves the stretches of a text that
   can hold an item at all: an edit destroys only a few of an item's sequences.
2. Item-sized windows at the word starts of these stretches (in scripts without
   spaces, at every character) are embedded by random walks (CGK): a walk copies
   characters and moves on by a coin that depends on the step and the character, so
   texts a few edits apart fall into step again, and their embeddings differ in few
   places.
3. Repeated samples of embedding positions are compared with those of the items.
4. What agrees in a sample is verified by its exact edit distance.

Items too short to stand an edit are looked for word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starfreight.llm.words import WHITE, blocks, mix

# Share of an item's characters that may be edited.
EDITS = 0.05
# Shorter items have no room for an edit and count only as whole words.
LEAST_CHARACTERS = 20
# Sampled positions per table, and the share of embedding positions that agree at
# the largest edit distance; both give the number of tables for the target recall.
SAMPLED, AGREEMENT, RECALL = 6, 0.6, 0.999
WALKS = 4
# Bytes of text searched at once.
TEXT_BYTES = 4_000_000
# Bytes of window embeddings held at once.
EMBEDDED_BYTES = 64 << 20
# Benchmark bytes that one pass over the documents looks for.
ITEM_BYTES = 4_000_000

_GRAM, _CELL = 8, 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _word_starts(data: np.ndarray, starts: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Those of ``starts`` where a word may begin.

    Scripts without spaces mark no words, so each of their characters counts, and what
    follows it.  All of them take three bytes or more in UTF-8.
    """
    first = data[starts]
    starts = starts[~WHITE[first] & (first & 0xC0 != 0x80)]
    before = data[starts - 1]
    wide = (before & 0xC0 == 0x80) & ((data[starts - 3] >= 0xE0) | (data[starts - 4] >= 0xF0))
    return starts[WHITE[before] | wide | (data[starts] >= 0xE0) | np.isin(starts, edges)]


def _lower(text: str) -> str:
    return text.encode("utf-8", "replace").translate(_LOWER.tobytes()).decode("utf-8")


def _apart(left: str, right: str) -> bool:
    """Whether a word may end between two neighbouring characters (see ``_word_starts`` for scripts without spaces)."""
    return not (left.isalnum() and right.isalnum()) or max(left, right) >= "\u0800"


def _grams(data: np.ndarray, bits: int) -> np.ndarray:
    """The place in a table of 2^bits of every sequence of eight bytes."""
    data = np.ascontiguousarray(data)
    if len(data) < _GRAM:
        return np.empty(0, np.uint64)
    grams = np.ndarray((len(data) - _GRAM + 1,), "<u8", data, strides=(1,))
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def edit_match(item: str, text: str) -> tuple[int, int, int]:
    """The place in ``text`` closest to ``item``: (edit distance, start, end)."""

    def scan(pattern: str, over: str, anchored: int) -> tuple[int, int]:
        # Columns of the distance table as bit vectors of vertical differences.
        places: dict[str, int] = {}
        for k, c in enumerate(pattern):
            places[c] = places.get(c, 0) | 1 << k
        full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
        up, down, score = full, 0, len(pattern)
        best = score, 0
        for k, c in enumerate(over, 1):
            equal = places.get(c, 0)
            across = (((equal & up) + up) ^ up) | equal | down
            plus, minus = down | ~(across | up) & full, up & across
            score += bool(plus & top) - bool(minus & top)
            plus, minus = plus << 1 | anchored, minus << 1
            equal |= down
            up, down = (minus | ~(equal | plus)) & full, plus & equal & full
            if score < best[0]:
                best = score, k
        return best

    distance, end = scan(item, text, 0)
    _, length = scan(item[::-1], text[:end][::-1], 1)
    return distance, end - length, end


class _SizeClass:
    """Items of similar length, with the tables of their sampled embeddings."""

    def __init__(self, items: list[tuple[int, bytes, int]], seed: int):
        self.numbers = np.array([n for n, _, _ in items])
        self.length = min(len(data) for _, data, _ in items)
        self.longest = max(len(data) for _, data, _ in items)
        self.least = min(needed for _, _, needed in items)
        random = np.random.default_rng(seed)
        tables = math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**SAMPLED) / WALKS)
        # A walk moves on at every second step, so it takes twice the length to reach the end.
        steps = 2 * self.length
        self.coins = random.integers(0, 2, (steps, WALKS * 256), dtype=np.int32)
        self.places = random.integers(0, steps, (SAMPLED, WALKS, tables))
        texts = np.frombuffer(b"".join(data[:steps].ljust(steps, b"\0") for _, data, _ in items), np.uint8)
        self.keys = []
        for keys in self.sampled(texts, np.arange(len(items)) * steps):
            order = np.argsort(keys)
            self.keys.append((keys[order], order))

    def sampled(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each table, the keys of the embeddings of the windows at ``starts``."""
        walk = np.arange(WALKS)[:, None]
        at = np.broadcast_to(starts, (WALKS, len(starts))).copy()
        embedded = np.empty((len(self.coins), *at.shape), dtype=np.uint8)
        for step, coins in enumerate(self.coins):
            embedded[step] = character = data.take(at, mode="clip")
            at += coins[character + walk * 256]
        keys = np.zeros((*self.places.shape[1:], len(starts)), dtype=np.uint64)
        for places in self.places:
            keys = keys << np.uint64(8) | embedded[places, walk]
        return keys.reshape(-1, len(starts))

    def candidates(self, data: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a start and an item number that agree in some table."""
        found: set[tuple[int, int]] = set()
        at_once = max(1, EMBEDDED_BYTES // (WALKS * len(self.coins)))
        for first in range(0, len(starts), at_once):
            part = starts[first:first + at_once]
            for keys, (known, order) in zip(self.sampled(data, part), self.keys):
                low, high = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
                for k in np.flatnonzero(high > low):
                    found.update((int(part[k]), int(self.numbers[i])) for i in order[low[k]:high[k]])
        return found


class PassageFinder:
    """Looks for the items, a list of (item_id, text), in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, _lower(text)) for i, text in items if text and text.strip()]
        short: dict[str, list[int]] = {}
        # At most one place in 64 is taken.
        self.bits = 6 + max(10, sum(len(text.encode()) for _, text in self.items).bit_length())
        self.table = np.zeros(1 << self.bits, dtype=np.uint64)
        self.edits = []
        classes: dict[int, list[tuple[int, bytes, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            if len(text) < LEAST_CHARACTERS:
                short.setdefault(text.strip(), []).append(number)
                self.edits.append(0)
                continue
            data = text.encode()
            # One edit touches at most this many sequences.
            touched = _GRAM - 1 + max(len(c.encode()) for c in set(text))
            grams = len(data) - _GRAM + 1
            edits = max(0, min(int(EDITS * len(text)), (grams - 1) // touched))
            self.edits.append(edits)
            classes.setdefault(round(math.log(len(data), 1.2)), []).append((number, data, grams - edits * touched))
        self.classes = [_SizeClass(items, seed) for seed, items in sorted(classes.items())]
        # Bit k of an entry: the sequence occurs in an item of class k (of 64, taken in turns).
        for k, (_, items) in enumerate(sorted(classes.items())):
            for _, data, _ in items:
                self.table[_grams(np.frombuffer(data, np.uint8), self.bits)] |= np.uint64(1 << k % 64)
        self.known = self.table != 0
        self.short = ahocorasick.Automaton()
        for text, numbers in short.items():
            self.short.add_word(text, (len(text), numbers))
        self.short.make_automaton()

    def find(self, data: np.ndarray, edges: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """The best place of every item in every row that holds it.

        Row i is data[edges[i]:edges[i + 1]].  Returns (row, item, start, end, distance)
        with places in code points.
        """
        data = _LOWER[data]
        grams = _grams(data, self.bits)
        held = np.zeros(-(-len(data) // _CELL) * _CELL, dtype=bool)
        held[:len(grams)] = self.known[grams]
        cells = np.r_[0, np.cumsum(held.reshape(-1, _CELL).sum(axis=1))]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for k, group in enumerate(self.classes):
            reach = min(group.longest // _CELL + 2, len(cells) - 1)
            near = np.flatnonzero(cells[reach:] - cells[:len(cells) - reach] >= group.least)
            if not len(near):
                continue
            # Sequences of this class alone, in the cells that windows from there can touch.
            near = np.unique(near[:, None] + np.arange(2 * reach))
            near = near[near < len(cells) - 1]
            places = (near[:, None] * _CELL + np.arange(_CELL)).reshape(-1)
            own = np.zeros(len(places) + 1, dtype=np.int64)
            inside = places < len(grams)
            own[1:][inside] = self.table[grams[places[inside]]] >> np.uint64(k % 64) & np.uint64(1)
            total = np.cumsum(own)
            ends = np.minimum(np.arange(len(places)) + group.longest + 1, len(places))
            full = (total[ends] - total[:-1] >= group.least) & (places < len(data))
            starts = _word_starts(data, places[full], edges)
            if len(starts):
                self._verify(data, edges, group, starts, best)
        if len(self.short):
            for row, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                text = data[low:high].tobytes().decode("utf-8", "replace")
                for last, (length, numbers) in self.short.iter(text):
                    start, end = last + 1 - length, last + 1
                    if (start == 0 or _apart(text[start - 1], text[start])) and (end == len(text) or _apart(text[last], text[end])):
                        for number in numbers:
                            best.setdefault((row, number), (0, start, end))
        return [(row, self.items[number][0], start, end, distance)
                for (row, number), (distance, start, end) in sorted(best.items())]

    def _verify(self, data, edges, group, starts, best) -> None:
        rows = np.searchsorted(edges, starts, "right") - 1
        row_of = dict(zip(starts.tolist(), rows.tolist()))
        regions: dict[tuple[int, int], list[list[int]]] = {}
        for start, number in sorted(group.candidates(data, starts)):
            length = len(self.items[number][1].encode())
            spare = 4 * self.edits[number] + _CELL
            low, high = start - spare, start + length + spare
            known = regions.setdefault((row_of[start], number), [])
            if known and low <= known[-1][1]:
                known[-1][1] = high
            else:
                known.append([low, high])
        for (row, number), places in regions.items():
            for low, high in places:
                low, high = max(low, int(edges[row])), min(high, int(edges[row + 1]))
                # Never begin inside a character.
                while low > edges[row] and data[low] & 0xC0 == 0x80:
                    low -= 1
                while high < edges[row + 1] and data[high] & 0xC0 == 0x80:
                    high += 1
                distance, start, end = edit_match(self.items[number][1], data[low:high].tobytes().decode("utf-8", "replace"))
                if distance <= self.edits[number]:
                    before = int(np.count_nonzero(data[edges[row]:low] & 0xC0 != 0x80))
                    found = distance, before + start, before + end
                    best[row, number] = min(best.get((row, number), found), found)


def _searched(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    finder = PassageFinder(items)
    for batch in batches:
        at = 0
        for block in blocks(batch.column("text"), TEXT_BYTES):
            found = finder.find(block.data, block.edges)
            if found:
                row, item, start, end, distance = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array([at + r for r in row]))]
                    + [pa.array(x, pa.int64()) for x in (item, start, end, distance)],
                    ["row", "item_id", "start", "end", "distance"])
            at += block.rows


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold benchmark items: doc_id, item_id, start, end, distance.

    An item counts as held where a stretch of the text is at most 5 % of the item's
    characters of edits away from it, A-Z lower-cased.  Each row of ``documents``
    gives one row for each item it holds, at the closest (then first) place, in code
    points.  Items under 20 characters count only word for word, between the borders of
    words.  Null and empty texts hold nothing, and null, empty or blank items are in no
    text.  Other columns are ignored.

    The benchmark is the query set: it goes to the workers in blocks of at most
    about 4 MB, and every block is looked for in all documents.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        F.trim("text") != "").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / ITEM_BYTES) or 1
    rows = documents.select(F.struct("doc_id").alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    found = None
    for part in range(parts):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        held = rows.mapInArrow(lambda batches, block=block: _searched(batches, block),
                               f"row {kind}, item_id long, start long, end long, distance long")
        found = held if found is None else found.union(held)
    return found.select("row.doc_id", "item_id", "start", "end", "distance")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item; all columns stay.

    Rows that share a doc_id go together; a row without doc_id stays.
    """
    return documents.join(find_passages(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)
