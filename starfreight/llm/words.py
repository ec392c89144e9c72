"""Words and lines of Arrow text columns as numpy arrays.

Texts arrive as Arrow string columns.  Their UTF-8 bytes are cut into blocks of
whole rows, and every block is worked on as one numpy array, so no Python
string is made per word.  White space is the ASCII kind (space, tab, line feed,
vertical tab, form feed, carriage return), which never occurs inside a
multi-byte character.

Runs of bytes (words, lines) get 64-bit hashes from prefix sums of a polynomial
in the byte position, so hashing all words of a block costs a few passes over
its bytes whatever the word lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; numpy needs about forty times as much memory.
BLOCK_BYTES = 1 << 20
# Rows in a block; their numbers must fit into 16 bits.
BLOCK_ROWS = 65_535

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLAIN = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLDED = _PLAIN.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _PLAIN[ord("a"):ord("z") + 1]

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the polynomial's base or of its inverse."""
    if len(_powers[kind]) < n:
        factor = np.full(max(n, BLOCK_BYTES), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        factor[0] = 1
        _powers[kind] = np.multiply.accumulate(factor)
    return _powers[kind][:n]


@dataclass
class Block:
    """Consecutive rows of a text column; row i holds data[edges[i]:edges[i + 1]]."""

    data: np.ndarray
    edges: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.edges) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes, cut at row edges."""
        if not len(self.data):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.edges[1:] > self.edges[:-1]
        starts, ends = self.edges[:-1][filled], self.edges[1:][filled] - 1
        first[starts] = inside[starts]
        last[ends] = inside[ends]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        return self.runs(~WHITE[self.data])

    def row_of(self, starts: np.ndarray) -> np.ndarray:
        """The row that holds each start; ``starts`` must ascend."""
        return np.repeat(np.arange(self.rows), self.per_row(starts))

    def per_row(self, starts: np.ndarray) -> np.ndarray:
        """How many of the ascending ``starts`` each row holds."""
        return np.diff(np.searchsorted(starts, self.edges))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """A hash of each run; with ``fold``, A-Z count as a-z."""
        n = len(self.data)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_FOLDED if fold else _PLAIN)[self.data] * _power("up", n), out=total[1:])
        return mix((total[ends] - total[starts]) * _power("down", n + 1)[starts])


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of ``texts`` in blocks of about ``size`` bytes; a null counts as empty.

    A row is never split, so a longer text forms a block of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = int(np.searchsorted(edges, edges[at] + size, "right")) - 1
        end = min(max(end, at + 1), at + BLOCK_ROWS, len(texts))
        yield Block(data[edges[at]:edges[end]], edges[at:end + 1] - edges[at])
        at = end


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each row: (row, 48-bit hash), in ascending order.

    Words are compared with A-Z lower-cased.  A row with fewer words than
    ``size`` has one shingle, its whole word sequence; one without words has none.
    A block must hold fewer than 65,536 rows.
    """
    starts, ends = block.words()
    words = block.hashes(starts, ends, fold=True)
    count = block.per_row(starts)
    row = np.repeat(np.arange(block.rows), count)
    n = len(words)
    window = np.zeros(n, dtype=np.uint64)
    # Positions within a row that the window starting at each word can use.
    left = np.repeat(np.cumsum(count), count) - np.arange(n)
    for k in range(size):
        step = np.zeros(n, dtype=np.uint64)
        step[:max(0, n - k)] = words[k:]
        window = np.where(left > k, mix(window * np.uint64(_STEP) + step), window)
    first = np.repeat(np.cumsum(count) - count, count) == np.arange(n)
    kept = (left >= size) | first
    keys = np.unique((row[kept].astype(np.uint64) << np.uint64(48)) | (window[kept] >> np.uint64(16)))
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)
