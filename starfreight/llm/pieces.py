"""SentencePiece BPE encoding and decoding with a prefix table.

For each prefix of a word the table holds the one piece that can come last in
the prefix's encoding.  An Aho-Corasick automaton names the pieces that end at a
position; the right one is the piece that keeps its border with the last piece
of the prefix before it.  The ids are then read off backwards.  Each word costs
time in proportion to its length, and repeated words are looked up.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
# Words, and pairs of pieces, remembered by one worker; a full memory is emptied.
REMEMBERED_WORDS = 600_000
REMEMBERED_BORDERS = 1_000_000


class PieceCodec:
    """Encodes as the BPE model in ``data`` (a serialised SentencePiece model) does.

    The model must leave texts unnormalised, add a leading space, fall back to
    bytes and rank its pieces, apart from runs of spaces, by distinct scores.
    """

    def __init__(self, data: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        size = len(model)
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.scores = {pieces[i]: model.get_score(i) for i in plain}
        ranked = [self.scores[p] for p in self.ids if len(p) > 1 and p.strip(SPACE)]
        if len(set(ranked)) != len(ranked) or model.normalize("ﬁ  a") != f"{SPACE}ﬁ{SPACE}{SPACE}a":
            raise ValueError("the model normalises texts or ranks two pieces alike")
        if any(SPACE in p.lstrip(SPACE) or (p.startswith(SPACE * 2) and p.strip(SPACE)) for p in self.ids):
            raise ValueError("the model has pieces across words")
        self.end = model.eos_id()
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # What each id stands for; control pieces stand for nothing.
        self.surface = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        for b, i in enumerate(self.byte):
            self.surface[i] = bytes([b])
        self.lines_apart = not any("\n" in p for p in self.ids)
        self.characters = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if piece.strip(SPACE) or piece == SPACE:
                self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.histories: dict[str, list[tuple[float, str, str]] | None] = {}
        self.longest = max(len(p) for p in self.ids if not p.strip(SPACE))
        self.borders: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _merges(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Merge the best-ranked neighbours of ``text``, leftmost first, until none can be merged.

        Returns the parts left over, and for each merge its score and the first and
        last part after it.
        """
        parts, steps = list(text), []
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            steps.append((best, parts[0], parts[-1]))
        return parts, steps

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """How ``piece`` is merged from its characters; None if the model never makes it."""
        if piece not in self.histories:
            parts, steps = self._merges(piece)
            self.histories[piece] = [(np.inf, piece[0], piece[-1]), *steps] if len(parts) == 1 else None
        return self.histories[piece]

    def _keeps(self, before: str, piece: str) -> bool:
        """Whether two pieces side by side stay as they are.

        Both are merged step by step, the better-ranked step first; they stay apart
        unless a piece across their border outranks the next step of either.
        """
        right = self._history(piece)
        if right is None or not before:
            return right is not None
        left = self._history(before)
        i = j = 0
        while True:
            across = self.scores.get(left[i][2] + right[j][1], -np.inf)
            a = left[i + 1][0] if i + 1 < len(left) else -np.inf
            b = right[j + 1][0] if j + 1 < len(right) else -np.inf
            if across > a and across >= b:
                return False
            if a == b == -np.inf:
                return True
            if a >= b:
                i += 1
            else:
                j += 1

    def _known(self, word: str) -> list[int]:
        """The ids of a word all of whose characters are pieces."""
        if len(self.borders) > REMEMBERED_BORDERS:
            self.borders.clear()
        borders = self.borders
        last = [""] + [None] * len(word)
        for at, (length, piece) in self.automaton.iter(word):
            before = last[at + 1 - length]
            if before is None or last[at + 1] is not None:
                continue
            pair = before, piece
            keeps = borders.get(pair)
            if keeps is None:
                keeps = borders[pair] = self._keeps(before, piece)
            if keeps:
                last[at + 1] = piece
        found, at = [], len(word)
        while at:
            found.append(self.ids[last[at]])
            at -= len(last[at])
        return found[::-1]

    def _word(self, word: str) -> bytes:
        """The ids of one word, as 32-bit numbers; characters without a piece become bytes."""
        if self.characters.issuperset(word):
            found = self._known(word)
        else:
            found, start = [], 0
            for k, character in enumerate(word):
                if character not in self.characters:
                    found += self._known(word[start:k]) + [self.byte[b] for b in character.encode("utf-8")]
                    start = k + 1
            found += self._known(word[start:])
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        ids = array("i", found).tobytes()
        if len(word) < 100:
            self.words[word] = ids
        return ids

    def _spaces(self, count: int) -> bytes:
        """The ids of a run of spaces; its first piece depends on the nearest spaces only."""
        found = []
        while count:
            piece = self._merges(SPACE * min(count, 2 * self.longest))[0][0]
            found.append(self.ids[piece])
            count -= len(piece)
        return np.array(found, dtype=np.int32).tobytes()

    def _line(self, line: str) -> list[bytes]:
        """The ids of a line whose spaces are already marks."""
        get = self.words.get
        first, *rest = line.split(SPACE)
        out = [get(first) or self._word(first)] if first else []
        if SPACE * 2 not in line:
            return out + [get(w) or self._word(w) for w in [SPACE + w for w in rest]]
        single = self._spaces(1)
        waiting = 0
        for k, word in enumerate(rest):
            if not word and k < len(rest) - 1:
                waiting += 1
                continue
            ids = get(SPACE + word) or self._word(SPACE + word)
            if waiting:
                if ids[:4] == single:
                    ids = self._spaces(waiting + 1) + ids[4:]
                else:
                    ids = self._spaces(waiting) + ids
                waiting = 0
            out.append(ids)
        return out

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, closed by the end id."""
        end = np.array([self.end], dtype=np.int32).tobytes()
        if not text:
            return np.frombuffer(end, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        lines = marked.split("\n") if self.lines_apart else [marked]
        feed = self._word("\n") if self.lines_apart else b""
        return np.frombuffer(feed.join(b"".join(self._line(line)) for line in lines) + end, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, without the leading space that encoding adds."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(data: bytes) -> PieceCodec:
    """One codec for all tasks of a worker, so that words are remembered between them."""
    return PieceCodec(data)


def _coded(batches: Iterator[pa.RecordBatch], data: bytes, rows: int = 256) -> Iterator[pa.RecordBatch]:
    codec = _codec(data)
    for whole in batches:
        for start in range(0, whole.num_rows, rows):
            batch = whole.slice(start, rows)
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            edges = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
            coded = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids)))
            decoded = pa.array([codec.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, coded, decoded], [*batch.schema.names, "ids", "decoded"])


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Add the token ids of every text and the text that the ids decode to.

    Returns doc_id, text, ids (array of int, closed by the end id) and decoded.  A
    null or empty text has the end id alone and decodes to an empty text.  Rows
    stay as they are, repeated ones included; other columns are left out.

    ``model_path`` is read on the driver, so it may be a local file.
    """
    with open(model_path, "rb") as file:
        data = file.read()
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _coded(batches, data),
                           f"doc_id {kind}, text string, ids array<int>, decoded string")
