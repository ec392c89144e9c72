"""Secrets in texts: fixed patterns, and a character network over everything that looks like one.

Candidates are runs of at least 16 characters that keys and tokens are made of.  A
small convolutional network reads each candidate with the characters around it, a
long one in overlapping windows.  It is trained on labelled findings: those the fixed
patterns confirm against the rest, and examples of both kinds that are drawn anew, so
that a table with few findings of its own has a network too.  The confirmed ones are
shown a second time, redrawn from all letters and digits and in the surroundings of an
unconfirmed candidate, so the network learns what random values look like and not only
the names they are set to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starfreight.llm.components import keep

KINDS = ("assign", "access", "hex", "model")
BASE_KINDS = KINDS[:3]
# Different labelled findings of each kind that the network is trained on, drawn evenly by a hash.
LABELLED_ROWS = 1500
# Drawn examples of each kind.
DRAWN_ROWS = 300
# Share of held-out secrets that the threshold must let through.
RECALL = 0.95
# Share of the other held-out findings that counts as the edge of their kind.
PRECISE = 0.995
# Log-odds from which the first network counts an unconfirmed finding as a secret.
SURE = 2.0
# Characters read before, in and after a candidate.
BEFORE, INSIDE, AFTER = 24, 40, 12

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """What the fixed patterns find: (start, end, kind), by start and then by kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def windows(start: int, end: int) -> Iterator[tuple[int, int]]:
    """The stretches in which a candidate is read: each overlaps half of the one before, and the last reaches its end."""
    yield start, min(end, start + INSIDE)
    for begin in range(start + INSIDE // 2, end - INSIDE // 2, INSIDE // 2):
        yield begin, min(end, begin + INSIDE)


def surroundings(text: str, start: int, end: int) -> str:
    """A stretch of a candidate between its neighbours, at fixed places; \\x00 fills the gaps."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0")
            + text[end:end + AFTER].ljust(AFTER, "\0"))


def _codes(contexts: list[str]) -> np.ndarray:
    codes = np.array(contexts, dtype=f"<U{BEFORE + INSIDE + AFTER}").view(np.uint32).reshape(len(contexts), BEFORE + INSIDE + AFTER)
    return np.minimum(codes, 127).astype(np.int64)


@dataclass
class SecretNetwork:
    """Character vectors, one layer of convolutions, the largest answer of each third, and a logistic output."""

    weights: dict[str, np.ndarray]
    threshold: float = 0.5
    scale: float = 1.0
    shift: float = 0.0

    WIDTH, DEPTH, FILTERS = 5, 8, 24
    PARTS = ((0, BEFORE - 4), (BEFORE, BEFORE + INSIDE - 4), (BEFORE + INSIDE, BEFORE + INSIDE + AFTER - 4))

    @classmethod
    def new(cls, random: np.random.Generator) -> SecretNetwork:
        def drawn(*shape: int) -> np.ndarray:
            return random.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        return cls({"vectors": random.normal(0, 0.5, (128, cls.DEPTH)).astype(np.float32),
                    "filters": drawn(cls.WIDTH * cls.DEPTH, cls.FILTERS), "bias": np.zeros(cls.FILTERS, np.float32),
                    "out": drawn(3 * cls.FILTERS, 1)[:, 0], "offset": np.zeros(1, np.float32)})

    def _forward(self, codes: np.ndarray):
        w = self.weights
        vectors = w["vectors"][codes]
        windows = np.lib.stride_tricks.sliding_window_view(vectors, self.WIDTH, axis=1)
        windows = windows.transpose(0, 1, 3, 2).reshape(len(codes), -1, self.WIDTH * self.DEPTH)
        answers = windows @ w["filters"] + w["bias"]
        best = np.concatenate([answers[:, a:b].argmax(axis=1) + a for a, b in self.PARTS], axis=1)
        filters = np.tile(np.arange(self.FILTERS), 3)
        pooled = np.maximum(answers[np.arange(len(codes))[:, None], best, filters], 0)
        return windows, best, pooled, pooled @ w["out"] + w["offset"][0]

    def logit(self, codes: np.ndarray) -> np.ndarray:
        """The raw score of each candidate."""
        return np.concatenate([self._forward(codes[k:k + 2048])[3] for k in range(0, len(codes), 2048)]
                              or [np.empty(0, np.float32)])

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """The calibrated probability that each candidate is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logit(codes) + self.shift, -50, 50)))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradients of the mean logistic loss."""
        windows, best, pooled, score = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels) / len(labels)
        back = error[:, None] * self.weights["out"] * (pooled > 0)
        chosen = windows[np.arange(len(codes))[:, None], best]
        back = back.reshape(len(codes), 3, self.FILTERS)
        chosen = chosen.reshape(len(codes), 3, self.FILTERS, -1)
        into = (back[..., None] * self.weights["filters"].T).reshape(len(codes), -1, self.WIDTH, self.DEPTH)
        vectors = np.zeros_like(self.weights["vectors"])
        read = codes[np.arange(len(codes))[:, None, None], best[:, :, None] + np.arange(self.WIDTH)]
        np.add.at(vectors, read, into)
        return {"vectors": vectors, "filters": np.einsum("npf,npfd->df", back, chosen), "bias": back.sum(axis=(0, 1)),
                "out": pooled.T @ error, "offset": error.sum(keepdims=True)}


def drawn_examples(random: np.random.Generator) -> tuple[list[str], list[str]]:
    """Surroundings of invented secrets, and of long words, paths, numbers and names that are none."""
    names = ["api_key = ", "token: ", 'secret="', "password=", "Authorization: Bearer ", "key ", "the ", ""]
    syllables = "an be con de er for ing ka lo men ner or per ra sch sta tion un ver wort".split()

    def word(parts: int) -> str:
        return "".join(random.choice(syllables, parts))

    def plain(kind: int) -> str:
        if kind == 0:
            return word(9)
        if kind == 1:
            return "/".join(word(3) for _ in range(4))
        if kind == 2:
            return "".join(random.choice(list(digits), 18))
        return random.choice(["-", "_"]).join(word(2) for _ in range(5)) if kind == 3 else str(random.choice(list("=-_ax"))) * 24

    def shown(value: str, name: str) -> str:
        text = f"{word(4)} {word(3)} {name}"
        return surroundings(f"{text}{value} {word(3)}, {word(4)}", len(text), len(text) + len(value))

    signs = [list(digits + "abcdef"), list(ascii_letters + digits), list(ascii_letters + digits + "+/")]
    secrets = ["".join(random.choice(signs[k % 3], random.integers(20, 41))) for k in range(DRAWN_ROWS)]
    return ([shown(value, str(random.choice(names))) for value in secrets],
            [shown(plain(k % 5), str(random.choice(["", "the ", "see ", "id "]))) for k in range(DRAWN_ROWS)])


def _fitted(codes: np.ndarray, labels: np.ndarray, passes: int, random: np.random.Generator) -> SecretNetwork:
    network = SecretNetwork.new(random)
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step = 0
    for _ in range(passes):
        for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            step += 1
            for k, g in network.gradients(codes[rows], labels[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                network.weights[k] -= (0.005 * first[k] / (1 - 0.9**step)
                                       / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def train(secrets: list[str], others: list[str], passes: int = 12) -> SecretNetwork:
    """Fit, calibrate and set the threshold on these findings and on drawn examples.

    ``others`` are unconfirmed, so there may be secrets among them.  Those that a first
    network, which has not seen them, is sure about are left out.  A fifth of the rest is
    held out: on it the scores are calibrated, and the threshold lets at least ``RECALL``
    of the secrets through.
    """
    random = np.random.default_rng(7)
    more_secrets, more_others = drawn_examples(random)
    secrets = secrets + more_secrets
    apart = _fitted(_codes(secrets + more_others), np.repeat([1.0, 0.0], [len(secrets), len(more_others)]).astype(np.float32), passes, random)
    others = [context for context, score in zip(others, apart.logit(_codes(others))) if score < SURE] + more_others
    drawn = iter(random.choice(list(ascii_letters + digits), len(secrets) * INSIDE))
    plain = [others[k % len(others)][:BEFORE] + re.sub("[^\0]", lambda _: next(drawn), s[BEFORE:-AFTER])
             + others[k % len(others)][-AFTER:] for k, s in enumerate(secrets)]
    codes = _codes(secrets + plain + others)
    labels = np.repeat([1.0, 0.0], [len(secrets) + len(plain), len(others)]).astype(np.float32)
    order = random.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    network = _fitted(codes[used], labels[used], passes, random)
    score, truth = network.logit(codes[held]).astype(float), labels[held]
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(network.scale * score + network.shift, -50, 50))) - truth
        network.scale = max(network.scale - 0.05 * float((error * score).mean()), 0.01)
        network.shift -= 0.05 * float(error.mean())
    score = network.scale * score + network.shift
    highest = np.quantile(score[truth == 1], 1 - RECALL, method="lower")
    # Where the two kinds lie apart, the middle between them lets more than that through.
    highest = min(highest, (highest + np.quantile(score[truth == 0], PRECISE)) / 2)
    network.threshold = float(1 / (1 + np.exp(-np.clip(highest, -50, 50))))
    return network


SPANS = "array<struct<start:long,end:long,kind:string>>"
_CANDIDATES = "array<struct<start:long,end:long,context:string,known:boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
_CANDIDATE_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("context", pa.string()), ("known", pa.bool_())]))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, candidates = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            base = base_spans(text)
            spans.append([dict(zip(("start", "end", "kind"), s)) for s in base])
            candidates.append([
                {"start": m.start(), "end": m.end(), "context": surroundings(text, a, b), "known": known}
                for m in _CANDIDATE.finditer(text) for known in [any(a < m.end() and m.start() < b for a, b, _ in base)]
                for a, b in windows(m.start(), m.end())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, _SPAN_TYPE), pa.array(candidates, _CANDIDATE_TYPE)],
            ["doc_id", "base", "candidates"])


def _judged(batches: Iterator[pa.RecordBatch], network: SecretNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("base").to_pylist()
        lists = batch.column("candidates")
        found = lists.flatten()
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        if len(found):
            new = ~found.field("known").to_numpy(zero_copy_only=False)
            chance = np.zeros(len(found))
            chance[new] = network.probability(_codes(found.field("context").filter(pa.array(new)).to_pylist()))
            chosen = np.flatnonzero(new & (chance >= network.threshold))
            starts, ends = (found.field(c).to_numpy(zero_copy_only=False)[chosen] for c in ("start", "end"))
            # Several windows of one candidate give one span.
            for k, start, end in sorted(set(zip(row[chosen].tolist(), starts.tolist(), ends.tolist()))):
                spans[k].append({"start": start, "end": end, "kind": "model"})
        for own in spans:
            own.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPAN_TYPE)], ["doc_id", "spans"])


def _candidates(documents: DataFrame) -> DataFrame:
    """The patterns' findings and all candidates of every text, computed once."""
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return keep(rows.mapInArrow(_gathered, f"doc_id {kind}, base {SPANS}, candidates {_CANDIDATES}"))


def _learned(gathered: DataFrame) -> SecretNetwork:
    each = gathered.select(F.explode("candidates").alias("c")).select("c.context", "c.known").distinct()
    # Kept first, so that the tasks' shares are merged by a worker and not by the driver.
    drawn = keep(each.where("known").orderBy(F.xxhash64("context"), "context").limit(LABELLED_ROWS).union(
        each.where("not known").orderBy(F.xxhash64("context"), "context").limit(LABELLED_ROWS))).collect()
    labelled = {known: [r.context for r in drawn if r.known == known] for known in (True, False)}
    return train(labelled[True], labelled[False])


def learn_secrets(documents: DataFrame) -> SecretNetwork:
    """A network trained on the findings in ``documents``, for use on other tables."""
    return _learned(_candidates(documents))


def find_secrets(documents: DataFrame, network: SecretNetwork | None = None) -> DataFrame:
    """The secrets in every text: doc_id and spans (start, end, kind), in code points.

    Kinds: ``assign`` (a value of six or more characters set to a name like "token"),
    ``access`` (an access key id), ``hex`` (24 or more hexadecimal digits) and
    ``model`` (only the network's finding).  One row for each row of ``documents``,
    repeated rows included.  A null or empty text has an empty list.  ``network`` judges
    the candidates (see ``learn_secrets``); without one, the table's own findings train
    it.  Other columns are ignored.
    """
    gathered = _candidates(documents)
    network = network or _learned(gathered)
    kind = gathered.schema["doc_id"].dataType.simpleString()
    return gathered.mapInArrow(lambda batches: _judged(batches, network), f"doc_id {kind}, spans {SPANS}")


def mask_secrets(documents: DataFrame, mask: str = "[secret]", network: SecretNetwork | None = None) -> DataFrame:
    """``documents`` with every secret in text replaced by ``mask``; other columns and rows stay.

    Rows are matched by a digest of their text, so null or repeated ids do no harm.
    ``network`` is used as in ``find_secrets``.
    """
    digest = F.sha2("text", 256)
    found = find_secrets(documents.select(digest.alias("doc_id"), "text"), network).where("size(spans) > 0").dropDuplicates(["doc_id"])
    # The row travels as one column, so that its own columns may have any name.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), digest.alias("digest"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(_without("row.text", "spans", mask))
    return rows.join(found, F.col("digest") == F.col("doc_id"), "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _without(text: str, spans: str, mask: str):
    """``text`` with overlapping spans merged and each replaced by ``mask``."""
    state = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            F.when(x["start"] < s["at"], s["done"]).otherwise(F.concat(
                s["done"], F.substring(F.col(text), (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")),
                F.lit(mask))).alias("done"),
            x["end"].alias("at"))))
    return F.concat(state["done"], F.substring(F.col(text), (state["at"] + 1).cast("int"), F.lit(2**31 - 1)))
