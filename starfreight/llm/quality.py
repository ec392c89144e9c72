"""Quality rules: fixed limits on document statistics, then boosted trees over them.

The trees are fitted on labelled documents and applied to the statistics of all
documents.  More symbols or more repetition never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starfreight.llm.boosted_trees import BoostedTrees, fit
from starfreight.llm.components import keep
from starfreight.llm.words import _STEP, Block, blocks, mix

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Labelled documents that the trees are fitted on, drawn evenly by a hash.
LABELLED_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_marks")
# Features of the trees (see ``features``), and how the score may move with each.
MONOTONE = np.array([0, 0, -1, 0, -1, 0, 0, 0, 0, 0])


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_MARKS = _bytes("!?;:")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = np.r_[False, keys[order][1:] == keys[order][:-1]]
    same[:-1] |= same[1:]
    result = np.zeros(len(keys), dtype=bool)
    result[order] = same
    return result


def statistics(block: Block) -> np.ndarray:
    """The counts named in ``COUNTS`` for each row of ``block``."""
    data, edges, rows = block.data, block.edges, block.rows

    def marked(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(mask)][edges])

    starts, ends = block.words()
    row = block.row_of(starts)
    words = block.hashes(starts, ends)
    characters = np.r_[0, np.cumsum(data & 0xC0 != 0x80)]
    high = row.astype(np.uint64) << np.uint64(48)
    distinct = np.unique(high | words >> np.uint64(16))

    covered = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        step = np.uint64(_STEP)
        windows = mix(mix(words[:-2] * step + words[1:-1]) * step + words[2:])
        whole = row[:-2] == row[2:]
        at = np.flatnonzero(whole)
        at = at[_repeated(high[at] | windows[at] >> np.uint64(16))]
        for k in range(3):
            covered[at + k] = True

    line_starts, line_ends = block.runs(data != ord("\n"))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_row = block.row_of(line_starts)
    lines = np.unique(line_row.astype(np.uint64) << np.uint64(48)
                      | block.hashes(line_starts, line_ends) >> np.uint64(16))

    def per_row(x: np.ndarray) -> np.ndarray:
        return np.bincount(x, minlength=rows)

    n_lines = per_row(line_row)
    return np.stack([
        per_row(row), np.bincount(row, characters[ends] - characters[starts], rows), marked(_SYMBOLS[data]),
        n_lines - per_row((lines >> np.uint64(48)).astype(np.int64)), per_row(row[covered]), n_lines,
        per_row((distinct >> np.uint64(48)).astype(np.int64)),
        marked(_CAPITALS[data]), marked(_DIGITS[data]), marked(_MARKS[data]),
    ], axis=1).astype(np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """The trees' features: the logarithm of the word count, then ratios of the counts."""
    words, characters, symbols, copies, repeated, lines, distinct, capitals, digits, marks = counts.T.astype(float)
    n, size = np.maximum(words, 1), np.maximum(characters, 1)
    return np.stack([np.log1p(words), characters / n, symbols / n, copies / np.maximum(lines, 1), repeated / n,
                     words / np.maximum(lines, 1), distinct / n, capitals / size, digits / size, marks / n], axis=1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for block in blocks(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(at, block.rows), *map(pa.array, statistics(block).T)],
                ["row", *COUNTS])
            at += block.rows


def _scored(batches: Iterator[pa.RecordBatch], trees: BoostedTrees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees.probability(features(counts)))],
                                         [*batch.schema.names, "score"])


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every document.

    Returns one row per row of ``documents``: doc_id, the counts in ``COUNTS``,
    base_failed (under 50 words, or more than half of the words in repeated
    three-word windows), score (the trees' probability of good quality) and kept.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with nulls are left out.
    Without labels of both kinds the score is null and the fixed limits decide.  A
    null or empty text has no words and so fails.  Other columns are ignored.
    """
    return _judged(documents.select(F.struct("doc_id").alias("row"), "text"), labels).select("row.*", *COUNTS, "score", "base_failed", "kept")


def _judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of each text, beside its ``row``, a struct with doc_id."""
    rows = documents.select("row", F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    counted = keep(rows.mapInArrow(_counted, ", ".join([f"row {kind}", *(f"{c} long" for c in COUNTS)])))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # Kept first, so that the tasks' shares are merged by a worker and not by the driver.
    sample = keep(counted.withColumn("doc_id", F.col("row.doc_id")).join(known, "doc_id").orderBy(F.xxhash64("doc_id"), *COUNTS).limit(LABELLED_ROWS)
                  .select("quality", *COUNTS)).toPandas()
    quality = sample.pop("quality").to_numpy(float)
    if 0 < quality.sum() < len(quality):
        trees = fit(features(sample.to_numpy()), quality, MONOTONE)
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema)
        scored = counted.mapInArrow(lambda batches: _scored(batches, trees), f"{types}, score double")
    else:
        scored = counted.withColumn("score", F.lit(None).cast("double"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.coalesce("score", F.lit(1.0)) >= 0.5))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the quality rules keep; all columns stay.

    Each row is judged by its own text, also without doc_id or with one that others share.
    """
    digest = F.sha2(F.col("text").cast("string"), 256)
    judged = _judged(documents.select(F.struct("doc_id", digest.alias("digest")).alias("row"), "text"), labels)
    kept = judged.where("kept").select("row.*").distinct()
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("whole"), digest.alias("own_digest"))
    # The id is compared too, so that many copies of one text do not meet in one task.
    same = F.col("whole.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("own_digest") == F.col("digest"))
    return rows.join(kept, same, "left_semi").select("whole.*")
