"""Licence notices in texts, by likeness to known templates.

Texts are normalised to lower-case words without punctuation.  A line, a paragraph
or a run of words matches a template when the Dice coefficient of their word bigrams
is high enough.  The coefficient bounds how much the sizes may differ, so most lines
are compared with no template at all.

Runs find notices that share their line or paragraph with other words.  They have at
least as many words as the template: a shorter run would take "the Apache License,
Version 1.1" for version 2.0 by leaving out the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starfreight.llm.words import _STEP, Block, blocks, mix

LEAST_DICE = 0.8

# Notices as the licences' authors word them; several may stand for one licence.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)

# Letters, digits and every byte of a character beyond ASCII form words.
_WORD = np.zeros(256, dtype=bool)
_WORD[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = True


def _bigrams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the hash of each with the next word (0 for the last)."""
    starts, ends = block.runs(_WORD[block.data])
    words = block.hashes(starts, ends, fold=True)
    return starts, ends, np.r_[mix(words[:-1] * np.uint64(_STEP) + words[1:]), np.zeros(min(1, len(words)), np.uint64)]


class LicenseFinder:
    """Compares lines, paragraphs and runs of words with the templates (licence, text)."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        self.templates, self.lengths = [], []
        for name, text in templates:
            data = text.encode()
            _, _, pairs = _bigrams(Block(np.frombuffer(data, np.uint8), np.array([0, len(data)])))
            self.templates.append((name, frozenset(pairs[:-1].tolist())))
            self.lengths.append(len(pairs) - 1)
        self.known = np.unique(np.array([p for _, pairs in self.templates for p in pairs], dtype=np.uint64))
        self.seen = np.zeros(1 << 16, dtype=bool)
        self.seen[self.known >> np.uint64(48)] = True
        # Whether each template has each known bigram.
        self.has = np.array([[p in pairs for p in self.known.tolist()] for _, pairs in self.templates])

    def _runs(self, block: Block, starts: np.ndarray, pairs: np.ndarray, hit: np.ndarray) -> Iterator[tuple[int, str, float, int, int]]:
        """Runs of words that match a template: (row, licence, Dice coefficient, first word, last word)."""
        which = np.searchsorted(self.known, pairs[hit])
        # The last word of each hit's row; a bigram that begins there crosses into the next row.
        rows = np.searchsorted(block.edges, starts[hit], "right") - 1
        last = np.searchsorted(starts, block.edges[rows + 1]) - 1
        for (name, template), length, has in zip(self.templates, self.lengths, self.has):
            own = np.flatnonzero(has[which] & (hit < last))
            at = hit[own]
            # Bigrams that any match shares, and the most that it can have.
            shared = math.ceil(LEAST_DICE * len(template) / (2 - LEAST_DICE))
            longest = int(length * (2 - LEAST_DICE) / LEAST_DICE)
            ahead = at[shared - 1:]
            for k in np.flatnonzero((ahead - at[:len(ahead)] < longest) & (ahead < last[own[:len(ahead)]])):
                begin, stop = int(at[k]), int(last[own[k]])
                words, common, best = set(), set(), (0.0, 0)
                end = begin
                for n, pair in enumerate(pairs[begin:min(begin + longest, stop)].tolist(), 1):
                    words.add(pair)
                    if pair in template:
                        common.add(pair)
                        end = begin + n
                    if n >= length:
                        best = max(best, (2 * len(common) / (len(words) + len(template)), end), key=lambda b: b[0])
                if best[0] >= LEAST_DICE:
                    yield int(rows[own[k]]), name, best[0], begin, best[1]

    def find(self, block: Block) -> list[tuple[int, str, float, int, int]]:
        """The best place of each licence in each row: (row, licence, Dice coefficient, start, end)."""
        starts, ends, pairs = _bigrams(block)
        hit = np.flatnonzero(self.seen[pairs >> np.uint64(48)])
        hit = hit[np.isin(pairs[hit], self.known)]
        if not len(hit):
            return []
        line = block.data == ord("\n")
        gap = line.copy()
        gap[1:] &= line[:-1]
        best: dict[tuple[int, str], tuple[float, int, int]] = {}
        for breaks in (line, gap):
            first, last = block.runs(~breaks)
            for unit in np.unique(np.searchsorted(first, starts[hit], "right") - 1):
                low, high = np.searchsorted(starts, [first[unit], last[unit]])
                own = frozenset(pairs[low:max(low, high - 1)].tolist())
                for name, template in self.templates:
                    small, large = sorted((len(own), len(template)))
                    if 2 * small < LEAST_DICE * (small + large):
                        continue
                    dice = 2 * len(own & template) / (small + large)
                    if dice >= LEAST_DICE:
                        row = int(np.searchsorted(block.edges, first[unit], "right")) - 1
                        known = best.get((row, name))
                        if known is None or dice > known[0]:
                            best[row, name] = dice, int(first[unit]), int(last[unit])
        for row, name, dice, word, final in self._runs(block, starts, pairs, hit):
            found = dice, int(starts[word]), int(ends[final])
            known = best.get((row, name))
            if known is None or dice > known[0] or dice == known[0] and found[2] <= known[1]:
                best[row, name] = found
        # Close variants of one notice: only the closest licence counts for a place.
        places: dict[int, list[tuple[float, int, int]]] = {}
        for (row, _), found in best.items():
            places.setdefault(row, []).append(found)

        def characters(row: int, at: int) -> int:
            return int(np.count_nonzero(block.data[block.edges[row]:at] & 0xC0 != 0x80))

        return [(row, name, dice, characters(row, start), characters(row, end)) for (row, name), (dice, start, end) in sorted(best.items())
                if not any(d > dice and 2 * (min(e, end) - max(s, start)) > end - start for d, s, e in places[row])]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = LicenseFinder()
    for batch in batches:
        at = 0
        for block in blocks(batch.column("text")):
            found = finder.find(block)
            if found:
                row, name, dice, start, end = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array([at + r for r in row])), pa.array(name), pa.array(dice),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["row", "license", "dice", "start", "end"])
            at += block.rows


def find_licenses(documents: DataFrame) -> DataFrame:
    """The licence notices in every text: doc_id, license, dice, start and end.

    Each row of ``documents`` gives one row for each licence whose notice it holds, at
    the closest (then first) line, paragraph or run of words, in code points.  Where notices differ
    in a word or two, only the closest licence counts; equally close ones all do.
    Null and empty texts hold none.  Other columns are ignored.
    """
    rows = documents.select(F.struct("doc_id").alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_found, f"row {kind}, license string, dice double, start long, end long").select(
        "row.doc_id", "license", "dice", "start", "end")
