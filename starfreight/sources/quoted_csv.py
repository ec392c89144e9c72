"""Reading large CSV files whose quoted fields may hold line breaks, in many tasks.

A split of a file cannot tell by itself whether its first line starts a record or goes
on inside a quoted field.  So the quotes of every split are counted first: an odd number
of quotes before a split means that it starts inside a field.  With that known, each
split cuts its own lines into records, and the few records that cross a border between
splits are put together from their pieces.

Lines end with a line feed, or a carriage return and a line feed.  Inside quotes both
are part of the field, as are separators, spaces and doubled quotes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfreight.sources.csv_texts import RECORD_BITS, REQUIRED_COLUMNS, order_lines, with_fields, with_places
from starfreight.sources.raw_csv import ORDER_HEADERS


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line with its file and the start of its split, in file order within a task."""
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.unix_micros("_metadata.file_modification_time").alias("changed"), F.col("value").alias("line"))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The stretches of ``batch`` that come from one split each."""
    blocks = batch.column("block").to_numpy()
    files = batch.column("file").dictionary_encode().indices.to_numpy()
    cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (files[1:] != files[:-1])) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield (batch.column("file")[start].as_py(), int(blocks[start])), batch.slice(start, end - start)


def _parity(lines: pa.Array, odd: int) -> tuple[np.ndarray, int]:
    """Whether each line starts inside quotes, and whether the text after the last one would."""
    quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False), dtype=np.int64)
    return (np.r_[0, quotes[:-1]] + odd) % 2, int(quotes[-1] + odd) % 2


def _filled(lines: pa.Array) -> np.ndarray:
    return pc.binary_length(pc.utf8_rtrim(lines, "\r")).to_numpy(zero_copy_only=False) > 0


def _header(lines: list[str]) -> tuple[str, bool]:
    """The first record of ``lines``, and whether it ends before the last of them."""
    inside, record = False, []
    for line in lines:
        if record and not inside:
            return "\n".join(record), True
        if record or line.rstrip("\r"):
            record.append(line)
        inside ^= line.count('"') % 2 == 1
    return "\n".join(record), False


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each split: when its file changed, whether it holds an odd number of quotes, the records that start in it
    if it begins outside or inside quotes, and, of a file's first split, the header record."""
    totals: dict[tuple[str, int], tuple[int, int, int]] = {}
    headers: dict[tuple[str, int], str] = {}
    changed: dict[tuple[str, int], int] = {}
    opened: list[str] | None = None
    for batch in batches:
        for split, run in _runs(batch):
            odd, outside, inside = totals.get(split, (0, 0, 0))
            if split not in totals:
                changed[split] = run.column("changed")[0].as_py()
                opened = [] if split[1] == 0 else None
            starts_inside, after = _parity(run.column("line"), odd)
            filled = _filled(run.column("line"))
            totals[split] = (after, outside + int((filled & (starts_inside == 0)).sum()), inside + int((filled & (starts_inside == 1)).sum()))
            if opened is not None:
                opened += run.column("line").to_pylist()
                headers[split], ended = _header(opened)
                opened = None if ended else opened
    columns = [*zip(*totals)] or [(), ()], [*zip(*totals.values())] or [(), (), ()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(columns[0][0], pa.string()), *[pa.array(c, pa.int64()) for c in (columns[0][1], *columns[1])],
         pa.array([headers.get(split) for split in totals], pa.string()), pa.array([*changed.values()], pa.int64())],
        ["file", "block", "quotes", "outside", "inside", "header", "changed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each split: file, record, text, and for pieces of a record the block that they are from."""
    split, lines, odd, record = None, pa.array([], pa.string()), 0, 0

    def records(last: bool) -> Iterator[pa.RecordBatch]:
        """What ``lines`` holds; an open record at the end is left there, unless the split ends."""
        nonlocal lines, odd, record
        if not len(lines):
            return
        inside, after = _parity(lines, odd)
        starts = np.flatnonzero((inside == 0) & _filled(lines))
        # Lines between records are blank and belong to none.
        kept = (inside == 1) | _filled(lines)
        head = odd == 1
        first = np.r_[0, starts] if head else starts
        rest = len(lines)
        open_ = after == 1
        if open_ and not last:
            rest = int(first[-1])
            first = first[:-1]
        if len(first):
            chosen = np.flatnonzero(kept[:rest])
            offsets = np.r_[np.searchsorted(chosen, first), len(chosen)]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines.take(pa.array(chosen))), "\n")
            numbers = record + np.arange(len(first)) - head
            piece = np.zeros(len(first), dtype=bool)
            piece[0] |= head
            piece[-1] |= open_ and last
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(split[0]), len(first)), pa.array(numbers), texts,
                 pa.array(np.full(len(first), split[1]), mask=~piece)], ["file", "record", "text", "piece"])
            record = int(numbers[-1]) + 1
            # What is left starts a record of its own, outside quotes.
            odd = 0
        lines = lines.slice(rest)

    for batch in batches:
        for here, run in _runs(batch):
            if here != split:
                yield from records(last=True)
                split, lines = here, pa.array([], pa.string())
                odd, record = run.column("odd")[0].as_py(), run.column("first")[0].as_py()
            lines = pa.concat_arrays([lines, run.column("line")])
            yield from records(last=False)
    yield from records(last=True)


def _plain(record: Column) -> Column:
    return F.regexp_replace(record, "\r$", "")


def read_records(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """The records of the files ``paths`` (file, record from 0 and text), and the header of each file (file, header
    and changed, the microsecond of its last change).

    ``text`` is the record as written, without its line end.  The header is not among the
    records, and neither are blank lines between them; a byte-order mark is left out.  A
    quote that is never closed runs to the end of its file.
    """
    lines = _lines(spark, paths)
    counts = lines.mapInArrow(_counted, "file string, block long, quotes long, outside long, inside long, header string, changed long")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    started = F.when(F.col("odd") == 1, F.col("inside")).otherwise(F.col("outside"))
    splits = counts.withColumn("first", F.coalesce(F.sum(started).over(before), F.lit(0))).select(
        "file", "block", "odd", "first", "header", "changed").checkpoint()
    # One small row for each split of the input, so far smaller than the text itself.
    cut = lines.join(F.broadcast(splits.select("file", "block", "odd", "first")), ["file", "block"]).select("file", "block", "line", "odd", "first").mapInArrow(
        _cut, "file string, record long, text string, piece long")
    records = cut.where("piece is null").select("file", "record", "text")
    if not splits.where("odd = 1").isEmpty():
        pieces = cut.where("piece is not null").groupBy("file", "record").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "text"))), lambda p: p["text"]), "\n").alias("text"))
        records = records.unionByName(pieces)
    return (records.where("record > 0").select("file", (F.col("record") - 1).alias("record"), _plain(F.col("text")).alias("text")),
            splits.where("block = 0").select("file", "changed", _plain(F.regexp_replace("header", "^\ufeff", "")).alias("header")))


def read_order_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Order lines of the exports ``paths``, without their personal and redundant columns.

    Returns ``line_no``, ``ingest_ts`` (when the file was last changed, in UTC) and the
    columns of order lines that an export holds.  ``line_no``
    follows the files' paths and then the position in the file; lines of a single file
    are numbered from 0.  Columns are found by each file's header; a file that lacks a
    named header stops the read, also where its column is left out.
    """
    records, headers = read_records(spark, paths)
    places = with_places(headers, F.col("header"), "file", ";", ORDER_HEADERS, REQUIRED_COLUMNS)
    # One row for each file, of which a read lists all anyway.  It goes to every task: a join by file
    # would bring all records of a large file to one task.
    places = places.withColumn("file_no", F.row_number().over(Window.orderBy("file")) - 1)
    line_no = F.shiftleft(F.col("file_no").cast("long"), RECORD_BITS) + F.col("record")
    arrived = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("changed") / 1_000_000)
    fields = with_fields(records.join(F.broadcast(places), "file").select(line_no.alias("line_no"), arrived.alias("ingest_ts"), F.col("text").alias("record"), "place"), ";", ORDER_HEADERS)
    return fields.select("line_no", "ingest_ts", *order_lines(fields))
