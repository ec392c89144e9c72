"""The incremental refresh goes on from its star when files are added."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starfreight import jobs
from starfreight.sources.tables import read_table


def test_merge_opens_the_added_file_alone(spark, data_root, tmp_path):
    source = tmp_path / "source"
    lines = source / "order_lines.parquet"
    raw = read_table(spark, f"{data_root}/sf0.001", "order_lines")
    for lookup in ("category_lookup", "region_lookup"):
        read_table(spark, f"{data_root}/sf0.001", lookup).write.parquet(str(source / f"{lookup}.parquet"))
    last = raw.agg(F.max("line_no")).first()[0] - 100
    raw.where(F.col("line_no") <= last).coalesce(1).write.parquet(str(lines))
    jobs.incremental_refresh(spark, str(source)).collect()
    early = next(lines.glob("part-*"))
    text, stamp = early.read_bytes(), os.stat(early)
    raw.where(F.col("line_no") > last).coalesce(1).write.mode("append").parquet(str(lines))
    # The early file keeps its size and time but can't be read, so a run that opened it would fail.
    early.write_bytes(bytes(len(text)))
    os.utime(early, ns=(stamp.st_atime_ns, stamp.st_mtime_ns))
    (lines / f".{early.name}.crc").unlink(missing_ok=True)
    grown = {r.table_name: r.row_count for r in jobs.incremental_refresh(spark, str(source)).collect()}
    early.write_bytes(text)
    full = {r.table_name: r.row_count for r in jobs.refresh_star_schema(spark, str(source)).collect()}
    assert grown == full
