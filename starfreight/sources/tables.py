"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfreight import schemas


def table_path(source_dir: str, name: str) -> str:
    """Location of input table ``name`` inside ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, files: list[str] | None = None) -> DataFrame:
    """Read an input table, or only some of its ``files``; known tables get their declared schema.

    Columns are matched by name, so the file may hold them in any order.  A
    declared column the file lacks raises, instead of reading as nulls.  The
    files are listed once; a column stored with another type is cast.
    """
    path = table_path(source_dir, name)
    schema = schemas.INPUT_SCHEMAS.get(name)
    found = spark.read.parquet(*(files or [path]))
    if schema is None:
        return found
    missing = [f.name for f in schema if f.name not in found.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns: {', '.join(missing)}")
    types = {f.name: f.dataType for f in found.schema}
    return found.select(*[
        F.col(f.name) if types[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema
    ])
