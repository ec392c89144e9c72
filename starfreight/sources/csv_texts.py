"""Reading files that are delivered as rows of a table, each holding a whole CSV text.

Texts are cut into records and fields by Spark's regular-expression functions, and
every file's columns are found by its own header, so files may order them
differently.  Quoted fields may hold separators, line breaks and doubled quotes;
spaces count, and blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfreight import schemas
from starfreight.functions.parsing import parse_number
from starfreight.sources.raw_csv import NAMED_HEADERS, ORDER_HEADERS

# Bits of line_no that count the records of one file; the file's number lies above them.
RECORD_BITS = 40

# Delivered kind of file: header of each column of the table it is like.
TABLE_HEADERS = {
    "category_lookup": {"category_name": "category_name", "category_name_id": "category_name_id"},
    "region_lookup": {"order_region_name": "order_region_name", "order_region_id": "order_region_id"},
    "load_date": {"id_date": "ID_Date", "full_date": "Full_Date"},
    "load_sales": {"id_sales": "ID_Sales", "id_date": "ID_Date", "sales_value": "Sales_Value"},
    "load_profit": {"id_profit": "ID_Profit", "id_date": "ID_Date", "profit_value": "Profit_Value"},
    "load_shipping": {"id_shipping": "ID_Shipping", "id_date": "ID_Date", "shipping_delay": "Shipping_Delay"},
}


def _field(sep: str) -> str:
    # Possessive repeats never go back, so long texts need no deep stack.  Text after a
    # closing quote still belongs to the field.
    return rf'(?:"(?:[^"]++|"")*+")?+[^{sep}\r\n]*+'


def _record(sep: str) -> str:
    return rf"(?=[^\r\n]){_field(sep)}(?:{sep}{_field(sep)})*+"


def _fields(record: Column, sep: str) -> Column:
    """The fields of a record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(f"{sep}({_field(sep)})"), F.lit(1))


def _unquoted(field: Column) -> Column:
    quoted = F.regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)"', 1)
    after = F.substring(field, F.length(quoted) + 3, F.length(field))
    return F.when(field.startswith('"'), F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), after)).otherwise(field)


def read_texts(files: DataFrame, sep: str, headers: dict[str, tuple[str, ...]], required: set[str]) -> DataFrame:
    """The records of all files: file_no, position (from 0), arrived_ts and one text column for each of ``headers``.

    ``files`` has file_no, file_name, arrived_ts and content.  ``headers`` gives the
    accepted headers of each column; a column that a file lacks is null, unless it is
    one of ``required``: then a ValueError names the file and the headers.
    """
    text = F.regexp_replace("content", "^\ufeff", "")
    headed = files.select("file_no", "file_name", "arrived_ts", text.alias("text"))
    headed = with_places(headed, F.regexp_extract("text", _record(sep), 0), "file_name", sep, headers, required)
    records = headed.select("file_no", "arrived_ts", "place", F.posexplode(
        F.regexp_extract_all("text", F.lit(_record(sep)), F.lit(0))).alias("position", "record")).where("position > 0")
    return with_fields(records.withColumn("position", F.col("position") - 1), sep, headers).select(
        "file_no", "position", "arrived_ts", *headers)


def with_places(files: DataFrame, header: Column, name: str, sep: str, headers: dict[str, tuple[str, ...]],
                required: set[str]) -> DataFrame:
    """``files`` with ``place``: where each of ``headers`` stands in the ``header`` record of a file, 0 if absent.

    A ValueError names the first file (by column ``name``) that lacks a required header.
    """
    headed = files.withColumn("header", F.transform(_fields(header, sep), _unquoted))
    place = F.array(*[F.greatest(*[F.array_position("header", h) for h in names], F.lit(0)) for names in headers.values()])
    lacking = F.filter(F.array(*[
        F.when(~F.arrays_overlap("header", F.array(*map(F.lit, headers[c]))), F.lit(headers[c][0])) for c in sorted(required)]),
        lambda h: h.isNotNull())
    bad = headed.select(F.col(name).alias("name"), lacking.alias("lacking")).where(F.size("lacking") > 0).first()
    if bad:
        raise ValueError(f"{bad.name} lacks the headers {', '.join(bad.lacking)}")
    return headed.withColumn("place", place).drop("header")


def with_fields(records: DataFrame, sep: str, headers: dict[str, tuple[str, ...]]) -> DataFrame:
    """``records`` (record, place and others) with one text column for each of ``headers`` instead of the record."""
    others = [c for c in records.columns if c not in ("record", "place")]
    split = records.select(*others, "place", _fields(F.col("record"), sep).alias("fields"))
    return split.select(*others, *[_unquoted(F.get("fields", F.get("place", F.lit(k)) - 1)).alias(c) for k, c in enumerate(headers)])


def _typed(df: DataFrame, column: str, kind: str) -> Column:
    if kind == "double":
        return parse_number(column)
    return F.col(column) if kind == "string" else F.col(column).try_cast(kind)


REQUIRED_COLUMNS = {c for c, names in ORDER_HEADERS.items() if NAMED_HEADERS.intersection(names)}


def order_lines(lines: DataFrame) -> list[Column]:
    """The columns of order lines, typed, without the personal and redundant ones, from text columns of ``lines``."""
    return [_typed(lines, f.name, f.dataType.simpleString()).alias(f.name) for f in schemas.ORDER_LINES
            if f.name in ORDER_HEADERS and f.name not in schemas.DROPPED_COLUMNS]


def read_order_texts(files: DataFrame) -> DataFrame:
    """Order lines of all exports in ``files``, without their personal and redundant columns.

    ``line_no`` follows the files' numbers and then the position in the file.  Every
    named header must be present, also those of the columns left out.
    """
    lines = read_texts(files, ";", ORDER_HEADERS, REQUIRED_COLUMNS)
    return lines.select(
        (F.shiftleft(F.col("file_no").cast("long"), RECORD_BITS) + F.col("position")).alias("line_no"),
        F.col("arrived_ts").alias("ingest_ts"), *order_lines(lines))


def read_table_texts(files: DataFrame, kind: str) -> DataFrame:
    """All files of a loader table or name lookup as one table; an empty field is null."""
    headers = {c: (h,) for c, h in TABLE_HEADERS[kind].items()}
    rows = read_texts(files.where(F.col("kind") == kind), ",", headers, set(headers))
    return rows.select(*[
        F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in schemas.INPUT_SCHEMAS[kind]])
