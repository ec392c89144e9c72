"""Lenient parsing of exported text into typed columns.

All functions return Column expressions built from Spark built-ins, so they
stay inside whole-stage code generation and never raise on bad text: a value
that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" in the export (spreadsheet and dataframe
# spellings of a missing cell).  Compared exactly, case and all.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "#NA", "<NA>",
)

# Accepted timestamp shapes.  Fields may be unpadded; the whole text must match, and
# there is no year 0000 and no minute or second 60.
#   M/d/yyyy, M/d/yyyy H:mm, M/d/yyyy H:mm:ss
US_TIMESTAMP = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}( \d{1,2}:[0-5]?\d(:[0-5]?\d)?)?\z"
#   yyyy-MM-dd, yyyy-MM-dd HH:mm:ss
ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:[0-5]?\d:[0-5]?\d)?\z"
#   yyyy-M-d, the loader's date text
ISO_DATE = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"

# A plain signed decimal with '.' as the point: 12, -3.5, +0.25, .5, 7.
PLAIN_DECIMAL = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """The text itself, or null when it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def _fields(c: Column) -> Column:
    """The digit groups of a date text: separators become spaces, then one split.

    Splitting on a single literal character avoids compiling a pattern per
    row, which a character-class split would do.
    """
    return F.split(F.translate(c, "-/:", "   "), " ")


def _part(parts: Column, i: int, default: int | None = None) -> Column:
    value = F.get(parts, i).try_cast("int")
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_timestamp(c: Column | str) -> Column:
    """Text to a time-zone-free timestamp, or null.

    The whole text must have one of the accepted shapes and name a real
    calendar time; impossible dates such as 2016-13-40 give null.  Without one
    of the shapes there is no year.  So the timestamp itself needs no branch, and
    the text is split once per row: inside a branch, common expressions are
    evaluated each time.  Missing-value tokens match neither shape.
    """
    c = _col(c)
    parts = _fields(c)
    us = c.rlike(US_TIMESTAMP)
    iso = c.rlike(ISO_TIMESTAMP)
    year = F.when(us, F.get(parts, 2)).when(iso, F.get(parts, 0)).try_cast("int")
    month = F.when(us, F.get(parts, 0)).otherwise(F.get(parts, 1)).try_cast("int")
    day = F.when(us, F.get(parts, 1)).otherwise(F.get(parts, 2)).try_cast("int")
    return F.try_make_timestamp_ntz(
        year, month, day, _part(parts, 3, 0), _part(parts, 4, 0), _part(parts, 5, 0))


def parse_number(c: Column | str) -> Column:
    """Text to a double when it is a plain decimal, else null.

    Comma decimals ('12,50'), words ('abc', '3 days'), type suffixes ('1d',
    '2f') and 'NaN' all give null, so no NaN ever enters a measure.
    """
    c = null_if_missing(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_date_strict(c: Column | str) -> Column:
    """yyyy-M-d text to a date; anything else raises when evaluated.

    Used where a bad date must stop the job rather than drop the row.
    """
    c = _col(c)
    parts = _fields(c)
    made = F.try_make_timestamp_ntz(_part(parts, 0), _part(parts, 1), _part(parts, 2),
                                    F.lit(0), F.lit(0), F.lit(0))
    valid = c.rlike(ISO_DATE) & made.isNotNull()
    return F.when(valid, F.to_date(made)).otherwise(
        F.raise_error(F.concat(F.lit("invalid date text: "), F.coalesce(c, F.lit("null"))))
    )
