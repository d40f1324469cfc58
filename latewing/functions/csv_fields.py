"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs missing fields and unclosed quotes. Reporting a reason for every
rejected line requires access to the raw fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

from latewing.functions.clock import leading_date

# Matches a quoted field, or an unquoted field in which any embedded quotes are balanced. Possessive
# quantifiers prevent a regex stack overflow on very long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^",]++|"[^",]*+")*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields with quotes preserved, returning null if quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(is_well_formed, fields)


def field_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def is_clock_time(text: Column) -> Column:
    """Check whether ``text`` is a valid HHMM time of one to four digits, up to 2400."""
    return text.rlike(r"\A(?:\d|(?:[01]?\d|2[0-3])?[0-5]\d|2400)\z").eqNullSafe(True)


def parse_field(text: Column, dtype: DataType) -> Column:
    """Parse ``text`` as ``dtype``, returning null if invalid. Numbers must be plain decimals."""
    if isinstance(dtype, DateType):
        return leading_date(text)
    if isinstance(dtype, IntegralType):
        integer_part = F.substring_index(text, ".", 1)
        return F.when(
            text.rlike(r"\A[+-]?\d+(?:\.0+)?\z"), integer_part.try_cast(dtype)
        )
    if isinstance(dtype, DoubleType):
        return F.when(text.rlike(r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"), text.try_cast(dtype))
    return text
