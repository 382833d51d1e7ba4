"""Typed views of the loosely typed fields the collections carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text as the collections send it: optional blanks, sign, digits with an
# optional fraction, optional exponent. Anything else (empty, NaN, words) is no number.
DECIMAL_TEXT = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"


def parse_decimal(col: Column | str) -> Column:
    """Decimal text to DOUBLE; NULL for empty, ``NaN`` or any other text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, DECIMAL_TEXT, 1).try_cast("double")


def utc_date(col: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def strip_unicode_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, no-break spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\s\x{85}\p{Z}\x{FEFF}]+|[\s\x{85}\p{Z}\x{FEFF}]+$", "")


def parse_nano_text_timestamp(col: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS.fffffffff`` read as UTC; digits past microseconds dropped."""
    c = F.col(col) if isinstance(col, str) else col
    m = F.regexp_extract(c, r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d{1,9}))?$", 1)
    frac = F.rpad(F.substring(F.regexp_extract(c, r"\.(\d{1,9})$", 1), 1, 6), 6, "0")
    text = F.concat(m, F.lit("."), frac, F.lit("Z"))
    return F.when(m != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX")))
