"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating field: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent; surrounded by optional space, tab, CR or LF.
STARS_PATTERN = r"\A[ \t\r\n]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\r\n]*\z"

# A line with nothing but white space.
BLANK_PATTERN = r"\A\s*\z"


def split_tokens(col: str | Column, sep: str = ",") -> Column:
    """Split text on a literal separator, keeping empty fields (a null stays null)."""
    pattern = "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)
    return F.split(col if isinstance(col, Column) else F.col(col), pattern, -1)


def by_length_then_text(arr: Column) -> Column:
    """Sort an array of ids by length, then binary text order.

    For plain digit ids this is numeric order, and it matches the order in which the
    friend lists are written out.
    """
    keyed = F.transform(arr, lambda x: F.struct(F.length(x).alias("n"), x.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])


def pair_low(a: str | Column, b: str | Column) -> Column:
    """The smaller id of an unordered pair, in binary text order ("10" before "9")."""
    return F.least(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def pair_high(a: str | Column, b: str | Column) -> Column:
    """The greater id of an unordered pair, in binary text order."""
    return F.greatest(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def is_blank(col: str | Column) -> Column:
    """True for an empty line or one holding only white space."""
    return (F.col(col) if isinstance(col, str) else col).rlike(BLANK_PATTERN)


def decimal_stars(field: Column) -> Column:
    """Parse a rating field; null unless it is a plain decimal number.

    "4", " 4.0 " and "4.0\\r" parse; "NaN", "Infinity", "4,5", "five" and "" give null.
    """
    number = F.regexp_extract(field, STARS_PATTERN, 1)
    return F.when(field.rlike(STARS_PATTERN), number.try_cast("double"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    Computed from the microseconds since the epoch, so no time-zone rule applies.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
