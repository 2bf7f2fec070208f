"""Small, codegen-friendly column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def exactly(c: "str | Column", value) -> Column:
    """Exact, case- and space-sensitive equality; null never matches."""
    return _col(c) == F.lit(value)


def non_empty(c: "str | Column") -> Column:
    """True for a non-null, non-empty string (no trimming)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c: "str | Column") -> Column:
    """True for null or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def utc_date(ts: "str | Column") -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d: "str | Column") -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def normal_email(c: "str | Column") -> Column:
    """Email with surrounding white space removed and letters lower-cased; '' becomes null."""
    trimmed = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(trimmed != F.lit(""), trimmed)
