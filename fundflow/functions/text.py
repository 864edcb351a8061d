"""Expressions over raw delimited text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (from 0) of a split array, or null when the line is shorter."""
    return F.get(_col(fields), i)


def is_integer_text(c: Column | str) -> Column:
    """True for a base-10 integer that fits in 64 bits."""
    s = _col(c)
    return s.rlike(INTEGER_PATTERN) & s.try_cast("bigint").isNotNull()
