"""Column expressions shared by the text operators that stay in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def uniform(*columns: str, seed: int) -> Column:
    """A number above 0 and below 1 that depends only on the columns' values and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


def in_fold(doc_id: str, folds: int) -> Column:
    """Whether a document belongs to the first of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))
