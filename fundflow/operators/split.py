"""Seeded, repeatable row splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = float(1 << 32)


def hash_fraction(columns: Sequence[Column | str], seed: int) -> Column:
    """A number in [0, 1) fixed by the seed and the row's values.

    The first 32 bits of the MD5 of ``seed|v1|v2|...`` (nulls as empty
    fields, dates as ``yyyyMMdd``) divided by 2^32. Unlike ``randomSplit``,
    the value depends on neither partitioning nor run, and equal rows always
    get equal values.
    """
    parts = [F.lit(str(seed))]
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(HASH_SPACE)


def split_label(columns: Sequence[Column | str], seed: int, train_share: float) -> Column:
    """``'train'`` for a ``train_share`` of rows by :func:`hash_fraction`, else ``'holdout'``."""
    return F.when(hash_fraction(columns, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("holdout"))
