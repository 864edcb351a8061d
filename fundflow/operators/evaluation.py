"""Evaluating an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``keep`` plus ``columns``, each computed once per row.

    The optimizer substitutes a derived column's expression into every filter
    and projection that reads it, so an expensive expression (such as a split
    read by 18 field checks, or a date parse read by a filter and a
    projection) would run once per use. Producing the columns from a one-row
    ``inline`` generator stores them instead: filters above a generator
    cannot be pushed into it, and later steps read plain values.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))
