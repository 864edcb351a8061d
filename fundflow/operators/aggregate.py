"""Grouped aggregates over ledger rows.

All of these are single hash aggregations that Spark computes partially on
each input partition before the shuffle, so a key that holds a large share
of the rows (such as a settlement account) is reduced to one row per
partition before it moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.money import sum_or_zero
from fundflow.sources.ledger import PURCHASE, REDEEM


def flow_totals(
    rows: DataFrame,
    keys: Sequence[str | Column],
    purchase: str = PURCHASE,
    redeem: str = REDEEM,
) -> DataFrame:
    """``keys`` plus ``purchase`` and ``redeem``: exact sums, nulls adding nothing, 0 when all are null."""
    return rows.groupBy(*keys).agg(
        sum_or_zero(purchase).alias("purchase"), sum_or_zero(redeem).alias("redeem")
    )


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` as a DOUBLE from an exact integer sum; null when ``count`` is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, t.cast("double") / n.cast("double"))


def active_day_counts(
    rows: DataFrame, keys: Sequence[str | Column], day: str = "report_date"
) -> DataFrame:
    """``keys`` plus ``active_days``, the number of distinct ``day`` values per group."""
    return rows.groupBy(*keys).agg(F.count_distinct(day).alias("active_days"))
