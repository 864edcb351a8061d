"""Weekday profiles: sums of both amounts per weekday, spread over future days.

Weekdays are numbered as Spark's ``dayofweek`` does, Sunday being 1. A profile
is one row per key with two sums per weekday, so it takes a single
aggregation, and a forecast from it needs no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.sources.ledger import PURCHASE, REDEEM

WEEKDAYS = range(1, 8)
AMOUNTS = {"purchase": PURCHASE, "redeem": REDEEM}
PROFILE = [f"{name}_{weekday}" for name in AMOUNTS for weekday in WEEKDAYS]


def weekday_of(day: dt.date) -> int:
    return day.isoweekday() % 7 + 1


def weekday_sums(start: dt.date) -> list[Column]:
    """Aggregates ``purchase_1`` to ``redeem_7`` over the ledger rows from ``start`` on."""
    weekday = F.when(F.col("report_date") >= F.lit(start), F.dayofweek("report_date"))
    return [F.sum(F.when(weekday == d, F.col(c))).alias(f"{name}_{d}") for name, c in AMOUNTS.items() for d in WEEKDAYS]


def weekday_counts(start: Column, end: dt.date) -> dict[int, Column]:
    """How often each weekday occurs in ``[start, end]``; ``start`` is at most a day after ``end``."""
    lasts = [end - dt.timedelta(days=k) for k in range(7)]
    return {weekday_of(last): F.floor(F.datediff(F.lit(last), start) / 7) + 1 for last in lasts}


def spread_over_days(
    profile: DataFrame, keys: Sequence[str], counts: Mapping[int, Column], horizon: tuple[dt.date, dt.date]
) -> DataFrame:
    """Per key and horizon day, the mean ``purchase`` and ``redeem`` of its weekday; 0 for one that never occurred."""

    def mean(name: str, weekday: int) -> Column:
        n, total = counts[weekday], F.coalesce(F.col(f"{name}_{weekday}"), F.lit(0)).cast("double")
        return F.when(n > 0, total / n).otherwise(0.0).alias(name)

    days = [horizon[0] + dt.timedelta(days=k) for k in range((horizon[1] - horizon[0]).days + 1)]
    rows = [F.struct(F.lit(day).alias("report_date"), *[mean(name, weekday_of(day)) for name in AMOUNTS]) for day in days]
    return profile.select(*keys, F.inline(F.array(*rows)))
