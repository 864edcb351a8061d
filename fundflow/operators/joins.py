"""Joins of ledger-derived frames with profiles and daily rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_profile(df: DataFrame, profile: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach profile ``columns`` by ``user_id``.

    Profiles hold one row per user and grow with the user base, so no
    broadcast is forced: adaptive execution broadcasts them when their
    measured size is under the broadcast threshold and sort-merge joins them
    otherwise, splitting skewed user partitions at run time. Callers
    aggregate the ledger per user first wherever the result allows it, so the
    join sees one row per user (or user-day) instead of raw rows.
    """
    return df.join(profile.select("user_id", *columns), "user_id", how)


def with_daily_rates(df: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Attach per-day rate columns by ``report_date``.

    A rate table has at most one row per calendar day, so its size is bounded
    by the calendar (a few thousand rows for a decade) and it is broadcast.
    """
    return df.join(F.broadcast(rates), "report_date", how)
