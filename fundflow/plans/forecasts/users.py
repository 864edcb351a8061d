"""Per-user forecasts from each user's own history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.weekdays import spread_over_days, weekday_counts, weekday_sums
from fundflow.plans.series.daily import CUTOFF, HORIZON_END, HORIZON_START
from fundflow.sources.ledger import ledger_rows
from fundflow.sources.tables import Tables

PROFILE_WEEKS = 8


def user_weekday_forecast(
    ledger: DataFrame,
    cutoff: dt.date = CUTOFF,
    horizon: tuple[dt.date, dt.date] = (HORIZON_START, HORIZON_END),
    weeks: int = PROFILE_WEEKS,
) -> DataFrame:
    """Each user's purchase and redemption per horizon day: the user's mean for that weekday.

    The means cover the ``weeks`` weeks up to the cut-off, counting days
    without rows as 0 but only from the user's first recorded day, so a new
    user is not diluted by days before joining. Users with no row in the
    window are forecast 0. One aggregation finds each
    user's first day and weekday sums in a single pass over the ledger.
    """
    start = cutoff - dt.timedelta(days=7 * weeks - 1)
    profile = ledger_rows(ledger, end=cutoff).groupBy("user_id").agg(F.min("report_date").alias("first_day"), *weekday_sums(start))
    counts = weekday_counts(F.greatest("first_day", F.lit(start)), cutoff)
    return spread_over_days(profile, ["user_id"], counts, horizon)


def user_purchase_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_weekday_forecast(Tables(spark, folder).user_balance)
