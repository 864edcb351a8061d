"""End-of-day balance reports: averages per group, latest balance per user."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.operators.aggregate import exact_mean
from fundflow.operators.calendar import date_spine
from fundflow.sources.ledger import ledger_rows
from fundflow.sources.profiles import profile_group
from fundflow.sources.tables import Tables

SNAPSHOT_DAY = dt.date(2014, 3, 1)
CUTOFF_DAY = dt.date(2014, 8, 31)
HISTORY_START = dt.date(2013, 7, 1)


def avg_balance_by_group(
    ledger: DataFrame,
    profile: DataFrame,
    day: dt.date | None = SNAPSHOT_DAY,
    by: str = "city",
    per_day: bool = False,
) -> DataFrame:
    """Mean non-null balance per profile group, over the ledger rows of ``day``.

    Users without a profile are left out; each row counts once, so repeated
    rows weigh more, and users with no row on the day are not counted. Rows
    are first reduced to exact per-user sums and counts, so the join sees one
    row per user. ``by="constellation"`` groups by the normalised star sign.
    With ``per_day`` the result is kept per ledger day instead of one day.
    """
    rows = ledger_rows(ledger, columns=("balance",), start=day, end=day)
    keys = ["user_id", "report_date"] if per_day else ["user_id"]
    per_user = rows.groupBy(*keys).agg(
        F.sum("balance").alias("s"), F.count("balance").alias("n")
    )
    joined = per_user.join(profile_group(profile, by), "user_id", "inner")
    group = ["report_date", by] if per_day else [by]
    out = joined.groupBy(*group).agg(
        exact_mean(F.sum("s"), F.sum("n")).alias("average_balance")
    )
    return out if per_day else out.orderBy(F.col("average_balance").desc_nulls_last(), by)


def avg_balance_by_city(ledger: DataFrame, profile: DataFrame, day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """Average end-of-day balance per city on ``day``, highest first."""
    return avg_balance_by_group(ledger, profile, day, "city")


def avg_balance_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return avg_balance_by_city(t.user_balance, t.user_profile)


def avg_balance_by_sex_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return avg_balance_by_group(t.user_balance, t.user_profile, SNAPSHOT_DAY, "sex")


def avg_balance_by_constellation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return avg_balance_by_group(t.user_balance, t.user_profile, SNAPSHOT_DAY, "constellation")


def avg_balance_by_city_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return avg_balance_by_group(t.user_balance, t.user_profile, None, "city", per_day=True)


def latest_balance_per_user(ledger: DataFrame, cutoff: dt.date = CUTOFF_DAY) -> DataFrame:
    """Each user's balance on their last day with a non-null balance on or before ``cutoff``.

    When several rows share that day, the largest balance is taken. It
    is found per user and day first, so both steps aggregate by hashing.
    """
    rows = ledger_rows(ledger, columns=("balance",), end=cutoff).where(F.col("balance").isNotNull())
    per_day = rows.groupBy("user_id", "report_date").agg(F.max("balance").alias("balance"))
    return per_day.groupBy("user_id").agg(
        F.max("report_date").alias("last_date"), F.max_by("balance", "report_date").alias("balance")
    )


def latest_balance_per_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_balance_per_user(Tables(spark, folder).user_balance)


def fund_assets_daily(ledger: DataFrame, start: dt.date = HISTORY_START, end: dt.date = CUTOFF_DAY) -> DataFrame:
    """Per calendar day, the users seen so far and the money they hold, each at their last known balance.

    Only rows with a balance count; of several on a user's day, the largest.
    A user's balance changes only on days with a row, so the changes are
    summed per day and then added up over the calendar: no row per user and
    day is made, and the running total sees one row per day.
    """
    rows = ledger_rows(ledger, columns=("balance",), end=end).where(F.col("balance").isNotNull())
    per_day = rows.groupBy("user_id", "report_date").agg(F.max("balance").alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("user_id").orderBy("report_date"))
    changes = per_day.select(
        # What happened before the calendar starts counts from its first day on.
        F.greatest("report_date", F.lit(start)).alias("report_date"),
        before.isNull().cast("long").alias("joined"),
        (F.col("balance") - F.coalesce(before, F.lit(0))).alias("change"),
    )
    daily = changes.groupBy("report_date").agg(F.sum("joined").alias("joined"), F.sum("change").alias("change"))
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0).cast("long"))
    calendar = date_spine(ledger.sparkSession, start, end).join(F.broadcast(daily), "report_date", "left")
    return calendar.select("report_date", total("joined").alias("users"), total("change").alias("assets"))


def fund_assets_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    return fund_assets_daily(Tables(spark, folder).user_balance)
