"""Money-flow totals by day, month, user and city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start
from fundflow.functions.money import sum_or_zero
from fundflow.operators.aggregate import flow_totals
from fundflow.operators.joins import with_profile
from fundflow.sources.ledger import PURCHASE, REDEEM, ledger_rows
from fundflow.sources.tables import Tables

HISTORY_START = dt.date(2013, 7, 1)
HISTORY_END = dt.date(2014, 8, 31)


def daily_flow(ledger: DataFrame) -> DataFrame:
    """Total purchases and redemptions per ledger day, ordered by day."""
    return flow_totals(ledger_rows(ledger), ["report_date"]).orderBy("report_date")


def daily_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_flow(Tables(spark, folder).user_balance)


def monthly_flow(ledger: DataFrame) -> DataFrame:
    """Total purchases and redemptions per calendar month (``month`` is its first day)."""
    rows = ledger_rows(ledger).withColumn("month", month_start("report_date"))
    return flow_totals(rows, ["month"])


def monthly_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_flow(Tables(spark, folder).user_balance)


def user_monthly_flow(ledger: DataFrame) -> DataFrame:
    """Per user and month: purchases, redemptions and money moved.

    ``flow_total`` sums purchase plus redemption over rows where both are
    present, 0 when there is none.
    """
    rows = ledger_rows(ledger).withColumn("month", month_start("report_date"))
    return rows.groupBy("user_id", "month").agg(
        sum_or_zero(PURCHASE).alias("purchase"),
        sum_or_zero(REDEEM).alias("redeem"),
        sum_or_zero(F.col(PURCHASE) + F.col(REDEEM)).alias("flow_total"),
    )


def user_monthly_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_monthly_flow(Tables(spark, folder).user_balance)


def user_flow_totals(ledger: DataFrame) -> DataFrame:
    """Lifetime purchases, redemptions, active days and first and last day per user."""
    return ledger_rows(ledger).groupBy("user_id").agg(
        sum_or_zero(PURCHASE).alias("purchase"),
        sum_or_zero(REDEEM).alias("redeem"),
        F.count_distinct("report_date").alias("active_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )


def user_flow_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_flow_totals(Tables(spark, folder).user_balance)


def city_daily_flow(ledger: DataFrame, profile: DataFrame, by: str = "city") -> DataFrame:
    """Purchases and redemptions per profile group and day; users without a profile are left out.

    The ledger is first totalled per user and day, so the join with the
    profiles sees one row per user-day however many rows a user posts.
    """
    per_user_day = ledger_rows(ledger).groupBy("user_id", "report_date").agg(
        F.sum(PURCHASE).alias("p"), F.sum(REDEEM).alias("r")
    )
    joined = with_profile(per_user_day, profile, [by])
    return joined.groupBy(by, "report_date").agg(
        sum_or_zero("p").alias("purchase"), sum_or_zero("r").alias("redeem")
    )


def city_daily_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return city_daily_flow(t.user_balance, t.user_profile)


def global_flow_means(
    ledger: DataFrame, start: dt.date = HISTORY_START, end: dt.date = HISTORY_END
) -> DataFrame:
    """Mean daily purchase and redemption over the days with rows in ``[start, end]``.

    The means divide exact integer sums by the number of days.
    """
    daily = flow_totals(ledger_rows(ledger, start=start, end=end), ["report_date"])
    days = F.count("*")
    return daily.agg(
        days.alias("days"),
        F.when(days > 0, F.sum("purchase").cast("double") / days).alias("mean_purchase"),
        F.when(days > 0, F.sum("redeem").cast("double") / days).alias("mean_redeem"),
    )


def global_flow_means_job(spark: SparkSession, folder: str) -> DataFrame:
    return global_flow_means(Tables(spark, folder).user_balance)
