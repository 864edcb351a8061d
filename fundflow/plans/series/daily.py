"""Daily series built from the ledger and the rate tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import calendar_parts
from fundflow.operators.aggregate import flow_totals
from fundflow.operators.calendar import date_spine
from fundflow.operators.joins import with_daily_rates
from fundflow.operators.series import lagged, last_known, zero_filled_series
from fundflow.sources.ledger import ledger_rows
from fundflow.sources.rates import TENORS, YIELDS, shibor_by_day, yield_by_day
from fundflow.sources.tables import Tables

HISTORY_START = dt.date(2013, 7, 1)
CUTOFF = dt.date(2014, 8, 31)
HORIZON_START = dt.date(2014, 9, 1)
HORIZON_END = dt.date(2014, 9, 30)
LAG_DAYS = (1, 7)


def daily_totals(
    spark: SparkSession,
    ledger: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = CUTOFF,
    keys: Sequence[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """Zero-filled daily ``purchase`` and ``redeem`` per key for every day in ``[start, end]``.

    With ``keys`` taken from the profile (such as ``city``), ledger rows are
    totalled per user and day, joined to the profile and totalled again;
    users without a profile or with a null key are left out, and every key
    seen in the range gets the full calendar.
    """
    rows = ledger_rows(ledger, start=start, end=end)
    if keys:
        assert profile is not None, "keys come from the profile"
        per_user = rows.groupBy("user_id", "report_date").agg(
            F.sum("total_purchase_amt").alias("total_purchase_amt"),
            F.sum("total_redeem_amt").alias("total_redeem_amt"),
        )
        rows = per_user.join(profile.select("user_id", *keys), "user_id", "inner")
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    totals = flow_totals(rows, [*keys, "report_date"])
    return zero_filled_series(spark, totals, start, end, ["purchase", "redeem"], keys)


def daily_features(
    spark: SparkSession,
    ledger: DataFrame,
    fund_yield: DataFrame,
    shibor: DataFrame,
    start: dt.date = HISTORY_START,
    end: dt.date = CUTOFF,
    keys: Sequence[str] = (),
    profile: DataFrame | None = None,
) -> DataFrame:
    """The daily training frame of the linear forecast.

    Per key and day in ``[start, end]``: purchase and redeem as doubles (0 on
    days without rows), ``mfd_daily_yield`` and ``Interest_O_N`` (0.0 when
    missing), and the 1- and 7-day lags of both totals. The series is
    gap-free, so row lags are day lags; lags before ``start`` take the mean
    of their measure over the key's series.
    """
    series = daily_totals(spark, ledger, start, end, keys, profile)
    lags = lagged(series, ["purchase", "redeem"], LAG_DAYS, keys, fill_with_mean=True, name="lag{k}_{m}")
    out = with_daily_rates(lags, yield_by_day(fund_yield, ("mfd_daily_yield",)), "left")
    out = with_daily_rates(out, shibor_by_day(shibor, ("Interest_O_N",)), "left")
    return out.select(
        *keys,
        "report_date",
        F.col("purchase").cast("double").alias("purchase"),
        F.col("redeem").cast("double").alias("redeem"),
        F.coalesce(F.col("mfd_daily_yield"), F.lit(0.0)).alias("mfd_daily_yield"),
        F.coalesce(F.col("Interest_O_N"), F.lit(0.0)).alias("Interest_O_N"),
        "lag1_purchase",
        "lag7_purchase",
        "lag1_redeem",
        "lag7_redeem",
    )


def daily_features_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return daily_features(spark, t.user_balance, t.fund_yield, t.shibor)


def rate_calendar(
    spark: SparkSession, fund_yield: DataFrame, shibor: DataFrame, start: dt.date = HISTORY_START, end: dt.date = CUTOFF
) -> DataFrame:
    """Both rate tables on one row per calendar day of ``[start, end]``, gaps left null."""
    spine = date_spine(spark, start, end)
    out = with_daily_rates(spine, yield_by_day(fund_yield), "left")
    out = with_daily_rates(out, shibor_by_day(shibor), "left")
    return out.select("report_date", *YIELDS, *TENORS)


def rate_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rate_calendar(spark, t.fund_yield, t.shibor)


def future_frame(
    fund_yield: DataFrame,
    shibor: DataFrame,
    cutoff: dt.date = CUTOFF,
    start: dt.date = HORIZON_START,
    end: dt.date = HORIZON_END,
) -> DataFrame:
    """Feature rows for the forecast days: calendar parts and the last rates known at ``cutoff``.

    Each rate column takes its own last non-null value on or before the
    cut-off, so every forecast day carries the same rates. The single row of
    last values is expanded into the forecast days with ``explode``.
    """
    rates = yield_by_day(fund_yield, ("mfd_daily_yield",)).unionByName(shibor_by_day(shibor), allowMissingColumns=True)
    last = last_known(rates, ["mfd_daily_yield", *TENORS], cutoff)
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("report_date")
    out = last.select(days, "mfd_daily_yield", *TENORS)
    parts = calendar_parts("report_date")
    return out.select("report_date", *[v.alias(k) for k, v in parts.items()], "mfd_daily_yield", *TENORS)


def future_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return future_frame(t.fund_yield, t.shibor)


def user_daily_lags(ledger: DataFrame) -> DataFrame:
    """Per user and recorded day, the day's totals and the totals 1 and 7 recorded days earlier.

    The ledger is totalled per user and day first, so each user's window
    holds at most one row per calendar day.
    """
    per_day = flow_totals(ledger_rows(ledger), ["user_id", "report_date"])
    return lagged(per_day, ["purchase", "redeem"], LAG_DAYS, ["user_id"]).select(
        "user_id", "report_date", "purchase", "redeem", "lag1_purchase", "lag7_purchase", "lag1_redeem", "lag7_redeem"
    )


def user_daily_lags_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_daily_lags(Tables(spark, folder).user_balance)


def user_calendar_spine(ledger: DataFrame) -> DataFrame:
    """Per user, every day from the first to the last recorded day, zero-filled, with ``has_row``.

    One pass: the ledger is totalled per user and day, then each recorded day
    expands into itself and the empty days before the user's next recorded
    day (found with ``lead`` over the user's days). No join with a generated
    calendar is needed, and a user's window holds at most one row per day.
    """
    per_day = flow_totals(ledger_rows(ledger), ["user_id", "report_date"])
    following = F.lead("report_date").over(Window.partitionBy("user_id").orderBy("report_date"))
    covered = per_day.withColumn("last_covered", F.coalesce(F.date_sub(following, 1), F.col("report_date")))
    expanded = covered.select(
        "user_id",
        F.col("report_date").alias("recorded"),
        "purchase",
        "redeem",
        F.explode(F.sequence(F.col("report_date"), F.col("last_covered"), F.expr("INTERVAL 1 DAY"))).alias("report_date"),
    )
    has_row = F.col("report_date") == F.col("recorded")
    zero = F.lit(0).cast("bigint")
    return expanded.select(
        "user_id",
        "report_date",
        F.when(has_row, F.col("purchase")).otherwise(zero).alias("purchase"),
        F.when(has_row, F.col("redeem")).otherwise(zero).alias("redeem"),
        has_row.alias("has_row"),
    )


def user_calendar_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_calendar_spine(Tables(spark, folder).user_balance)
