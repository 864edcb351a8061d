"""Weekday-mean forecasts: each future day gets the training mean of its weekday."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.weekdays import PROFILE, spread_over_days, weekday_counts, weekday_sums
from fundflow.plans.forecasts.linear import BACKTEST_HORIZON, daily_actuals
from fundflow.plans.series.daily import HORIZON_END, HORIZON_START
from fundflow.sources.ledger import ledger_rows
from fundflow.sources.tables import Tables

TRAIN = (dt.date(2014, 7, 1), dt.date(2014, 8, 31))
BACKTEST_TRAIN = (dt.date(2014, 6, 1), dt.date(2014, 7, 31))


def weekday_forecast(
    tables: Tables,
    train: tuple[dt.date, dt.date] = TRAIN,
    horizon: tuple[dt.date, dt.date] = (HORIZON_START, HORIZON_END),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per key and horizon day, the mean purchase and redeem of the same weekday in ``train``.

    Training days without rows count as 0. Means divide exact sums by the
    number of training days of the weekday. With ``keys`` from the profile,
    every key with a matched row in the training range is forecast.
    """
    rows = ledger_rows(tables.user_balance, start=train[0], end=train[1])
    if keys:
        per_user = rows.groupBy("user_id").agg(*weekday_sums(train[0]))
        known = tables.user_profile.select("user_id", *keys).na.drop(subset=list(keys))
        profile = per_user.join(known, "user_id").groupBy(*keys).agg(*[F.sum(c).alias(c) for c in PROFILE])
    else:
        profile = rows.agg(*weekday_sums(train[0]))
    return spread_over_days(profile, keys, weekday_counts(F.lit(train[0]), train[1]), horizon)


def forecast_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_forecast(Tables(spark, folder))


def forecast_weekday_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_forecast(Tables(spark, folder), keys=["city"])


def forecast_weekday_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday means of June-July 2014 against the actual August 2014 totals."""
    t = Tables(spark, folder)
    pred = weekday_forecast(t, BACKTEST_TRAIN, BACKTEST_HORIZON)
    actual = daily_actuals(t, *BACKTEST_HORIZON)
    return pred.join(actual.withColumnsRenamed({"purchase": "pa", "redeem": "ra"}), "report_date", "inner").select(
        "report_date",
        F.col("purchase").alias("purchase_pred"),
        F.col("redeem").alias("redeem_pred"),
        F.col("pa").alias("purchase_actual"),
        F.col("ra").alias("redeem_actual"),
    )
