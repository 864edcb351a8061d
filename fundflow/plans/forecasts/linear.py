"""Least-squares forecasts of daily purchase and redemption totals.

Features of day d: the purchase total of d-1 and d-7 (the lags), the fund's
daily yield and the overnight interbank rate of d, with missing rates taken
as 0. One model per target, fitted on a training range ending at the
cut-off; the horizon is predicted recursively, predictions feeding later
lags, with each rate held at its last value known at the cut-off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.partitioning import pin
from fundflow.operators.regression import LinearModel, fit_ols, history_tail, recursive_forecast, training_rmse
from fundflow.plans.series.daily import CUTOFF, HISTORY_START, HORIZON_END, HORIZON_START, daily_features, future_frame
from fundflow.sources.tables import Tables

TRAIN_START = dt.date(2014, 7, 1)
RATE_FEATURES = ("mfd_daily_yield", "Interest_O_N")
MEASURES = ("purchase", "redeem")


def model_features(lag_measure: str) -> tuple[str, ...]:
    """The four features of a model whose lags come from ``lag_measure``."""
    return (f"lag1_{lag_measure}", f"lag7_{lag_measure}", *RATE_FEATURES)


def fit_models(
    features: DataFrame,
    train_start: dt.date,
    cutoff: dt.date,
    redeem_lags: str = "purchase",
) -> tuple[dict[str, LinearModel], DataFrame]:
    """Fit the purchase and redeem models on the feature rows in ``[train_start, cutoff]``.

    The purchase model uses purchase lags; the redeem model uses the lags of
    ``redeem_lags``. Returns the models and the training frame.
    """
    # The training frame is one row per series and day; it is pinned because
    # the solver reads it more than once.
    train = pin(features.where(F.col("report_date").between(F.lit(train_start), F.lit(cutoff))))
    models = {
        "purchase": fit_ols(train, model_features("purchase"), "purchase"),
        "redeem": fit_ols(train, model_features(redeem_lags), "redeem"),
    }
    return models, train


def linear_forecast(
    spark: SparkSession,
    tables: Tables,
    cutoff: dt.date = CUTOFF,
    train_start: dt.date = TRAIN_START,
    horizon: tuple[dt.date, dt.date] = (HORIZON_START, HORIZON_END),
    redeem_lags: str = "purchase",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Recursive daily forecast of both totals over ``horizon`` per series key.

    With ``keys`` (profile columns such as ``city``) each key has its own
    zero-filled series and lags, and one model per target is pooled over all
    keys. Returns ``keys``, ``report_date``, ``purchase`` and ``redeem``.
    """
    profile = tables.user_profile if keys else None
    # The daily features are read by both fits and by the history tail; they
    # hold one row per series and day, so they are computed once and pinned.
    features = pin(
        daily_features(spark, tables.user_balance, tables.fund_yield, tables.shibor, HISTORY_START, cutoff, keys, profile)
    )
    models, _ = fit_models(features, train_start, cutoff, redeem_lags)
    history = history_tail(features, cutoff, 7).select(*keys, "report_date", *MEASURES)
    rates = future_frame(tables.fund_yield, tables.shibor, cutoff, *horizon).select("report_date", *RATE_FEATURES)
    if keys:
        series_keys = history.select(*keys).distinct()
        days = series_keys.select(
            *keys, F.explode(F.sequence(F.lit(horizon[0]), F.lit(horizon[1]), F.expr("INTERVAL 1 DAY"))).alias("report_date")
        )
        future = days.join(F.broadcast(rates), "report_date", "inner")
    else:
        future = rates
    out = recursive_forecast(history, future, models, MEASURES, keys)
    return out.select(*keys, "report_date", "purchase", "redeem")


def forecast_linear_job(spark: SparkSession, folder: str) -> DataFrame:
    """September 2014 forecast; the redeem model reads purchase lags."""
    return linear_forecast(spark, Tables(spark, folder))


def forecast_linear_own_lags_job(spark: SparkSession, folder: str) -> DataFrame:
    """September 2014 forecast; the redeem model reads its own lags."""
    return linear_forecast(spark, Tables(spark, folder), redeem_lags="redeem")


def forecast_linear_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    """September 2014 forecast of each city's series with models pooled over cities."""
    return linear_forecast(spark, Tables(spark, folder), keys=["city"])


def publish_forecast(forecast: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``yyyyMMdd,purchase,redeem`` with amounts truncated toward zero, as one CSV file with a header.

    A forecast has one row per horizon day, so one file is bounded.
    """
    from fundflow.sources.sinks import write_single_csv

    out = forecast.select(
        F.date_format("report_date", "yyyyMMdd").alias("report_date"),
        F.col("purchase").cast("long").alias("purchase"),
        F.col("redeem").cast("long").alias("redeem"),
    )
    write_single_csv(out, path, ["report_date"], header=True, mode=mode)


def _features(spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    t = Tables(spark, folder)
    return daily_features(spark, t.user_balance, t.fund_yield, t.shibor, HISTORY_START, cutoff)


def fit_linear_coefficients_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and coefficients of both models, one row per (target, term)."""
    models, _ = fit_models(_features(spark, folder), TRAIN_START, CUTOFF)
    rows = [(m.target, term, value) for m in models.values() for term, value in m.terms()]
    return spark.createDataFrame(rows, "target string, term string, coefficient double")


def linear_train_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Training-set RMSE and row count of both models."""
    models, train = fit_models(_features(spark, folder), TRAIN_START, CUTOFF)
    parts = [
        training_rmse(train, m).select(F.lit(name).alias("target"), F.lit("train").alias("split"), "rows", "rmse")
        for name, m in models.items()
    ]
    return parts[0].unionByName(parts[1])


def daily_actuals(tables: Tables, start: dt.date, end: dt.date) -> DataFrame:
    from fundflow.operators.aggregate import flow_totals
    from fundflow.operators.series import zero_filled_series
    from fundflow.sources.ledger import ledger_rows

    totals = flow_totals(ledger_rows(tables.user_balance, start=start, end=end), ["report_date"])
    return zero_filled_series(tables.spark, totals, start, end, ["purchase", "redeem"])


BACKTEST_CUTOFF = dt.date(2014, 7, 31)
BACKTEST_TRAIN_START = dt.date(2014, 6, 1)
BACKTEST_HORIZON = (dt.date(2014, 8, 1), dt.date(2014, 8, 31))


def forecast_linear_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The recursive linear forecast one month back, beside the actual daily totals."""
    t = Tables(spark, folder)
    pred = linear_forecast(spark, t, BACKTEST_CUTOFF, BACKTEST_TRAIN_START, BACKTEST_HORIZON)
    actual = daily_actuals(t, *BACKTEST_HORIZON)
    return pred.join(actual.withColumnsRenamed({"purchase": "pa", "redeem": "ra"}), "report_date", "inner").select(
        "report_date",
        F.col("purchase").alias("purchase_pred"),
        F.col("redeem").alias("redeem_pred"),
        F.col("pa").alias("purchase_actual"),
        F.col("ra").alias("redeem_actual"),
    )
