"""Forecasts from several months' ends at once, their errors, and what follows from these.

At each cut-off, two methods train on the two calendar months that end there
and forecast the next month: ``linear`` (recursive, as in
:mod:`fundflow.plans.forecasts.linear`) and ``weekday`` (the mean of the
weekday). All cut-offs come from one scan of the ledger: its daily totals are
pinned, every day joins the cut-offs it trains, and one aggregation yields the
sums behind all fits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.operators.calendar import days_between
from fundflow.operators.joins import with_daily_rates
from fundflow.operators.partitioning import pin
from fundflow.operators.regression import fit_ols_per_group, named_model, recursive_forecast
from fundflow.operators.series import as_of, known_on_each_day, lagged
from fundflow.plans.forecasts.linear import BACKTEST_CUTOFF, MEASURES, RATE_FEATURES, model_features, publish_forecast
from fundflow.plans.series.daily import CUTOFF, HISTORY_START, LAG_DAYS, daily_totals
from fundflow.sources.rates import shibor_by_day, yield_by_day
from fundflow.sources.tables import Tables

LINEAR, WEEKDAY = "linear", "weekday"
#: The ends of August 2013 to July 2014: each has two months before it and a known one after it.
BACKTESTS = tuple(dt.date(2013 + (m > 12), (m - 1) % 12 + 1, 1) - dt.timedelta(days=1) for m in range(9, 21))
#: The share of days that a forecast's limits should hold.
COVERED = 0.8


def monthly_forecasts(tables: Tables, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Per month's end in ``cutoffs``, method and day of the next month, the forecast and the actual totals.

    Returns ``cutoff``, ``method``, ``report_date``, ``purchase_pred``,
    ``redeem_pred``, ``purchase_actual`` and ``redeem_actual`` (0 on days
    without rows). What happens after a cut-off changes none of its forecasts.
    """
    end = max(cutoffs)
    after = (end + dt.timedelta(days=1)).replace(day=28) + dt.timedelta(days=4)
    series = pin(daily_totals(tables.spark, tables.user_balance, HISTORY_START, after - dt.timedelta(days=after.day)))
    rates = yield_by_day(tables.fund_yield, ("mfd_daily_yield",)).unionByName(
        shibor_by_day(tables.shibor, ("Interest_O_N",)), allowMissingColumns=True
    )

    upto = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = series.select(F.col("report_date").alias("cutoff"), F.avg("purchase").over(upto).alias("mean"))
    days = lagged(series, ["purchase"], LAG_DAYS)
    days = with_daily_rates(days, yield_by_day(tables.fund_yield, ("mfd_daily_yield",)))
    days = with_daily_rates(days, shibor_by_day(tables.shibor, ("Interest_O_N",)))
    trains = F.explode(F.array(F.last_day("report_date"), F.last_day(F.add_months("report_date", 1)))).alias("cutoff")
    train = days.select(trains, "*").where(F.col("cutoff").isin(list(cutoffs))).join(F.broadcast(means), "cutoff")
    features = model_features("purchase")
    filled = {f: F.coalesce(f, F.col("mean") if f.startswith("lag") else F.lit(0.0)).cast("double") for f in features}
    train = pin(train.withColumns(filled))

    ends = train.select("cutoff").distinct()
    horizon = F.explode(days_between(F.date_add("cutoff", 1), F.last_day(F.date_add("cutoff", 1)))).alias("report_date")
    future = as_of(ends.select("cutoff", horizon), known_on_each_day(rates, RATE_FEATURES), "cutoff").na.fill(0.0, RATE_FEATURES)
    future = future.join(F.broadcast(fit_ols_per_group(train, features, MEASURES, "cutoff")), "cutoff")
    history = train.where(F.col("report_date").between(F.date_sub("cutoff", 6), F.col("cutoff"))).select("cutoff", "report_date", *MEASURES)
    linear = recursive_forecast(history, future, {m: named_model(m, features) for m in MEASURES}, MEASURES, ["cutoff"])

    profile = train.groupBy("cutoff", F.dayofweek("report_date").alias("day")).agg(*[F.avg(m).alias(m) for m in MEASURES])
    weekday = ends.select("cutoff", horizon).withColumn("day", F.dayofweek("report_date")).join(profile, ["cutoff", "day"])

    columns = ["cutoff", "method", "report_date", *MEASURES]
    found = linear.withColumn("method", F.lit(LINEAR)).select(columns).unionByName(weekday.withColumn("method", F.lit(WEEKDAY)).select(columns))
    actual = series.select("report_date", *[F.col(m).alias(f"{m}_actual") for m in MEASURES])
    return found.withColumnsRenamed({m: f"{m}_pred" for m in MEASURES}).join(F.broadcast(actual), "report_date").select(
        "cutoff", "method", "report_date", "purchase_pred", "redeem_pred", "purchase_actual", "redeem_actual"
    )


def forecast_monthly_backtests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both methods at every month's end of the history, beside what the next month really brought."""
    return monthly_forecasts(Tables(spark, folder), BACKTESTS)


def method_errors(backtest: DataFrame) -> DataFrame:
    """Per target, the mean absolute and root mean squared error of each method over all rows of ``backtest``."""
    per_target = F.array(*[F.struct(F.lit(m).alias("target"), (F.col(f"{m}_pred") - F.col(f"{m}_actual")).alias("off")) for m in MEASURES])
    off = lambda method: F.when(F.col("method") == method, F.col("off"))
    return backtest.select("method", F.inline(per_target)).groupBy("target").agg(
        *[
            measure.alias(f"{method}_{name}")
            for method in (LINEAR, WEEKDAY)
            for name, measure in (("mae", F.avg(F.abs(off(method)))), ("rmse", F.sqrt(F.avg(off(method) * off(method)))))
        ]
    )


def forecast_linear_backtest_errors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of both methods over August 2014, side by side per target."""
    return method_errors(monthly_forecasts(Tables(spark, folder), [BACKTEST_CUTOFF]))


def best_forecast(forecasts: DataFrame, errors: DataFrame) -> DataFrame:
    """Each target by the method with the lower squared error, ``linear`` if both are equal, and the methods' names.

    ``forecasts`` has the rows of one cut-off, ``errors`` those of
    :func:`method_errors`.
    """
    best = F.when(F.col("weekday_rmse") < F.col("linear_rmse"), WEEKDAY).otherwise(LINEAR)
    methods = errors.groupBy().pivot("target", list(MEASURES)).agg(F.first(best)).withColumnsRenamed({m: f"{m}_method" for m in MEASURES})
    chosen = [F.max(F.when(F.col("method") == F.col(f"{m}_method"), F.col(f"{m}_pred"))).alias(m) for m in MEASURES]
    names = [f"{m}_method" for m in MEASURES]
    # The methods are a single row.
    return forecasts.join(F.broadcast(methods)).groupBy("report_date", *names).agg(*chosen).select("report_date", *MEASURES, *names)


def best_of_both(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """The September 2014 forecast by the methods that did better in August, and the errors behind the choice."""
    both = pin(monthly_forecasts(tables, [BACKTEST_CUTOFF, CUTOFF]))
    errors = method_errors(both.where(F.col("cutoff") == F.lit(BACKTEST_CUTOFF)))
    return best_forecast(both.where(F.col("cutoff") == F.lit(CUTOFF)), errors), errors


def publish_best_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_of_both(Tables(spark, folder))[0]


def publish_best_forecast(tables: Tables, out: str) -> dict[str, float]:
    """Write the forecast as one CSV file; returns both methods' errors per target."""
    forecast, errors = best_of_both(tables)
    publish_forecast(forecast, out)
    return {f"{r.target} {name}": r[name] for r in errors.sort("target").collect() for name in errors.columns[1:]}


def with_limits(forecasts: DataFrame, backtests: DataFrame, covered: float = COVERED) -> DataFrame:
    """Add limits that should hold on a share of ``covered`` days, from the methods' errors in ``backtests``.

    A limit is the forecast plus a quantile of actual minus forecast, so it
    also corrects a method that is usually too low or too high.
    """
    tails = F.array(F.lit((1 - covered) / 2), F.lit((1 + covered) / 2))
    off = [F.percentile(F.col(f"{m}_actual") - F.col(f"{m}_pred"), tails).alias(f"{m}_off") for m in MEASURES]
    # One row per method.
    joined = forecasts.join(F.broadcast(backtests.groupBy("method").agg(*off)), "method")
    return joined.withColumns({f"{m}_{side}": F.col(f"{m}_pred") + F.col(f"{m}_off")[i] for m in MEASURES for i, side in enumerate(("low", "high"))})


def forecast_ranges_job(spark: SparkSession, folder: str) -> DataFrame:
    """September 2014 by both methods, with limits that should hold on four days of five."""
    every = pin(monthly_forecasts(Tables(spark, folder), [*BACKTESTS, CUTOFF]))
    out = with_limits(every.where(F.col("cutoff") == F.lit(CUTOFF)), every.where(F.col("cutoff") < F.lit(CUTOFF)))
    limits = [c for m in MEASURES for c in (F.col(f"{m}_pred").alias(m), f"{m}_low", f"{m}_high")]
    return out.select("method", "report_date", *limits)


def range_coverage(backtests: DataFrame, cutoff: dt.date = BACKTEST_CUTOFF) -> DataFrame:
    """Per method, the share of days after ``cutoff`` inside limits made from earlier cut-offs only."""
    out = with_limits(backtests.where(F.col("cutoff") == F.lit(cutoff)), backtests.where(F.col("cutoff") < F.lit(cutoff)))
    inside = lambda m: F.avg(F.col(f"{m}_actual").between(F.col(f"{m}_low"), F.col(f"{m}_high")).cast("double")).alias(m)
    return out.groupBy("method").agg(*[inside(m) for m in MEASURES])
