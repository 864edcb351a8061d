"""Forecasts from several cut-offs: equal to separate ones, blind to the future, and what is chosen from their errors."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundflow.__main__ import run
from fundflow.plans.forecasts import backtests, linear, weekday
from fundflow.sources.tables import Tables

PREDICTED = ["purchase_pred", "redeem_pred", "purchase_actual", "redeem_actual"]


@pytest.fixture(scope="module")
def monthly(spark, sf001):
    return backtests.forecast_monthly_backtests_job(spark, sf001).toPandas()


@pytest.mark.parametrize("method, job", [("linear", linear.forecast_linear_backtest_job), ("weekday", weekday.forecast_weekday_backtest_job)])
def test_a_cutoff_equals_the_single_backtest(spark, sf001, monthly, method, job):
    got = monthly[(monthly.cutoff == dt.date(2014, 7, 31)) & (monthly.method == method)].sort_values("report_date")
    want = job(spark, sf001).toPandas().sort_values("report_date")
    assert len(monthly) == 730 and np.allclose(got[PREDICTED].astype(float), want[PREDICTED].astype(float), rtol=1e-9)


def test_the_future_changes_no_forecast(spark, sf001, monthly):
    tables, cutoff = Tables(spark, sf001), dt.date(2013, 11, 30)
    tables.user_balance = tables.user_balance.where("trim(report_date) <= '20131130'")
    tables.fund_yield = tables.fund_yield.where("mfd_date <= '20131130'")
    tables.shibor = tables.shibor.where("mfd_date <= '20131130'")
    got = backtests.monthly_forecasts(tables, [cutoff]).toPandas().sort_values(["method", "report_date"])
    want = monthly[monthly.cutoff == cutoff].sort_values(["method", "report_date"])
    assert np.allclose(got[PREDICTED[:2]], want[PREDICTED[:2]], rtol=1e-9) and (got.purchase_actual == 0).all()


def made_up(spark, purchase_off, redeem_off):
    """Backtest rows for this test, with the errors of both methods given."""
    rows = []
    for method, p, r in (("linear", purchase_off[0], redeem_off[0]), ("weekday", purchase_off[1], redeem_off[1])):
        rows += [(method, dt.date(2014, 8, d + 1), 100.0 + p[d], 50.0 + r[d], 100, 50) for d in range(len(p))]
    return spark.createDataFrame(rows, "method string, report_date date, purchase_pred double, redeem_pred double, purchase_actual long, redeem_actual long")


def test_each_target_takes_its_better_method(spark):
    past = made_up(spark, ([3, -4], [1, 1]), ([2, 2], [0, 9]))
    errors = {r.target: r for r in backtests.method_errors(past).collect()}
    assert (errors["purchase"].linear_mae, errors["purchase"].linear_rmse) == (3.5, 12.5**0.5)
    rows = backtests.best_forecast(past, backtests.method_errors(past)).sort("report_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(101.0, 52.0, "weekday", "linear"), (101.0, 52.0, "weekday", "linear")]
    tie = made_up(spark, ([1], [-1]), ([1], [1]))
    assert backtests.best_forecast(tie, backtests.method_errors(tie)).first().purchase_method == "linear"


def test_limits_hold_on_the_stated_share_of_days(spark):
    noise = np.random.default_rng(3).normal(5, 20, (4, 4000))
    rows = [("linear", float(-a), float(-b), 0, 0) for a, b in noise[:2].T] + [("weekday", float(a), float(b), 0, 0) for a, b in noise[2:].T]
    past = spark.createDataFrame(rows, "method string, purchase_pred double, redeem_pred double, purchase_actual long, redeem_actual long")
    half = F.rand(5) < 0.5
    got = backtests.with_limits(past.where(~half), past.where(half)).groupBy("method").agg(
        F.avg(F.col("purchase_actual").between(F.col("purchase_low"), F.col("purchase_high")).cast("int")).alias("share")
    )
    assert all(abs(r.share - 0.8) < 0.04 for r in got.collect())


def test_ranges_follow_the_errors_of_all_months(spark, sf001, monthly):
    got = backtests.forecast_ranges_job(spark, sf001).toPandas()
    want = linear.forecast_linear_job(spark, sf001).toPandas().set_index("report_date")
    off = monthly[monthly.method == "linear"]
    low, high = np.quantile(off.redeem_actual - off.redeem_pred, [0.1, 0.9])
    rows = got[got.method == "linear"].set_index("report_date")
    assert len(got) == 60 and np.allclose(rows.redeem, want.redeem.loc[rows.index], rtol=1e-9)
    assert np.allclose(rows.redeem_low, rows.redeem + low, rtol=1e-6) and np.allclose(rows.redeem_high, rows.redeem + high, rtol=1e-6)


def test_the_best_forecast_is_published_with_its_errors(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-best-"), "forecast")
    errors = run(spark, "publish_best_forecast", sf0001, out)
    (path,) = [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")]
    with open(path) as f:
        lines = f.read().splitlines()
    assert lines[0] == "report_date,purchase,redeem" and len(lines) == 31
    assert len(errors) == 8 and all(errors[f"{t} {m}_mae"] <= errors[f"{t} {m}_rmse"] for t in ("purchase", "redeem") for m in ("linear", "weekday"))
