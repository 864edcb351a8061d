"""Forecasts: weekday means against SQL, least squares and recursion against
NumPy, and forests on data with a planted signal."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundflow.plans import reference_sql
from fundflow.plans.forecasts import forest, linear, users, weekday
from fundflow.plans.series import daily
from fundflow.plans.series.frames import with_split
from fundflow.sources.ledger import ledger_rows
from fundflow.sources.tables import Tables
from tests.support import assert_same

PKG = "fundflow.plans.forecasts"


@pytest.mark.parametrize(
    "name,job",
    [
        ("forecast_weekday", weekday.forecast_weekday_job),
        ("forecast_weekday_backtest", weekday.forecast_weekday_backtest_job),
        ("forecast_weekday_by_city", weekday.forecast_weekday_by_city_job),
    ],
)
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_weekday_matches_reference_sql(spark, request, name, job, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert assert_same(job(spark, folder), reference_sql(PKG, name), folder) > 0


def _numpy_forecast(features, train_start, cutoff, horizon_days, rates, redeem_lag="purchase"):
    """Brute-force fit and day-by-day recursion over collected rows."""
    rows = sorted(features, key=lambda r: r.report_date)
    train = [r for r in rows if train_start <= r.report_date <= cutoff]

    def fit(target, lag):
        x = np.array([[1.0, getattr(r, f"lag1_{lag}"), getattr(r, f"lag7_{lag}"), r.mfd_daily_yield, r.Interest_O_N] for r in train])
        y = np.array([getattr(r, target) for r in train])
        return np.linalg.lstsq(x, y, rcond=None)[0]

    bp, br = fit("purchase", "purchase"), fit("redeem", redeem_lag)
    hist = {"purchase": [r.purchase for r in rows if r.report_date <= cutoff],
            "redeem": [r.redeem for r in rows if r.report_date <= cutoff]}
    out = []
    for day in horizon_days:
        y, on = rates
        p_lags = hist["purchase"]
        r_lags = hist[redeem_lag]
        p = bp @ [1.0, p_lags[-1], p_lags[-7], y, on]
        r = br @ [1.0, r_lags[-1], r_lags[-7], y, on]
        hist["purchase"].append(p)
        hist["redeem"].append(r)
        out.append((day, p, r))
    return bp, br, out


def _horizon(start, end):
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


@pytest.mark.parametrize("redeem_lag", ["purchase", "redeem"])
def test_linear_forecast_matches_numpy(spark, sf001, redeem_lag):
    t = Tables(spark, sf001)
    feats = daily.daily_features(spark, t.user_balance, t.fund_yield, t.shibor).collect()
    ff = daily.future_frame(t.fund_yield, t.shibor).first()
    days = _horizon(dt.date(2014, 9, 1), dt.date(2014, 9, 30))
    bp, br, want = _numpy_forecast(feats, dt.date(2014, 7, 1), dt.date(2014, 8, 31), days, (ff.mfd_daily_yield, ff.Interest_O_N), redeem_lag)
    job = linear.forecast_linear_job if redeem_lag == "purchase" else linear.forecast_linear_own_lags_job
    got = sorted((r.report_date, r.purchase, r.redeem) for r in job(spark, sf001).collect())
    assert [g[0] for g in got] == days
    for (_, gp, gr), (_, wp, wr) in zip(got, want):
        assert gp == pytest.approx(wp, rel=1e-6) and gr == pytest.approx(wr, rel=1e-6)
    if redeem_lag == "purchase":
        coef = {(r.target, r.term): r.coefficient for r in linear.fit_linear_coefficients_job(spark, sf001).collect()}
        names = ["intercept", "lag1_purchase", "lag7_purchase", "mfd_daily_yield", "Interest_O_N"]
        for name, value in zip(names, bp):
            assert coef[("purchase", name)] == pytest.approx(value, rel=1e-6, abs=1e-3)
        for name, value in zip(names, br):
            assert coef[("redeem", name)] == pytest.approx(value, rel=1e-6, abs=1e-3)


def test_linear_train_rmse_matches_numpy(spark, sf001):
    t = Tables(spark, sf001)
    feats = daily.daily_features(spark, t.user_balance, t.fund_yield, t.shibor).collect()
    train = [r for r in feats if r.report_date >= dt.date(2014, 7, 1)]
    got = {r.target: r for r in linear.linear_train_rmse_job(spark, sf001).collect()}
    for target in ("purchase", "redeem"):
        x = np.array([[1.0, r.lag1_purchase, r.lag7_purchase, r.mfd_daily_yield, r.Interest_O_N] for r in train])
        y = np.array([getattr(r, target) for r in train])
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        want = float(np.sqrt(np.mean((y - x @ b) ** 2)))
        assert got[target].rows == 62 and got[target].split == "train"
        assert got[target].rmse == pytest.approx(want, rel=1e-6)


def test_backtest_uses_only_history_before_cutoff(spark, sf001):
    t = Tables(spark, sf001)
    feats = daily.daily_features(spark, t.user_balance, t.fund_yield, t.shibor, end=dt.date(2014, 7, 31)).collect()
    ff = daily.future_frame(t.fund_yield, t.shibor, dt.date(2014, 7, 31), dt.date(2014, 8, 1), dt.date(2014, 8, 31)).first()
    days = _horizon(dt.date(2014, 8, 1), dt.date(2014, 8, 31))
    _, _, want = _numpy_forecast(feats, dt.date(2014, 6, 1), dt.date(2014, 7, 31), days, (ff.mfd_daily_yield, ff.Interest_O_N))
    got = sorted(linear.forecast_linear_backtest_job(spark, sf001).collect())
    actual = {r.report_date: r for r in daily.daily_totals(spark, t.user_balance, dt.date(2014, 8, 1), dt.date(2014, 8, 31)).collect()}
    assert len(got) == 31
    for g, (_, wp, wr) in zip(got, want):
        assert g.purchase_pred == pytest.approx(wp, rel=1e-6) and g.redeem_pred == pytest.approx(wr, rel=1e-6)
        assert (g.purchase_actual, g.redeem_actual) == (actual[g.report_date].purchase, actual[g.report_date].redeem)


def test_linear_by_city_matches_numpy_pooled_fit(spark, sf001):
    t = Tables(spark, sf001)
    feats = daily.daily_features(spark, t.user_balance, t.fund_yield, t.shibor, keys=["city"], profile=t.user_profile).collect()
    train = [r for r in feats if r.report_date >= dt.date(2014, 7, 1)]
    x = np.array([[1.0, r.lag1_purchase, r.lag7_purchase, r.mfd_daily_yield, r.Interest_O_N] for r in train])
    bp = np.linalg.lstsq(x, np.array([r.purchase for r in train]), rcond=None)[0]
    got = linear.forecast_linear_by_city_job(spark, sf001).collect()
    cities = {r.city for r in feats}
    assert {r.city for r in got} == cities and len(got) == 30 * len(cities)
    ff = daily.future_frame(t.fund_yield, t.shibor).first()
    city = sorted(cities)[0]
    hist = [r.purchase for r in sorted((r for r in feats if r.city == city), key=lambda r: r.report_date)]
    first = bp @ [1.0, hist[-1], hist[-7], ff.mfd_daily_yield, ff.Interest_O_N]
    day1 = [r for r in got if r.city == city and r.report_date == dt.date(2014, 9, 1)][0]
    assert day1.purchase == pytest.approx(first, rel=1e-6)


def test_forest_learns_planted_signal(spark):
    # Made-up rows for this test: purchases depend strongly on the city.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(3000):
        city = ["a", "b", "c"][i % 3]
        base = {"a": 100.0, "b": 1000.0, "c": 5000.0}[city]
        rates = [float(x) for x in rng.normal(3, 0.1, 9)]
        rows.append((i, str(i % 2), city, "Leo", 2014, 7, 1 + i % 7, int(base + rng.normal(0, 10)), 0, *rates))
    cols = "user_id long, sex string, city string, constellation string, year int, month int, dayofweek int, " \
           "total_purchase_amt long, total_redeem_amt long, " + ", ".join(f"{c} double" for c in forest.RATES)
    frame = spark.createDataFrame(rows, cols).withColumn("report_date", F.lit(dt.date(2014, 7, 1)))
    result = {r.split: r for r in forest.holdout_rmse(frame, forest.INDEX_SPEC).collect()}
    spread = float(np.std([r[7] for r in rows]))
    assert result["holdout"].rows + result["train"].rows == 3000
    assert result["holdout"].rmse < 0.2 * spread


def test_forest_forecast_shape(spark, sf001):
    out = forest.forecast_forest_job(spark, sf001).collect()
    assert len(out) == 30 and all(np.isfinite(r.purchase) and r.purchase > 0 for r in out)
    imp = forest.forest_feature_importance_job(spark, sf001).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)


def test_holdout_keeps_rows_without_a_redeem_amount(spark, sf001):
    tables = Tables(spark, sf001)
    frame = forest.training_frame(tables)
    (r,) = forest.evaluate_holdout_job(spark, sf001).collect()
    labelled = frame.where("total_purchase_amt IS NOT NULL")
    assert labelled.where("total_redeem_amt IS NULL").count() > 0 and r.frame_rows == labelled.count()
    assert r.holdout_rows == with_split(labelled.repartition(11)).where("split = 'holdout'").count()
    spread = labelled.agg(F.stddev("total_purchase_amt")).first()[0]
    assert abs(r.holdout_rows / r.frame_rows - 0.3) < 0.02 and 0 < r.rmse < 1.5 * spread


def test_saved_forests_forecast_the_same(spark, sf001):
    rows = forest.forecast_saved_forests_job(spark, sf001).sort("report_date").collect()
    assert len(rows) == 30
    for r in rows:
        assert np.isclose(r.purchase, r.purchase_fitted, rtol=1e-9) and np.isclose(r.redeem, r.redeem_fitted, rtol=1e-9)
        same = rows[(r.report_date.day - 1) % 7]
        assert np.isclose(r.purchase, same.purchase) and np.isclose(r.redeem, same.redeem)
    window = ledger_rows(Tables(spark, sf001).user_balance, start=dt.date(2014, 7, 1), end=dt.date(2014, 8, 31))
    actual = window.agg(F.sum("total_purchase_amt") / 62, F.sum("total_redeem_amt") / 62).first()
    for i, total in enumerate(actual):
        assert total / 2 < np.mean([r[1 + i] for r in rows]) < total * 2


def test_loaded_forests_score_values_they_never_saw(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    models, errors = forest.fit_flow_forests(tables)
    forest.save_forests(models, str(tmp_path / "models"))
    tables.user_profile = tables.user_profile.withColumn("city", F.lit("9999999"))
    rows = forest.forecast_flows(tables, forest.load_forests(str(tmp_path / "models"))).collect()
    assert len(rows) == 30 and all(r.purchase > 0 and r.redeem > 0 for r in rows) and len(errors) == 2


def test_evaluate_holdout_refuses_label_as_feature(spark, sf001):
    spec = forest.ForestSpec((), ("total_purchase_amt", "mfd_daily_yield"))
    with pytest.raises(ValueError):
        forest.fit_forest(forest.training_frame(Tables(spark, sf001)), spec)


def test_user_weekday_forecast_brute_force(spark):
    # Made-up ledger rows for this test, with a repeated row, a null amount and a bad date.
    rows = [
        (1, "20140825", 10, 1), (1, "20140825", 10, 1), (1, "20140818", 30, None),
        (1, "20140826", 7, 2), (2, "20140830", 5, 5), (2, "2014-08-31", 99, 99), (3, "20140101", 1, 1),
    ]
    ledger = spark.createDataFrame(rows, "user_id long, report_date string, total_purchase_amt long, total_redeem_amt long")
    out = {(r.user_id, r.report_date): r for r in users.user_weekday_forecast(ledger, weeks=2).collect()}
    assert len(out) == 90
    # User 1 started 2014-08-18 (a Monday): Mondays in the window are 08-18 and 08-25.
    monday = out[(1, dt.date(2014, 9, 1))]
    assert (monday.purchase, monday.redeem) == (25.0, 1.0)
    tuesday = out[(1, dt.date(2014, 9, 2))]
    assert (tuesday.purchase, tuesday.redeem) == (3.5, 1.0)
    # User 2 started on a Saturday with one row; user 3 has no row in the window.
    assert out[(2, dt.date(2014, 9, 6))].purchase == 5.0
    assert out[(2, dt.date(2014, 9, 7))].purchase == 0.0
    assert out[(3, dt.date(2014, 9, 1))].purchase == 0.0


def test_rmse_equals_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    # Made-up rows for this test: a label with a category effect plus noise.
    rng = np.random.default_rng(11)
    rows = [
        (str(i % 2), "c", "Leo", 2014, 7, 1 + i % 7, int(100 * (i % 2) + rng.normal(0, 5)), 0, *[3.0] * 9)
        for i in range(400)
    ]
    cols = "sex string, city string, constellation string, year int, month int, dayofweek int, " \
           "total_purchase_amt long, total_redeem_amt long, " + ", ".join(f"{c} double" for c in forest.RATES)
    frame = spark.createDataFrame(rows, cols)
    model = forest.fit_forest(frame, forest.INDEX_SPEC)
    ours = forest.rmse(model, forest.grouped(frame, forest.INDEX_SPEC), "train").first()
    theirs = RegressionEvaluator(labelCol="total_purchase_amt", metricName="rmse").evaluate(model.transform(frame))
    assert ours.rows == 400 and ours.rmse == pytest.approx(theirs, rel=1e-9)


@pytest.mark.parametrize("spec", [forest.INDEX_SPEC, forest.REDEEM_SPEC, forest.ONEHOT_SPEC])
def test_forest_does_not_depend_on_input_partitions(spark, sf001, spec):
    tables = Tables(spark, sf001)
    frame = forest.training_frame(tables)
    got = []
    for partitions in (2, 5):
        with forest.cached(forest.grouped(frame.repartition(partitions), spec)) as train:
            model = forest.fit_forest(train, spec, weight="rows")
            got.append(sorted(tuple(r) for r in forest.forecast_daily_total(tables, model, spec).collect()))
    assert len(got[0]) == 30
    assert [r[0] for r in got[0]] == [r[0] for r in got[1]]
    assert [r[1] for r in got[0]] == pytest.approx([r[1] for r in got[1]], rel=1e-9)


@pytest.mark.parametrize("categories", [("sex", "constellation"), ("sex", "city", "constellation")])
def test_profile_weights_cover_every_ledger_row(spark, sf001, categories):
    tables = Tables(spark, sf001)
    first, last = dt.date(2014, 8, 1), dt.date(2014, 8, 31)
    weights = forest.profile_weights(tables, categories, last, 31)
    rows = forest.ledger_rows(tables.user_balance, columns=(), start=first, end=last).where("user_id IS NOT NULL").count()
    assert weights.agg(F.sum("weight")).first()[0] == pytest.approx(rows / 31)
    signs = {r.constellation for r in weights.select("constellation").distinct().collect()}
    assert None in signs and all(s is None or s == s.strip().capitalize() for s in signs)
