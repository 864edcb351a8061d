"""Approximate reports within their stated error bounds of the exact results."""

from __future__ import annotations

import pandas as pd
import random

import pytest
from pyspark.sql import functions as F

from fundflow.operators.sketches import heavy_hitters
from fundflow.plans.approximate import reports as approx
from tests.support import duck

VD = "CASE WHEN regexp_full_match(trim(report_date), '[0-9]{8}') THEN CAST(try_strptime(trim(report_date), '%Y%m%d') AS DATE) END"


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_monthly_distinct_within_bound(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r.month: r.users_approx for r in approx.approx_monthly_active_users_job(spark, folder).collect()}
    want = duck(folder).sql(
        f"SELECT CAST(date_trunc('month', d) AS DATE) m, COUNT(DISTINCT user_id) n "
        f"FROM (SELECT user_id, {VD} d FROM user_balance) WHERE d IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for m, n in want:
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_quantile_ranks_within_bound(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    got = {r.city: r for r in approx.approx_balance_quantiles_by_city_job(spark, folder).collect()}
    values = duck(folder).sql(
        f"SELECT p.city, b.balance FROM (SELECT user_id, balance, {VD} d FROM user_balance) b "
        "JOIN user_profile p ON p.user_id = b.user_id WHERE b.d = DATE '2014-03-01' AND b.balance IS NOT NULL"
    ).df()
    assert set(got) == set(values["city"].where(values["city"].notna(), None))
    for city, grp in values.groupby("city", dropna=False):
        key = None if pd.isna(city) else city
        vals = sorted(grp["balance"])
        n = len(vals)
        for q, v in ((0.5, got[key].p50), (0.9, got[key].p90)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert min(abs(r - q * n) for r in (lo, hi + 1)) <= 0.01 * n + 1 or lo <= q * n <= hi + 1


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_heavy_hitters_within_bound(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = duck(folder).sql(
        f"SELECT user_id, SUM(total_purchase_amt + total_redeem_amt) f FROM (SELECT *, {VD} d FROM user_balance) "
        "WHERE d BETWEEN DATE '2014-08-01' AND DATE '2014-08-31' AND total_purchase_amt IS NOT NULL "
        "AND total_redeem_amt IS NOT NULL GROUP BY 1"
    ).df()
    total = float(exact["f"].sum())
    flows = dict(zip(exact["user_id"], exact["f"].astype(float)))
    got = {r.user_id: r.flow_approx for r in approx.approx_top_flow_users_job(spark, folder).collect()}
    for u, f in flows.items():
        if f >= 0.01 * total:
            assert u in got
    for u, est in got.items():
        assert flows[u] >= 0.005 * total
        assert abs(est - flows[u]) <= 0.005 * total


def test_sketch_is_exact_for_few_keys_and_bounded_for_many(spark):
    # Made-up weights for this test: one dominant key and many small ones.
    rows = [(0, 1000.0)] * 50 + [(i, 1.0) for i in range(1, 5001)]
    df = spark.createDataFrame(rows, "k long, w double").repartition(7)
    got = {r.k: r.estimate for r in heavy_hitters(df, "k", "w", 10).collect()}
    total = 50 * 1000.0 + 5000
    assert total * 0.0 < got[0] <= 50000.0 and 50000.0 - got[0] <= total / 11
    few = spark.createDataFrame([(1, 2.0), (2, 3.0), (1, 4.0)], "k long, w double")
    assert {r.k: r.estimate for r in heavy_hitters(few, "k", "w", 10).collect()} == {1: 6.0, 2: 3.0}
    assert df.select(F.count("*")).first()[0] == 5050


def test_negative_flows_count_towards_the_total(spark):
    # Made-up flows: losses raise the total, so user 3 stays below a hundredth of it.
    rng = random.Random(1)
    rows = [(1, 900)] * 40 + [(2, -800)] * 40 + [(3, 300)] + [(4, 700), (4, -690)] * 30 + [(i, rng.randint(-9, 9)) for i in range(10, 900)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(u, "20140805", f, 0) for u, f in rows] + [(5, "20140805", 10**9, None)],
                               "user_id long, report_date string, total_purchase_amt long, total_redeem_amt long").repartition(6)
    got = {r.user_id: r.flow_approx for r in approx.approx_top_flow_users(df).collect()}
    total = sum(abs(f) for _, f in rows)
    assert set(got) == {1} and abs(got[1] - 36000) <= 0.005 * total
    assert approx.approx_top_flow_users(df.where("user_id = 5")).count() == 0
