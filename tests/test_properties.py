"""Properties of the jobs on small generated ledgers (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundflow.plans.forecasts import linear, weekday
from fundflow.plans.reports import flows
from fundflow.sources.tables import SCHEMAS, Tables

DAYS = [dt.date(2014, 7, 25) + dt.timedelta(days=i) for i in range(14)]
LEDGER_SCHEMA = "user_id long, report_date string, total_purchase_amt long, total_redeem_amt long"

dates = st.one_of(
    st.sampled_from([d.strftime("%Y%m%d") for d in DAYS]),
    st.sampled_from(["20140231", " 20140801", "2014-08-01", "0", None]),
)
amounts = st.one_of(st.none(), st.integers(min_value=0, max_value=10**12))
rows = st.lists(st.tuples(st.integers(1, 6), dates, amounts, amounts), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _valid(d):
    if d is None:
        return None
    s = d.strip(" ")
    try:
        return dt.datetime.strptime(s, "%Y%m%d").date() if len(s) == 8 and s.isdigit() else None
    except ValueError:
        return None


@SETTINGS
@given(rows)
def test_daily_totals_add_up_to_the_ledger(spark, data):
    ledger = spark.createDataFrame(data, LEDGER_SCHEMA)
    got = flows.daily_flow(ledger).agg(F.sum("purchase"), F.sum("redeem")).first()
    want_p = sum(p or 0 for _, d, p, _ in data if _valid(d))
    want_r = sum(r or 0 for _, d, _, r in data if _valid(d))
    assert (got[0] or 0, got[1] or 0) == (want_p, want_r)


@SETTINGS
@given(rows)
def test_monthly_flow_is_daily_flow_by_month(spark, data):
    ledger = spark.createDataFrame(data, LEDGER_SCHEMA)
    daily = flows.daily_flow(ledger).groupBy(F.trunc("report_date", "month").alias("month")).agg(
        F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem")
    )
    assert sorted(daily.collect()) == sorted(flows.monthly_flow(ledger).collect())


def _folder(spark, ledger_rows):
    """A data folder with a made-up ledger and constant rate tables."""
    root = tempfile.mkdtemp(prefix="fundflow-prop-")
    cols = [c.split()[0] for c in SCHEMAS["user_balance"].split(", ")]
    full = [
        {c: None for c in cols} | {"user_id": u, "report_date": d, "total_purchase_amt": p, "total_redeem_amt": r}
        for u, d, p, r in ledger_rows
    ]
    spark.createDataFrame(full, SCHEMAS["user_balance"]).write.parquet(os.path.join(root, "user_balance.parquet"))
    days = [dt.date(2013, 7, 1) + dt.timedelta(days=i) for i in range(430)]
    spark.createDataFrame(
        [(d.strftime("%Y%m%d"), 1.0 + (i % 7) / 10, 4.0) for i, d in enumerate(days)], SCHEMAS["mfd_day_share_interest"]
    ).write.parquet(os.path.join(root, "mfd_day_share_interest.parquet"))
    spark.createDataFrame(
        [(d.strftime("%Y%m%d"), 2.0 + (i % 5) / 10, *[3.0] * 7) for i, d in enumerate(days) if d.weekday() < 5],
        SCHEMAS["mfd_bank_shibor"],
    ).write.parquet(os.path.join(root, "mfd_bank_shibor.parquet"))
    return root


def test_rows_after_the_cutoff_do_not_change_forecasts(spark):
    # Made-up ledger: a weekly pattern with noise, then September rows that
    # must not influence anything forecast from the August 31 cut-off.
    history = []
    for i, d in enumerate(dt.date(2014, 5, 1) + dt.timedelta(days=k) for k in range(123)):
        history.append((1, d.strftime("%Y%m%d"), 1000 + 100 * (d.weekday() == 0) + (i * 37) % 50, 500 + (i * 11) % 30))
    after = [(1, "20140902", 10**9, 10**9), (2, "20140915", 5, 5)]
    a, b = _folder(spark, history), _folder(spark, history + after)
    for job in (linear.forecast_linear_job, weekday.forecast_weekday_job):
        assert sorted(job(spark, a).collect()) == sorted(job(spark, b).collect())
    assert Tables(spark, b).user_balance.count() == len(history) + 2
