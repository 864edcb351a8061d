"""Report jobs against their reference SQL, on the regular and the dirty data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fundflow.plans.reports import balances

PKG = "fundflow.plans.reports"


def ledger(spark, rows):
    """Made-up ledger rows: user, day and balance."""
    return spark.createDataFrame(rows, "user_id long, report_date string, balance long")


def test_assets_keep_last_known_balances(spark):
    rows = [(1, "20130620", 5), (1, "20130703", 9), (1, "20130703", 7), (2, "20130702", -3), (2, "20130704", None), (3, "bad", 50), (2, "20130709", 100)]
    days = balances.fund_assets_daily(ledger(spark, rows), dt.date(2013, 7, 1), dt.date(2013, 7, 5)).sort("report_date").collect()
    assert [(r.users, r.assets) for r in days] == [(1, 5), (2, 2), (2, 6), (2, 6), (2, 6)]
    empty = balances.fund_assets_daily(ledger(spark, []), dt.date(2013, 7, 1), dt.date(2013, 7, 2)).collect()
    assert [(r.users, r.assets) for r in empty] == [(0, 0), (0, 0)]


def test_assets_end_at_the_latest_balances(spark, sf001):
    last = balances.fund_assets_daily_job(spark, sf001).orderBy(F.desc("report_date")).first()
    assert (last.users, last.assets) == tuple(balances.latest_balance_per_user_job(spark, sf001).agg(F.count("*"), F.sum("balance")).first())
