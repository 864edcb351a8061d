"""A hand-sized ledger with known answers: rank ties, repeated days, the
5-day threshold, nulls, a user without a profile and amounts beyond 32 bits.
All rows are made up for this test."""

from __future__ import annotations

import datetime as dt

import pytest

from fundflow.plans.reports import balances, flows

LEDGER = [
    (1, "20140301", 100, 0, 100),
    (2, "20140301", 300, 0, 300),
    (3, "20140301", 50, 0, None),
    (4, "20140301", 200, 0, 200),
    (9, "20140301", 70, 0, 70),
    (1, "20140731", 5, 0, 105),
    (1, "20140801", 10, 0, 115),
    (1, "20140801", 10, 0, 125),
    (1, "20140802", 20, 5, 140),
    (1, "20140803", 20, 5, 155),
    (1, "20140804", 20, 10, 165),
    (1, "20140831", 0, 0, 165),
    (2, "20140801", 20, 0, 320),
    (2, "20140801", 20, 0, 340),
    (2, "20140802", 20, 0, 360),
    (2, "20140803", 20, 0, 380),
    (2, "20140804", 0, 20, 360),
    (3, "20140802", 80, 0, 130),
    (3, "20140803", None, 7, 123),
    (4, "20140802", 60, 0, 260),
    (5, "20140803", 40, 0, 40),
    (6, "20140804", 2000000000, 2000000000, 0),
]
PROFILE = [
    (1, "A", "0", "Leo"),
    (2, "A", "1", "Leo"),
    (3, "A", "0", "Aries"),
    (4, "A", "1", "Virgo"),
    (5, "A", "0", "Aries"),
    (6, "B", "1", "Leo"),
    (7, "C", "0", "Virgo"),
]


@pytest.fixture(scope="module")
def tables(spark):
    ledger = spark.createDataFrame(
        LEDGER, "user_id long, report_date string, total_purchase_amt long, total_redeem_amt long, balance long"
    )
    profile = spark.createDataFrame(PROFILE, "user_id long, city string, sex string, constellation string")
    return ledger, profile


def test_daily_flow(tables):
    ledger, _ = tables
    got = [(r.report_date.strftime("%m-%d"), r.purchase, r.redeem) for r in flows.daily_flow(ledger).collect()]
    assert got == [
        ("03-01", 720, 0),
        ("07-31", 5, 0),
        ("08-01", 60, 0),
        ("08-02", 180, 5),
        ("08-03", 80, 12),
        ("08-04", 2000000020, 2000000030),
        ("08-31", 0, 0),
    ]


def test_average_balance_skips_nulls_and_users_without_profile(tables):
    ledger, profile = tables
    got = [(r.city, r.average_balance) for r in balances.avg_balance_by_city(ledger, profile).collect()]
    assert got == [("A", 200.0)]
