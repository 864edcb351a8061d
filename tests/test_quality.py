"""Ledger quality and consumption reports against reference SQL."""

from __future__ import annotations

import pytest

from fundflow.plans import reference_sql
from fundflow.plans.quality import checks
from tests.support import assert_same


@pytest.mark.parametrize("name,job", [
    ("ledger_rule_breaks", checks.ledger_rule_breaks_job),
    ("category_spend_monthly", checks.category_spend_monthly_job),
    ("balance_continuity_breaks", checks.balance_continuity_breaks_job),
    ("credited_yield_check", checks.credited_yield_check_job),
])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, job, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert assert_same(job(spark, folder), reference_sql("fundflow.plans.quality", name), folder) > 0


def test_rule_break_is_found(spark):
    # Made-up ledger rows for this test: the second row's purchase parts do not add up.
    cols = ["user_id", "report_date", "total_purchase_amt", "direct_purchase_amt", "purchase_bal_amt",
            "purchase_bank_amt", "total_redeem_amt", "consume_amt", "transfer_amt", "tftobal_amt", "tftocard_amt"]
    rows = [(1, "20140301", 6, 1, 2, 3, 3, 1, 2, 1, 1), (2, "20140301", 7, 1, 2, 3, None, 1, 2, 1, 1)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'string' if c == 'report_date' else 'long'}" for c in cols))
    (r,) = checks.ledger_rule_breaks(df).collect()
    assert (r.rows, r.purchase_parts_breaks, r.redeem_parts_breaks, r.transfer_parts_breaks) == (2, 1, 0, 0)


def test_balances_continue_from_the_day_before_or_from_another_row(spark):
    # Made-up postings: user, day, balance, previous balance.
    rows = [
        (1, "20140301", 10, None), (1, "20140302", 12, 10), (1, "20140303", 15, 11),
        (2, "20140301", 50, None), (2, "20140302", 60, 50), (2, "20140302", 70, 60), (2, "20140302", 80, 80), (2, "20140302", 90, 80),
        (3, "20140301", 5, None), (3, "20140303", 6, 4), (3, "20140304", 7, None), (4, "20140301", None, 1), (4, "20140302", 1, 9),
    ]
    df = spark.createDataFrame(rows * 2, "user_id long, report_date string, balance long, prev_balance long").repartition(4)
    found = {(r.user_id, str(r.report_date)): (r.compared_rows, r.break_rows) for r in checks.balance_continuity_breaks(df).collect()}
    # User 2's row from 80 to 80 vouches neither for itself nor for the next one.
    assert found == {(1, "2014-03-03"): (2, 2), (2, "2014-03-02"): (8, 4)}


def test_only_rows_with_a_credit_a_balance_and_a_rate_are_checked(spark):
    # Made-up postings: user, day, credit, previous balance. The 3rd has no published yield.
    rows = [(1, "20140301", 2, 20000), (1, "20140302", 0, 10000), (1, "20140303", 5, 10000), (1, "20140301", None, 10000), (2, "20140301", 1, None)]
    ledger = spark.createDataFrame(rows, "user_id long, report_date string, share_amt long, prev_balance long")
    yields = spark.createDataFrame([("20140301", 1.5), ("20140302", 1.0), ("20140303", None)], "mfd_date string, mfd_daily_yield double")
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in checks.credited_yield_check(ledger, yields).collect())
    assert found == [(1, 4, 2, 2, 4.0), (2, 1, 0, 0, 0.0)]
