"""Raw drop-line jobs and ledger ingest against reference SQL, plus writer round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fundflow.plans.drops import lines
from fundflow.plans.ingest import ledger, merge
from fundflow.sources.tables import Tables

CASES = {
    "daily_flow_text": ("fundflow.plans.drops", lines.daily_flow_text_job, True),
    "active_users_text": ("fundflow.plans.drops", lines.active_users_text_job, False),
    "late_arrivals": ("fundflow.plans.drops", lines.late_arrivals_job, False),
    "daily_flow_as_of": ("fundflow.plans.drops", lines.daily_flow_as_of_job, False),
    "ingest_balance_lines": ("fundflow.plans.drops", lines.ingest_balance_lines_job, False),
    "ingest_user_balance": ("fundflow.plans.ingest", ledger.ingest_user_balance_job, False),
    "dedupe_ledger": ("fundflow.plans.ingest", ledger.dedupe_ledger_job, False),
    "build_full_ledger": ("fundflow.plans.ingest", merge.build_full_ledger_job, False),
    "clean_profiles": ("fundflow.plans.ingest", ledger.clean_profiles_job, False),
}


def test_header_repeats_and_carriage_returns(spark):
    # Made-up drop lines for this test: a repeated header, CR endings, a blank,
    # a short line, an impossible date, an N/A amount and a trailing comment.
    header = ",".join(
        ["user_id", "report_date", "balance", "prev_balance", "total_purchase_amt", "direct_purchase_amt",
         "purchase_bal_amt", "purchase_bank_amt", "total_redeem_amt", "consume_amt", "transfer_amt",
         "tftobal_amt", "tftocard_amt", "share_amt", "category1", "category2", "category3", "category4"]
    )
    good = "7,20140301,10,0,100,100,0,0,5,5,0,0,0,0,,,,"
    rows = [
        ("feed/user_balance_20140302.csv", 1, header),
        ("feed/user_balance_20140302.csv", 2, good + "\r"),
        ("feed/user_balance_20140302.csv", 3, header + "\r"),
        ("feed/user_balance_20140302.csv", 4, ""),
        ("feed/user_balance_20140302.csv", 5, "7,20140301"),
        ("feed/user_balance_20140302.csv", 6, "7,20140231,10,0,100,100,0,0,5,5,0,0,0,0,,,,"),
        ("feed/user_balance_20140302.csv", 7, "7,20140301,10,0,N/A,100,0,0,5,5,0,0,0,0,,,,"),
        ("feed/user_balance_20140310.csv", 1, good + ",# a long comment"),
        ("feed/user_balance_20140310.csv", 2, "8,20140301,10,0,,,,,,,,,,,,,,"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = lines.daily_flow_text(df).collect()
    assert [(r.report_date.isoformat(), r.purchase, r.redeem) for r in got] == [("2014-03-01", 200, 10)]
    rejected = {(r.line_no, r.reject_reason) for r in lines.rejected_flow_lines(df).collect()}
    assert rejected == {(5, "fewer than 9 fields"), (6, "invalid report_date"), (7, "invalid purchase amount")}
    late = lines.late_arrivals(df).collect()[0]
    assert (late.lines, late.late_lines, late.late_purchase, late.max_delay_days) == (3, 2, 100, 9)
    as_of = sorted((r.as_of.isoformat(), r.purchase) for r in lines.daily_flow_as_of(df).collect())
    assert as_of == [("2014-03-02", 100), ("2014-03-10", 200)]
    typed = lines.ingest_balance_lines(df).orderBy("file_name", "line_no").collect()
    assert [(t.file_name[-12:], t.line_no, t.user_id, t.total_purchase_amt) for t in typed] == [
        ("20140302.csv", 2, 7, 100),
        ("20140310.csv", 1, 7, 100),
        ("20140310.csv", 2, 8, None),
    ]


def test_published_text_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="fundflow-text-")
    t = Tables(spark, sf001)
    lines.publish_daily_flow_text(t.balance_lines, os.path.join(out, "flow"), os.path.join(out, "rejects"))
    text = [r.value for r in spark.read.text(os.path.join(out, "flow")).collect()]
    want = [
        f"{r.report_date:%Y%m%d} {r.purchase} {r.redeem}" for r in lines.daily_flow_text(t.balance_lines).collect()
    ]
    assert text == want
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() > 0 and rejects.where(F.col("reject_reason").isNull()).count() == 0
    lines.publish_active_users_text(t.balance_lines, os.path.join(out, "active"))
    (line,) = [r.value for r in spark.read.text(os.path.join(out, "active")).collect()]
    assert int(line) == lines.active_users_text(t.balance_lines).collect()[0][0]


def test_ingest_counts_add_up(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-ingest-"), "ledger")
    raw = Tables(spark, odd).user_balance
    counts = ledger.publish_ingest_user_balance(spark, raw, out)
    assert counts["accepted"] + counts["rejected"] == raw.count()
    assert counts["rejected"] > 0
    typed = ledger.read_ingested_ledger(spark, out)
    assert typed.count() == counts["accepted"]
    assert dict(typed.dtypes)["report_date"] == "date"


def test_ingest_lines_quarantine_round_trip(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-lines-"), "ledger")
    t = Tables(spark, sf001)
    lines.publish_ingest_balance_lines(t.balance_lines, out)
    table = spark.read.parquet(out)
    accepted = table.where("status = 'accepted'").count()
    assert accepted == lines.ingest_balance_lines(t.balance_lines).count()
    rejected = table.where("status = 'rejected'")
    assert rejected.where(F.col("line").isNull() | F.col("reject_reason").isNull()).count() == 0


def test_dedupe_is_idempotent(spark, odd):
    once = ledger.dedupe_ledger(Tables(spark, odd).user_balance)
    twice = ledger.dedupe_ledger(once)
    assert once.count() == twice.count() < Tables(spark, odd).user_balance.count()


def test_a_file_delivered_twice_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    once = merge.full_ledger(t.user_balance, t.balance_lines)
    again = merge.full_ledger(t.user_balance.unionAll(t.user_balance), t.balance_lines.unionAll(t.balance_lines))
    assert once.count() == again.count() and again.exceptAll(once).isEmpty()
