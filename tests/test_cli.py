"""The command-line job registry."""

from __future__ import annotations

import os
import tempfile

from fundflow.__main__ import jobs, run


def test_a_job_writes_parquet(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-cli-"), "monthly")
    jobs()["monthly_flow"](spark, sf001).write.parquet(out)
    assert spark.read.parquet(out).count() > 0


def test_ingest_publishes_accepted_and_rejected_rows(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-cli-"), "ledger")
    counts = run(spark, "ingest_user_balance", sf0001, out)
    written = {r.status: r["count"] for r in spark.read.parquet(out).groupBy("status").count().collect()}
    assert counts == written and set(counts) == {"accepted", "rejected"}
    assert sum(counts.values()) == spark.read.parquet(f"{sf0001}/user_balance.parquet").count()


def test_forecast_is_published_as_one_csv_file(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-cli-"), "forecast")
    run(spark, "forecast_linear", sf0001, out)
    (path,) = [os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")]
    with open(path) as f:
        lines = f.read().splitlines()
    assert lines[0] == "report_date,purchase,redeem" and len(lines) == 31


def test_full_ledger_is_published_with_its_rejects(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-cli-"), "full")
    counts = run(spark, "build_full_ledger", sf0001, out)
    written = spark.read.parquet(f"{out}/ledger").count()
    assert written == sum(counts[f"{feed} accepted"] - counts[f"{feed} repeated"] for feed in ("table", "drops"))
    rejects = {f"{r.feed} rejected": r["count"] for r in spark.read.parquet(f"{out}/quarantine").groupBy("feed").count().collect()}
    assert rejects == {k: n for k, n in counts.items() if k.endswith("rejected")} and all(counts.values())
    table = spark.read.parquet(f"{sf0001}/user_balance.parquet").count()
    assert counts["table accepted"] + counts["table rejected"] == table
