"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from fundflow.plans.drops import lines
from fundflow.plans.forecasts import linear, users, weekday
from fundflow.plans.reports import balances
from fundflow.plans.series import frames


def formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rate_tables_are_broadcast(spark, sf001):
    text = formatted(frames.star_join_frame_job(spark, sf001))
    assert text.count("BroadcastExchange") >= 2


def test_raw_line_is_split_once(spark, sf001):
    text = formatted(lines.ingest_balance_lines_job(spark, sf001))
    assert text.count("split(") == 1


def test_published_forecast_is_one_truncated_csv(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-forecast-"), "forecast")
    fc = linear.forecast_linear_job(spark, sf001)
    linear.publish_forecast(fc, out)
    (part,) = glob.glob(os.path.join(out, "part-*.csv"))
    with open(part) as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["report_date", "purchase", "redeem"] and len(rows) == 31
    want = sorted((r.report_date.strftime("%Y%m%d"), int(r.purchase), int(r.redeem)) for r in fc.collect())
    assert [(a, int(b), int(c)) for a, b, c in rows[1:]] == want


def test_weekday_forecasts_and_latest_balances_scan_the_ledger_once(spark, sf001):
    for job in (users.user_purchase_forecast_job, weekday.forecast_weekday_by_city_job, balances.latest_balance_per_user_job):
        text = formatted(job(spark, sf001))
        assert text.count("user_balance.parquet") == 1
        assert "SortAggregate" not in text
