"""Text-file readers and SQL views give the same results as the Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from fundflow.plans.drops import lines as drop_jobs
from fundflow.plans.reports import flows
from fundflow.sources.files import read_csv_table, read_drop_files, sql_over_tables
from fundflow.sources.ledger import LEDGER_HEADER
from fundflow.sources.lines import classify_flow_lines, data_lines
from fundflow.sources.tables import Tables


def test_csv_ledger_matches_parquet(spark, odd):
    raw = Tables(spark, odd).user_balance
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-csv-"), "ledger")
    raw.write.option("header", True).csv(out)
    again = read_csv_table(spark, out, "user_balance")
    assert sorted(flows.daily_flow(again).collect()) == sorted(flows.daily_flow(raw).collect())
    inferred = read_csv_table(spark, out, infer=True)
    assert "total_purchase_amt" in inferred.columns


def test_repeated_header_row_is_left_out(spark):
    # Made-up CSV for this test: a header repeated mid-file.
    folder = tempfile.mkdtemp(prefix="fundflow-csvh-")
    row = "1,20140301,5,0,7,7,0,0,2,2,0,0,0,0,,,,"
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("\n".join([LEDGER_HEADER, row, LEDGER_HEADER, row]) + "\n")
    got = flows.daily_flow(read_csv_table(spark, folder, "user_balance")).collect()
    assert [(r.report_date, r.purchase, r.redeem) for r in got] == [(dt.date(2014, 3, 1), 14, 4)]


def test_drop_files_round_trip(spark):
    # Made-up drop files for this test, one with carriage returns.
    root = tempfile.mkdtemp(prefix="fundflow-drops-")
    os.makedirs(os.path.join(root, "feed001"))
    body = {
        "user_balance_20140302.csv": [LEDGER_HEADER, "7,20140301,10,0,100,100,0,0,5,5,0,0,0,0,,,,"],
        "user_balance_20140303.csv": [LEDGER_HEADER + "\r", "8,20140302,10,0,30,30,0,0,1,1,0,0,0,0,,,,\r"],
    }
    for name, text in body.items():
        with open(os.path.join(root, "feed001", name), "w", newline="") as f:
            f.write("\n".join(text) + "\n")
    df = read_drop_files(spark, os.path.join(root, "feed001"))
    got = sorted((r.file_name, r.line_no, r.line) for r in df.collect())
    assert got[0] == ("feed001/user_balance_20140302.csv", 1, LEDGER_HEADER)
    assert got[-1][2].endswith("\r") and len(got) == 4
    totals = [(r.report_date.day, r.purchase, r.redeem) for r in drop_jobs.daily_flow_text(df).collect()]
    assert totals == [(1, 100, 5), (2, 30, 1)]


def test_sql_over_views_with_parameters(spark, sf001):
    df = sql_over_tables(
        spark,
        sf001,
        "SELECT COUNT(*) AS n FROM user_profile WHERE city = :city",
        {"city": "5301204"},
    )
    want = Tables(spark, sf001).user_profile.where("city = '5301204'").count()
    assert df.first().n == want > 0


def test_csv_directory_round_trip(spark, sf001):
    from fundflow.sources.sinks import write_csv

    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-csvout-"), "monthly")
    monthly = flows.monthly_flow_job(spark, sf001)
    write_csv(monthly, out)
    back = spark.read.option("header", True).schema("month date, purchase long, redeem long").csv(out)
    assert sorted(back.collect()) == sorted(monthly.collect())


def test_columns_are_found_by_name(spark, odd):
    raw = Tables(spark, odd).user_balance
    out = os.path.join(tempfile.mkdtemp(prefix="fundflow-csv-"), "ledger")
    raw.select(*reversed(raw.columns)).write.option("header", True).csv(out)
    again = read_csv_table(spark, out, "user_balance")
    assert again.schema == raw.schema
    assert sorted(flows.daily_flow(again).collect()) == sorted(flows.daily_flow(raw).collect())


def test_inferred_dates_stay_text(spark):
    # Made-up CSV for this test: every date is a number.
    folder = tempfile.mkdtemp(prefix="fundflow-csvi-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("user_id,report_date,total_purchase_amt,total_redeem_amt\n1,20140801,5,7\n")
    (row,) = flows.daily_flow(read_csv_table(spark, folder, infer=True)).collect()
    assert tuple(row) == (dt.date(2014, 8, 1), 5, 7)


def test_odd_line_ends_in_a_comment(spark):
    # Made-up drop lines for this test: characters in the comment that some patterns take for line ends.
    data = "1,20140801,5,0,7,7,0,0,2,2,0,0,0,0,,,,"
    lines = [f"{data},#a{c}b" for c in ("\r", "\u0085", "\u2028")] + [f"{data},#c\r\r"]
    df = spark.createDataFrame([("f/user_balance_20140802.csv", i, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    assert classify_flow_lines(df).where("reject_reason IS NULL").count() == 4
    assert {r.text[-2:] for r in data_lines(df).where("line_no = 3").collect()} == {"c\r"}
