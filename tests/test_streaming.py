"""Streaming jobs: files arriving in two waves with a restart in between must
give the batch results, with every line counted exactly once."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from fundflow.plans.drops import lines as batch
from fundflow.sources.ledger import LEDGER_HEADER
from fundflow.streaming import drops

from pyspark.sql import functions as F


def _made_up_lines():
    # Made-up drop files for this test: three users over two months, with
    # repeated headers, a CR ending, a repeated line, a short line, a bad date
    # and lines arriving up to 9 days late.
    rng = random.Random(3)
    files = {}
    for day in range(1, 41):
        report = f"2014{7 + (day - 1) // 31:02d}{(day - 1) % 31 + 1:02d}"
        for user in (1, 2, 3):
            if rng.random() < 0.6:
                delay = 1 if rng.random() < 0.8 else rng.randint(2, 9)
                drop = min(day + delay, 45)
                drop_name = f"feed/user_balance_2014{7 + (drop - 1) // 31:02d}{(drop - 1) % 31 + 1:02d}.csv"
                amount = rng.randint(0, 500)
                files.setdefault(drop_name, []).append(f"{user},{report},0,0,{amount},0,0,0,{amount // 2},0,0,0,0,0,,,,")
    rows = []
    for name, body in sorted(files.items()):
        text = [LEDGER_HEADER] + body + [LEDGER_HEADER, body[0] + "\r", "9,20140701", "9,20140231,0,0,1,0,0,0,1,0,0,0,0,0,,,,"]
        rows += [(name, i + 1, t) for i, t in enumerate(text)]
    return rows


@pytest.fixture(scope="module")
def waves(spark):
    rows = _made_up_lines()
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    root = tempfile.mkdtemp(prefix="fundflow-stream-")
    first = df.where(F.col("file_name") < "feed/user_balance_20140720.csv")
    second = df.where(F.col("file_name") >= "feed/user_balance_20140720.csv")
    return df, root, first, second


def _run_twice(spark, waves, start, name, **kw):
    df, root, first, second = waves
    landing = os.path.join(root, name, "landing")
    table = os.path.join(root, name, "table")
    ckpt = os.path.join(root, name, "ckpt")
    first.repartition(4, "file_name").write.parquet(os.path.join(landing, "wave1"))
    start(spark, landing, table=table, checkpoint=ckpt, max_files_per_trigger=2, **kw).awaitTermination()
    second.repartition(4, "file_name").write.parquet(os.path.join(landing, "wave2"))
    start(spark, landing, table=table, checkpoint=ckpt, max_files_per_trigger=2, **kw).awaitTermination()
    # A third start with nothing new must not change anything.
    start(spark, landing, table=table, checkpoint=ckpt, **kw).awaitTermination()
    return df, table


def test_daily_flow_stream_equals_batch(spark, waves):
    df, table = _run_twice(spark, waves, drops.start_daily_flow, "daily")
    got = sorted(drops.daily_flow_totals(spark, table).collect())
    want = sorted(batch.daily_flow_text(df).collect())
    assert got == want and len(got) > 30


def test_city_stream_matches_profiles(spark, waves):
    profile = spark.createDataFrame([(1, "x"), (2, None)], "user_id long, city string")
    df, table = _run_twice(spark, waves, drops.start_city_daily_flow, "city", profile=profile)
    got = sorted(drops.city_daily_flow_totals(spark, table).collect(), key=lambda r: (str(r.city), r.report_date))
    fl = batch.flow_lines(df).withColumn("user_id", F.col("user_text").cast("bigint")).join(profile, "user_id")
    want = fl.groupBy("city", "report_date").agg(F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem"))
    assert got == sorted(want.collect(), key=lambda r: (str(r.city), r.report_date))


def test_ingest_stream_has_each_line_once(spark, waves):
    df, table = _run_twice(spark, waves, drops.start_ingest_lines, "ingest")
    got = drops.ingested_lines(spark, table)
    assert got.count() == got.select("file_name", "line_no").distinct().count() == batch.ingest_balance_lines(df).count()
    rejected = spark.read.parquet(table).where("status = 'rejected'")
    assert rejected.count() > 0


def test_replayed_and_half_written_batches_count_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="fundflow-half-"), "table")
    totals = lambda: [tuple(r)[1:] for r in drops.daily_flow_totals(spark, table).sort("report_date").collect()]
    assert totals() == []
    # Made-up sums of two days.
    days = spark.sql("SELECT * FROM VALUES (DATE'2014-08-01', 5L, 7L), (DATE'2014-08-02', 1L, 2L) AS t(report_date, purchase, redeem)")
    write = drops._appending_to(table, lambda b: b)
    # The first attempt ended when only one of its files was in place; then the whole batch ran again, twice.
    write(days.where("purchase = 5"), 0)
    write(days, 0)
    write(days.repartition(3), 0)
    assert totals() == [(5, 7), (1, 2)]
    # Equal rows of another batch are new money.
    write(days, 1)
    assert totals() == [(10, 14), (2, 4)]
    # A task that has not finished leaves its file in Spark's temporary folder, which readers skip.
    days.write.parquet(f"{table}/_temporary/0/task_0")
    assert totals() == [(10, 14), (2, 4)]
