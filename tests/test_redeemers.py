"""Estimates of who redeems next month: quality, and nothing learned from the future."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundflow.plans.forecasts.redeemers import predict_redeeming_users, ranking_quality
from fundflow.sources.ledger import ledger_rows
from fundflow.sources.tables import Tables

LEDGER = "user_id long, report_date string, total_redeem_amt long, balance long"
PROFILE = "user_id long, sex string, city string, constellation string"


def test_ranks_users_at_least_as_well_as_their_redemption_days(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    predicted = predict_redeeming_users(t.user_balance, t.user_profile).persist()
    july = ledger_rows(t.user_balance, start=dt.date(2014, 7, 1), end=dt.date(2014, 7, 31)).where("total_redeem_amt > 0")
    counts = july.groupBy("user_id").agg(F.count_distinct("report_date").alias("days"))
    plain = predicted.join(counts, "user_id", "left").select("redeemed", F.coalesce("days", F.lit(0)).alias("probability"))
    quality, baseline = ranking_quality(predicted), ranking_quality(plain)
    print(quality, baseline, predicted.groupBy("redeemed").count().collect())
    assert quality >= baseline - 0.005
    assert predicted.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()
    assert predicted.count() == ledger_rows(t.user_balance, end=dt.date(2014, 7, 31)).select("user_id").distinct().count()


def test_rows_after_the_cutoff_change_no_probability(spark, sf0001):
    t = Tables(spark, sf0001)
    until_july = t.user_balance.where(F.trim("report_date") <= "20140731")
    whole = {r.user_id: r.probability for r in predict_redeeming_users(t.user_balance, t.user_profile).collect()}
    cut = {r.user_id: r.probability for r in predict_redeeming_users(until_july.repartition(5), t.user_profile).collect()}
    assert whole == cut and len(set(whole.values())) > 5


@pytest.mark.parametrize("rows", [[], [(1, "20140801", 5, 5)], [(1, "20140601", None, None), (2, "20140731", 3, 9), (2, "20140830", 3, 9)]])
def test_few_users(spark, rows):
    # Made-up postings: nobody, only a newcomer, and two users of whom one redeems.
    predicted = predict_redeeming_users(spark.createDataFrame(rows, LEDGER), spark.createDataFrame([], PROFILE)).collect()
    known = {r[0]: False for r in rows if r[1] < "20140801"}
    assert {r.user_id: r.redeemed for r in predicted} == {u: u == 2 for u in known}
    assert all(0 <= r.probability <= 1 for r in predicted)


def test_ties_count_half(spark):
    rows = spark.createDataFrame([(0.5, True), (0.5, False), (0.9, True), (0.1, False)], "probability double, redeemed boolean")
    assert ranking_quality(rows) == 3.5 / 4
    assert ranking_quality(rows.where("redeemed")) is None
