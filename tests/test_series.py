"""Series and frame jobs against reference SQL, and properties of the split."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from fundflow.operators.series import as_of, known_on_each_day
from fundflow.plans.series import daily, frames
from fundflow.sources.tables import Tables

PKG = "fundflow.plans.series"
CASES = {
    "daily_features": daily.daily_features_job,
    "rate_calendar": daily.rate_calendar_job,
    "future_frame": daily.future_frame_job,
    "user_daily_lags": daily.user_daily_lags_job,
    "user_calendar_spine": daily.user_calendar_spine_job,
    "star_join_frame": frames.star_join_frame_job,
    "full_training_frame": frames.full_training_frame_job,
    "category_index": frames.category_index_job,
    "one_hot_profiles": frames.one_hot_profiles_job,
    "split_random_holdout": frames.split_random_holdout_job,
}


def test_category_index_is_string_indexer_order(spark, sf001):
    frame = frames.star_join_frame_job(spark, sf001)
    index = frames.category_index(frame)
    for f in ("sex", "constellation"):
        labels = StringIndexer(inputCol=f, outputCol="i", handleInvalid="skip").fit(frame).labels
        ours = [r.value for r in index.where(F.col("feature") == f).orderBy("idx").collect()]
        assert ours == labels


def test_split_share_and_repeatability(spark, sf001):
    frame = frames.star_join_frame_job(spark, sf001)
    a = frames.split_random_holdout(frame)
    b = frames.split_random_holdout(frame.repartition(13))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'train'").count() / a.count()
    assert abs(share - 0.7) < 0.03


def test_split_keeps_equal_rows_together(spark, odd):
    frame = frames.star_join_frame_job(spark, odd)
    sides = frames.with_split(frame).groupBy(*frame.columns).agg(F.count_distinct("split").alias("n"))
    assert sides.where("n > 1").count() == 0


def test_future_rates_are_last_known(spark, sf001):
    t = Tables(spark, sf001)
    ff = daily.future_frame(t.fund_yield, t.shibor).collect()
    assert len(ff) == 30 and len({(r.mfd_daily_yield, r.Interest_1_Y) for r in ff}) == 1
    assert ff[0].dayofweek == 2  # 2014-09-01 was a Monday


def test_rates_stay_known_over_gaps(spark):
    # Made-up rates: nothing before the 3rd, a null on the 5th, nothing after the 6th.
    rates = spark.createDataFrame([("03", 1.0, None), ("05", None, 7.0), ("06", 3.0, None)], "day string, a double, b double")
    days = spark.createDataFrame([(d,) for d in ("02", "03", "04", "05", "06", "09")], "day string")
    dated = lambda df: df.select(F.to_date(F.concat(F.lit("2014-03-"), "day")).alias("report_date"), *df.columns)
    known = known_on_each_day(dated(rates), ["a", "b"])
    got = {r.day: (r.a, r.b) for r in as_of(dated(days), known).collect()}
    assert got == {"02": (None, None), "03": (1, None), "04": (1, None), "05": (1, 7), "06": (3, 7), "09": (3, 7)}
    assert as_of(dated(days), known_on_each_day(dated(rates.where("false")), ["a", "b"])).where("a IS NULL").count() == 6


def test_one_hot_vectors_need_no_shuffle_by_category(spark, sf001):
    plan = frames.one_hot_profiles_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2
