"""Which users will redeem money next month, for liquidity planning and support.

A logistic regression learns from the month before: what each user had done by
its start against whether they redeemed in it. The fitted model is then given
the same features as known at the cut-off. Nothing after the cut-off is read
for them, so later rows change only the outcome that is reported beside the
estimate.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start
from fundflow.operators.partitioning import pin
from fundflow.sources.ledger import REDEEM, ledger_rows
from fundflow.sources.profiles import clean_profiles
from fundflow.sources.tables import Tables

#: The month to predict, by its first day.
TARGET_MONTH = dt.date(2014, 8, 1)
#: Earlier months in a user's features.
HISTORY_MONTHS = 3
FEATURES = ("recent_days", "last_days", "earlier_days", "never", "fund_digits", "has_funds", "sex_1", "sex_0")


def _months_before(month: dt.date, n: int) -> dt.date:
    years, rest = divmod(month.year * 12 + month.month - 1 - n, 12)
    return dt.date(years, rest + 1, 1)


def user_histories(ledger: DataFrame, profile: DataFrame, target: dt.date = TARGET_MONTH) -> DataFrame:
    """One row per user: redemption days of the last months, first day, funds and sex.

    ``days_0`` to ``days_4`` have a bit per day with a redemption, for the
    target month and the four before it. ``funds_0`` and ``funds_1`` are the
    digits of the last known balance when the target month and the one before
    it began, 0 for an empty account. Everything is a number that merges on
    each partition, so the ledger is read once and an account with many rows
    is shuffled as one row per partition.
    """
    after = _months_before(target, -1)
    rows = ledger_rows(ledger, columns=(REDEEM, "balance"), end=after - dt.timedelta(days=1))
    month, day = month_start("report_date"), F.col("report_date")
    bit = F.expr("shiftleft(1L, dayofmonth(report_date) - 1)")
    digits = F.when(F.col("balance") > 0, F.length(F.col("balance").cast("string"))).otherwise(0)
    # The newest day wins, then the larger balance; 32 is above any number of digits.
    dated = F.when(F.col("balance").isNotNull(), F.unix_date(day).cast("long") * 32 + digits)
    redeemed_in = lambda n: F.when((month == F.lit(_months_before(target, n))) & (F.col(REDEEM) > 0), bit)
    users = rows.groupBy("user_id").agg(
        F.min("report_date").alias("first_day"),
        *[F.coalesce(F.bit_or(redeemed_in(n)), F.lit(0).cast("long")).alias(f"days_{n}") for n in range(HISTORY_MONTHS + 2)],
        *[F.coalesce(F.max(F.when(day < F.lit(_months_before(target, n)), dated)) % 32, F.lit(0)).alias(f"funds_{n}") for n in (0, 1)],
    )
    return users.join(clean_profiles(profile).select("user_id", "sex"), "user_id", "left")


def _features_before(n: int) -> dict[str, Column]:
    """What was known of a user when the month ``n`` months before the target began."""
    last = F.col(f"days_{n + 1}")
    earlier = sum((F.bit_count(f"days_{n + k}") for k in range(2, HISTORY_MONTHS + 1)), F.lit(0))
    return {
        # From the 22nd of the month on.
        "recent_days": F.bit_count(F.shiftrightunsigned(last, 21)),
        "last_days": F.log1p(F.bit_count(last)),
        "earlier_days": F.log1p(earlier),
        "never": (F.bit_count(last) + earlier == 0).cast("int"),
        "fund_digits": F.col(f"funds_{n}"),
        "has_funds": (F.col(f"funds_{n}") > 0).cast("int"),
        "sex_1": F.coalesce(F.col("sex") == "1", F.lit(False)).cast("int"),
        "sex_0": F.coalesce(F.col("sex") == "0", F.lit(False)).cast("int"),
    }


def fit_redeemers(histories: DataFrame, target: dt.date = TARGET_MONTH) -> PipelineModel:
    """A logistic regression of who redeemed in the month before ``target``.

    Users with equal features and outcome count as one weighted row. All
    features are small numbers, so there are few such rows however many users
    there are; in one sorted partition they give the same model on every run.
    One more user, half redeeming, keeps the model defined when there are no
    users or all did the same.
    """
    known = histories.where(F.col("first_day") < F.lit(_months_before(target, 1)))
    columns = {**_features_before(1), "label": (F.col("days_1") != 0).cast("double")}
    rows = known.select(*[c.cast("double").alias(name) for name, c in columns.items()])
    half = histories.sparkSession.createDataFrame(
        [(*[0.0] * len(FEATURES), label, 0.5) for label in (0.0, 1.0)], [*FEATURES, "label", "weight"]
    )
    grouped = rows.groupBy(*columns).agg(F.count("*").cast("double").alias("weight")).unionByName(half)
    ordered = pin(grouped.repartition(1).sortWithinPartitions(*columns, "weight"))
    steps = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50),
    ]
    return Pipeline(stages=steps).fit(ordered)


def predict_redeeming_users(ledger: DataFrame, profile: DataFrame, target: dt.date = TARGET_MONTH) -> DataFrame:
    """For each user known before ``target``, the chance that they redeem in that month, and whether they did."""
    histories = pin(user_histories(ledger, profile, target))
    model = fit_redeemers(histories, target)
    known = histories.where(F.col("first_day") < F.lit(target))
    features = [c.cast("double").alias(name) for name, c in _features_before(0).items()]
    scored = model.transform(known.select("user_id", (F.col("days_0") != 0).alias("redeemed"), *features))
    return scored.select("user_id", vector_to_array("probability")[1].alias("probability"), "redeemed")


def ranking_quality(predicted: DataFrame) -> float | None:
    """The chance that a random redeeming user has a higher ``probability`` than a random other one.

    Ties count half. None without users of both kinds. Users are counted per
    distinct probability first, of which there are as few as distinct features.
    """
    counts = predicted.groupBy("probability").agg(
        F.count_if("redeemed").alias("yes"), F.count_if(~F.col("redeemed")).alias("no")
    )
    below = F.sum("no").over(Window.orderBy("probability")) - F.col("no") / 2
    won, yes, no = counts.select("yes", "no", below.alias("below")).agg(
        F.sum(F.col("yes") * F.col("below")), F.sum("yes"), F.sum("no")
    ).first()
    return won / (yes * no) if yes and no else None


def predict_redeeming_users_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's chance to redeem in August 2014; logs how well the chances rank the users."""
    t = Tables(spark, folder)
    predicted = pin(predict_redeeming_users(t.user_balance, t.user_profile))
    logging.getLogger(__name__).info("ranking quality in %s: %s", TARGET_MONTH.strftime("%B %Y"), ranking_quality(predicted))
    return predicted


def publish_redeeming_users(tables: Tables, out: str) -> dict[str, float]:
    """Write the chances as Parquet; returns how well they rank the users."""
    predict_redeeming_users(tables.user_balance, tables.user_profile).write.mode("errorifexists").parquet(out)
    quality = ranking_quality(tables.spark.read.parquet(out))
    return {} if quality is None else {"ranking quality": quality}
