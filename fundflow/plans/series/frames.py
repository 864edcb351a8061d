"""Row-level model frames: ledger rows with profile, calendar and rates, their
category numbering, one-hot profile vectors and a seeded split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions.dates import calendar_parts, format_compact
from fundflow.operators.joins import with_profile
from fundflow.operators.series import as_of, known_on_each_day
from fundflow.operators.split import split_label
from fundflow.sources.ledger import PURCHASE, REDEEM, ledger_rows
from fundflow.sources.rates import TENORS, shibor_by_day, yield_by_day
from fundflow.sources.tables import Tables

PROFILE_COLUMNS = ("sex", "city", "constellation")
CATEGORY_FEATURES = ("sex", "constellation")
TRAIN_SHARE = 0.7
SEED = 42


def star_join_frame(ledger: DataFrame, profile: DataFrame, fund_yield: DataFrame, shibor: DataFrame) -> DataFrame:
    """Each valid ledger row with its profile, calendar parts, yield and interbank rates.

    Inner joins: a row drops out when its user has no profile or either rate
    table lacks its day. The rate tables are joined first, as broadcasts, so
    weekend and holiday rows are gone before the profile join shuffles; that
    join is left to adaptive execution, which broadcasts small profile tables
    and splits a skewed account's partition otherwise.
    """
    rows = ledger_rows(ledger)
    rows = rows.join(F.broadcast(yield_by_day(fund_yield, ("mfd_daily_yield",))), "report_date", "inner")
    rows = rows.join(F.broadcast(shibor_by_day(shibor)), "report_date", "inner")
    rows = rows.join(profile.select("user_id", *PROFILE_COLUMNS), "user_id", "inner")
    parts = calendar_parts("report_date")
    return rows.select(
        "user_id",
        "report_date",
        *PROFILE_COLUMNS,
        *[v.alias(k) for k, v in parts.items()],
        PURCHASE,
        REDEEM,
        "mfd_daily_yield",
        *TENORS,
    )


def star_join_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return star_join_frame(t.user_balance, t.user_profile, t.fund_yield, t.shibor)


def full_training_frame(ledger: DataFrame, profile: DataFrame, fund_yield: DataFrame, shibor: DataFrame) -> DataFrame:
    """Every valid ledger row with its profile, calendar parts and the rates last known on its day.

    Unlike in :func:`star_join_frame` no row is lost: weekends and holidays
    take the last rates before them, each column on its own, and users without
    a profile have none. A later rate is never used.
    """
    rates = yield_by_day(fund_yield, ("mfd_daily_yield",)).unionByName(shibor_by_day(shibor), allowMissingColumns=True)
    known = known_on_each_day(rates, ("mfd_daily_yield", *TENORS))
    rows = with_profile(as_of(ledger_rows(ledger), known), profile, PROFILE_COLUMNS, "left")
    parts = [v.alias(k) for k, v in calendar_parts("report_date").items()]
    return rows.select("user_id", "report_date", *PROFILE_COLUMNS, *parts, PURCHASE, REDEEM, "mfd_daily_yield", *TENORS)


def full_training_frame_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return full_training_frame(t.user_balance, t.user_profile, t.fund_yield, t.shibor)


def category_index(frame: DataFrame, features: Sequence[str] = CATEGORY_FEATURES, weight: str | None = None) -> DataFrame:
    """Number each feature's non-null values from 0 by falling row count, ties in ascending order.

    This is the numbering of ``StringIndexer`` with ``frequencyDesc`` order.
    The counts are one aggregation over (feature, value) pairs; the ranking
    window then sees one row per distinct value. With ``weight``, each input
    row stands for that many rows (for frames already counted per user).
    """
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    pairs = frame.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), w.alias("n")) for f in features])
        ).alias("p")
    ).select("p.feature", "p.value", "p.n")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.sum("n").alias("rows"))
    w = Window.partitionBy("feature").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def star_join_rows_per_user(ledger: DataFrame, profile: DataFrame, fund_yield: DataFrame, shibor: DataFrame) -> DataFrame:
    """Rows of :func:`star_join_frame` counted per user, with the user's profile columns.

    The rate joins are broadcasts, so the ledger is counted per user before
    anything is shuffled, and the profile join sees one row per user.
    """
    rows = ledger_rows(ledger, columns=())
    rows = rows.join(F.broadcast(yield_by_day(fund_yield, ()).distinct()), "report_date", "left_semi")
    rows = rows.join(F.broadcast(shibor_by_day(shibor, ()).distinct()), "report_date", "left_semi")
    per_user = rows.groupBy("user_id").agg(F.count("*").alias("rows"))
    return per_user.join(profile.select("user_id", *PROFILE_COLUMNS), "user_id", "inner")


def category_index_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    counted = star_join_rows_per_user(t.user_balance, t.user_profile, t.fund_yield, t.shibor)
    return category_index(counted, weight="rows")


def one_hot_profiles(profile: DataFrame, features: Sequence[str] = CATEGORY_FEATURES) -> DataFrame:
    """Per user, a one-hot array per feature with the last category as the all-zero baseline.

    Values are numbered by :func:`category_index` over the profile rows; with
    n values an array has n - 1 slots. A null value gives a null array.
    """
    n = F.count("*").over(Window.partitionBy("feature")).alias("n")
    index = category_index(profile, features).select("feature", "value", "idx", n)
    out = profile.select("user_id", *features)
    for f in features:
        lookup = index.where(F.col("feature") == f).select(
            F.col("value").alias(f), F.col("idx").alias(f"_{f}_idx"), F.col("n").alias(f"_{f}_n")
        )
        # There are as many categories as a vector has slots, so the table is small enough for every task.
        out = out.join(F.broadcast(lookup), f, "left")
        idx, n = F.col(f"_{f}_idx"), F.col(f"_{f}_n")
        vec = F.transform(
            F.array_repeat(F.lit(0.0), (n - 1).cast("int")), lambda x, i: F.when(i == idx, F.lit(1.0)).otherwise(x)
        )
        out = out.withColumn(f"{f}_vec", F.when(idx.isNotNull(), vec))
    return out.select("user_id", *[f"{f}_vec" for f in features])


def one_hot_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return one_hot_profiles(Tables(spark, folder).user_profile)


SPLIT_KEY = ("user_id", "report_date", PURCHASE, REDEEM)


def split_columns(frame: DataFrame) -> list:
    """The values that decide a frame row's split side; dates as ``yyyyMMdd``."""
    return [format_compact("report_date") if c == "report_date" else F.col(c) for c in SPLIT_KEY if c in frame.columns]


def with_split(frame: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``split``: ``'train'`` for a seeded ``train_share`` of rows, else ``'holdout'``."""
    return frame.withColumn("split", split_label(split_columns(frame), seed, train_share))


def split_random_holdout(frame: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    """Each frame row's user, day and side of a seeded, repeatable split."""
    return with_split(frame, train_share, seed).select("user_id", "report_date", "split")


def star_join_ledger_rows(ledger: DataFrame, profile: DataFrame, fund_yield: DataFrame, shibor: DataFrame) -> DataFrame:
    """The ledger rows of :func:`star_join_frame` (user, day and both amounts) without the joined columns.

    Semi joins keep exactly the rows the frame keeps (one profile per user,
    one rate row per day), while only the user ids of the profiles take part
    in the user join.
    """
    rows = ledger_rows(ledger)
    rows = rows.join(F.broadcast(yield_by_day(fund_yield, ()).distinct()), "report_date", "left_semi")
    rows = rows.join(F.broadcast(shibor_by_day(shibor, ()).distinct()), "report_date", "left_semi")
    return rows.join(profile.select("user_id"), "user_id", "left_semi")


def split_random_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return split_random_holdout(star_join_ledger_rows(t.user_balance, t.user_profile, t.fund_yield, t.shibor))
