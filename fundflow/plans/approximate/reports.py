"""Approximate counts, quantiles and heavy hitters.

Each of these runs as one partial aggregation whose per-task state is a
fixed-size sketch (HyperLogLog++ registers, a quantile summary, or ``k``
heavy-hitter counters), so the shuffle and the memory stay bounded however
many users or rows a group holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start
from fundflow.operators.partitioning import pin
from fundflow.operators.sketches import summed_weights
from fundflow.plans.reports.activity import REPORT_MONTH, month_bounds
from fundflow.plans.reports.balances import SNAPSHOT_DAY
from fundflow.sources.ledger import PURCHASE, REDEEM, ledger_rows
from fundflow.sources.tables import Tables

# Relative standard error of the distinct counts (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile summaries keep rank errors within 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01
SKETCH_COUNTERS = 400


def approx_daily_active_users(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per valid ledger day."""
    rows = ledger_rows(ledger, columns=())
    return rows.groupBy("report_date").agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def approx_daily_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_active_users(Tables(spark, folder).user_balance)


def approx_monthly_active_users(ledger: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users with any valid row per calendar month."""
    rows = ledger_rows(ledger, columns=()).withColumn("month", month_start("report_date"))
    return rows.groupBy("month").agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def approx_monthly_active_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_active_users(Tables(spark, folder).user_balance)


def approx_balance_quantiles(
    ledger: DataFrame, profile: DataFrame, day: dt.date = SNAPSHOT_DAY, by: str = "city", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of the day's non-null balances per profile group.

    The returned values are balances that occur in the group, with ranks
    within ``1 / accuracy`` of the group size of the exact ones.
    """
    rows = ledger_rows(ledger, columns=("balance",), start=day, end=day).where(F.col("balance").isNotNull())
    joined = rows.join(profile.select("user_id", by), "user_id", "inner")
    q = F.percentile_approx("balance", [0.5, 0.9], accuracy)
    return joined.groupBy(by).agg(q.alias("q")).select(
        by, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_balance_quantiles_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_balance_quantiles(t.user_balance, t.user_profile)


def approx_top_flow_users(
    ledger: DataFrame, month: dt.date = REPORT_MONTH, share: float = HEAVY_SHARE, k: int = SKETCH_COUNTERS
) -> DataFrame:
    """Users whose money moved in ``month`` is at least ``share`` of ``T``, the sum of all rows' absolute flows.

    A row's flow is purchase plus redemption, for rows with both amounts. One
    pass over the ledger gives ``T`` and, with ``k`` counters for gains and as
    many for losses, estimates within ``T / (k + 1)`` of the users' flows.
    Users are reported from ``share - 1 / (k + 1)`` of ``T`` on: every user at
    or above ``share`` appears, and none below ``share - 2 / (k + 1)``.
    """
    first, last = month_bounds(month)
    rows = ledger_rows(ledger, start=first, end=last).select("user_id", (F.col(PURCHASE) + F.col(REDEEM)).alias("flow"))
    found = pin(summed_weights(rows, "user_id", "flow", k))
    total = found.where("user_id IS NULL").agg(F.coalesce(F.sum("estimate"), F.lit(0.0))).first()[0]
    return found.where(F.col("user_id").isNotNull() & (F.col("estimate") >= (share - 1.0 / (k + 1)) * total) & F.lit(total > 0)).select(
        "user_id", F.round("estimate").cast("bigint").alias("flow_approx")
    )


def approx_top_flow_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_flow_users(Tables(spark, folder).user_balance)
