"""Checks of the ledger's own arithmetic, and consumption by category.

A ledger row carries totals and their parts: the purchase total is the sum of
direct, balance and bank purchases; the redemption total is consumption plus
transfers; transfers split into transfers to balance and to card. A row
whose parts are all present but do not add up points at a broken feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.dates import month_start
from fundflow.functions.money import sum_or_zero
from fundflow.sources.ledger import ledger_rows
from fundflow.sources.rates import yield_by_day
from fundflow.sources.tables import Tables

# Each rule: a total and the parts it must equal, as named in the ledger.
SUM_RULES = {
    "purchase_parts": ("total_purchase_amt", ("direct_purchase_amt", "purchase_bal_amt", "purchase_bank_amt")),
    "redeem_parts": ("total_redeem_amt", ("consume_amt", "transfer_amt")),
    "transfer_parts": ("transfer_amt", ("tftobal_amt", "tftocard_amt")),
}
CATEGORIES = ("category1", "category2", "category3", "category4")


def _broken(total: str, parts: tuple[str, ...]) -> Column:
    present = F.col(total).isNotNull()
    for p in parts:
        present = present & F.col(p).isNotNull()
    summed = F.col(parts[0])
    for p in parts[1:]:
        summed = summed + F.col(p)
    return present & (summed != F.col(total))


def ledger_rule_breaks(ledger: DataFrame) -> DataFrame:
    """Per valid ledger day: rows, and rows breaking each sum rule (where all its values are present)."""
    needed = sorted({c for total, parts in SUM_RULES.values() for c in (total, *parts)})
    rows = ledger_rows(ledger, columns=needed)
    return rows.groupBy("report_date").agg(
        F.count("*").alias("rows"),
        *[F.count_if(_broken(total, parts)).alias(f"{name}_breaks") for name, (total, parts) in SUM_RULES.items()],
    )


def ledger_rule_breaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_rule_breaks(Tables(spark, folder).user_balance)


def category_spend_monthly(ledger: DataFrame) -> DataFrame:
    """Per calendar month, consumption by category (nulls add nothing) and the users who consumed."""
    rows = ledger_rows(ledger, columns=CATEGORIES).withColumn("month", month_start("report_date"))
    spent = F.coalesce(*[F.col(c) for c in CATEGORIES]).isNotNull()
    return rows.groupBy("month").agg(
        *[sum_or_zero(c).alias(c) for c in CATEGORIES],
        F.count_distinct(F.when(spent, F.col("user_id"))).alias("consuming_users"),
    )


def category_spend_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_spend_monthly(Tables(spark, folder).user_balance)


def balance_continuity_breaks(ledger: DataFrame) -> DataFrame:
    """Users' days with rows that do not start from a known balance, to find lost or altered postings.

    A row with a previous balance is compared when its user has a balance on
    the calendar day before. It continues the ledger when its previous balance
    is one of that day's balances, or the balance that another row of the same
    day left (one whose own previous balance is missing or different).
    Returns the compared rows and the breaks among them, for days with breaks.

    Every row states what it starts from and what it makes known. Both meet
    by user, day and balance, so an account with many rows a day is divided
    over all tasks, and no join is needed.
    """
    rows = ledger_rows(ledger, columns=("balance", "prev_balance"))
    fact = lambda day, value, asked, known, day_before: F.struct(
        day.alias("report_date"), value.alias("value"), F.lit(asked).alias("asked"),
        F.lit(known).alias("known"), F.lit(day_before).alias("day_before"),
    )
    day, balance, previous = F.col("report_date"), F.col("balance"), F.col("prev_balance")
    facts = F.array(
        fact(day, previous, 1, False, False),
        fact(F.date_add(day, 1), balance, 0, True, True),
        fact(day, F.when(~previous.eqNullSafe(balance), balance), 0, True, False),
    )
    values = (
        rows.select("user_id", F.inline(facts))
        .where(F.col("value").isNotNull())
        .groupBy("user_id", "report_date", "value")
        .agg(F.sum("asked").alias("asked"), F.max("known").alias("known"), F.max("day_before").alias("day_before"))
    )
    days = values.groupBy("user_id", "report_date").agg(
        F.sum("asked").alias("compared_rows"),
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("asked"))).alias("break_rows"),
        F.max("day_before").alias("day_before"),
    )
    return days.where(F.col("day_before") & (F.col("break_rows") > 0)).drop("day_before")


def balance_continuity_breaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return balance_continuity_breaks(Tables(spark, folder).user_balance)


def credited_yield_check(ledger: DataFrame, yields: DataFrame) -> DataFrame:
    """Per user and month, the yield credited beside the yield that the published rates give.

    The rates are per 10,000 units of the balance a day starts from. Rows
    without a credit, a previous balance or a published rate can't be checked;
    they count in ``ledger_rows`` only.
    """
    rows = ledger_rows(ledger, columns=("share_amt", "prev_balance"))
    # One row per calendar day.
    published = yield_by_day(yields, ("mfd_daily_yield",))
    due = F.col("prev_balance") * F.col("mfd_daily_yield") / 10000
    checked = F.col("share_amt").isNotNull() & due.isNotNull()
    return (
        rows.join(F.broadcast(published), "report_date", "left")
        .groupBy("user_id", month_start("report_date").alias("month"))
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_if(checked).alias("checked_rows"),
            sum_or_zero(F.when(checked, F.col("share_amt"))).alias("credited"),
            F.coalesce(F.sum(F.when(checked, due)), F.lit(0.0)).alias("expected"),
        )
    )


def credited_yield_check_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return credited_yield_check(t.user_balance, t.fund_yield)
