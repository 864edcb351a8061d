"""Jobs over raw drop lines, ``(file_name, line_no, line)``.

Every header line is dropped (files may repeat it mid-way), trailing carriage
returns are removed, and fields are read by position. Lines that fail the
rules are set aside with their file name, line number and reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.plans.reports.activity import MIN_DAYS, REPORT_MONTH, count_active, month_bounds
from fundflow.sources.lines import activity_lines, classify_flow_lines, classify_ledger_lines, flow_lines
from fundflow.sources.sinks import write_scalar, write_table, write_text_lines
from fundflow.sources.tables import Tables


def daily_flow_text(lines: DataFrame) -> DataFrame:
    """Purchases (field 4) and redemptions (field 8) per report day (field 1).

    Every used line counts, repeated and late lines included; the result does
    not depend on how lines are spread over files or partitions.
    """
    return (
        flow_lines(lines)
        .groupBy("report_date")
        .agg(F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem"))
        .orderBy("report_date")
    )


def rejected_flow_lines(lines: DataFrame) -> DataFrame:
    """Lines that :func:`daily_flow_text` does not use, with the reason."""
    return classify_flow_lines(lines).where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "reject_reason"
    )


def daily_flow_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_flow_text(Tables(spark, folder).balance_lines)


def publish_daily_flow_text(lines: DataFrame, out: str, quarantine: str, mode: str = "errorifexists") -> None:
    """Write the totals as ``yyyyMMdd purchase redeem`` lines and the rejected lines as a table."""
    totals = daily_flow_text(lines).select(
        F.date_format("report_date", "yyyyMMdd").alias("day"), "purchase", "redeem"
    )
    write_text_lines(totals, out, ["day", "purchase", "redeem"], ["day"], mode=mode)
    write_table(rejected_flow_lines(lines), quarantine, mode=mode)


def active_users_text(lines: DataFrame, month: dt.date = REPORT_MONTH, min_days: int = MIN_DAYS) -> DataFrame:
    """One row: users with used lines on at least ``min_days`` distinct days of ``month``."""
    first, last = month_bounds(month)
    act = activity_lines(lines).where(F.col("report_date").between(F.lit(first), F.lit(last)))
    per_user = act.groupBy("user_id").agg(F.count_distinct("report_date").alias("active_days"))
    return count_active(per_user, min_days)


def active_users_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_users_text(Tables(spark, folder).balance_lines)


def publish_active_users_text(lines: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write the count alone as one line of text."""
    write_scalar(active_users_text(lines), out, mode=mode)


def ingest_balance_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed ledger rows with their origin (file, line, drop date)."""
    return classify_ledger_lines(lines).where(F.col("reject_reason").isNull()).drop("reject_reason", "line")


def ingest_balance_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_balance_lines(Tables(spark, folder).balance_lines)


def publish_ingest_balance_lines(lines: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write accepted and rejected lines in one pass, partitioned by ``status``.

    ``{out}/status=accepted`` is the typed ledger table; ``{out}/status=rejected``
    holds the quarantined lines with file name, line number, text and reason.
    """
    tagged = classify_ledger_lines(lines).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    write_table(tagged, out, mode=mode, partition_by=["status"])


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per report day: used lines, those that arrived after the next day's drop, and their money."""
    fl = flow_lines(lines).withColumn("delay", F.datediff("drop_date", "report_date"))
    late = F.col("delay") > 1
    return fl.groupBy("report_date").agg(
        F.count("*").alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("purchase"))), F.lit(0).cast("bigint")).alias("late_purchase"),
        F.coalesce(F.sum(F.when(late, F.col("redeem"))), F.lit(0).cast("bigint")).alias("late_redeem"),
        F.max("delay").alias("max_delay_days"),
    )


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(Tables(spark, folder).balance_lines)


def daily_flow_as_of(lines: DataFrame) -> DataFrame:
    """Per drop date and report day, the day's totals as known after that drop.

    Lines are first totalled per (report day, drop day); a running sum over
    each report day's few drops then gives the restated totals. The window
    holds one row per drop of a report day, so it stays small at any scale.
    """
    per_drop = (
        flow_lines(lines)
        .where(F.col("drop_date").isNotNull())
        .groupBy("report_date", "drop_date")
        .agg(F.sum("purchase").alias("p"), F.sum("redeem").alias("r"))
    )
    w = Window.partitionBy("report_date").orderBy("drop_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_drop.select(
        F.col("drop_date").alias("as_of"),
        "report_date",
        F.sum("p").over(w).alias("purchase"),
        F.sum("r").over(w).alias("redeem"),
    )


def daily_flow_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_flow_as_of(Tables(spark, folder).balance_lines)
