"""Validation and cleaning of the raw ledger and profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.sources.ledger import AMOUNT_COLUMNS, LEDGER_COLUMNS, tag_ledger_dates
from fundflow.sources.profiles import clean_profiles
from fundflow.sources.sinks import status_counts, write_table
from fundflow.sources.tables import Tables


def _typed_accepted(tagged: DataFrame) -> DataFrame:
    return tagged.select("user_id", F.col("parsed_date").alias("report_date"), *AMOUNT_COLUMNS)


def ingest_user_balance(raw: DataFrame) -> DataFrame:
    """Ledger rows whose trimmed ``report_date`` is a real ``yyyyMMdd`` date, typed.

    One output row per accepted input row, repeats included, with the date as
    a DATE and the 16 amount columns unchanged.
    """
    tagged = tag_ledger_dates(raw)
    return _typed_accepted(tagged.where(F.col("reject_reason").isNull()))


def ingest_user_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_user_balance(Tables(spark, folder).user_balance)


def publish_ingest_user_balance(spark: SparkSession, raw: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write accepted and rejected rows in one pass and return the row count of each.

    The table at ``out`` is partitioned by ``status``: ``status=accepted``
    holds the typed ledger (``report_date`` a DATE), ``status=rejected`` the
    quarantined rows with the raw date text in ``raw_report_date`` and the
    ``reject_reason``. Accepted plus rejected equals the input row count.
    """
    tagged = tag_ledger_dates(raw)
    rows = tagged.select(
        "user_id",
        F.col("parsed_date").alias("report_date"),
        *AMOUNT_COLUMNS,
        F.when(F.col("reject_reason").isNotNull(), F.col("report_date")).alias("raw_report_date"),
        "reject_reason",
        F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    write_table(rows, out, mode=mode, partition_by=["status"])
    counts = status_counts(spark, out)
    return {"accepted": counts.get("accepted", 0), "rejected": counts.get("rejected", 0)}


def read_ingested_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The typed ledger written by :func:`publish_ingest_user_balance`."""
    return spark.read.parquet(out).where(F.col("status") == "accepted").select("user_id", "report_date", *AMOUNT_COLUMNS)


def dedupe_ledger(raw: DataFrame) -> DataFrame:
    """Each distinct raw ledger row once; nulls compare equal, strings exactly.

    The de-duplication hashes all 18 columns, so one account's many rows
    spread over all partitions, and copies are removed on each partition
    before the shuffle.
    """
    return raw.select(*LEDGER_COLUMNS).dropDuplicates()


def dedupe_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_ledger(Tables(spark, folder).user_balance)


def clean_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_profiles(Tables(spark, folder).user_profile)
