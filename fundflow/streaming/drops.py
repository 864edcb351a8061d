"""Streaming jobs over drop lines arriving as Parquet files in a landing folder.

Each landing file holds rows of ``(file_name, line_no, line)``; files may
arrive in any order and lines may be late. The file source records in the
checkpoint which files each micro-batch read, so a restarted query neither
skips nor repeats a file.

Daily totals, per-city totals and the days on which users were active are
reduced per micro-batch, to one row per key, and appended to a table with the
number of their batch. Readers combine the batches: amounts are summed, and
sets of days, one bit each, are united. After a failure Spark runs the same
batch again on the same files, which appends equal rows; readers take one row
per key and batch, so nothing is counted twice, and nothing is ever deleted.
The typed ledger goes through Spark's Parquet file sink, which writes each
batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundflow.functions.dates import month_start
from fundflow.functions.text import is_integer_text
from fundflow.sources.lines import activity_lines, classify_ledger_lines, flow_lines
from fundflow.sources.tables import LINES, SCHEMAS

MIN_DAYS = 5
ACTIVE_KEYS = ["user_id", "month"]


def read_drops(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of drop lines from every Parquet file under ``landing``."""
    reader = spark.readStream.schema(SCHEMAS[LINES]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _appending_to(table: str, reduce: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A batch writer that appends ``reduce(batch)``, one row per key, with its ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table)

    return write


def _combined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: ``days`` united, other values summed."""
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[(F.bit_or(c) if c == "days" else F.sum(c)).alias(c) for c in values])


def additive_totals(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """Current totals of a stream that appends its batches to ``table``, with the columns of ``schema``.

    Empty before the first batch is written.
    """
    try:
        rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return _combined(rows.dropDuplicates([*keys, "batch_id"]).drop("batch_id"), keys)


def _start(stream: DataFrame, writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def _daily_sums(batch: DataFrame, keys: list[str]) -> DataFrame:
    return batch.groupBy(*keys).agg(F.sum("purchase").alias("purchase"), F.sum("redeem").alias("redeem"))


def start_daily_flow(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep daily purchase and redeem totals of the used drop lines up to date.

    Each micro-batch adds its per-day sums; a late line simply adds to its
    report day. Read the totals with :func:`daily_flow_totals`.
    """
    lines = flow_lines(read_drops(spark, landing, max_files_per_trigger))
    writer = _appending_to(table, lambda b: _daily_sums(b, ["report_date"]))
    return _start(lines, writer, checkpoint, available_now, processing_time)


def daily_flow_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current daily totals of :func:`start_daily_flow`."""
    return additive_totals(spark, table, ["report_date"], "report_date date, purchase bigint, redeem bigint")


def start_city_daily_flow(
    spark: SparkSession,
    landing: str,
    profile: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-city daily totals of the used drop lines whose user has a profile.

    Each micro-batch is first reduced to one row per user and day, then
    joined with the static profile table and totalled per city and day, so
    an account with many lines reaches the join once per day.
    """
    lines = flow_lines(read_drops(spark, landing, max_files_per_trigger))
    lines = lines.where(is_integer_text("user_text")).withColumn("user_id", F.col("user_text").cast("bigint"))
    cities = profile.select("user_id", "city")

    def reduce(batch: DataFrame) -> DataFrame:
        per_user = _daily_sums(batch, ["user_id", "report_date"])
        return _daily_sums(per_user.join(cities, "user_id", "inner"), ["city", "report_date"])

    writer = _appending_to(table, reduce)
    return _start(lines, writer, checkpoint, available_now, processing_time)


def city_daily_flow_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current per-city daily totals of :func:`start_city_daily_flow`."""
    return additive_totals(spark, table, ["city", "report_date"], "city string, report_date date, purchase bigint, redeem bigint")


def start_active_users(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep monthly counts of users active on at least 5 distinct days.

    Each micro-batch is reduced to one number per user and month, a bit per
    day of the month, before anything is shuffled. Repeated and late lines
    set the same bits again. Read the counts with :func:`active_users_counts`.
    """
    lines = activity_lines(read_drops(spark, landing, max_files_per_trigger))
    days = lines.select(
        "user_id",
        month_start("report_date").alias("month"),
        F.expr("shiftleft(1L, dayofmonth(report_date) - 1)").alias("days"),
    )
    writer = _appending_to(table, lambda b: _combined(b, ACTIVE_KEYS))
    return _start(days, writer, checkpoint, available_now, processing_time)


def active_users_counts(spark: SparkSession, table: str, min_days: int = MIN_DAYS) -> DataFrame:
    """Per month with any line, the users of :func:`start_active_users` active on ``min_days`` days or more."""
    users = additive_totals(spark, table, ACTIVE_KEYS, "user_id bigint, month date, days bigint")
    return users.groupBy("month").agg(F.count_if(F.bit_count("days") >= min_days).alias("active_users"))


def start_ingest_lines(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving line to ``table``, partitioned by ``status``.

    ``status=accepted`` rows form the typed ledger; ``status=rejected`` rows
    are the quarantine, with the line text and the reason. Spark's file sink
    commits each micro-batch once, so a restart neither loses nor repeats a
    line.
    """
    tagged = classify_ledger_lines(read_drops(spark, landing, max_files_per_trigger)).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    w = (
        tagged.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def ingested_lines(spark: SparkSession, table: str) -> DataFrame:
    """The accepted rows of :func:`start_ingest_lines`."""
    return spark.read.parquet(table).where(F.col("status") == "accepted").drop("status", "reject_reason", "line")
