"""One clean ledger from both feeds: the ledger table and the raw drop lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundflow.plans.drops.lines import ingest_balance_lines
from fundflow.plans.ingest.ledger import ingest_user_balance
from fundflow.sources.ledger import LEDGER_COLUMNS, tag_ledger_dates
from fundflow.sources.lines import classify_ledger_lines
from fundflow.sources.sinks import text_line, write_table
from fundflow.sources.tables import Tables

TABLE, DROPS = "table", "drops"


def accepted_rows(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """The typed rows of both feeds with their ``feed``, repeats included."""
    from_table = ingest_user_balance(raw).select(F.lit(TABLE).alias("feed"), *LEDGER_COLUMNS)
    return from_table.unionByName(ingest_balance_lines(lines).select(F.lit(DROPS).alias("feed"), *LEDGER_COLUMNS))


def full_ledger(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct valid row of the two feeds once, nulls comparing equal.

    Rows are repeats when all 18 columns are equal, wherever they come from, so
    a file delivered twice changes nothing. Copies are removed on each
    partition first, and hashing all columns spreads an account's rows.
    """
    return accepted_rows(raw, lines).select(*LEDGER_COLUMNS).dropDuplicates()


def build_full_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return full_ledger(t.user_balance, t.balance_lines)


def rejected_rows(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """What neither feed could deliver: ``feed``, ``origin`` (user, or file and line), ``reason`` and the ``content`` as text."""
    rows = tag_ledger_dates(raw).where(F.col("reject_reason").isNotNull())
    bad_lines = classify_ledger_lines(lines).where(F.col("reject_reason").isNotNull())
    return rows.select(
        F.lit(TABLE).alias("feed"),
        F.concat(F.lit("user "), F.coalesce(F.col("user_id").cast("string"), F.lit("unknown"))).alias("origin"),
        F.col("reject_reason").alias("reason"),
        text_line(LEDGER_COLUMNS, ",").alias("content"),
    ).unionByName(
        bad_lines.select(
            F.lit(DROPS).alias("feed"),
            F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("origin"),
            F.col("reject_reason").alias("reason"),
            F.col("line").alias("content"),
        )
    )


def publish_full_ledger(raw: DataFrame, lines: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, int]:
    """Write ``{out}/ledger`` and ``{out}/quarantine``; returns accepted, repeated and rejected counts per feed.

    A feed's repeated rows are those accepted rows that add nothing: copies
    within the feed and, for the drops, rows that the table has too. The
    counts are taken while the rows are written, without another pass.
    """
    of = lambda feed: F.count_if(F.col("feed") == feed)
    counted = accepted_rows(raw, lines).groupBy(*LEDGER_COLUMNS).agg(of(TABLE).alias("in_table"), of(DROPS).alias("in_drops"))
    new = {TABLE: F.col("in_table") > 0, DROPS: F.col("in_table") == 0}
    kept, left = Observation(), Observation()
    sums = {}
    for feed in (TABLE, DROPS):
        sums[f"{feed} accepted"] = F.sum(f"in_{feed}")
        sums[f"{feed} repeated"] = F.sum(F.col(f"in_{feed}") - new[feed].cast("long"))
    write_table(counted.observe(kept, *[c.alias(k) for k, c in sums.items()]).select(*LEDGER_COLUMNS), f"{out}/ledger", mode=mode)
    rejected = rejected_rows(raw, lines).observe(left, *[of(feed).alias(f"{feed} rejected") for feed in (TABLE, DROPS)])
    write_table(rejected, f"{out}/quarantine", mode=mode)
    return {name: count or 0 for name, count in sorted((kept.get | left.get).items())}
