"""The typed view of the raw ledger table.

The raw ledger keeps ``report_date`` as a ``yyyyMMdd`` string, dirty values
included. Jobs work on *valid* rows: those whose date, with surrounding spaces
removed, is a real calendar date. Amount columns pass through unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import compact_date, compact_date_prefilter
from fundflow.operators.evaluation import evaluate_once

# The 18 ledger columns in file order; fields 4 and 8 (from 0) are the
# purchase and redeem totals.
LEDGER_COLUMNS = (
    "user_id",
    "report_date",
    "balance",
    "prev_balance",
    "total_purchase_amt",
    "direct_purchase_amt",
    "purchase_bal_amt",
    "purchase_bank_amt",
    "total_redeem_amt",
    "consume_amt",
    "transfer_amt",
    "tftobal_amt",
    "tftocard_amt",
    "share_amt",
    "category1",
    "category2",
    "category3",
    "category4",
)
AMOUNT_COLUMNS = LEDGER_COLUMNS[2:]
LEDGER_HEADER = ",".join(LEDGER_COLUMNS)

PURCHASE = "total_purchase_amt"
REDEEM = "total_redeem_amt"


def ledger_rows(
    raw: DataFrame,
    columns: tuple[str, ...] | list[str] = (PURCHASE, REDEEM),
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Valid ledger rows with ``report_date`` as a DATE.

    Returns ``user_id``, ``report_date`` and ``columns``. With ``start`` or
    ``end`` only dates in that closed range are kept; a string range that the
    Parquet reader can push down is applied before the exact test.
    """
    df = raw
    if start is not None or end is not None:
        df = df.where(compact_date_prefilter("report_date", start, end))
    # The filter below reads the parsed date; evaluating it once keeps the
    # optimizer from parsing the string again inside the filter.
    df = evaluate_once(df, ["user_id", *columns], {"report_date": compact_date("report_date")})
    df = df.select("user_id", "report_date", *columns)
    cond = F.col("report_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("report_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("report_date") <= F.lit(end))
    return df.where(cond)


def tag_ledger_dates(raw: DataFrame) -> DataFrame:
    """All raw rows plus ``parsed_date`` and a ``reject_reason`` (null when valid)."""
    parsed = compact_date("report_date")
    reason = (
        F.when(F.col("report_date").isNull(), F.lit("null report_date"))
        .when(parsed.isNull(), F.lit("malformed report_date"))
    )
    return raw.select("*", parsed.alias("parsed_date"), reason.alias("reject_reason"))
