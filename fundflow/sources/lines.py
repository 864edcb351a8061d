"""Parsing of raw CSV drop lines.

A drop is a daily CSV file of ledger lines, stored line by line as
``(file_name, line_no, line)``. Files start with a header, may repeat it, may
end lines with a carriage return, and carry blank, short and malformed lines.
Parsing happens on the executors with built-in string expressions; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import compact_date
from fundflow.functions.text import field, is_integer_text, strip_cr
from fundflow.operators.evaluation import evaluate_once
from fundflow.sources.ledger import LEDGER_COLUMNS, LEDGER_HEADER


def drop_date(file_name: Column | str) -> Column:
    """The ``yyyyMMdd`` date of a drop's file name ``..._yyyyMMdd.csv``, as a DATE."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    stamped = col.endswith(".csv") & (F.substring(col, -13, 1) == F.lit("_"))
    return F.when(stamped, compact_date(F.substring(col, -12, 8), trim=False))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines without a trailing carriage return, blank lines and header lines removed.

    Returns ``file_name``, ``line_no``, ``text`` and ``fields`` (the text split
    on commas, empty fields kept).
    """
    text = F.col("text")
    cleaned = evaluate_once(lines, ["file_name", "line_no"], {"text": strip_cr("line")})
    kept = cleaned.where((F.trim(text) != F.lit("")) & (text != F.lit(LEDGER_HEADER)))
    return evaluate_once(kept, ["file_name", "line_no", "text"], {"fields": F.split(text, ",", -1)})


def _empty_or_int(c: Column) -> Column:
    return (c == F.lit("")) | is_integer_text(c)


def _amount(c: Column) -> Column:
    """An empty field as 0, an integer as its value, anything else (or an overflow) as null."""
    return F.when(c == F.lit(""), F.lit(0).cast("bigint")).otherwise(c.try_cast("bigint"))


INT = "[+-]?[0-9]+"
# A line whose fields 4 and 8 are empty or integers and whose field 1 has 8 digits.
FLOW_LINE = rf"(?s)^[^,]*,[0-9]{{8}},[^,]*,[^,]*,(?:{INT})?,[^,]*,[^,]*,[^,]*,(?:{INT})?(?:,.*)?\z"
# A line with 18 or more fields: fields 0 and 2-17 empty or integers, field 1 of 8 digits.
LEDGER_LINE = rf"(?s)^(?:{INT})?,[0-9]{{8}}(?:,(?:{INT})?){{16}}(?:,.*)?\z"


def classify_flow_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its flow fields and a ``reject_reason`` (null when used).

    A line is used when it has at least 9 fields, field 1 is a valid
    ``yyyyMMdd`` date and fields 4 and 8 are empty or integers; an empty
    amount counts as 0. Columns: ``file_name``, ``line_no``, ``user_text``,
    ``report_date``, ``purchase``, ``redeem``, ``reject_reason``.

    One anchored pattern checks the shape of the whole line; the per-field
    reasons are worked out only for the lines that fail it.
    """
    df = data_lines(lines)
    day = compact_date(field("fields", 1), trim=False)
    p_raw, r_raw = field("fields", 4), field("fields", 8)
    purchase, redeem = _amount(p_raw), _amount(r_raw)
    why = (
        F.when(F.size("fields") < 9, F.lit("fewer than 9 fields"))
        .when(day.isNull(), F.lit("invalid report_date"))
        .when(~_empty_or_int(p_raw), F.lit("invalid purchase amount"))
        .otherwise(F.lit("invalid redeem amount"))
    )
    reason = (
        F.when(~F.col("text").rlike(FLOW_LINE), why)
        .when(day.isNull(), F.lit("invalid report_date"))
        .when(purchase.isNull(), F.lit("invalid purchase amount"))
        .when(redeem.isNull(), F.lit("invalid redeem amount"))
    )
    parsed = evaluate_once(
        df,
        ["file_name", "line_no"],
        {
            "user_text": field("fields", 0),
            "report_date": day,
            "purchase": purchase,
            "redeem": redeem,
            "reject_reason": reason,
        },
    )
    ok = F.col("reject_reason").isNull()
    return parsed.select(
        "file_name",
        "line_no",
        "user_text",
        "report_date",
        F.when(ok, F.col("purchase")).alias("purchase"),
        F.when(ok, F.col("redeem")).alias("redeem"),
        "reject_reason",
    )


def flow_lines(lines: DataFrame) -> DataFrame:
    """The used lines of :func:`classify_flow_lines`, with ``drop_date`` added."""
    return (
        classify_flow_lines(lines)
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason")
        .withColumn("drop_date", drop_date("file_name"))
    )


def activity_lines(lines: DataFrame) -> DataFrame:
    """``(user_id, report_date)`` of lines whose field 0 is an integer user and
    field 1 a valid ``yyyyMMdd`` date; amounts do not matter."""
    df = data_lines(lines)
    user = field("fields", 0)
    day = compact_date(field("fields", 1), trim=False)
    return df.where((F.size("fields") >= 2) & is_integer_text(user) & day.isNotNull()).select(
        user.cast("bigint").alias("user_id"), day.alias("report_date")
    )


def classify_ledger_lines(lines: DataFrame) -> DataFrame:
    """Every data line parsed into the 18 typed ledger columns, plus a ``reject_reason``.

    A line is accepted when it has at least 18 fields, field 1 is a valid
    ``yyyyMMdd`` date and fields 0 and 2 to 17 are empty or integers. Empty
    fields become null; fields beyond 18 are ignored. One anchored pattern
    checks the shape of the whole line, and each field is cast once.
    """
    df = data_lines(lines)
    day = compact_date(field("fields", 1), trim=False)
    values: dict[str, Column] = {}
    overflow = F.lit(False)
    for i, name in enumerate(LEDGER_COLUMNS):
        if name == "report_date":
            continue
        raw = field("fields", i)
        values[name] = F.when(raw != F.lit(""), raw.try_cast("bigint"))
        overflow = overflow | ((raw != F.lit("")) & F.col(name).isNull())
    why = (
        F.when(F.size("fields") < len(LEDGER_COLUMNS), F.lit(f"fewer than {len(LEDGER_COLUMNS)} fields"))
        .when(F.col("report_date").isNull(), F.lit("invalid report_date"))
        .otherwise(F.lit("non-integer field"))
    )
    reason = (
        F.when(~F.col("text").rlike(LEDGER_LINE), why)
        .when(F.col("report_date").isNull(), F.lit("invalid report_date"))
        .when(overflow, F.lit("non-integer field"))
    )
    cast = evaluate_once(df, ["file_name", "line_no", "text", "fields"], {"report_date": day, **values})
    parsed = cast.select(
        "file_name", "line_no", "text", "report_date", *values, reason.alias("reject_reason")
    )
    ok = F.col("reject_reason").isNull()
    typed = [F.when(ok, F.col(name)).alias(name) for name in LEDGER_COLUMNS]
    return parsed.select(
        "file_name",
        "line_no",
        drop_date("file_name").alias("drop_date"),
        *typed,
        "reject_reason",
        F.when(~ok, F.col("text")).alias("line"),
    )
