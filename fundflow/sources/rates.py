"""The fund's daily yield and the interbank offered rates, keyed by DATE.

Both tables hold one row per day at most, so their size is bounded by the
calendar, not by the ledger; joins against them broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.dates import compact_date

# Interbank tenors, overnight to one year, with the names the files use.
TENORS = (
    "Interest_O_N",
    "Interest_1_W",
    "Interest_2_W",
    "Interest_1_M",
    "Interest_3_M",
    "Interest_6_M",
    "Interest_9_M",
    "Interest_1_Y",
)
YIELDS = ("mfd_daily_yield", "mfd_7daily_yield")


def yield_by_day(raw: DataFrame, columns: tuple[str, ...] = YIELDS) -> DataFrame:
    """``report_date`` plus the yield columns, one row per valid ``mfd_date``."""
    return raw.select(compact_date("mfd_date").alias("report_date"), *columns).where(
        F.col("report_date").isNotNull()
    )


def shibor_by_day(raw: DataFrame, columns: tuple[str, ...] = TENORS) -> DataFrame:
    """``report_date`` plus the interbank tenors, one row per valid ``mfd_date``."""
    return raw.select(compact_date("mfd_date").alias("report_date"), *columns).where(
        F.col("report_date").isNotNull()
    )
