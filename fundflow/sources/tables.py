"""Access to the input tables of one data folder.

A folder holds one Parquet dataset per table. The schemas are declared, so
opening a table reads no file footers and a file with a drifted type fails
at once instead of mid-job. Reading is lazy: nothing is scanned until a job
runs, and every job reads only the columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundflow.sources.ledger import LEDGER_COLUMNS
from fundflow.sources.rates import TENORS

LEDGER = "user_balance"
LINES = "balance_lines"
PROFILE = "user_profile"
YIELD = "mfd_day_share_interest"
SHIBOR = "mfd_bank_shibor"

SCHEMAS = {
    LEDGER: ", ".join(
        f"{c} string" if c == "report_date" else f"{c} bigint" for c in LEDGER_COLUMNS
    ),
    LINES: "file_name string, line_no bigint, line string",
    PROFILE: "user_id bigint, sex string, city string, constellation string",
    YIELD: "mfd_date string, mfd_daily_yield double, mfd_7daily_yield double",
    SHIBOR: "mfd_date string, " + ", ".join(f"{t} double" for t in TENORS),
}


class Tables:
    """The five input tables under ``folder``, each read from ``{folder}/{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def user_balance(self) -> DataFrame:
        return self.read(LEDGER)

    @cached_property
    def balance_lines(self) -> DataFrame:
        return self.read(LINES)

    @cached_property
    def user_profile(self) -> DataFrame:
        return self.read(PROFILE)

    @cached_property
    def fund_yield(self) -> DataFrame:
        return self.read(YIELD)

    @cached_property
    def shibor(self) -> DataFrame:
        return self.read(SHIBOR)
