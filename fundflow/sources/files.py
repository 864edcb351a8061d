"""Readers for the tables as delimited text files, and SQL views over a folder.

The ledger feeds originally arrive as CSV files with a header. These readers
give the same DataFrames as the Parquet tables, so every job runs on either.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.sources.tables import SCHEMAS, Tables


def read_csv_table(spark: SparkSession, path: str, name: str | None = None, infer: bool = False) -> DataFrame:
    """Read header CSV files of one table.

    For a known table ``name`` the columns are found by their names in the
    header, in any order, and get their declared types: ``report_date`` and
    ``mfd_date`` stay ``yyyyMMdd`` text and amounts are BIGINT. A column that
    the header lacks is null, and so is a field that does not parse; the row
    is kept, so the jobs' own validation decides. A header repeated inside a
    file reads as a row with an invalid date, which the jobs leave out. With
    ``infer`` (or an unknown table) Spark infers the types instead, which
    costs a pass; dates stay text.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if name in SCHEMAS and not infer:
        text = reader.csv(path)
        declared = T._parse_datatype_string(SCHEMAS[name])
        return text.select(
            *[(F.col(f.name) if f.name in text.columns else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in declared]
        )
    found = reader.option("inferSchema", True).csv(path)
    return found.withColumns({c: F.col(c).cast("string") for c in ("report_date", "mfd_date") if c in found.columns})


def read_drop_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV drop files as ``(file_name, line_no, line)`` rows, exactly as received.

    ``file_name`` is the file's last folder and name (``feed/drop.csv``);
    ``line_no`` counts from 1; a carriage return before the newline is kept.
    Each file is read whole by one task, so this suits daily drop files; a
    feed of very large single files should land as Parquet lines instead.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.regexp_replace("value", "\n$", "").alias("value"),
    )
    lines = files.select("file_name", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register each table of ``folder`` as a temporary view named after it."""
    tables = Tables(spark, folder)
    names = list(SCHEMAS)
    for name in names:
        tables.read(name).createOrReplaceTempView(name)
    return names


def sql_over_tables(spark: SparkSession, folder: str, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL over the tables of ``folder``, with named parameters (``:name``) bound from ``args``."""
    register_views(spark, folder)
    return spark.sql(text, args=dict(args or {}))
