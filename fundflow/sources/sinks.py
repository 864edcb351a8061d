"""Writers for job results.

Results are written by the executors as part files; nothing is collected to
the driver. Only results whose size is bounded by the calendar (daily or
monthly totals, forecasts) are written as a single file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_line(columns: Sequence[str], sep: str = " "):
    """One text column joining ``columns`` with ``sep``; nulls become empty fields."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value")


def write_text_lines(
    df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[str], sep: str = " ", mode: str = "errorifexists"
) -> None:
    """Write ``columns`` as ``sep``-separated lines without a header, globally ordered.

    Spark range-partitions the rows by ``order_by``, so part files follow one
    another in order and no single task holds the whole result.
    """
    df.orderBy(*order_by).select(text_line(columns, sep)).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write a CSV directory of part files."""
    df.write.mode(mode).option("header", header).csv(path)


def write_single_csv(
    df: DataFrame, path: str, order_by: Sequence[str], header: bool = True, mode: str = "errorifexists"
) -> None:
    """Write a small, bounded result as one ordered CSV file in directory ``path``."""
    df.repartition(1).sortWithinPartitions(*order_by).write.mode(mode).option("header", header).csv(path)


def write_scalar(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-row, one-column result as a single line of text."""
    (col,) = df.columns
    df.select(F.col(col).cast("string").alias("value")).coalesce(1).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def status_counts(spark: SparkSession, path: str) -> dict[str, int]:
    """Row counts per ``status`` partition of a table written with ``partition_by=["status"]``.

    Counting Parquet rows reads only file footers.
    """
    rows = spark.read.parquet(path).groupBy("status").count().collect()
    return {r["status"]: r["count"] for r in rows}
