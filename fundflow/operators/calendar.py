"""Calendars: runs of consecutive days generated by Spark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "report_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def days_between(start: Column, end: Column) -> Column:
    """The array of days from ``start`` to ``end``, both included."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
