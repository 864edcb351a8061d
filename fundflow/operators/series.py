"""Daily series: gap-free calendars per key, lags and last-known values.

A daily series holds one row per key and day, so its size is bounded by the
number of keys times the calendar, never by the raw ledger. Windows over a
series are partitioned by the series keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.operators.calendar import date_spine, days_between


def zero_filled_series(
    spark: SparkSession,
    totals: DataFrame,
    start: dt.date,
    end: dt.date,
    measures: Sequence[str],
    keys: Sequence[str] = (),
    key_values: DataFrame | None = None,
) -> DataFrame:
    """One row per key and day from ``start`` to ``end``; ``measures`` are 0 on days without a row.

    ``totals`` holds ``keys``, ``report_date`` and ``measures`` with at most
    one row per key and day. Without keys the calendar is generated directly;
    with keys each key row of ``key_values`` (default: the distinct keys of
    ``totals``) is expanded into the calendar with ``explode(sequence(...))``.
    """
    if keys:
        base = key_values if key_values is not None else totals.select(*keys).distinct()
        spine = base.select(*keys, F.explode(days_between(F.lit(start), F.lit(end))).alias("report_date"))
    else:
        spine = date_spine(spark, start, end)
    in_range = totals.where(F.col("report_date").between(F.lit(start), F.lit(end)))
    joined = spine.join(in_range, [*keys, "report_date"], "left")
    return joined.select(
        *keys, "report_date", *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in measures]
    )


def lagged(
    series: DataFrame,
    measures: Sequence[str],
    lags: Sequence[int],
    keys: Sequence[str] = (),
    fill_with_mean: bool = False,
    name: str = "lag{k}_{m}",
) -> DataFrame:
    """Add the value of each measure ``k`` rows earlier within its key, for each ``k`` in ``lags``.

    Rows are ordered by ``report_date``. With ``fill_with_mean`` a lag that
    falls before the first row takes the mean of its measure over the key's
    rows (an exact sum divided by the row count); otherwise it is null.
    """
    order = Window.partitionBy(*keys).orderBy("report_date")
    whole = Window.partitionBy(*keys)
    cols: dict[str, Column] = {}
    for m in measures:
        mean = F.sum(m).over(whole).cast("double") / F.count(F.lit(1)).over(whole)
        for k in lags:
            value = F.lag(m, k).over(order)
            cols[name.format(k=k, m=m)] = F.coalesce(value.cast("double"), mean) if fill_with_mean else value
    return series.withColumns(cols)


def last_known(rates: DataFrame, columns: Sequence[str], cutoff: dt.date) -> DataFrame:
    """One row: each column's last non-null value on or before ``cutoff``, each column on its own."""
    upto = rates.where(F.col("report_date") <= F.lit(cutoff))
    return upto.agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("report_date"))).alias(c) for c in columns]
    )


def known_on_each_day(rates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every day from the first to the last of ``rates``, each column with its last non-null value until then.

    ``rates`` has ``report_date``, possibly several times, and ``columns``.
    The window sees one row per calendar day.
    """
    per_day = rates.groupBy("report_date").agg(*[F.max(c).alias(c) for c in columns])
    span = per_day.agg(F.min("report_date").alias("a"), F.max("report_date").alias("b"))
    days = span.where("a IS NOT NULL").select(F.explode(days_between(F.col("a"), F.col("b"))).alias("report_date"))
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns]
    return days.join(per_day, "report_date", "left").select("report_date", *last)


def as_of(df: DataFrame, known: DataFrame, day: str = "report_date") -> DataFrame:
    """``df`` with the columns of :func:`known_on_each_day` as they stood on ``day``, null before the first one.

    Days after the last known one take its values. That makes the lookup an
    equality join with a table bounded by the calendar, which is broadcast.
    """
    last = known.agg(F.max("report_date")).first()[0]
    lookup = known.withColumnRenamed("report_date", "_known_day")
    return df.join(F.broadcast(lookup), F.least(F.col(day), F.lit(last).cast("date")) == F.col("_known_day"), "left").drop("_known_day")
