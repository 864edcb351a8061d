"""Bounded-memory sketches.

``heavy_hitters`` is a weighted Misra-Gries summary: each partition keeps at
most ``k`` counters, and whenever it would hold more, every counter is
lowered by the (k+1)-th largest and the non-positive ones are dropped. A
key's counter therefore never exceeds its true weight and falls short of it
by at most ``T_p / (k + 1)``, with ``T_p`` the partition's total weight.
Summing the partition summaries per key keeps both properties with ``T``,
the grand total, so each estimate lies in ``[w - T/(k+1), w]``. Negative
weights have ``k`` counters of their own, whose estimates are subtracted.
Memory per task is ``2 k`` counters plus one Arrow batch, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shrink(counters: pd.Series, k: int) -> pd.Series:
    if len(counters) <= k:
        return counters
    ordered = counters.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def summed_weights(df: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """Estimates of :func:`heavy_hitters`, and in the row with a null ``key`` the sum of all absolute weights."""
    key_type = dict(df.dtypes)[key]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains, losses, total = pd.Series(dtype="float64"), pd.Series(dtype="float64"), 0.0
        for pdf in batches:
            pdf = pdf.dropna()
            if pdf.empty:
                continue
            total += pdf[weight].abs().sum()
            keys, zero = pdf[key], pd.Series(0.0, pdf.index)
            gains = _shrink(gains.add(pdf[weight].where(pdf[weight] > 0, zero).groupby(keys).sum(), fill_value=0.0), k)
            losses = _shrink(losses.add((-pdf[weight]).where(pdf[weight] < 0, zero).groupby(keys).sum(), fill_value=0.0), k)
        estimates = gains.sub(losses, fill_value=0.0)
        yield pd.DataFrame({key: estimates.index.astype(object), "estimate": estimates.to_numpy()})
        yield pd.DataFrame({key: [None], "estimate": [total]})

    partial = df.select(key, F.col(weight).cast("double").alias(weight)).mapInPandas(summarize, f"{key} {key_type}, estimate double")
    return partial.groupBy(key).agg(F.sum("estimate").alias("estimate"))


def heavy_hitters(df: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """Per key, an estimate of its total ``weight`` within ``T / (k + 1)``, with ``T`` the sum of absolute weights.

    Returns ``key`` and ``estimate`` for the keys that survive in some
    partition summary. Rows without a key or weight are ignored. Without
    negative weights an estimate is never above the truth.
    """
    return summed_weights(df, key, weight, k).where(F.col(key).isNotNull())
