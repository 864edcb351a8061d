"""Least-squares fits with MLlib and recursive multi-step forecasts.

A recursive forecast feeds each day's prediction back as the lag of later
days. Instead of a driver loop of ``transform`` calls (whose plan grows with
every step), each series is folded once with the higher-order ``aggregate``
function: the series' recent actual values and its future feature rows form
one array ordered by day, and the fold appends an actual value or a
prediction per element. Series are independent, so the work spreads over the
series keys; each fold holds the history tail plus the horizon, whatever the
size of the ledger behind the series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: target, feature names, intercept and coefficients.

    A name in place of a number stands for a column that holds it, so that
    each series of a recursive forecast can have a model of its own.
    """

    target: str
    features: tuple[str, ...]
    intercept: float | str
    coefficients: tuple[float | str, ...]

    def columns(self) -> set[str]:
        """Everything the model reads: its features, and the columns that hold its numbers."""
        return {*self.features} | {c for c in (self.intercept, *self.coefficients) if isinstance(c, str)}

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *zip(self.features, self.coefficients)]


def fit_ols(train: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Ordinary least squares with an intercept and no penalty (MLlib's normal-equation solver).

    The solver sums the normal equations on the executors in one pass and
    solves the small system on the driver. Raises on an empty training frame
    or when the label is also a feature.
    """
    if label in features:
        raise ValueError(f"label {label!r} is also a feature")
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(train)
    if assembled.isEmpty():
        raise ValueError("empty training frame")
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        predictionCol="_prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    model: LinearRegressionModel = lr.fit(assembled)
    return LinearModel(label, tuple(features), float(model.intercept), tuple(float(c) for c in model.coefficients))


def fit_ols_per_group(train: DataFrame, features: Sequence[str], labels: Sequence[str], group: str) -> DataFrame:
    """Least squares with an intercept for every value of ``group``, from one pass over ``train``.

    Covariances are aggregated per group; the driver solves one small system
    for each, so their number must be bounded. Returns ``group`` and, for each
    label, the columns named by :func:`named_model`. Collinear features share
    their effect.
    """
    columns = [*features, *labels]
    pairs = [(f, c) for i, f in enumerate(features) for c in columns[i:]]
    sums = train.groupBy(group).agg(*[F.avg(c).alias(c) for c in columns], *[F.covar_pop(f, c).alias(f"{f}|{c}") for f, c in pairs])
    rows = []
    for r in sums.collect():
        spread = np.array([[r[f"{f}|{g}"] if i <= j else r[f"{g}|{f}"] for j, g in enumerate(features)] for i, f in enumerate(features)])
        scale = np.sqrt(np.where(np.diag(spread) > 0, np.diag(spread), 1.0))
        row = [r[group]]
        for label in labels:
            shared = np.array([r[f"{f}|{label}"] for f in features])
            slopes = np.linalg.lstsq(spread / np.outer(scale, scale), shared / scale, rcond=1e-12)[0] / scale
            row += [float(r[label] - sum(s * r[f] for s, f in zip(slopes, features))), *map(float, slopes)]
        rows.append(tuple(row))
    names = [name for label in labels for name in (named_model(label, features).intercept, *named_model(label, features).coefficients)]
    kind = train.schema[group].dataType.simpleString()
    return train.sparkSession.createDataFrame(rows, ", ".join([f"`{group}` {kind}", *[f"`{n}` double" for n in names]]))


def named_model(label: str, features: Sequence[str]) -> LinearModel:
    """The model whose numbers stand in the columns of :func:`fit_ols_per_group`."""
    return LinearModel(label, tuple(features), f"{label}_intercept", tuple(f"{label}_by_{f}" for f in features))


def predict(model: LinearModel, values: Mapping[str, Column]) -> Column:
    """The model's prediction from feature columns given by name."""
    number = lambda c: values[c] if isinstance(c, str) else F.lit(c)
    out = number(model.intercept)
    for name, coef in zip(model.features, model.coefficients):
        out = out + number(coef) * values[name]
    return out


def training_rmse(frame: DataFrame, model: LinearModel) -> DataFrame:
    """One row: the number of rows and the root mean squared error of ``model`` on ``frame``."""
    err = F.col(model.target) - predict(model, {f: F.col(f) for f in model.features})
    return frame.agg(F.count("*").alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def recursive_forecast(
    history: DataFrame,
    future: DataFrame,
    models: Mapping[str, LinearModel],
    measures: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Forecast every future row of each series, feeding predictions back as lags.

    ``history`` holds ``keys``, ``report_date`` and ``measures`` (the actual
    values, gap-free up to the cut-off; only the last ``max lag`` days are
    needed). ``future`` holds ``keys``, ``report_date`` and the non-lag
    features. ``models`` maps each measure to its model, whose features are
    either non-lag columns of ``future`` or ``lag{k}_{m}`` for a measure
    ``m``. Returns ``keys``, ``report_date`` and one predicted column per
    measure.
    """
    lag_features = {f for m in models.values() for f in m.features if f.startswith("lag")}
    max_lag = max(int(f[3:].split("_", 1)[0]) for f in lag_features) if lag_features else 1
    plain = sorted(set().union(*[m.columns() for m in models.values()]) - lag_features)

    hist = history.select(
        *keys,
        "report_date",
        F.lit(False).alias("_future"),
        *[F.col(m).cast("double").alias(m) for m in measures],
        *[F.lit(None).cast("double").alias(f) for f in plain],
    )
    fut = future.select(
        *keys,
        "report_date",
        F.lit(True).alias("_future"),
        *[F.lit(None).cast("double").alias(m) for m in measures],
        *[F.col(f).cast("double").alias(f) for f in plain],
    )
    item = F.struct("report_date", "_future", *measures, *plain)
    steps = (
        hist.unionByName(fut)
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(item)).alias("_steps"))
    )

    def step(acc: Column, x: Column) -> Column:
        values: dict[str, Column] = {f: x[f] for f in plain}
        for m in measures:
            for k in range(1, max_lag + 1):
                values[f"lag{k}_{m}"] = F.element_at(acc[m], -k)
        new = {m: F.when(x["_future"], predict(models[m], values)).otherwise(x[m]) for m in measures}
        return F.struct(*[F.concat(acc[m], F.array(new[m])).alias(m) for m in measures])

    init = F.struct(*[F.array().cast("array<double>").alias(m) for m in measures])
    folded = steps.select(*keys, "_steps", F.aggregate("_steps", init, step).alias("_acc"))
    zipped = folded.select(
        *keys,
        F.explode(F.arrays_zip(F.col("_steps"), *[F.col("_acc")[m].alias(m) for m in measures])).alias("_z"),
    )
    out = zipped.where(F.col("_z")["_steps"]["_future"])
    return out.select(
        *keys,
        F.col("_z")["_steps"]["report_date"].alias("report_date"),
        *[F.col("_z")[m].alias(m) for m in measures],
    )


def history_tail(series: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """The last ``days`` days of a gap-free series up to ``cutoff``."""
    return series.where(
        (F.col("report_date") <= F.lit(cutoff)) & (F.col("report_date") > F.lit(cutoff - dt.timedelta(days=days)))
    )
