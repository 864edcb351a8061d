"""Regression forests on the row-level frame: one row per ledger row with the
user's profile, calendar parts, the fund's yield and the interbank rates.

The forest predicts a user-day amount. Rows with equal features are one
training row with their mean label and their number as its weight, so every
row counts while the frame of the profile forests is bounded by categories
times days. A daily total for a future
day is the sum, over users, of the prediction for the user's profile and
that day, weighted by how many ledger rows the user posts per day. Because a
prediction depends only on the profile values and the day, distinct profile
combinations are scored once with their summed weights; the scoring frame
is bounded by the number of category combinations times the horizon.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.partitioning import scratch_folder
from fundflow.plans.series.daily import CUTOFF, HORIZON_END, HORIZON_START, future_frame
from fundflow.plans.series.frames import star_join_frame, with_split
from fundflow.sources.ledger import PURCHASE, REDEEM, ledger_rows
from fundflow.sources.profiles import clean_profiles
from fundflow.sources.rates import TENORS
from fundflow.sources.sinks import write_single_csv
from fundflow.sources.tables import Tables

CALENDAR = ("year", "month", "dayofweek")
RATES = ("mfd_daily_yield", *TENORS)
SEED = 42
NUM_TREES = 20
MAX_DEPTH = 5
WEIGHT_DAYS = 31


@dataclass(frozen=True)
class ForestSpec:
    """Which columns feed the forest and how categories are encoded.

    ``encode="index"`` numbers each category (one feature per column, split
    as a categorical); ``encode="onehot"`` adds one-hot vectors, all zeros for
    a missing category. ``skip_incomplete`` leaves rows with a missing feature
    out of the training; otherwise missing rates and amounts count as 0 and missing
    categories form their own category. Forecasts cover all users either way.
    """

    categories: tuple[str, ...]
    numeric: tuple[str, ...]
    label: str = PURCHASE
    encode: str = "index"
    skip_incomplete: bool = False

    def feature_names(self) -> list[str]:
        return [*self.categories, *self.numeric]


INDEX_SPEC = ForestSpec(("sex", "city", "constellation"), (*CALENDAR, *RATES))
ONEHOT_SPEC = ForestSpec(("sex", "constellation"), (*CALENDAR, *RATES), encode="onehot", skip_incomplete=True)
REDEEM_SPEC = ForestSpec(INDEX_SPEC.categories, INDEX_SPEC.numeric, label=REDEEM)
HOLDOUT_SPEC = ForestSpec((), (REDEEM, *RATES))


def zeros_filled(frame: DataFrame, spec: ForestSpec) -> DataFrame:
    """``frame`` with 0 for missing rates and amounts."""
    return frame.na.fill(0.0, subset=list(spec.numeric))


def prepare(frame: DataFrame, spec: ForestSpec) -> DataFrame:
    """Rows usable for training: label present, and complete or with numbers filled."""
    out = frame.where(F.col(spec.label).isNotNull())
    if spec.skip_incomplete:
        return out.na.drop(subset=[*spec.categories, *spec.numeric])
    return zeros_filled(out, spec)


def grouped(frame: DataFrame, spec: ForestSpec, extra: Sequence[str] = ()) -> DataFrame:
    """The usable rows of ``frame``, those with equal features and ``extra`` as one.

    The label column holds their mean; ``rows``, ``total`` and ``squares`` are
    their number and the sums of the label and of its square. A forest draws
    its samples by partition and row, so both are fixed: the result depends on
    ``spark.sql.shuffle.partitions``, but not on cores or input files.
    """
    keys = [*spec.categories, *spec.numeric, *extra]
    label = F.col(spec.label)
    sums = prepare(frame, spec).groupBy(*keys).agg(
        F.count("*").alias("rows"), F.sum(label).alias("total"), F.sum(label.cast("double") * label).alias("squares")
    )
    partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = sums.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return placed.withColumn(spec.label, F.col("total").cast("double") / F.col("rows"))


def fit_forest(train: DataFrame, spec: ForestSpec, seed: int = SEED, weight: str | None = None) -> PipelineModel:
    """Fit category encoders, assembler and a regression forest as one pipeline.

    ``weight`` names the column that says how many rows each row stands for.
    The encoders and the forest read the training frame several times, so
    callers pass a persisted frame (see :func:`cached`). ``maxBins`` is raised
    to the largest category count when a column has more categories than the
    default number of bins.
    """
    if spec.label in spec.feature_names():
        raise ValueError(f"label {spec.label!r} is also a feature")
    stages = []
    inputs: list[str] = []
    max_bins = 32
    if spec.categories:
        indexer = StringIndexer(
            inputCols=list(spec.categories),
            outputCols=[f"{c}_idx" for c in spec.categories],
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ).fit(train)
        max_bins = max(max_bins, *[len(labels) + 1 for labels in indexer.labelsArray])
        stages.append(indexer)
        if spec.encode == "onehot":
            stages.append(
                OneHotEncoder(
                    inputCols=[f"{c}_idx" for c in spec.categories],
                    outputCols=[f"{c}_vec" for c in spec.categories],
                    dropLast=True,
                )
            )
            inputs += [f"{c}_vec" for c in spec.categories]
        else:
            inputs += [f"{c}_idx" for c in spec.categories]
    inputs += list(spec.numeric)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="skip"))
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=spec.label,
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        maxBins=max_bins,
        seed=seed,
    )
    stages.append(forest.setWeightCol(weight) if weight else forest)
    return Pipeline(stages=stages).fit(train)


class cached:
    """Context manager: the frame persisted, released on exit."""

    def __init__(self, frame: DataFrame):
        self.frame = frame.persist()

    def __enter__(self) -> DataFrame:
        return self.frame

    def __exit__(self, *exc) -> None:
        self.frame.unpersist()


def rmse(model: PipelineModel, groups: DataFrame, split: str) -> DataFrame:
    """One row: ``split``, the number of rows behind ``groups`` and their root mean squared error."""
    p = F.col("prediction")
    # The squared errors of a group's rows add up to this.
    squared = F.col("squares") - 2 * p * F.col("total") + F.col("rows") * p * p
    sums = model.transform(groups).agg(F.sum("rows").alias("rows"), F.sum(squared).alias("squared"))
    return sums.select(F.lit(split).alias("split"), "rows", F.sqrt(F.greatest("squared", F.lit(0.0)) / F.col("rows")).alias("rmse"))


def training_frame(tables: Tables, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Ledger rows up to ``cutoff`` with cleaned profile values, calendar parts and rates."""
    frame = star_join_frame(tables.user_balance, clean_profiles(tables.user_profile), tables.fund_yield, tables.shibor)
    return frame.where(F.col("report_date") <= F.lit(cutoff))


def profile_weights(
    tables: Tables, categories: Sequence[str], cutoff: dt.date = CUTOFF, days: int = WEIGHT_DAYS, amount: str | None = None
) -> DataFrame:
    """Per combination of profile values, the summed ledger rows per day of its users.

    Rows per day are counted over the ``days`` days up to the cut-off, with
    ``amount`` only those that have it; users without a profile count with
    missing values.
    """
    start = cutoff - dt.timedelta(days=days - 1)
    rows = ledger_rows(tables.user_balance, columns=(amount,) if amount else (), start=start, end=cutoff)
    per_user = rows.groupBy("user_id").agg(F.count(amount or "*").alias("count"))
    joined = per_user.join(clean_profiles(tables.user_profile).select("user_id", *categories), "user_id", "left")
    return joined.groupBy(*categories).agg((F.sum("count") / F.lit(float(days))).alias("weight"))


def forecast_daily_total(
    tables: Tables,
    model: PipelineModel,
    spec: ForestSpec,
    cutoff: dt.date = CUTOFF,
    horizon: tuple[dt.date, dt.date] = (HORIZON_START, HORIZON_END),
    combos: DataFrame | None = None,
) -> DataFrame:
    """Per horizon day, the weighted sum of the forest's per-user-day predictions.

    ``combos`` are the users' :func:`profile_weights`, by default of all their rows.
    """
    combos = profile_weights(tables, spec.categories, cutoff) if combos is None else combos
    days = F.explode(F.sequence(F.lit(horizon[0]), F.lit(horizon[1]), F.expr("INTERVAL 1 DAY"))).alias("report_date")
    future = combos.select(*spec.categories, "weight", days).join(
        F.broadcast(future_frame(tables.fund_yield, tables.shibor, cutoff, *horizon)), "report_date", "inner"
    )
    scored = model.transform(zeros_filled(future, spec))
    name = "redeem" if spec.label == REDEEM else "purchase"
    return scored.groupBy("report_date").agg(F.sum(F.col("weight") * F.col("prediction")).alias(name))


def forest_forecast(tables: Tables, spec: ForestSpec, with_rmse: bool = True) -> DataFrame:
    """September 2014 daily totals of the spec's label; with ``with_rmse``, the training RMSE on every row.

    The model frame is cached for the fit and the error pass, which runs
    eagerly (its result is one number), and is released before returning.
    """
    with cached(grouped(training_frame(tables), spec)) as train:
        model = fit_forest(train, spec, weight="rows")
        err = rmse(model, train, "train").first() if with_rmse else None
    out = forecast_daily_total(tables, model, spec)
    if err is None:
        return out
    return out.withColumn("train_rmse", F.lit(err["rmse"]))


def forecast_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily purchase forecast of the forest on indexed profile categories, with its training RMSE."""
    return forest_forecast(Tables(spark, folder), INDEX_SPEC)


def forecast_forest_daily_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily purchase forecast of the forest, weighted by each user's rows per day."""
    return forest_forecast(Tables(spark, folder), INDEX_SPEC, with_rmse=False)


def forecast_forest_redeem_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily redemption forecast of a forest of its own, with its training RMSE."""
    return forest_forecast(Tables(spark, folder), REDEEM_SPEC)


def forecast_forest_onehot_job(spark: SparkSession, folder: str) -> DataFrame:
    """The forest forecast with one-hot sex and constellation, no city, incomplete rows skipped in training."""
    return forest_forecast(Tables(spark, folder), ONEHOT_SPEC)


def holdout_rmse(frame: DataFrame, spec: ForestSpec, train_share: float = 0.7, seed: int = SEED) -> DataFrame:
    """Fit on a seeded ``train_share`` of rows; RMSE and row count on both sides.

    The split is decided by each row's values (see :func:`with_split`), so it
    does not depend on partitioning. The frame is cached once for the fit and
    both error passes.
    """
    spark = frame.sparkSession
    split = with_split(frame, train_share, seed)
    rows = []
    with cached(grouped(split, spec, ["split"])) as data:
        train = data.where(F.col("split") == "train")
        model = fit_forest(train, spec, seed, weight="rows")
        for side in ("train", "holdout"):
            r = rmse(model, data.where(F.col("split") == side), side).first()
            rows.append((r["split"], r["rows"], r["rmse"]))
    return spark.createDataFrame(rows, "split string, rows bigint, rmse double")


def forecast_forest_holdout_rmse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and holdout RMSE of the per-user-day purchase forest (profile, calendar and rates)."""
    return holdout_rmse(training_frame(Tables(spark, folder)), INDEX_SPEC)


def evaluate_holdout(frame: DataFrame) -> DataFrame:
    """One row: the rows with a purchase amount, those held out, and the RMSE of a purchase forest on the latter.

    The forest reads the redeem amount, the yield and the eight tenors; missing
    ones count as 0.
    """
    held_out = F.col("split") == "holdout"
    return holdout_rmse(frame, HOLDOUT_SPEC).agg(
        F.sum("rows").alias("frame_rows"), F.sum(F.when(held_out, F.col("rows"))).alias("holdout_rows"), F.max(F.when(held_out, F.col("rmse"))).alias("rmse")
    )


def evaluate_holdout_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate_holdout(training_frame(Tables(spark, folder)))


def forest_feature_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Relative importance of each input of the indexed-category forest, highest first."""
    tables = Tables(spark, folder)
    with cached(grouped(training_frame(tables), INDEX_SPEC)) as train:
        model = fit_forest(train, INDEX_SPEC, weight="rows")
    importances = model.stages[-1].featureImportances.toArray()
    rows = sorted(zip(INDEX_SPEC.feature_names(), (float(v) for v in importances)), key=lambda r: -r[1])
    ranked = [(name, value, i + 1) for i, (name, value) in enumerate(rows)]
    return spark.createDataFrame(ranked, "feature string, importance double, rank int")


#: The forests that forecast purchases and redemptions, each trained on its own amount.
FLOW_SPECS = {"purchase": INDEX_SPEC, "redeem": REDEEM_SPEC}
FLOW_WEIGHT_DAYS = 62


def fit_flow_forests(tables: Tables) -> tuple[dict[str, PipelineModel], dict[str, float]]:
    """One fitted forest per target, and each one's RMSE on its training rows."""
    models, errors = {}, {}
    for target, spec in FLOW_SPECS.items():
        with cached(grouped(training_frame(tables), spec)) as train:
            models[target] = fit_forest(train, spec, weight="rows")
            errors[f"{target} train rmse"] = rmse(models[target], train, "train").first()["rmse"]
    return models, errors


def forecast_flows(tables: Tables, models: dict[str, PipelineModel]) -> DataFrame:
    """September 2014 daily purchases and redemptions from fitted forests.

    A user weighs as many rows per day as had the target's amount over the last
    :data:`FLOW_WEIGHT_DAYS` days. Profile values that a forest has never seen
    are a category of their own, so their users count too.
    """
    totals = []
    for target, spec in FLOW_SPECS.items():
        combos = profile_weights(tables, spec.categories, days=FLOW_WEIGHT_DAYS, amount=spec.label)
        totals.append(forecast_daily_total(tables, models[target], spec, combos=combos))
    return totals[0].join(totals[1], "report_date").select("report_date", *FLOW_SPECS)


def forecast_forest_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and redemptions of September 2014 from a forest each."""
    tables = Tables(spark, folder)
    return forecast_flows(tables, fit_flow_forests(tables)[0])


def publish_forest_flows(tables: Tables, out: str) -> dict[str, float]:
    """Write the forecast as one CSV file; returns each forest's training RMSE."""
    models, errors = fit_flow_forests(tables)
    write_single_csv(forecast_flows(tables, models), out, ["report_date"])
    return errors


def save_forests(models: dict[str, PipelineModel], path: str) -> None:
    """Write each fitted forest with its category codes to ``{path}/{target}``, which must not exist yet."""
    for target, model in models.items():
        model.write().save(f"{path}/{target}")


def load_forests(path: str) -> dict[str, PipelineModel]:
    return {target: PipelineModel.load(f"{path}/{target}") for target in FLOW_SPECS}


def forecast_saved_forests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts from saved and loaded forests beside those of the same forests before saving.

    The models go to a new folder in the session's shared scratch space.
    """
    tables = Tables(spark, folder)
    models, _ = fit_flow_forests(tables)
    path = scratch_folder(spark, "forests")
    save_forests(models, path)
    fitted = forecast_flows(tables, models).withColumnsRenamed({t: f"{t}_fitted" for t in FLOW_SPECS})
    return forecast_flows(tables, load_forests(path)).join(fitted, "report_date")
