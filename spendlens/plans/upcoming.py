"""Forecast the month after the last observed one.

The holdout pipeline keeps its newest labelled month for testing.  Here the models
learn from every labelled row; they are saved, and the saved models are applied to the
rows of the last observed month, which have no label yet.
"""

from __future__ import annotations

import os
from dataclasses import asdict

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.plans import features as FE
from spendlens.plans import models as M
from spendlens.session import materialize
from spendlens.sources.files import write_csv

LINEAR_SCHEMA = "intercept double, coefficients array<double>, feature_cols array<string>"


def save_models(spark: SparkSession, linear: M.LinearFit, forest: RandomForestRegressionModel, path: str) -> None:
    """Write both models below ``path``, replacing earlier ones there."""
    row = asdict(linear)
    spark.createDataFrame([tuple(row[c] for c in ("intercept", "coefficients", "feature_cols"))], LINEAR_SCHEMA).coalesce(
        1).write.mode("overwrite").parquet(os.path.join(path, "linear"))
    forest.write().overwrite().save(os.path.join(path, "forest"))


def load_models(spark: SparkSession, path: str) -> tuple[M.LinearFit, RandomForestRegressionModel]:
    """The models that ``save_models`` wrote."""
    row = spark.read.schema(LINEAR_SCHEMA).parquet(os.path.join(path, "linear")).first()
    return M.LinearFit(**row.asDict()), RandomForestRegressionModel.load(os.path.join(path, "forest"))


def upcoming_month_forecast(spark: SparkSession, panel: DataFrame, out_dir: str, first_month: str = FE.DEFAULT_FIRST_MONTH,
                            before: str = FE.DEFAULT_BEFORE) -> DataFrame:
    """Each department's forecast for the month after the last one of the panel's rows in the given range.

    Departments need a row in that last month and three earlier ones.  Writes ``models/`` and the
    headed CSV ``forecast/`` below ``out_dir``.  Raises :class:`EmptyTrainingSet` without a labelled row.
    Columns: department_name, base_month, forecast_month, total_spend, pred_baseline_mean_lags3,
    pred_linear, pred_rf.
    """
    rows = materialize(FE.with_series_features(FE.windowed_panel(panel, first_month, before)))
    with_lags = rows.where("lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL")
    labelled = with_lags.where("label IS NOT NULL")
    seen = rows.agg(F.collect_set("month_num").alias("numbers"), F.max("month").alias("last")).first()
    if labelled.isEmpty():
        raise FE.EmptyTrainingSet("no labelled feature row: a department needs five monthly rows before a forecast")
    columns = FE.BASE_FEATURES + FE.month_flag_names(seen["numbers"])
    train = FE.add_month_flags(labelled, seen["numbers"])
    models = os.path.join(out_dir, "models")
    save_models(spark, M.fit_linear(train, columns), M.fit_forest(train, columns), models)

    linear, forest = load_models(spark, models)
    latest = FE.add_month_flags(with_lags.where(F.col("month") == F.lit(seen["last"])), seen["numbers"])
    scored = M.predict_forest(forest, latest.withColumns({"pred_baseline_mean_lags3": M.baseline_prediction(),
                                                          "pred_linear": linear.predict()}), columns)
    forecast = materialize(scored.select(
        "department_name", F.col("month").alias("base_month"), F.add_months("month", 1).alias("forecast_month"),
        "total_spend", "pred_baseline_mean_lags3", "pred_linear", "pred_rf"))
    write_csv(forecast, os.path.join(out_dir, "forecast"))
    return forecast
