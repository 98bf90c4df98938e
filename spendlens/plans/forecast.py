"""Next-month spend forecasts per department, their evaluation and report tables.

The forecast pipeline: the file-job monthly panel -> feature rows (one
window pass) -> split at the latest labelled month -> baseline, linear and
forest predictions -> holdout metrics, predictions per department, error
bands and the tables behind the charts.  Models are fitted once per run on
a feature table that is materialised in the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import month_label
from spendlens.functions.money import mean_of_present
from spendlens.operators.joins import union_all
from spendlens.plans import features as FE
from spendlens.plans import models as M
from spendlens.plans.reports import latest_rows
from spendlens.sources.files import write_csv

Z_95 = 1.96


@dataclass
class FittedModels:
    data: FE.ForecastData
    linear: M.LinearFit
    forest: object

    def score(self, rows: DataFrame) -> DataFrame:
        """Add pred_baseline and, for the fitted models, pred_linear and pred_rf to feature rows."""
        cols = {"pred_baseline": M.baseline_prediction()}
        if self.linear is not None:
            cols["pred_linear"] = self.linear.predict()
        scored = rows.withColumns(cols)
        return scored if self.forest is None else M.predict_forest(self.forest, scored, self.data.feature_cols)

    def scored_test(self) -> DataFrame:
        return self.score(self.data.test)


def fit_models(data: FE.ForecastData, max_depth: int = M.FOREST_MAX_DEPTH, with_forest: bool = True,
               with_linear: bool = True) -> FittedModels:
    """Fit the linear model and the forest once on the training rows."""
    lin = M.fit_linear(data.train, data.feature_cols) if with_linear else None
    forest = M.fit_forest(data.train, data.feature_cols, max_depth=max_depth) if with_forest else None
    return FittedModels(data, lin, forest)


def baseline_forecast(data: FE.ForecastData) -> DataFrame:
    """Test rows with the mean-of-lags prediction.  Columns: department_name, month, label, pred_baseline."""
    return data.test.select("department_name", "month", "label", M.baseline_prediction().alias("pred_baseline"))


def baseline_holdout_metrics(data: FE.ForecastData) -> DataFrame:
    return M.holdout_metrics(baseline_forecast(data), "pred_baseline", M.BASELINE)


def linear_forecast(data: FE.ForecastData, fit: M.LinearFit | None = None) -> DataFrame:
    """Test rows with the least-squares prediction.  Columns: department_name, month, label, pred_linear."""
    fit = fit or M.fit_linear(data.train, data.feature_cols)
    return data.test.select("department_name", "month", "label", fit.predict().alias("pred_linear"))


def forest_forecast(data: FE.ForecastData, model=None, max_depth: int = M.FOREST_MAX_DEPTH) -> DataFrame:
    """Test rows with the forest prediction.  Columns: department_name, month, label, pred_rf."""
    model = model or M.fit_forest(data.train, data.feature_cols, max_depth=max_depth)
    return M.predict_forest(model, data.test, data.feature_cols).select("department_name", "month", "label",
                                                                        "pred_rf")


def model_comparison(fitted: FittedModels) -> DataFrame:
    """One holdout-metrics row per model over the same test rows.

    The three predictions are unpivoted to (model, pred) rows and scored in
    one grouped aggregation, so the test rows are scored once.
    """
    scored = fitted.scored_test().select(
        "label", F.col("pred_baseline").alias(M.BASELINE), F.col("pred_linear").alias(M.LINEAR),
        F.col("pred_rf").alias(M.FOREST))
    long = scored.unpivot(["label"], [M.BASELINE, M.LINEAR, M.FOREST], "model", "pred")
    metrics = M.holdout_metrics(long, "pred", None, group=["model"])
    return metrics.select("model", "test_rows", "mse", "rmse", "mape_pct", "r2")


def next_month_predictions(fitted: FittedModels) -> DataFrame:
    """Per department at the test month: the inputs used and the three models' predictions."""
    scored = fitted.scored_test()
    return scored.select("department_name", F.col("month").alias("base_month"), "total_spend", "moving_avg_3m",
                         "lag_1", "lag_2", "lag_3", F.col("pred_baseline").alias("pred_baseline_mean_lags3"),
                         "pred_linear", "pred_rf")


def residual_sigma(forest_rows: DataFrame) -> float:
    """Sample standard deviation of the forest's test residuals; 0 with fewer than two rows."""
    row = forest_rows.agg(F.stddev_samp(F.col("label") - F.col("pred_rf")).alias("s"),
                          F.count(F.lit(1)).alias("n")).collect()[0]
    return float(row["s"]) if row["n"] >= 2 and row["s"] is not None else 0.0


def forecast_error_band(fitted: FittedModels, z: float = Z_95) -> DataFrame:
    """``pred_rf +- z * sigma`` per department; sigma from the forest's test residuals, bounds not clipped.

    Needs only the forest.
    """
    preds = forest_forecast(fitted.data, fitted.forest)
    err = z * residual_sigma(preds)
    return preds.select("department_name", F.col("pred_rf").alias("pred"),
                        F.lit(err).alias("err"),
                        (F.col("pred_rf") - F.lit(err)).alias("lo"),
                        (F.col("pred_rf") + F.lit(err)).alias("hi"))


def test_month_actual_vs_predicted(fitted: FittedModels) -> DataFrame:
    """Actual and forest-predicted spend per test row, residual and the joint value range."""
    rows = forest_forecast(fitted.data, fitted.forest)
    rng = rows.agg(F.least(F.min("label"), F.min("pred_rf")).alias("lo"),
                   F.greatest(F.max("label"), F.max("pred_rf")).alias("hi")).collect()[0]
    return rows.select("department_name", F.col("label").alias("actual"), F.col("pred_rf").alias("predicted"),
                       (F.col("label") - F.col("pred_rf")).alias("residual"),
                       F.lit(rng["lo"]).cast("double").alias("range_lo"),
                       F.lit(rng["hi"]).cast("double").alias("range_hi"))


def history_with_forecast(fitted: FittedModels, n: int = 3) -> DataFrame:
    """Each forecast department's last ``n`` labelled months, then its forest forecast, stacked.

    Needs only the forest.
    """
    preds = forest_forecast(fitted.data, fitted.forest).select("department_name", "pred_rf")
    w = Window.partitionBy("department_name").orderBy(F.col("month").desc())
    last = (fitted.data.features.join(preds.select("department_name"), "department_name", "left_semi")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n))
    actual = last.select("department_name", F.col("month"), month_label("month").alias("period"),
                         F.col("total_spend").alias("value"), F.lit("actual").alias("kind"))
    fc = preds.select("department_name", F.lit(None).cast("date").alias("month"), F.lit("forecast").alias("period"),
                      F.col("pred_rf").alias("value"), F.lit("forecast").alias("kind"))
    stacked = actual.unionByName(fc)
    order = Window.partitionBy("department_name").orderBy(F.col("month").asc_nulls_last())
    return stacked.select("department_name", F.row_number().over(order).cast("int").alias("seq"), "period",
                          "value", "kind")


def forecast_run(spark: SparkSession, fitted: FittedModels, out_dir: str) -> DataFrame:
    """Write the predictions and the metrics as headed CSV files; return rows written per output."""
    preds = next_month_predictions(fitted)
    metrics = model_comparison(fitted).orderBy("mse")
    counts = {}
    for name, df in (("predictions", preds), ("metrics", metrics)):
        counts[name] = write_csv(df, os.path.join(out_dir, name))
    return spark.createDataFrame([(k, v) for k, v in counts.items()], "output string, rows long")


# --- Baseline variants ----------------------------------------------------------

def next_month_baseline_last_observed(panel: DataFrame, first_month: str = FE.DEFAULT_FIRST_MONTH,
                                      before: str = FE.DEFAULT_BEFORE) -> DataFrame:
    """Baseline forecast from the latest observed month, labelled or not.

    Columns: department_name, base_month, total_spend, lag_1, lag_2, lag_3, pred_baseline.
    """
    rows = FE.with_series_features(FE.windowed_panel(panel, first_month, before))
    return latest_rows(rows).select("department_name", F.col("month").alias("base_month"), "total_spend", "lag_1", "lag_2",
                     "lag_3", mean_of_present("lag_1", "lag_2", "lag_3").alias("pred_baseline"))


def multi_step_baseline_forecast(panel: DataFrame, steps: int = 3, first_month: str = FE.DEFAULT_FIRST_MONTH,
                                 before: str = FE.DEFAULT_BEFORE) -> DataFrame:
    """Three-month-ahead baseline per department, feeding predictions back as values.

    Only each department's three latest values are needed; they are picked
    with a window limit and combined in closed form.  Columns:
    department_name, step, month, pred.
    """
    rows = FE.windowed_panel(panel, first_month, before)
    w = Window.partitionBy("department_name").orderBy(F.col("month").desc())
    last3 = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 3)
    wide = last3.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("_n"), F.max("month").alias("_m"),
        *[F.max(F.when(F.col("_r") == k, F.col("total").cast("double"))).alias(f"_v{k}") for k in (1, 2, 3)])
    wide = wide.where(F.col("_n") >= 3)
    window = [F.col("_v3"), F.col("_v2"), F.col("_v1")]
    preds = []
    for _ in range(steps):
        nxt = (window[-3] + window[-2] + window[-1]) / 3.0
        preds.append(nxt)
        window.append(nxt)
    steps_arr = F.array(*[F.struct(F.lit(s + 1).alias("step"), F.add_months("_m", s + 1).alias("month"),
                                   p.alias("pred")) for s, p in enumerate(preds)])
    return wide.select("department_name", F.explode(steps_arr).alias("_s")).select(
        "department_name", F.col("_s.step").cast("int").alias("step"), "_s.month", "_s.pred")


# --- Rolling-origin backtest ------------------------------------------------------

def rolling_origin_backtest(data: FE.ForecastData, max_depth: int = M.FOREST_MAX_DEPTH,
                            parallelism: int = 8) -> DataFrame:
    """Holdout at every origin month: train on earlier feature rows, test at the origin.

    Linear fits for all origins come from one pass computing per-month
    moments, merged cumulatively on the driver (months x p x p numbers).
    Forests are fitted per origin with MLlib, several at a time.
    Columns: origin_month, model, test_rows, mse, rmse, mape_pct, r2.
    """
    feats, cols = data.features, data.feature_cols
    spark = feats.sparkSession
    per_month = M.moments(feats, cols, group="month")
    months = sorted(per_month)
    origins = [dt.date.fromisoformat(m) for m in months[1:]]
    fits = []
    for i, origin in enumerate(origins):
        n, mean, m2 = M.merge_moments([per_month[m] for m in months[:i + 1]])
        fit = M.solve_min_norm(n, mean, m2 / n, cols)
        fits.append((origin, fit.intercept, fit.coefficients))
    schema = T.StructType([T.StructField("month", T.DateType()), T.StructField("_b0", T.DoubleType()),
                           T.StructField("_b", T.ArrayType(T.DoubleType()))])
    coef = spark.createDataFrame(fits, schema)
    tests = feats.join(F.broadcast(coef), "month")
    lin = sum((F.col("_b")[i] * F.col(c).cast("double") for i, c in enumerate(cols)), F.col("_b0"))
    scored = tests.withColumns({"pred_baseline": M.baseline_prediction(), "pred_linear": lin})

    def forest_at(origin):
        model = M.fit_forest(feats.where(F.col("month") < F.lit(origin)), cols, max_depth=max_depth)
        test = feats.where(F.col("month") == F.lit(origin))
        return M.predict_forest(model, test, cols).select("month", "label", "pred_rf")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        forest_parts = list(pool.map(forest_at, origins))
    forest_scored = union_all(forest_parts) if forest_parts else None
    parts = [M.holdout_metrics(scored, "pred_baseline", M.BASELINE, group=["month"]),
             M.holdout_metrics(scored, "pred_linear", M.LINEAR, group=["month"])]
    if forest_scored is not None:
        parts.append(M.holdout_metrics(forest_scored, "pred_rf", M.FOREST, group=["month"]))
    out = union_all(parts).withColumnRenamed("month", "origin_month")
    return out.select("origin_month", "model", "test_rows", "mse", "rmse", "mape_pct", "r2")


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

NEXT_MONTH_BASELINE_LAST_OBSERVED_SQL = f"""
WITH f AS ({FE.ALL_FEATURE_ROWS_SQL})
SELECT department_name, month AS base_month, total_spend, lag_1, lag_2, lag_3,
       CASE WHEN lag_1 IS NULL AND lag_2 IS NULL AND lag_3 IS NULL THEN NULL ELSE
         (coalesce(lag_1, 0) + coalesce(lag_2, 0) + coalesce(lag_3, 0))
         / ((lag_1 IS NOT NULL)::INT + (lag_2 IS NOT NULL)::INT + (lag_3 IS NOT NULL)::INT) END AS pred_baseline
FROM f WHERE month = (SELECT max(month) FROM f)
"""

MULTI_STEP_BASELINE_FORECAST_SQL = f"""
WITH p AS ({FE.WINDOWED_PANEL_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY department_name ORDER BY month DESC) AS k FROM p),
w AS (SELECT department_name, count(*) AS n, max(month) AS m,
             max(CASE WHEN k = 3 THEN CAST(total AS DOUBLE) END) AS a,
             max(CASE WHEN k = 2 THEN CAST(total AS DOUBLE) END) AS b,
             max(CASE WHEN k = 1 THEN CAST(total AS DOUBLE) END) AS c
      FROM r WHERE k <= 3 GROUP BY 1 HAVING count(*) >= 3),
s1 AS (SELECT *, (a + b + c) / 3 AS p1 FROM w),
s2 AS (SELECT *, (b + c + p1) / 3 AS p2 FROM s1),
s3 AS (SELECT *, (c + p1 + p2) / 3 AS p3 FROM s2)
SELECT department_name, 1 AS step, CAST(m + INTERVAL 1 MONTH AS DATE) AS month, p1 AS pred FROM s3
UNION ALL SELECT department_name, 2, CAST(m + INTERVAL 2 MONTH AS DATE), p2 FROM s3
UNION ALL SELECT department_name, 3, CAST(m + INTERVAL 3 MONTH AS DATE), p3 FROM s3
"""

FORECAST_RUN_SQL = f"""
WITH f AS ({FE.FORECAST_FEATURES_SQL})
SELECT 'predictions' AS output, CAST(count(*) AS BIGINT) AS rows FROM f WHERE month = (SELECT max(month) FROM f)
UNION ALL
SELECT 'metrics', 3
"""
