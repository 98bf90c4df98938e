"""Pooled next-month models and holdout metrics.

* Baseline: the mean of the three lags.
* Linear: ordinary least squares with an intercept.  Every task reduces
  its rows to a count, means and a centred co-moment matrix; the driver
  merges those exactly (pairwise formula) and solves the p x p system for
  the minimum-norm coefficients, which is the answer of a pseudo-inverse
  least-squares solver when the design is singular (for example constant
  month flags).
* Forest: MLlib's random forest regressor (bootstrap samples, every feature
  tried at each split, bounded depth), trained across executors.

Metrics are aggregates over the scored test rows: mean squared error, its
root, mean absolute percentage error (denominator floored at 1e-8) and R².
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import abs_floor

BASELINE = "baseline_mean_lags3"
LINEAR = "linear_regression"
FOREST = "random_forest"
MAPE_EPS = 1e-8
RANK_TOLERANCE = 1e-10

FOREST_TREES = 200
FOREST_SEED = 42
FOREST_MAX_DEPTH = 5


def baseline_prediction() -> Column:
    """Mean of the three lags."""
    return (F.col("lag_1") + F.col("lag_2") + F.col("lag_3")) / 3.0


@dataclass
class LinearFit:
    intercept: float
    coefficients: list[float]
    feature_cols: list[str]

    def predict(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, b in zip(self.feature_cols, self.coefficients):
            if b != 0.0:
                expr = expr + F.col(c).cast("double") * F.lit(float(b))
        return expr


MOMENTS_SCHEMA = "g string, n long, mean array<double>, m2 array<double>"


def _partial_moments(cols: list[str], group: str | None):
    """mapInPandas function: per batch (and group), row count, column means and co-moment matrix."""
    def fn(batches):
        for pdf in batches:
            parts = pdf.groupby(group, dropna=False) if group else [(None, pdf)]
            for g, sub in parts:
                x = sub[cols].to_numpy(dtype=float)
                if len(x) == 0:
                    continue
                mean = x.mean(axis=0)
                centred = x - mean
                yield pd.DataFrame({"g": [None if g is None else str(g)], "n": [len(x)],
                                    "mean": [mean.tolist()], "m2": [(centred.T @ centred).ravel().tolist()]})
    return fn


def merge_moments(parts):
    """Combine (n, mean, co-moment) triples with Chan's pairwise formula."""
    n, mean, m2 = 0, None, None
    for nb, meanb, m2b in parts:
        if nb == 0:
            continue
        if n == 0:
            n, mean, m2 = nb, meanb.copy(), m2b.copy()
            continue
        delta = meanb - mean
        total = n + nb
        m2 = m2 + m2b + np.outer(delta, delta) * (n * nb / total)
        mean = mean + delta * (nb / total)
        n = total
    return n, mean, m2


def moments(df: DataFrame, feature_cols: list[str], label: str = "label",
            group: str | None = None) -> dict:
    """Count, means and co-moment matrix of features plus label, per ``group`` value (or overall).

    Each task reduces its own rows with NumPy; the driver receives one small
    record per task and group and merges them exactly.
    """
    cols = feature_cols + [label]
    k = len(cols)
    sel = df.select(*[F.col(c).cast("double").alias(c) for c in cols],
                    *([F.col(group).cast("string").alias("_g")] if group else []))
    rows = sel.mapInPandas(_partial_moments(cols, "_g" if group else None), MOMENTS_SCHEMA).collect()
    merged: dict = {}
    for r in rows:
        merged.setdefault(r["g"], []).append(
            (int(r["n"]), np.array(r["mean"], dtype=float), np.array(r["m2"], dtype=float).reshape(k, k)))
    return {g: merge_moments(parts) for g, parts in merged.items()}


def solve_min_norm(n: int, means: np.ndarray, cov: np.ndarray, feature_cols: list[str]) -> LinearFit:
    """Minimum-norm least-squares coefficients from centred moments.

    The rank is decided on the correlation scale so that it does not depend
    on the units of the features; the minimum-norm solution is then taken in
    the original units by projecting out the null space.
    """
    p = len(feature_cols)
    if n == 0:
        raise ValueError("cannot fit a linear model on an empty training set")
    cxx, cxy = cov[:p, :p], cov[:p, p]
    beta = np.zeros(p)
    active = np.where(np.diag(cxx) > 0)[0]
    if active.size:
        a = cxx[np.ix_(active, active)]
        d = np.sqrt(np.diag(a))
        corr = a / np.outer(d, d)
        w, u = np.linalg.eigh(corr)
        keep = w > RANK_TOLERANCE * max(w.max(), 1e-300)
        rhs = cxy[active] / d
        gamma = u[:, keep] @ ((u[:, keep].T @ rhs) / w[keep])
        b0 = gamma / d
        null = u[:, ~keep] / d[:, None]
        if null.size:
            q, _ = np.linalg.qr(null)
            b0 = b0 - q @ (q.T @ b0)
        beta[active] = b0
    intercept = float(means[p] - means[:p] @ beta)
    return LinearFit(intercept, [float(b) for b in beta], list(feature_cols))


def fit_linear(train: DataFrame, feature_cols: list[str], label: str = "label") -> LinearFit:
    """Least squares with intercept on ``train``: distributed moments, a p x p solve on the driver."""
    n, means, m2 = moments(train, feature_cols, label).get(None, (0, None, None))
    if n == 0:
        raise ValueError("cannot fit a linear model on an empty training set")
    return solve_min_norm(n, means, m2 / n, feature_cols)


def _assembler(feature_cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="error")


def fit_forest(train: DataFrame, feature_cols: list[str], label: str = "label", trees: int = FOREST_TREES,
               max_depth: int = FOREST_MAX_DEPTH, seed: int = FOREST_SEED):
    """Random forest of ``trees`` regression trees on bootstrap samples, all features per split.

    The training rows are put in a fixed order first, so the same input and
    seed give the same forest.
    """
    rows = _assembler(feature_cols).transform(
        train.select("department_name", "month", *feature_cols, F.col(label).alias("label"))
        .orderBy("department_name", "month"))
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="pred_rf",
                                   numTrees=trees, maxDepth=max_depth, seed=seed,
                                   featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True)
    return forest.fit(rows)


def predict_forest(model, rows: DataFrame, feature_cols: list[str]) -> DataFrame:
    """``rows`` with a ``pred_rf`` column (the features vector is dropped)."""
    return model.transform(_assembler(feature_cols).transform(rows)).drop("features")


def holdout_metrics(scored: DataFrame, pred: str, model: str | None, label: str = "label",
                    group: list[str] | None = None) -> DataFrame:
    """One row of holdout metrics per group (or overall).

    Columns: [group...], model, test_rows, mse, rmse, mape_pct, r2 (``model``
    omitted when None, e.g. when it is one of the group columns).  R² is
    ``1 - SSE/SST``; with SST = 0 it is 1 for a perfect fit, else 0; it is
    NULL with fewer than two test rows.
    """
    y, p = F.col(label), F.col(pred)
    err = y - p
    aggs = [F.count(F.lit(1)).cast("long").alias("test_rows"),
            F.avg(err * err).alias("mse"),
            (100.0 * F.avg(F.abs(err) / abs_floor(y, MAPE_EPS))).alias("mape_pct"),
            F.sum(err * err).alias("_sse"),
            (F.var_pop(y) * F.count(F.lit(1))).alias("_sst")]
    agg = scored.groupBy(*(group or [])).agg(*aggs)
    r2 = (F.when(F.col("test_rows") < 2, F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1.0 - F.col("_sse") / F.col("_sst")))
    labels = [] if model is None else [F.lit(model).alias("model")]
    return agg.select(*(group or []), *labels, "test_rows", "mse", F.sqrt("mse").alias("rmse"), "mape_pct",
                      r2.alias("r2"))
