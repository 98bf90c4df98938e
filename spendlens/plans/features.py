"""Feature rows for next-month spend prediction, and the holdout split.

Input is the file-job monthly panel (one row per department and month).
All features come from one window pass per department ordered by month:
three lags, the row-based moving average, the calendar month number and the
next row's spend as the label.  Rows, not calendar months: a gap month is
skipped, exactly as in the KPIs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_FIRST_MONTH = "2000-01-01"
DEFAULT_BEFORE = "2025-09-01"
LAGS = (1, 2, 3)
BASE_FEATURES = ["lag_1", "lag_2", "lag_3", "moving_avg_3m"]
FEATURE_COLUMNS = ["department_name", "month", "total_spend", "moving_avg_3m", "lag_1", "lag_2", "lag_3",
                   "month_num", "label"]


class EmptyTrainingSet(ValueError):
    """Raised when no feature row lies before the test month."""


def windowed_panel(panel: DataFrame, first_month: str = DEFAULT_FIRST_MONTH,
                   before: str = DEFAULT_BEFORE) -> DataFrame:
    """Panel rows with ``first_month <= month < before``."""
    return panel.where((F.col("month") >= F.lit(first_month).cast("date"))
                       & (F.col("month") < F.lit(before).cast("date")))


def with_series_features(panel: DataFrame) -> DataFrame:
    """Add lags, label, moving average and month number to every panel row (incomplete rows kept).

    ``panel`` has month, department_name and an exact decimal ``total``.
    """
    w = Window.partitionBy("department_name").orderBy("month")
    frame = w.rowsBetween(-2, 0)
    value = F.col("total").cast("double")
    cols = {f"lag_{k}": F.lag(value, k).over(w) for k in LAGS}
    cols["label"] = F.lead(value, 1).over(w)
    cols["moving_avg_3m"] = F.sum("total").over(frame).cast("double") / F.count("total").over(frame)
    cols["month_num"] = F.month("month").cast("int")
    cols["total_spend"] = value
    return panel.withColumns(cols)


def forecast_features(panel: DataFrame, first_month: str = DEFAULT_FIRST_MONTH,
                      before: str = DEFAULT_BEFORE) -> DataFrame:
    """Complete feature rows: all three lags and the label present."""
    rows = with_series_features(windowed_panel(panel, first_month, before))
    complete = rows.where(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull()
                          & F.col("lag_3").isNotNull() & F.col("label").isNotNull())
    return complete.select(*FEATURE_COLUMNS)


def observed_month_numbers(panel: DataFrame) -> list[int]:
    """Distinct calendar month numbers of the panel (at most twelve values)."""
    return sorted(r[0] for r in panel.select(F.month("month")).distinct().collect() if r[0] is not None)


def month_flag_names(month_numbers: list[int]) -> list[str]:
    """Flag columns ``m_<n>`` for every observed month number except the smallest."""
    return [f"m_{n}" for n in sorted(month_numbers)[1:]]


def add_month_flags(df: DataFrame, month_numbers: list[int], month_col: str = "month_num") -> DataFrame:
    """0/1 columns ``m_<n>``: whether the row's month number is ``n``."""
    return df.withColumns({f"m_{n}": (F.col(month_col) == n).cast("int") for n in sorted(month_numbers)[1:]})


def month_flags(panel: DataFrame) -> DataFrame:
    """Every panel row with its month number and one 0/1 column per observed month number
    except the smallest.  Columns: department_name, month, month_num, m_<n>..."""
    numbers = observed_month_numbers(panel)
    rows = panel.select("department_name", "month", F.month("month").cast("int").alias("month_num"))
    return add_month_flags(rows, numbers)


@dataclass
class ForecastData:
    """Feature rows with month flags, the test month and the model's feature columns."""

    features: DataFrame
    feature_cols: list[str]
    test_month: object

    @property
    def train(self) -> DataFrame:
        return self.features.where(F.col("month") < F.lit(self.test_month))

    @property
    def test(self) -> DataFrame:
        return self.features.where(F.col("month") == F.lit(self.test_month))


def prepare(panel: DataFrame, first_month: str = DEFAULT_FIRST_MONTH, before: str = DEFAULT_BEFORE,
            materialize_with=None) -> ForecastData:
    """Build features and flags, find the test month and check the training set is not empty.

    The month-flag levels are the month numbers present in the windowed
    input, fixed before incomplete rows are dropped.  The windowed rows
    with their series features are materialised once (``materialize_with``)
    and one aggregation yields the flag levels, the test month and the
    earliest labelled month.
    """
    rows = with_series_features(windowed_panel(panel, first_month, before))
    if materialize_with is not None:
        rows = materialize_with(rows)
    complete = (F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull()
                & F.col("label").isNotNull())
    stats = rows.agg(F.collect_set("month_num").alias("nums"),
                     F.max(F.when(complete, F.col("month"))).alias("t"),
                     F.min(F.when(complete, F.col("month"))).alias("first")).collect()[0]
    test_month = stats["t"]
    if test_month is None:
        raise EmptyTrainingSet("no complete feature rows: every department needs five monthly rows")
    if stats["first"] >= test_month:
        raise EmptyTrainingSet(f"no feature rows before the test month {test_month}; training set is empty")
    numbers = sorted(int(n) for n in stats["nums"])
    feats = add_month_flags(rows.where(complete).select(*FEATURE_COLUMNS), numbers)
    return ForecastData(feats, BASE_FEATURES + month_flag_names(numbers), test_month)


def forecast_split(data: ForecastData) -> DataFrame:
    """(department_name, month, is_test) for every feature row."""
    return data.features.select("department_name", "month",
                                (F.col("month") == F.lit(data.test_month)).alias("is_test"))


# --- Plain-SQL statements of the same results (DuckDB dialect) -------------

WINDOWED_PANEL_SQL = """
  SELECT CAST(date_trunc('month', t.txn_date) AS DATE) AS month, d.department_name,
         coalesce(sum(t.amount), 0) AS total
  FROM benefit_txns t
  JOIN employees e ON t.employee_id = e.employee_id
  JOIN departments d ON e.department_id = d.department_id
  WHERE t.txn_date IS NOT NULL AND d.department_name IS NOT NULL
  GROUP BY 1, 2
  HAVING CAST(date_trunc('month', t.txn_date) AS DATE) >= DATE '2000-01-01'
     AND CAST(date_trunc('month', t.txn_date) AS DATE) < DATE '2025-09-01'
"""

ALL_FEATURE_ROWS_SQL = f"""
  SELECT department_name, month, CAST(total AS DOUBLE) AS total_spend,
         CAST(sum(total) OVER w3 AS DOUBLE) / count(total) OVER w3 AS moving_avg_3m,
         CAST(lag(total, 1) OVER w AS DOUBLE) AS lag_1, CAST(lag(total, 2) OVER w AS DOUBLE) AS lag_2,
         CAST(lag(total, 3) OVER w AS DOUBLE) AS lag_3, CAST(month(month) AS INTEGER) AS month_num,
         CAST(lead(total, 1) OVER w AS DOUBLE) AS label
  FROM ({WINDOWED_PANEL_SQL}) p
  WINDOW w AS (PARTITION BY department_name ORDER BY month),
         w3 AS (PARTITION BY department_name ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

FORECAST_FEATURES_SQL = f"""
SELECT * FROM ({ALL_FEATURE_ROWS_SQL}) f
WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND label IS NOT NULL
"""

FORECAST_SPLIT_SQL = f"""
WITH f AS ({FORECAST_FEATURES_SQL})
SELECT department_name, month, month = (SELECT max(month) FROM f) AS is_test FROM f
"""

BASELINE_FORECAST_SQL = f"""
WITH f AS ({FORECAST_FEATURES_SQL})
SELECT department_name, month, label, (lag_1 + lag_2 + lag_3) / 3 AS pred_baseline
FROM f WHERE month = (SELECT max(month) FROM f)
"""

BASELINE_HOLDOUT_METRICS_SQL = f"""
WITH b AS ({BASELINE_FORECAST_SQL}),
s AS (SELECT count(*) AS n, avg((label - pred_baseline) ^ 2) AS mse,
             100 * avg(abs(label - pred_baseline) / greatest(abs(label), 1e-8)) AS mape_pct,
             sum((label - pred_baseline) ^ 2) AS sse, avg(label) AS ybar FROM b),
t AS (SELECT sum((label - (SELECT ybar FROM s)) ^ 2) AS sst FROM b)
SELECT 'baseline_mean_lags3' AS model, CAST(n AS BIGINT) AS test_rows, mse, sqrt(mse) AS rmse, mape_pct,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sse / sst END AS r2
FROM s, t
"""
