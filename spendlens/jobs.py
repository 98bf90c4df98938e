"""One entry point per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as Parquet
(``benefit_txns``, ``employees``, ``departments``, ``benefits``,
``txn_landing``).  Each function loads what it needs lazily and returns the
job's result as a DataFrame.  Jobs that write files put them in a fresh
folder below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import quality, versions
from spendlens.plans import (changes, daily, enrich, export, features, forecast, ingest, kpis, planning, reconciliation,
                             refresh, reports, upcoming, usage)
from spendlens.session import materialize, work_dir
from spendlens.sources.tables import LANDING, TXNS, load_tables, table_path
from spendlens.streaming import landing as stream_landing
from spendlens.streaming import monthly as stream_monthly


def _t(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir)


# --- KPIs -------------------------------------------------------------------

def monthly_department_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per department name with its share of the month (warehouse rules)."""
    t = _t(spark, tables_dir)
    return kpis.monthly_department_spend(t.txns, t.employees, t.departments)


def monthly_department_spend_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per department name, file-job rules: missing keys dropped, unrounded sums."""
    t = _t(spark, tables_dir)
    return kpis.monthly_department_spend_local(t.txns, t.employees, t.departments)


def top_spenders_by_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten employees per benefit by all-time spend, tied totals sharing a position."""
    t = _t(spark, tables_dir)
    return kpis.top_spenders_by_benefit(t.txns, t.employees, t.benefits)


def top_spenders_by_benefit_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten employees per benefit by all-time spend, unique positions (file-job rules)."""
    t = _t(spark, tables_dir)
    return kpis.top_spenders_by_benefit_local(t.txns, t.employees, t.benefits)


def department_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse monthly department spend with a rounded three-row moving average."""
    t = _t(spark, tables_dir)
    return kpis.department_moving_average(t.txns, t.employees, t.departments)


def monthly_moving_average_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-job monthly department spend with an unrounded three-row moving average."""
    t = _t(spark, tables_dir)
    return kpis.local_moving_average(t.txns, t.employees, t.departments)


def department_growth_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a department's moving average rose three months or more in a row."""
    t = _t(spark, tables_dir)
    return kpis.department_growth_streaks(t.txns, t.employees, t.departments)


def department_moving_average_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly department spend with a moving average over three calendar months (gaps count as zero)."""
    t = _t(spark, tables_dir)
    return kpis.department_moving_average_calendar(t.txns, t.employees, t.departments)


def employee_benefit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time spend and transaction count per benefit and employee, before any ranking cut."""
    t = _t(spark, tables_dir)
    return kpis.employee_benefit_totals(t.txns, t.employees, t.benefits)


def employee_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend and transaction count per employee id, beneath the department KPIs."""
    return kpis.employee_monthly_spend(_t(spark, tables_dir).txns)


def benefit_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per benefit name with its share of the month."""
    t = _t(spark, tables_dir)
    return kpis.benefit_monthly_spend(t.txns, t.benefits)


def benefit_kind_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per benefit kind (flexible, fixed) with its share of the month."""
    t = _t(spark, tables_dir)
    return kpis.benefit_kind_monthly_spend(t.txns, t.benefits)


def department_benefit_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time spend per department and benefit, with each benefit's share of the department."""
    t = _t(spark, tables_dir)
    return kpis.department_benefit_mix(t.txns, t.employees, t.departments, t.benefits)


def approx_monthly_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct spending employees per month and department (HyperLogLog++)."""
    t = _t(spark, tables_dir)
    return kpis.approx_monthly_spenders(t.txns, t.employees, t.departments)


def approx_amount_quantiles_by_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per benefit name."""
    t = _t(spark, tables_dir)
    return kpis.approx_amount_quantiles_by_benefit(t.txns, t.benefits)


# --- Exploration reports ---------------------------------------------------------

def department_monthly_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly spend series of one department name."""
    return reports.department_monthly_slice(reports.local_panel(_t(spark, tables_dir)))


def latest_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department spend at the latest month present anywhere in the monthly panel."""
    return reports.latest_month_spend(reports.local_panel(_t(spark, tables_dir)))


def department_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time spend per department name, summed from the monthly panel."""
    return reports.department_totals(reports.local_panel(_t(spark, tables_dir)))


def monthly_spend_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by department matrix of monthly spend, empty cells left NULL."""
    t = _t(spark, tables_dir)
    return reports.monthly_spend_pivot(reports.local_panel(t), reports.department_names(t))


def panel_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last month, distinct months, departments and rows of the monthly panel."""
    return reports.panel_extent(reports.local_panel(_t(spark, tables_dir)))


def monthly_spend_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five rows of the warehouse monthly KPI in report order."""
    return reports.monthly_spend_head(reports.warehouse_monthly(_t(spark, tables_dir)))


def top_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department name with the highest all-time spend."""
    return reports.top_department(reports.local_panel(_t(spark, tables_dir)))


def first_five_per_benefit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five leaderboard rows per benefit, cutting through ties."""
    t = _t(spark, tables_dir)
    return reports.first_five_per_benefit(kpis.top_spenders_by_benefit(t.txns, t.employees, t.benefits))


def department_monthly_spend_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly panel with a zero row for every calendar month a department had no spend."""
    return reports.department_monthly_spend_filled(reports.local_panel(_t(spark, tables_dir)))


def top_department_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend and three-row moving average of the top department."""
    return reports.top_department_trend(reports.local_panel(_t(spark, tables_dir)))


# --- Versions and data quality ------------------------------------------------

def current_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current (latest loaded) version of each transaction."""
    return versions.current_versions(_t(spark, tables_dir).txns)


def monthly_department_spend_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse monthly KPI over the current version of each transaction."""
    t = _t(spark, tables_dir)
    return kpis.monthly_department_spend_current(t.txns, t.employees, t.departments)


def monthly_spend_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse monthly KPI as it stood at a past load time (default 2025-01-01 UTC)."""
    t = _t(spark, tables_dir)
    return kpis.monthly_spend_as_of(t.txns, t.employees, t.departments)


def restated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions loaded again with other values, with first and latest amounts."""
    return versions.restated_versions(_t(spark, tables_dir).txns)


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose employee, benefit or employee's department cannot be found."""
    t = _t(spark, tables_dir)
    return quality.orphan_transactions(t.txns, t.employees, t.departments, t.benefits)


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys held by more than one row, with copies and distinct variants."""
    t = _t(spark, tables_dir)
    return quality.duplicate_dimension_keys(t.employees, t.departments, t.benefits)


def shared_dimension_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department and benefit names shared by several ids, exactly or after normalising."""
    t = _t(spark, tables_dir)
    return quality.shared_dimension_names(t.departments, t.benefits)


def txn_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of transaction rows failing each data-quality check."""
    t = _t(spark, tables_dir)
    return quality.txn_quality_summary(t.txns, t.employees, t.benefits)


def late_arrivals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per spend month, rows and amount loaded after the month had closed."""
    return quality.late_arrivals_by_month(_t(spark, tables_dir).txns)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each input table."""
    return quality.table_profile(_t(spark, tables_dir).by_name())


def enriched_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions joined to employee, department and benefit names, fully matched rows only."""
    t = _t(spark, tables_dir)
    return enrich.enriched_txns(t.txns, t.employees, t.departments, t.benefits, "inner")


def enriched_txns_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions joined to employee, department and benefit names, keeping unmatched rows."""
    t = _t(spark, tables_dir)
    return enrich.enriched_txns(t.txns, t.employees, t.departments, t.benefits, "left")


# --- Inbound files --------------------------------------------------------------

def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the inbound lines, write the typed and quarantine tables; return the typed rows."""
    return ingest.ingest_landing_files(spark, _t(spark, tables_dir).landing, work_dir(spark, "ingest"))


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound file lines that fail validation, with the first failing reason."""
    return ingest.landing_quarantine(_t(spark, tables_dir).landing)


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbound file: data, blank, accepted and rejected lines and the header's field order."""
    return ingest.landing_file_summary(_t(spark, tables_dir).landing)


def upsert_landing_into_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated inbound rows merged into the transactions by txn_id, newest version winning."""
    t = _t(spark, tables_dir)
    return ingest.upsert_landing_into_txns(spark, t.txns, t.landing, work_dir(spark, "upsert"))


# --- Forecasts --------------------------------------------------------------------

def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-job monthly panel of a table folder."""
    return reports.local_panel(_t(spark, tables_dir))


def _data(spark: SparkSession, tables_dir: str) -> features.ForecastData:
    return features.prepare(_panel(spark, tables_dir), materialize_with=materialize)


def month_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly panel rows with one 0/1 column per observed month number except the smallest."""
    return features.month_flags(materialize(_panel(spark, tables_dir)))


def forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and month: three lags, moving average, month number and next month's spend."""
    return features.forecast_features(_panel(spark, tables_dir))


def forecast_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows flagged as test (latest labelled month) or training."""
    return features.forecast_split(_data(spark, tables_dir))


def baseline_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-of-three-lags prediction for each test row."""
    return forecast.baseline_forecast(_data(spark, tables_dir))


def baseline_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout MSE, RMSE, MAPE and R squared of the mean-of-lags baseline."""
    return forecast.baseline_holdout_metrics(_data(spark, tables_dir))


def linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled least-squares prediction (minimum-norm coefficients) for each test row."""
    return forecast.linear_forecast(_data(spark, tables_dir))


def forest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled random-forest prediction for each test row."""
    return forecast.forest_forecast(_data(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics of the baseline, linear and forest models, one row per model."""
    return forecast.model_comparison(forecast.fit_models(_data(spark, tables_dir)))


def next_month_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department at the test month: model inputs and the three predictions."""
    return forecast.next_month_predictions(forecast.fit_models(_data(spark, tables_dir)))


def forecast_error_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest forecast per department with a 1.96 sigma band from test residuals."""
    return forecast.forecast_error_band(forecast.fit_models(_data(spark, tables_dir), with_linear=False))


def test_month_actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against forest-predicted spend per test row, with the joint value range."""
    fitted = forecast.fit_models(_data(spark, tables_dir), with_linear=False)
    return forecast.test_month_actual_vs_predicted(fitted)


def history_with_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's last three labelled months followed by its forest forecast."""
    return forecast.history_with_forecast(forecast.fit_models(_data(spark, tables_dir), with_linear=False))


def forecast_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both models once, write predictions and metrics files, report rows written."""
    fitted = forecast.fit_models(_data(spark, tables_dir))
    return forecast.forecast_run(spark, fitted, work_dir(spark, "forecast"))


def rolling_origin_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics per origin month and model, refitting on earlier rows each time."""
    return forecast.rolling_origin_backtest(_data(spark, tables_dir))


def next_month_baseline_last_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-of-lags forecast from the latest observed month, labelled or not."""
    return forecast.next_month_baseline_last_observed(_panel(spark, tables_dir))


def multi_step_baseline_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month-ahead mean-of-lags forecast, feeding predictions back as values."""
    return forecast.multi_step_baseline_forecast(_panel(spark, tables_dir))


def upcoming_month_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast for the month after the last observed one, with models trained on every labelled row."""
    return upcoming.upcoming_month_forecast(spark, _panel(spark, tables_dir), work_dir(spark, "upcoming"))


# --- Use of benefits and reconciliation -------------------------------------------------

def outlier_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose all-time spend on a benefit lies far above what is usual for it."""
    t = _t(spark, tables_dir)
    return usage.outlier_spenders(t.txns, t.employees, t.benefits)


def benefit_use_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of staff using each benefit and their spend, per department and job title."""
    t = _t(spark, tables_dir)
    return usage.benefit_use_by_role(t.txns, t.employees, t.departments, t.benefits)


def spend_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the joins drop or multiply between stored spend and the department KPI, per month."""
    t = _t(spark, tables_dir)
    return reconciliation.spend_reconciliation(t.txns, t.employees, t.departments)


def daily_spend_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge inbound files into the transactions and publish the renewed KPIs together."""
    t = _t(spark, tables_dir)
    return daily.daily_spend_refresh(spark, t.txns, t.landing, t.employees, t.departments, t.benefits,
                                     work_dir(spark, "daily"))


# --- Exports and SQL files ------------------------------------------------------------

def kpi_export_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three warehouse KPIs as CSV files, stopping at the first failure."""
    return export.kpi_export_warehouse(spark, _t(spark, tables_dir), work_dir(spark, "kpi-warehouse"))


def kpi_export_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three file-job KPIs as CSV files, reporting a status per KPI."""
    return export.kpi_export_local(spark, _t(spark, tables_dir), work_dir(spark, "kpi-local"))


def kpi_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly KPI as CSV and read it back with typed columns."""
    return export.kpi_csv_roundtrip(spark, _t(spark, tables_dir), work_dir(spark, "kpi-csv"))


def sql_file_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPI from its SQL file, table names and a date range bound as parameters."""
    return export.sql_file_monthly_spend(spark, _t(spark, tables_dir))


# --- Streaming and incremental jobs ---------------------------------------------------

def streaming_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the inbound lines through the continuous ingest; return the accepted rows."""
    run = work_dir(spark, "stream-landing")
    stream_landing.run_landing_ingest(spark, table_path(tables_dir, LANDING), os.path.join(run, "out"),
                                      os.path.join(run, "checkpoint"))
    return stream_landing.accepted_table(spark, os.path.join(run, "out"))


def streaming_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the transactions through the live monthly aggregate; return the published table."""
    t = _t(spark, tables_dir)
    run = work_dir(spark, "stream-monthly")
    stream_monthly.run_monthly_spend(spark, table_path(tables_dir, TXNS), t.employees, t.departments,
                                     os.path.join(run, "out"), os.path.join(run, "checkpoint"))
    return stream_monthly.monthly_table(spark, os.path.join(run, "out"))


def incremental_monthly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a new KPI store from the transaction table; return the stored table."""
    t = _t(spark, tables_dir)
    return refresh.refresh_monthly(spark, t.txns, t.employees, t.departments, work_dir(spark, "refresh"))


# --- Planning and changes ----------------------------------------------------------------

def annual_budget_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's planned spend for the next twelve months, from last year's course and its growth."""
    t = _t(spark, tables_dir)
    return planning.annual_budget_plan(t.txns, t.employees, t.departments)


def benefit_limit_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom monthly limits per employee would affect on each benefit, and the spend they would cut."""
    t = _t(spark, tables_dir)
    return planning.benefit_limit_simulation(t.txns, t.benefits)


def spend_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly change of each department's spend, split into users, purchases per user and price."""
    t = _t(spark, tables_dir)
    return changes.spend_growth_drivers(t.txns, t.employees, t.departments)


def published_spend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department figures that changed between two reports, by new and by corrected transactions."""
    t = _t(spark, tables_dir)
    return changes.published_spend_changes(t.txns, t.employees, t.departments)


def spend_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a department's spend moved to a lastingly higher or lower level."""
    t = _t(spark, tables_dir)
    return changes.spend_level_shifts(t.txns, t.employees, t.departments)
