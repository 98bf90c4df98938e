"""CSV export round trip, missing inputs and the parameterised SQL file."""

import datetime as dt
import os
import tempfile

import pytest

from spendlens.plans import export
from spendlens.sources.files import read_csv, run_sql_file, write_csv


def test_csv_round_trip_is_exact(spark):
    # Names made up for the test: commas, quotes, accents, edge spaces, empty and NULL.
    data = [
        (dt.date(2024, 1, 1), 'Sales, "North"', 10.5, 33.33),
        (dt.date(2024, 1, 1), "  Logística  ", 1e-7, None),
        (None, None, None, None),
        (dt.date(2024, 2, 1), "", -3.25, 100.0),
        (dt.date(2024, 2, 1), "line\nbreak", 123456789.01, 0.0),
    ]
    df = spark.createDataFrame(data, export.MONTHLY_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="spendlens-csv-"), "kpi")
    assert write_csv(df, path) == len(data)
    back = read_csv(spark, path, export.MONTHLY_SCHEMA)
    assert back.columns == df.columns
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_missing_csv_names_the_path(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="spendlens-csv-"), "absent")
    with pytest.raises(FileNotFoundError, match="absent"):
        read_csv(spark, missing, export.MONTHLY_SCHEMA)


def test_missing_sql_file_names_the_path(spark):
    with pytest.raises(FileNotFoundError, match="nope.sql"):
        run_sql_file(spark, "/nonexistent/nope.sql")


def test_sql_file_binds_parameters(spark, small_dir):
    from spendlens.sources.tables import load_tables
    t = load_tables(spark, small_dir)
    out = export.sql_file_monthly_spend(spark, t, dt.date(2024, 3, 1), dt.date(2024, 4, 1))
    months = {r["month"] for r in out.collect()}
    assert months <= {dt.date(2024, 3, 1)}


class _Tables:
    def __init__(self, **frames):
        self.__dict__.update(frames)


def test_local_export_reports_failures_and_continues(spark, small_dir):
    from spendlens.sources.tables import load_tables
    t = load_tables(spark, small_dir)
    broken = _Tables(txns=t.txns, employees=t.employees.drop("department_id"), departments=t.departments,
                     benefits=t.benefits)
    out = tempfile.mkdtemp(prefix="spendlens-export-")
    status = {r["kpi"]: r for r in export.kpi_export_local(spark, broken, out).collect()}
    assert status["monthly_department_spend_local"]["error"] is not None
    assert status["monthly_department_spend_local"]["rows"] is None
    assert "missing" in status["monthly_moving_average_local"]["error"]
    assert status["top_spenders_by_benefit_local"]["error"] is None
    assert status["top_spenders_by_benefit_local"]["rows"] > 0


def test_warehouse_export_stops_at_first_failure(spark, small_dir):
    from spendlens.sources.tables import load_tables
    t = load_tables(spark, small_dir)
    broken = _Tables(txns=t.txns, employees=t.employees.drop("department_id"), departments=t.departments,
                     benefits=t.benefits)
    out = tempfile.mkdtemp(prefix="spendlens-export-")
    with pytest.raises(Exception):
        export.kpi_export_warehouse(spark, broken, out)
    assert not os.path.exists(os.path.join(out, "top_spenders_by_benefit"))


def test_warehouse_export_overwrites(spark, small_dir):
    from spendlens.sources.tables import load_tables
    t = load_tables(spark, small_dir)
    out = tempfile.mkdtemp(prefix="spendlens-export-")
    first = {r["kpi"]: r["rows"] for r in export.kpi_export_warehouse(spark, t, out).collect()}
    second = {r["kpi"]: r["rows"] for r in export.kpi_export_warehouse(spark, t, out).collect()}
    assert first == second
    back = read_csv(spark, os.path.join(out, "monthly_department_spend"), export.MONTHLY_SCHEMA)
    assert back.count() == first["monthly_department_spend"]
