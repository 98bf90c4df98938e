"""Raw text files with headers of their own; all rows are made up for the tests."""

import datetime as dt

import pytest

from spendlens.plans import export
from spendlens.sources.files import file_layouts, read_delimited
from pyspark.sql import types as T

COLUMNS = {"id": T.LongType(), "name": T.StringType(), "day": T.DateType()}
FILES = {
    "employees.csv/a.csv": "﻿employee_id;full_name;department_id;job_title;hire_date;salary\r\n1;\"Ann;\r\n\"\"A\"\"\";1;;;\r\n2; Bo ;1;;;\r\n",
    "employees.csv/b.csv": "salary;department_id;full_name;employee_id;hire_date;job_title\r\n;2;Cy;3;;\r\n",
    "departments.csv/a.csv": "department_id;department_name;manager\r\n1;Legal;\r\n",
    "departments.csv/b.csv": "\"manager\";\"department_name\";\"department_id\"\r\n\"\";\"Ops\";\"2\"\r\n",
    "benefits.csv": "kind;benefit_name;benefit_id\n;Meals;1\n",
    "benefit_txns.csv/a.csv": "txn_id;employee_id;benefit_id;txn_date;amount;loaded_at;memo\r\n"
                              "1;1;1;2024-01-05;10.50;;\"a\r\nb\"\r\n1;1;1;2024-01-05;10.50;;\r\n2;2;1;2024-02-30;5.00;;\r\n",
    "benefit_txns.csv/b.csv": "memo;loaded_at;amount;txn_date;benefit_id;employee_id;txn_id\r\n;;4.00;2024-02-01;1;3;3\r\n",
    "benefit_txns.csv/c.csv": "amount;txn_id;employee_id;benefit_id;txn_date;loaded_at;memo\r\n9.00;4;2;1;2024-02-07;;\r\n",
}


def write(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def test_each_header_decides_its_columns(spark, tmp_path):
    write(tmp_path, {"a.csv": "id;name;day\r\n1;\" x \"\"q\"\"; \r\ny\nz\rw\";2024-01-05\r\n2;\"\";2024-02-30\r\n",
                     "b.csv": "day;extra;name;id\n2024-03-01;?; e ;3\n;;;x\n"})
    rows = read_delimited(spark, str(tmp_path), COLUMNS).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (1, ' x "q"; \r\ny\nz\rw', dt.date(2024, 1, 5)), (2, None, None), (3, " e ", dt.date(2024, 3, 1)),
        (None, None, None)], key=str)
    spans = {layout.header: layout.spans_lines for layout in file_layouts(spark, str(tmp_path))}
    assert spans == {"id;name;day": True, "day;extra;name;id": False}


def test_missing_columns_and_files_fail_clearly(spark, tmp_path):
    write(tmp_path, {"a.csv": "id;name\n1;x\n"})
    with pytest.raises(ValueError, match="day"):
        read_delimited(spark, str(tmp_path / "a.csv"), COLUMNS)
    with pytest.raises(FileNotFoundError):
        read_delimited(spark, str(tmp_path / "none.csv"), COLUMNS)


def test_kpis_from_raw_files(spark, tmp_path):
    write(tmp_path / "raw", FILES)
    got = export.kpi_export_local_from_files(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    monthly = [(january, "Legal", 21.0), (february, "Legal", 9.0), (february, "Ops", 4.0)]
    averages = [21.0, 15.0, 4.0]
    top = [(1, 'Ann;\r\n"A"', 21.0), (2, " Bo ", 14.0), (3, "Cy", 4.0)]
    want = [("monthly_department_spend_local", m, d, None, None, s, None, None) for m, d, s in monthly]
    want += [("monthly_moving_average_local", m, d, None, None, s, a, None) for (m, d, s), a in zip(monthly, averages)]
    want += [("top_spenders_by_benefit_local", None, "Meals", i, n, s, None, p) for p, (i, n, s) in enumerate(top, 1)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_a_missing_table_spares_the_other_kpis(spark, tmp_path):
    write(tmp_path / "raw", {k: v for k, v in FILES.items() if "departments" not in k})
    got = export.kpi_export_local_from_files(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert {r.kpi for r in got.collect()} == {"top_spenders_by_benefit_local"}
    status = spark.read.option("header", "true").csv(str(tmp_path / "out" / "status")).collect()
    assert [(r.kpi, r.error is None) for r in status] == [
        ("monthly_department_spend_local", False), ("monthly_moving_average_local", False), ("top_spenders_by_benefit_local", True)]
