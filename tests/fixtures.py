"""Small invented tables for edge-case tests (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from spendlens.sources.tables import BENEFIT_SCHEMA, DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, TXN_SCHEMA

LOADED = dt.datetime(2024, 6, 1, 12, 0, 0)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def money(s):
    return None if s is None else Decimal(s)


def profile_tables(spark):
    """Departments with a NULL name, an orphan employee, a bad date, a NULL amount and a tie."""
    departments = spark.createDataFrame(
        [(1, "Logística", None), (2, "Legal", None), (3, None, None)], DEPARTMENT_SCHEMA)
    employees = spark.createDataFrame(
        [(1, "E1", 1, None, None, None), (2, "E2", 1, None, None, None), (3, "E3", 2, None, None, None),
         (4, "E4", 3, None, None, None)], EMPLOYEE_SCHEMA)
    benefits = spark.createDataFrame([(1, "Meals", "flexible")], BENEFIT_SCHEMA)
    rows = [
        (1, 1, "2024-01-31", "60.00"),
        (3, 1, "2024-01-01", "30.00"),
        (4, 1, "2024-01-10", "10.00"),
        (9, 1, "2024-01-10", "500.00"),
        (2, 1, "2024-02-29", "20.01"),
        (2, 1, "2024-05-02", "39.99"),
        (3, 1, "2024-02-05", None),
        (3, 1, None, "5.00"),
    ]
    txns = spark.createDataFrame(
        [(100 + i, e, b, d(day), money(a), LOADED, None) for i, (e, b, day, a) in enumerate(rows)], TXN_SCHEMA)
    return txns, employees, departments, benefits


def series_tables(spark):
    """Two departments, January to July 2024: A spends 10, 20, ..., 70 and B twice that."""
    departments = spark.createDataFrame([(1, "A", None), (2, "B", None)], DEPARTMENT_SCHEMA)
    employees = spark.createDataFrame([(1, "EA", 1, None, None, None), (2, "EB", 2, None, None, None)],
                                      EMPLOYEE_SCHEMA)
    rows = []
    for m in range(1, 8):
        rows.append((len(rows) + 1, 1, 1, dt.date(2024, m, 15), Decimal(10 * m), LOADED, None))
        rows.append((len(rows) + 1, 2, 1, dt.date(2024, m, 15), Decimal(20 * m), LOADED, None))
    txns = spark.createDataFrame(rows, TXN_SCHEMA)
    return txns, employees, departments
