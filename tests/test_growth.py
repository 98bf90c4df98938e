"""Growth streaks and restated memos on small tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from spendlens.operators.versions import current_versions
from spendlens.plans.kpis import department_growth_streaks
from spendlens.sources.tables import TXN_SCHEMA


def _txn(spark_id, month, amount, loaded=1, memo=None):
    return (spark_id, 1, 1, dt.date(2024, month, 5), Decimal(amount), dt.datetime(2025, 1, loaded), memo)


def test_streaks_end_where_the_average_falls(spark):
    # Averages: 10, 15, 20, 30, 20, 13.33, 14.67; the last rise stands alone.
    txns = spark.createDataFrame([_txn(i, i, a) for i, a in enumerate((10, 20, 30, 40, -10, 10, 44), 1)], TXN_SCHEMA)
    employees = spark.createDataFrame([(1, 1)], "employee_id long, department_id long")
    departments = spark.createDataFrame([(1, "Sales")], "department_id long, department_name string")
    rows = department_growth_streaks(txns, employees, departments).collect()
    assert [tuple(r) for r in rows] == [("Sales", dt.date(2024, 2, 1), dt.date(2024, 4, 1), 3, 10.0, 30.0)]


def test_memo_of_an_older_version_is_not_kept(spark):
    txns = spark.createDataFrame([_txn(1, 1, 5, 1, "old"), _txn(1, 1, 6, 2), _txn(2, 1, 7, 1, "a"),
                                  _txn(2, 1, 8, 2, "b"), _txn(3, 1, 9)], TXN_SCHEMA)
    got = {r.txn_id: (int(r.amount), r.memo) for r in current_versions(txns).collect()}
    assert got == {1: (6, None), 2: (8, "b"), 3: (9, None)}
