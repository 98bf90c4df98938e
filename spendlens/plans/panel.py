"""Shared building blocks: pre-aggregated spend joined to the dimensions.

The fact table is reduced to one row per (employee, month) or (employee,
benefit) *before* any dimension join.  Map-side partial aggregation makes
that reduction skew-proof (a pooled card holding a large share of all rows
becomes one partial row per task), and the joins then see dimension-sized
inputs instead of the whole fact table.  Exact decimal sums are associative,
so summing per employee first and per department afterwards is exact; a key
that matches k dimension rows still counts k times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import month_start
from spendlens.operators.joins import join_dimension


def employee_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """(department_id, employee_id, department_name) for employees whose department exists.

    A duplicated employee row yields one output row per copy.  Both sides
    are dimensions, so the planner (with adaptive execution) picks the join
    strategy; the size check happens where this table meets the facts.
    """
    emp = employees.select("employee_id", "department_id").where(F.col("department_id").isNotNull())
    dept = departments.select("department_id", "department_name")
    return emp.join(dept, "department_id")


def spend_by_employee_month(txns: DataFrame) -> DataFrame:
    """(employee_id, month, spend, txns): exact decimal sum and row count per employee-month.

    Rows without an employee are dropped; a NULL date gives a NULL month.
    ``spend`` is NULL when every amount of the group is NULL.
    """
    return (txns.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id", month_start("txn_date").alias("month"))
            .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("txns")))


def spend_by_employee_benefit(txns: DataFrame) -> DataFrame:
    """(employee_id, benefit_id, spend, txns) over all time."""
    return (txns.where(F.col("employee_id").isNotNull() & F.col("benefit_id").isNotNull())
            .groupBy("employee_id", "benefit_id")
            .agg(F.sum("amount").alias("spend"), F.count(F.lit(1)).alias("txns")))


def department_month_totals(txns: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """(month, department_name, total) with inner-join semantics; ``total`` is an exact decimal.

    A NULL month or a NULL department name forms its own group.
    """
    pre = spend_by_employee_month(txns)
    ed = employee_departments(employees, departments).select("employee_id", "department_name")
    joined = join_dimension(pre, ed, "employee_id")
    return joined.groupBy("month", "department_name").agg(F.sum("spend").alias("total"))


def local_panel(txns: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """The file-job monthly panel: (month, department_name, total) as an exact decimal.

    File-job semantics join left and then drop every row whose month or
    department name is missing, which equals inner joins plus a NULL filter.
    Sums ignore NULL amounts and are 0 when every amount is NULL.
    """
    pre = spend_by_employee_month(txns.where(F.col("txn_date").isNotNull()))
    ed = (employee_departments(employees, departments)
          .where(F.col("department_name").isNotNull())
          .select("employee_id", "department_name"))
    joined = join_dimension(pre, ed, "employee_id")
    zero = F.lit(0).cast("decimal(18,2)")
    return (joined.groupBy("month", "department_name")
            .agg(F.coalesce(F.sum("spend"), zero).alias("total")))


def benefit_employee_totals(txns: DataFrame, employees: DataFrame, benefits: DataFrame) -> DataFrame:
    """(benefit_name, employee_id, full_name, total, txns) with inner joins; exact decimal total."""
    pre = spend_by_employee_benefit(txns)
    emp = employees.select("employee_id", "full_name")
    ben = benefits.select("benefit_id", "benefit_name")
    joined = join_dimension(join_dimension(pre, ben, "benefit_id"), emp, "employee_id")
    return (joined.groupBy("benefit_name", "employee_id", "full_name")
            .agg(F.sum("spend").alias("total"), F.sum("txns").alias("txns")))
