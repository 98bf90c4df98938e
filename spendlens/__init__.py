"""spendlens: employee-benefit spend reporting and forecasting on Spark.

The package turns a transaction fact table and its employee, department and
benefit dimensions into monthly KPIs, leaderboards, exploration tables,
data-quality reports and next-month forecasts.  Every job is a Spark
DataFrame plan; Python only orchestrates and solves small model systems.

Layout
------
``functions``  column expressions (months, exact money rounding, names)
``operators``  reusable DataFrame operators (dimension joins, windows,
               versioning, quality checks)
``sources``    table loading, CSV and SQL-file I/O, inbound-line parsing
``plans``      the KPI, report, ingest and forecast jobs
``streaming``  Structured Streaming versions of ingest and monthly spend
``jobs``       one entry point per job taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
