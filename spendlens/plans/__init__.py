"""The jobs: KPIs, exploration reports, quality checks, ingest and forecasts.

Every function here takes DataFrames (and plain parameters) and returns a
lazy DataFrame, except the entry points that write outputs and return a
small status table.
"""
