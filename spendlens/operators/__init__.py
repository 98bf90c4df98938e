"""Reusable DataFrame operators: dimension joins, windows, versioning and quality checks."""
