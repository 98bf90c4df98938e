"""Column expressions shared by the jobs: months, exact money arithmetic, names."""

from spendlens.functions.dates import month_label, month_number, month_start, next_month_start, parse_date
from spendlens.functions.money import (
    abs_floor,
    exact_percent,
    mean_of_present,
    round_money,
    to_double,
)
from spendlens.functions.text import normalize_name

__all__ = [
    "abs_floor", "exact_percent", "mean_of_present", "month_label", "month_number",
    "month_start", "next_month_start", "normalize_name", "parse_date", "round_money", "to_double",
]
