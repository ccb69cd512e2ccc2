"""Reusable column expressions. All use Spark's built-in functions, so they benefit from code generation."""

from tollhouse.functions.aggregates import count_rows, max_if, sum_if, summed
from tollhouse.functions.columns import ColumnOrName, aliased, as_column, present
from tollhouse.functions.dates import elapsed_seconds, month_of, year_windows
from tollhouse.functions.ratios import change_in_mean, money_ratio, percent, share
from tollhouse.functions.text import strict_date, strict_number, without_prefix

__all__ = [
    "ColumnOrName",
    "aliased",
    "as_column",
    "change_in_mean",
    "count_rows",
    "elapsed_seconds",
    "max_if",
    "money_ratio",
    "month_of",
    "percent",
    "present",
    "share",
    "strict_date",
    "strict_number",
    "sum_if",
    "summed",
    "without_prefix",
    "year_windows",
]
