"""Common aggregate expressions used across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from tollhouse.functions.columns import ColumnOrName, as_column


def count_rows(alias: str) -> Column:
    """Return the row count per group, named ``alias``."""
    return expr(f"count(*) AS {alias}")


def summed(*column_names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up additive measures to a coarser grain."""
    return [expr(f"sum({name}) AS {name}") for name in column_names]


def sum_if(value: ColumnOrName, condition: Column) -> Column:
    """Return the sum over rows matching the condition, or null if none match."""
    return F.sum(when(condition, as_column(value)))


def max_if(value: ColumnOrName, condition: Column) -> Column:
    """Return the maximum over rows matching the condition, or null if none match."""
    return F.max(when(condition, as_column(value)))
