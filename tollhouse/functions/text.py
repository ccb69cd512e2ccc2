"""Strict parsers for string columns. Unlike Spark's casts, they reject 'NaN', '1e3' and '2024-1-5 noon'."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, when

from tollhouse.functions.columns import ColumnOrName, as_column

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date in exact 'yyyy-MM-dd' format; return null otherwise."""
    text = as_column(text)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def strict_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal number, optionally signed or space-padded; return null otherwise."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def without_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Strip one leading ``prefix`` if present. Matching is case-sensitive."""
    text = as_column(text)
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )
