"""Ratio expressions that return null when the denominator is zero.

Each ratio of counts uses a single division of whole numbers. This avoids intermediate floating-point
error, so exact ties are preserved and round away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from tollhouse.functions.columns import ColumnOrName, as_column

# Upper bound on the floating-point error from summing offsetting amounts, such as fares and their refunds.
ROUNDING_TOLERANCE = 1e-9


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as an unrounded percentage of ``denominator``."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a decimal, rounded half up to five places."""
    return try_divide(numerator, denominator).cast("decimal(6, 5)")


def change_in_mean(
    total_before: ColumnOrName,
    count_before: ColumnOrName,
    total_after: ColumnOrName,
    count_after: ColumnOrName,
) -> Column:
    """Return the percentage change between two means, each given as a total and a count."""
    scaled_before = as_column(total_before) * as_column(count_after)
    scaled_after = as_column(total_after) * as_column(count_before)
    return percent(scaled_after - scaled_before, scaled_before)


def money_ratio(amount: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two monetary totals, or null if the denominator is within tolerance of zero."""
    return when(
        F.abs(denominator) > ROUNDING_TOLERANCE, try_divide(amount, denominator)
    )
