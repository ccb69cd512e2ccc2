"""Date and wall-clock arithmetic that is independent of the session time zone.

``timestampdiff`` and ``date_format`` convert wall-clock times using the session time zone, which shifts any
time that falls in a daylight saving gap. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    make_date,
    sequence,
    struct,
    substring,
    transform,
)

from tollhouse.functions.columns import ColumnOrName, as_column


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds between two wall-clock times, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")


def month_of(day: ColumnOrName) -> Column:
    """Return the month of a date as 'yyyy-MM'."""
    return substring(as_column(day).cast("string"), 1, len("yyyy-MM"))


def year_windows(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Split a date range at year boundaries into an array of (year, window_start, window_end) structs."""

    def build_window(year: Column) -> Column:
        year_start = make_date(year, lit(1), lit(1))
        year_end = make_date(year, lit(12), lit(31))
        return struct(
            year.alias("year"),
            greatest(first, year_start).alias("window_start"),
            least(last, year_end).alias("window_end"),
        )

    return transform(sequence(F.year(first), F.year(last)), build_window)
