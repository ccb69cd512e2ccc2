"""Exact quantiles from histograms.

Measurements are discrete: waits are whole seconds and distances are hundredths of a mile. Counting by value
first reduces billions of rows to thousands on the map side, and counts, unlike quantiles, can be
rolled up to any coarser grain.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum, struct, when

from tollhouse.functions import ColumnOrName, as_column

# Bands per natural-log unit, which makes each band about 1.6% wide.
BANDS_PER_LOG_UNIT = 64


def with_ranks(
    histogram: DataFrame, group: Sequence[str], value: str, weight: ColumnOrName
) -> DataFrame:
    """Add each value's cumulative count as ``last_rank`` and the group's total count as ``n_values``.

    ``weight`` is the frequency of the row's value. Each group's histogram is sorted in a single task,
    so this is best suited to low-cardinality values.
    """
    window = Window.partitionBy(*group).orderBy(value)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "last_rank": F.sum(weight).over(running_window),
            "n_values": F.sum(weight).over(full_window),
        }
    )


def with_ranks_in_bands(
    histogram: DataFrame, group: Sequence[str], value: str, weight: ColumnOrName
) -> DataFrame:
    """Add the same columns as ``with_ranks``, for groups of any cardinality.

    Values are ranked within narrow log-scale bands, then offset by the total weight of the lower bands.
    """
    band_index = floor(signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)
    banded_df = histogram.withColumn(
        "_band", struct(*group, band_index.alias("_level"))
    )
    band_sizes = (
        banded_df.groupBy("_band")
        .agg(F.sum(weight).alias("_size"))
        .select("*", "_band.*")
    )
    offsets = with_ranks(band_sizes, group, "_level", "_size").select(
        "_band", (col("last_rank") - col("_size")).alias("_below"), "n_values"
    )
    return (
        with_ranks(banded_df, ["_band"], value, weight)
        .drop("n_values")
        .join(offsets, "_band")
        .select(
            *histogram.columns,
            (col("last_rank") + col("_below")).alias("last_rank"),
            "n_values"
        )
    )


def quantile(value: ColumnOrName, p: Decimal) -> Column:
    """Aggregate a ranked histogram to its nearest-rank quantile: the value at ``ceil(p * n)``, not interpolated."""
    numerator, denominator = p.as_integer_ratio()
    rank = col("last_rank")
    reaches_quantile = (rank > 0) & (rank * denominator >= col("n_values") * numerator)
    return F.min(when(reaches_quantile, as_column(value)))
