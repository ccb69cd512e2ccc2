"""Wait time metrics. Percentiles always use a period's full distribution, never finer-grained percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, trunc, when

from tollhouse.functions import count_rows, percent, summed
from tollhouse.plans.gold import PLATFORM_SEGMENT_COLUMNS, wait_percentiles
from tollhouse.plans.trips import has_valid_wait, is_ride_hail, is_toll_era
from tollhouse.plans.zones import touches_zone

ROLLUP_GRAINS = ("week", "month")


def era_label() -> Column:
    return when(is_toll_era(), "after").otherwise("before")


def percentiles_by_era(wait_era_df: DataFrame) -> DataFrame:
    """Return the median and p90 wait time per platform, zone segment and era."""
    return filter_all_hours_rollup(wait_era_df).select(
        *PLATFORM_SEGMENT_COLUMNS,
        "fee_era",
        "trips",
        "negative_waits_excluded",
        _round_minutes("p50_wait_min"),
        _round_minutes("p90_wait_min"),
    )


def p90_by_hour(wait_era_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the p90 wait time by hour of day for trips touching the toll zone, with one series per platform and era."""
    return wait_era_df.filter((col("hour_scope") == "by_hour") & touches_zone()).select(
        *by,
        "pickup_hour",
        "platform_code",
        "platform",
        "fee_era",
        concat("platform", lit(" - "), era_label()).alias("series"),
        _round_minutes("p90_wait_min"),
    )


def filter_all_hours_rollup(wait_era_df: DataFrame) -> DataFrame:
    """Filter to the all-hours rollup rows, which count each trip exactly once."""
    return wait_era_df.filter(col("hour_scope") == "all_hours")


def count_excluded_trips(counts_df: DataFrame) -> DataFrame:
    """Count trips excluded from the percentiles because the pickup time precedes the request time.

    ``counts_df`` must have ``trips`` and ``negative_waits_excluded`` columns, at any grain that counts each trip once.
    """
    totals_df = counts_df.agg(*summed("negative_waits_excluded", "trips"))
    return totals_df.withColumn(
        "pct", F.round(percent("negative_waits_excluded", "trips"), 3)
    )


def daily_histograms(segments_df: DataFrame) -> DataFrame:
    """Build a histogram of valid ride-hail wait times for each day, platform and zone segment."""
    return (
        segments_df.filter(is_ride_hail() & has_valid_wait())
        .groupBy(
            col("pickup_date").alias("service_date"),
            "platform_code",
            "crz_segment",
            "wait_min",
        )
        .agg(count_rows("trips"))
    )


def roll_up_percentiles(histograms_df: DataFrame) -> DataFrame:
    """Compute exact weekly and monthly percentiles from daily histograms without scanning trips. Weeks start on Monday."""
    period_structs = [
        struct(
            lit(grain).alias("grain"),
            trunc("service_date", grain).alias("period_start"),
        )
        for grain in ROLLUP_GRAINS
    ]
    group_keys = ["grain", "period_start", "platform_code", "crz_segment"]
    merged_df = (
        histograms_df.filter(has_valid_wait())
        .select("*", inline(array(*period_structs)))
        .groupBy(*group_keys, "wait_min")
        .agg(*summed("trips"))
    )
    return wait_percentiles(merged_df, group_keys).select(
        *group_keys, col("trips").alias("valid_waits"), "p50_wait_min", "p90_wait_min"
    )


def _round_minutes(minutes_col: str) -> Column:
    return F.round(minutes_col, 2).alias(minutes_col)
