"""Measure the effects of the toll and of weather on trip demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    trunc,
    try_divide,
    zeroifnull,
)

from tollhouse.functions import (
    change_in_mean,
    count_rows,
    max_if,
    percent,
    sum_if,
    summed,
)
from tollhouse.plans.zones import touches_zone
from tollhouse.study import Comparison

WEATHER_GRAIN = ["period", "service", "weather_class"]


def compare_before_after(
    daily_df: DataFrame, comparison: Comparison, by: Sequence[str] = ()
) -> DataFrame:
    """Compare average daily trips between the two periods by service and zone segment, excluding days without trips."""
    group_keys = [*by, "service", "crz_segment"]
    return (
        _compare_windows(daily_df, comparison, group_keys)
        .filter("days_before + days_after > 0")
        .select(
            *group_keys,
            F.round(try_divide("trips_before", "days_before")).alias(
                "trips_per_day_before"
            ),
            F.round(try_divide("trips_after", "days_after")).alias(
                "trips_per_day_after"
            ),
            F.round("change", 1).alias("pct_change"),
            "days_before",
            "days_after",
        )
        .orderBy(*group_keys)
    )


def difference_in_differences(daily_df: DataFrame, comparison: Comparison) -> DataFrame:
    """Compute the demand change for trips touching the toll zone minus the change for other trips, per service.

    Seasonality and holidays affect both segments but the toll affects only one, so the difference estimates its effect.
    """
    zone_change = max_if("change", touches_zone())
    outside_change = max_if("change", ~touches_zone())
    # The inner round removes floating-point subtraction error, which could round an exact tie the wrong way.
    difference = F.round(F.round(zone_change - outside_change, 10), 1)
    return (
        _compare_windows(daily_df, comparison, ["service", "crz_segment"])
        .groupBy("service")
        .agg(
            F.round(zone_change, 1).alias("touches_zone_pct"),
            F.round(outside_change, 1).alias("outside_pct"),
            difference.alias("gap_pct_points"),
        )
        .orderBy("service")
    )


def weekly_zone_share(daily_df: DataFrame, comparison: Comparison) -> DataFrame:
    """Compute the weekly share of trips touching the toll zone and its deviation from the pre-toll baseline.

    Difference-in-differences assumes that both segments had parallel trends before the toll. Drift in the
    pre-toll weeks is evidence against that assumption; a step change in the toll's first week supports it.
    """
    is_zone_trip = touches_zone()
    is_before = comparison.before.contains("service_date")
    weekly_df = daily_df.groupBy(
        "service", trunc("service_date", "week").alias("week_start")
    ).agg(
        *summed("trips"),
        zeroifnull(sum_if("trips", is_zone_trip)).alias("touching_trips"),
        sum_if("trips", is_before).alias("trips_before"),
        zeroifnull(sum_if("trips", is_before & is_zone_trip)).alias("touching_before"),
    )
    service_window = Window.partitionBy("service")
    weekly_pct = percent("touching_trips", "trips")
    baseline_pct = percent(
        F.sum("touching_before").over(service_window),
        F.sum("trips_before").over(service_window),
    )
    return (
        weekly_df.withColumns(
            {
                "pct_touching": weekly_pct,
                "points_from_baseline": weekly_pct - baseline_pct,
            }
        )
        .drop("trips_before", "touching_before")
        .orderBy("service", "week_start")
    )


def by_weather(weather_demand_df: DataFrame) -> DataFrame:
    """Compute day counts and average daily trips by month, service and weather class."""
    return (
        weather_demand_df.groupBy(*WEATHER_GRAIN)
        .agg(*daily_trip_aggregates())
        .orderBy(*WEATHER_GRAIN)
    )


def compare_to_dry_days(weather_demand_df: DataFrame) -> DataFrame:
    """Compare demand in each non-dry weather class with dry days in the same month, to control for seasonality."""
    is_dry = col("weather_class") == "dry"
    month_window = Window.partitionBy("period", "service")
    pct_change = change_in_mean("dry_trips", "dry_days", "trips", "days")
    return (
        weather_demand_df.groupBy(*WEATHER_GRAIN)
        .agg(count_rows("days"), *summed("trips"))
        .withColumns(
            {
                "dry_days": sum_if("days", is_dry).over(month_window),
                "dry_trips": sum_if("trips", is_dry).over(month_window),
            }
        )
        .filter(~is_dry & isnotnull("dry_days"))
        .select(
            *WEATHER_GRAIN,
            "days",
            F.round(pct_change, 1).alias("pct_vs_dry_days_same_month"),
        )
        .orderBy(*WEATHER_GRAIN)
    )


def daily_trip_aggregates() -> list[Column]:
    """Return aggregate expressions over daily rows: the day count and mean trips, rounded to a whole number."""
    return [
        count_rows("days"),
        F.round(F.sum("trips") / count("*")).alias("trips_per_day"),
    ]


def _compare_windows(
    daily_df: DataFrame, comparison: Comparison, group_keys: Sequence[str]
) -> DataFrame:
    """Compute each group's trip and day counts per period, and the unrounded percent ``change`` in trips per day."""
    is_before = comparison.before.contains("service_date")
    is_after = comparison.after.contains("service_date")
    return (
        daily_df.groupBy(*group_keys, "service_date")
        .agg(*summed("trips"))
        .groupBy(*group_keys)
        .agg(
            sum_if("trips", is_before).alias("trips_before"),
            count_if(is_before).alias("days_before"),
            sum_if("trips", is_after).alias("trips_after"),
            count_if(is_after).alias("days_after"),
        )
        .withColumn(
            "change",
            change_in_mean("trips_before", "days_before", "trips_after", "days_after"),
        )
    )
