"""Aggregate gold tables into datasets for the dashboard charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from tollhouse.analysis.demand import daily_trip_aggregates
from tollhouse.analysis.fees import overall_driver_share
from tollhouse.analysis.waits import era_label
from tollhouse.functions import summed
from tollhouse.plans.trips import is_ride_hail, is_toll_era
from tollhouse.study import STUDY, Study


def daily_series(
    daily_df: DataFrame, study: Study = STUDY, by: Sequence[str] = ()
) -> DataFrame:
    """Sum trips per service and day, with separate pre-toll and post-toll series for each zone segment."""
    start_label = f"{study.toll_start.day} {study.toll_start:%b}"
    era_suffix = when(is_toll_era(), f" - from {start_label} (toll)").otherwise(
        f" - before {start_label}"
    )
    series = concat("crz_segment", era_suffix).alias("series")
    return daily_df.groupBy(*by, "service", "service_date", series).agg(
        *summed("trips")
    )


def driver_share(fee_summary_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the pre-toll and post-toll driver share of fares for each platform and zone segment."""
    bar_label = concat("platform", lit(" - "), "crz_segment").alias("platform_segment")
    return (
        fee_summary_df.filter(is_ride_hail())
        .groupBy(*by, bar_label, era_label().alias("era"))
        .agg(overall_driver_share())
    )


def weather_bars(weather_demand_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute average daily trips for each month, service and known weather class."""
    return (
        weather_demand_df.filter(col("weather_class") != "no_data")
        .groupBy(
            *by,
            concat_ws(" ", "period", "service").alias("month_service"),
            "weather_class",
        )
        .agg(*daily_trip_aggregates())
    )
