"""Transformations for the gold tables.

Trips are scanned for only two base aggregates: additive daily totals and an hourly wait time histogram. Every
gold table is a rollup of one of them. Both scale with the date range rather than with the number of trips,
and both can be refreshed incrementally by day.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    grouping,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tollhouse.functions import count_rows, money_ratio, share, sum_if, summed
from tollhouse.operators.quantiles import quantile, with_ranks
from tollhouse.plans.trips import (
    PLATFORM_NAME_SQL,
    day_labels,
    has_valid_wait,
    is_charged,
    is_ride_hail,
)
from tollhouse.plans.zones import touches_zone
from tollhouse.study import STUDY, Study

DAY_COLUMNS = ["service_date", "period", "fee_era"]
PLATFORM_SEGMENT_COLUMNS = ["platform_code", "platform", "crz_segment"]

# Only sums and counts, so they can be summed to any coarser grain. Averages are computed last.
TOTAL_AGGREGATES = [
    "count(*) AS trips",
    "count(passenger_fare) AS trips_with_fare",
    "sum(passenger_fare) AS total_passenger_fare",
    "count(tips) AS trips_with_tips",
    "sum(tips) AS total_tips",
    "sum(driver_pay) AS total_driver_pay",
    "count(*) FILTER (WHERE charged) AS trips_with_fee",
    "sum(cbd_congestion_fee) FILTER (WHERE charged) AS total_fee_charged",
    "sum(cbd_congestion_fee) AS total_cbd_fee",
    "count(*) FILTER (WHERE valid_wait) AS trips_with_valid_wait",
    "sum(wait_min) FILTER (WHERE valid_wait) AS total_valid_wait",
]


def daily_totals(segments: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute the additive ``TOTAL_AGGREGATES`` per day, service, platform and zone segment."""
    flagged = segments.withColumns(
        {"charged": is_charged(), "valid_wait": has_valid_wait()}
    )
    return _aggregate_daily(
        flagged, ["platform_code", "crz_segment"], study, *map(expr, TOTAL_AGGREGATES)
    )


def daily_trips(
    trips: DataFrame, study: Study = STUDY, by: Sequence[str] = ()
) -> DataFrame:
    """Count trips per day, service and any additional ``by`` columns."""
    return _aggregate_daily(trips, by, study, count_rows("trips"))


def segment_days(route_counts: DataFrame, study: Study = STUDY) -> DataFrame:
    """Sum pre-aggregated ``trips`` counts per day, service and zone segment."""
    return _aggregate_daily(route_counts, ["crz_segment"], study, *summed("trips"))


def wait_histogram(segments: DataFrame, study: Study = STUDY) -> DataFrame:
    """Count ride-hail trips per day, hour, platform, zone segment and wait time. Waits have one-second resolution."""
    grain = ["pickup_hour", "platform_code", "crz_segment", "wait_min"]
    return daily_trips(segments.filter(is_ride_hail()), study, by=grain)


def per_trip_wait_histogram(segments: DataFrame) -> DataFrame:
    """Return one histogram row per ride-hail trip, so ``wait_era`` can skip the daily aggregation."""
    return segments.filter(is_ride_hail()).withColumn("trips", lit(1))


def _aggregate_daily(
    trips: DataFrame, by: Sequence[str], study: Study, *measures: Column
) -> DataFrame:
    """Aggregate per day, service and ``by``. Labels are added afterwards, which keeps them out of the hash key."""
    labels = day_labels(col("service_date"), study)
    if "platform_code" in by:
        labels["platform"] = expr(PLATFORM_NAME_SQL)
    return (
        trips.groupBy(expr("pickup_date AS service_date"), "service", *by)
        .agg(*measures)
        .withColumns(labels)
    )


def platform_daily(totals: DataFrame) -> DataFrame:
    """Return daily ride-hail trips, fares, wait times and driver pay by platform and zone segment."""
    return totals.filter(is_ride_hail()).select(
        "service_date",
        *PLATFORM_SEGMENT_COLUMNS,
        "fee_era",
        "trips",
        _avg_passenger_fare(),
        try_divide("total_valid_wait", "trips_with_valid_wait").alias("avg_wait_min"),
        "total_driver_pay",
        _avg_driver_share(),
    )


def daily_segment(totals: DataFrame) -> DataFrame:
    """Return daily trips, fares, tips, driver pay and toll fees by service, platform and zone segment."""
    return totals.select(
        *DAY_COLUMNS,
        "service",
        *PLATFORM_SEGMENT_COLUMNS,
        "trips",
        "total_passenger_fare",
        try_divide("total_tips", "trips_with_tips").alias("avg_tips"),
        _avg_passenger_fare(),
        "total_driver_pay",
        "trips_with_fee",
        "total_cbd_fee",
    )


def fee_summary(totals: DataFrame) -> DataFrame:
    """Summarize toll incidence, fares and driver share by month and era. The toll's first month spans both eras."""
    grain = ["period", "fee_era", "service", *PLATFORM_SEGMENT_COLUMNS]
    monthly_totals = totals.groupBy(*grain).agg(
        *summed("trips", "trips_with_fee", "total_fee_charged", "total_cbd_fee"),
        *summed("trips_with_fare", "total_passenger_fare", "total_driver_pay"),
    )
    return monthly_totals.select(
        *grain,
        "trips",
        "trips_with_fee",
        share("trips_with_fee", "trips").alias("share_with_fee"),
        "total_cbd_fee",
        try_divide("total_fee_charged", "trips_with_fee").alias("avg_fee_when_charged"),
        "total_passenger_fare",
        _avg_passenger_fare(),
        "total_driver_pay",
        _avg_driver_share(),
    )


def _avg_passenger_fare() -> Column:
    return try_divide("total_passenger_fare", "trips_with_fare").alias(
        "avg_passenger_fare"
    )


def _avg_driver_share() -> Column:
    return money_ratio("total_driver_pay", "total_passenger_fare").alias(
        "avg_driver_share"
    )


def wait_times(histogram: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile wait time per day, hour, platform and zone segment."""
    return wait_percentiles(
        histogram, ["service_date", "pickup_hour", "fee_era", *PLATFORM_SEGMENT_COLUMNS]
    )


def wait_era(histogram: DataFrame) -> DataFrame:
    """Compute wait time percentiles per era, by hour and across all hours, each from its own distribution."""
    all_hours_grain = ["fee_era", *PLATFORM_SEGMENT_COLUMNS, "wait_min"]
    hourly_grain = [*all_hours_grain, "pickup_hour"]
    hour_scope = when(grouping("pickup_hour") == 0, "by_hour").otherwise("all_hours")
    # The grouping sets double the row count, so pre-aggregate to the hourly grain.
    era_histogram = (
        histogram.groupBy(*hourly_grain)
        .agg(*summed("trips"))
        .groupingSets([hourly_grain, all_hours_grain], *hourly_grain)
        .agg(*summed("trips"), hour_scope.alias("hour_scope"))
    )
    return wait_percentiles(
        era_histogram,
        ["fee_era", "hour_scope", "pickup_hour", *PLATFORM_SEGMENT_COLUMNS],
    )


def wait_percentiles(histogram: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Compute exact percentiles of valid wait times. Negative waits are excluded and counted separately."""
    is_valid = has_valid_wait()
    return (
        with_ranks(
            histogram,
            grain,
            "wait_min",
            weight=when(is_valid, col("trips")).otherwise(0),
        )
        .groupBy(*grain)
        .agg(
            *summed("trips"),
            F.max("n_values").alias("trips_with_valid_wait"),
            zeroifnull(sum_if("trips", ~is_valid)).alias("negative_waits_excluded"),
            quantile("wait_min", Decimal("0.5")).alias("p50_wait_min"),
            quantile("wait_min", Decimal("0.9")).alias("p90_wait_min"),
        )
    )


def weather_demand(
    daily_counts: DataFrame, weather: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Join daily trip counts per service with the study station's weather."""
    per_service = daily_counts.groupBy(*DAY_COLUMNS, "service").agg(*summed("trips"))
    return with_weather(per_service, "service_date", weather, study)


def with_weather(
    df: DataFrame, date_col: str, weather: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Join the study station's readings on ``date_col`` and add ``weather_class``. Unmatched rows are kept."""
    readings = (
        weather.filter(
            (col("station_id") == study.weather_station)
            & study.window.contains("obs_date")
        )
        .select("obs_date", "prcp", "snow", "tmax", "tmin")
        .toDF(date_col, "prcp_mm", "snow_mm", "tmax_c", "tmin_c")
    )
    is_wet = col("prcp_mm") >= study.wet_day_mm
    weather_class = (
        when(col("snow_mm") > 0, "snow")
        .when(is_wet, "wet")
        .when(~is_wet, "dry")
        .otherwise("no_data")
    )
    # Safe to broadcast: a single station has at most one row per day of the study.
    return df.join(broadcast(readings), date_col, "left").withColumn(
        "weather_class", weather_class
    )


def restated_days(
    daily_before: DataFrame,
    zones_before: DataFrame,
    daily_after: DataFrame,
    zones_after: DataFrame,
) -> DataFrame:
    """Compare two versions of the daily table to show the effect of late-arriving files and an updated toll zone."""
    versions = daily_before.withColumn("is_new", lit(False)).union(
        daily_after.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    return (
        versions.groupBy("service_date", "service")
        .agg(
            sum_if("trips", ~is_new).alias("trips_before"),
            sum_if("trips", is_new).alias("trips_after"),
            sum_if("trips", ~is_new & touches_zone()).alias("touching_before"),
            sum_if("trips", is_new & touches_zone()).alias("touching_after"),
        )
        .filter(isnotnull("trips_after"))
        .fillna(0)
        .withColumn("zones_before", zones_before.agg(count_if("in_crz")).scalar())
        .withColumn("zones_after", zones_after.agg(count_if("in_crz")).scalar())
    )


def revised_weather(demand_before: DataFrame, demand_after: DataFrame) -> DataFrame:
    """Compare two versions of the weather demand table to show which days a new fetch reclassified."""
    join_keys = ["service_date", "service"]
    weather_cols = ["prcp_mm", "snow_mm", "weather_class"]
    before = demand_before.select(*join_keys, "trips", *weather_cols).toDF(
        *join_keys, "trips", "prcp_before", "snow_before", "class_before"
    )
    after = demand_after.select(*join_keys, *weather_cols).toDF(
        *join_keys, "prcp_after", "snow_after", "class_after"
    )
    return before.join(after, join_keys).withColumn(
        "class_changed", col("class_before") != col("class_after")
    )
