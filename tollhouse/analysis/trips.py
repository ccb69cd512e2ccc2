"""Analyses that use trip-level and zone-level data rather than gold aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit

from tollhouse.functions import change_in_mean, count_rows, sum_if
from tollhouse.operators.joins import choose_join_strategy, salted_join
from tollhouse.operators.ranking import number_rows
from tollhouse.plans.trips import TRIP_KEY
from tollhouse.study import Comparison

# Sort by all remaining trip key columns to break ties within a platform.
PICKUP_ORDER = [
    "pickup_ts",
    "dropoff_ts",
    "pu_zone_id",
    "do_zone_id",
    "trip_miles",
    "passenger_fare",
    "service",
]


def count_by_zone_and_day(trips_df: DataFrame) -> DataFrame:
    """Count trips per pickup zone and day."""
    return trips_df.groupBy("pu_zone_id", "pickup_date").agg(count_rows("trips"))


def with_pickup_zone(
    trips_df: DataFrame, zones_df: DataFrame, broadcast: bool = True
) -> DataFrame:
    """Inner join trips to the zone lookup on pickup zone. Use a salted sort-merge join if ``broadcast`` is False."""
    trip_keys_df = trips_df.select(*TRIP_KEY, "pickup_date")
    join_fn = choose_join_strategy(zones_df) if broadcast else salted_join
    joined_df = join_fn(
        trip_keys_df,
        zones_df.withColumnRenamed("zone_id", "pu_zone_id"),
        "pu_zone_id",
        "inner",
    )
    return joined_df.select(*trip_keys_df.columns, "borough", "zone", "service_zone")


def add_platform_row_number(trips_df: DataFrame) -> DataFrame:
    """Number trips in pickup order within each platform, handling the skew from one platform having most trips."""
    return number_rows(
        trips_df.select(*TRIP_KEY), ["platform_code"], PICKUP_ORDER, "rn"
    )


def add_platform_day_row_number(trips_df: DataFrame) -> DataFrame:
    """Number trips in pickup order within each platform and day."""
    return number_rows(
        trips_df.select(*TRIP_KEY, "pickup_date"),
        ["pickup_date", "platform_code"],
        PICKUP_ORDER,
        "rn",
    )


def miles_by_platform(trips_df: DataFrame) -> DataFrame:
    """Compute trip count and distance per platform, adding the total across all platforms as ``month_miles``."""
    per_platform_df = trips_df.groupBy("platform_code").agg(
        count_rows("trips"),
        avg("trip_miles").alias("avg_miles"),
        F.sum("trip_miles").alias("total_miles"),
    )
    # An unpartitioned window is safe here because there is only one row per platform.
    return per_platform_df.withColumn(
        "month_miles", F.sum("total_miles").over(Window.partitionBy())
    )


def change_by_zone(
    trips_df: DataFrame,
    zones_df: DataFrame,
    crz_zones_df: DataFrame,
    comparison: Comparison,
) -> DataFrame:
    """Compare average daily pickups per known zone between periods, to map shifts such as spillover at the toll boundary.

    Many zones have days without pickups, so the average uses every calendar day in each period.
    """
    before = comparison.before
    after = comparison.after
    days_before = lit(len(before.days()))
    days_after = lit(len(after.days()))
    pickups_df = trips_df.groupBy(col("pu_zone_id").alias("zone_id")).agg(
        count_if(before.contains("pickup_date")).alias("before"),
        count_if(after.contains("pickup_date")).alias("after"),
    )
    return (
        pickups_df.filter("before + after > 0")
        .join(zones_df, "zone_id")
        .join(crz_zones_df.select("zone_id", "in_crz"), "zone_id", "left")
        .fillna(False, "in_crz")
        .select(
            "zone_id",
            "zone",
            "borough",
            "in_crz",
            (col("before") / days_before).alias("pickups_per_day_before"),
            (col("after") / days_after).alias("pickups_per_day_after"),
            change_in_mean("before", days_before, "after", days_after).alias(
                "pct_change"
            ),
        )
    )


def speed_by_hour(segments_df: DataFrame, comparison: Comparison) -> DataFrame:
    """Compare average speed (mph) between the two periods by zone segment and hour of day.

    Speed is total distance divided by total time, so short trips can't dominate it. Zero-distance trips are excluded.
    """
    periods = {"before": comparison.before, "after": comparison.after}
    sum_exprs = [
        sum_if(metric_col, date_range.contains("pickup_date")).alias(f"{unit}_{period}")
        for period, date_range in periods.items()
        for unit, metric_col in (("miles", "trip_miles"), ("seconds", "trip_time_s"))
    ]
    return (
        segments_df.filter("trip_miles > 0")
        .groupBy("crz_segment", "pickup_hour")
        .agg(*sum_exprs)
        .select(
            "crz_segment",
            "pickup_hour",
            *[
                expr(f"3600 * miles_{period} / seconds_{period} AS mph_{period}")
                for period in periods
            ],
            change_in_mean(
                "miles_before", "seconds_before", "miles_after", "seconds_after"
            ).alias("pct_change"),
        )
    )


def toll_zone_list(crz_zones_df: DataFrame) -> DataFrame:
    """List the zones that make up the toll zone, sorted by name for manual validation against a map."""
    toll_zones_df = crz_zones_df.filter("in_crz").drop("in_crz")
    return toll_zones_df.withColumn(
        "fee_share", col("fee_share").cast("decimal(5, 3)")
    ).orderBy("zone", "zone_id")
