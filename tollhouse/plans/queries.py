"""Queries that compute the silver and gold tables from the extract in ``data_dir``.

Tables that the lakehouse persists are written to a temporary lakehouse, then read back and returned.
"""

from pyspark.sql import DataFrame, SparkSession

from tollhouse.lakehouse import Lakehouse
from tollhouse.plans import (
    fallback_weather,
    gold,
    reconciliation,
    releases,
    trips,
    weather,
    zones,
)
from tollhouse.plans.views import Views
from tollhouse.sources.extract import Extract

PICKUP_THRESHOLDS = (1, 50, 200, 1000)


def _publish_temp_table(name: str, rows: DataFrame) -> DataFrame:
    return Lakehouse.temporary(rows.sparkSession).publish(name, rows)


def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all delivered rows of both services to one schema, adding date, hour, month, toll era and wait time."""
    return Views(spark, data_dir).conformed


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each file that pass and fail each data quality rule."""
    return trips.TRIP_RULES.metrics(
        Views(spark, data_dir).delivered, by=["service", "source_file"]
    )


def trip_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash and delivery count of each business key."""
    return trips.delivery_counts(Views(spark, data_dir).delivered)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated trips, clustered by pickup date and zone."""
    return _publish_temp_table("silver_trips", Views(spark, data_dir).trips)


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip in the study period as touching the toll zone or outside it."""
    return Views(spark, data_dir).segments


def trip_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows by processing outcome."""
    views = Views(spark, data_dir)
    return trips.row_accounting(views.delivered, views.trips)


def gold_crz_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fee incidence per pickup zone and flag the zones that make up the toll zone."""
    return _publish_temp_table("gold_crz_zones", Views(spark, data_dir).crz_zones)


def crz_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the toll zone and its coverage vary with the minimum pickup threshold."""
    return zones.threshold_sensitivity(
        Views(spark, data_dir).trips, gold_crz_zones(spark, data_dir), PICKUP_THRESHOLDS
    )


def gold_platform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ride-hail trips, fares, wait times and driver pay by platform and zone segment."""
    return _publish_temp_table(
        "gold_platform_daily",
        gold.platform_daily(Views(spark, data_dir).ride_hail_totals),
    )


def gold_daily_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips, fares, tips, driver pay and fees by service, platform and zone segment."""
    return _publish_temp_table(
        "gold_daily_segment", gold.daily_segment(Views(spark, data_dir).daily_totals)
    )


def gold_fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize toll incidence, fares and driver share by month, era, platform and zone segment."""
    return _publish_temp_table(
        "gold_fee_summary", gold.fee_summary(Views(spark, data_dir).daily_totals)
    )


def gold_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile ride-hail wait time per day, hour, platform and zone segment."""
    return _publish_temp_table(
        "gold_wait_times",
        gold.wait_times(gold.wait_histogram(Views(spark, data_dir).partial_segments)),
    )


def gold_wait_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride-hail wait time percentiles per era, by hour and across all hours."""
    return _publish_temp_table("gold_wait_era", Views(spark, data_dir).wait_era)


def gold_weather_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily trip counts per service with that day's weather and weather class."""
    return _publish_temp_table(
        "gold_weather_demand", Views(spark, data_dir).weather_demand
    )


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per observation in the weather documents."""
    return Views(spark, data_dir).observations


def silver_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather row per station and day, using the latest fetch of each reading."""
    return _publish_temp_table(
        "silver_weather_daily",
        weather.daily_weather(Views(spark, data_dir).observations),
    )


def rescue_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fallback source's records, preserving unparseable values in ``rescued_data``."""
    return fallback_weather.cast_records(Extract(spark, data_dir).read("weather_wide"))


def unpivot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the fallback source's records to one observation per station, day and element."""
    return fallback_weather.unpivot(Extract(spark, data_dir).read("weather_wide"))


def year_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather backfill windows per station and calendar year, with their coverage."""
    return fallback_weather.backfill_windows(
        Extract(spark, data_dir).read("weather_wide")
    )


def periods_to_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that the next build would process, with the reason for each."""
    views = Views(spark, data_dir)
    manifest = views.extract.read("file_manifest")
    new_files = reconciliation.unregistered_files(views.extract.trips, manifest)
    return reconciliation.pending_periods(
        new_files, manifest, views.extract.read("reconciliation_log")
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate for every run in the reconciliation log or release log."""
    views = Views(spark, data_dir)
    read = views.extract.read
    return reconciliation.gate(
        read("release_log"), read("reconciliation_log"), views.crz_zones
    ).drop("misplaced_zones")


def release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that were certified without passing the gate, certified repeatedly, or passed but never certified."""
    read = Extract(spark, data_dir).read
    return releases.audit_releases(read("reconciliation_log"), read("release_log"))
