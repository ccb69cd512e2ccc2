"""Analysis and data profiling queries, each computed from the extract in ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from tollhouse.analysis import charts, deliveries, demand, fees, profiles, trips, waits
from tollhouse.governance.preview import READERS, read_governed_table
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import union_all
from tollhouse.plans.gold import fee_summary, per_trip_wait_histogram
from tollhouse.plans.trips import TRIP_RULES, has_valid_wait, standardize
from tollhouse.plans.views import Views
from tollhouse.session import map_concurrently
from tollhouse.sources.extract import Extract
from tollhouse.sources.services import RIDE_HAIL, SERVICES, STREET_HAIL, Service
from tollhouse.streaming.ingest import ingest_trips
from tollhouse.study import STUDY, DateRange


def demand_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre-toll and post-toll average daily trips by service and zone segment."""
    return demand.compare_before_after(
        Views(spark, data_dir).segment_days, STUDY.comparison
    )


def demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference-in-differences in demand between trips touching the toll zone and other trips."""
    return demand.difference_in_differences(
        Views(spark, data_dir).segment_days, STUDY.comparison
    )


def demand_gap_without_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``demand_gap`` with the two holiday weeks excluded from both periods."""
    return demand.difference_in_differences(
        Views(spark, data_dir).segment_days, STUDY.comparison_without_holidays
    )


def weekly_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly share of trips touching the toll zone with its pre-toll baseline."""
    return demand.weekly_zone_share(
        Views(spark, data_dir).segment_days, STUDY.comparison
    )


def zone_demand_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre-toll and post-toll average daily pickups for each zone, inside or outside the toll zone."""
    views = Views(spark, data_dir)
    return trips.change_by_zone(
        views.trips_within(STUDY.window), views.zones, views.crz_zones, STUDY.comparison
    )


def speed_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre-toll and post-toll average speed (mph) by zone segment and hour of day."""
    return trips.speed_by_hour(
        Views(spark, data_dir).partial_segments, STUDY.comparison
    )


def crz_zone_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones that make up the derived toll zone."""
    return trips.toll_zone_list(Views(spark, data_dir).crz_zones)


def fee_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of ride-hail trips charged the toll and their mean fee, per platform."""
    return fees.incidence(fee_summary(Views(spark, data_dir).ride_hail_totals))


def driver_share_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pre-toll and post-toll average fare, average driver pay and driver share."""
    return fees.driver_share_by_era(
        fee_summary(Views(spark, data_dir).ride_hail_totals)
    )


def wait_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait time percentiles per platform, zone segment and era."""
    return waits.percentiles_by_era(Views(spark, data_dir).wait_era)


def wait_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pre-toll and post-toll p90 wait times by hour of day for trips touching the toll zone."""
    return waits.p90_by_hour(Views(spark, data_dir).wait_era)


def negative_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride-hail trips excluded from the percentiles because of a negative wait time."""
    per_trip_df = per_trip_wait_histogram(
        Views(spark, data_dir).trips_within(STUDY.window)
    )
    return waits.count_excluded_trips(
        per_trip_df.withColumn(
            "negative_waits_excluded", when(~has_valid_wait(), 1).otherwise(0)
        )
    )


def wait_quantile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily histograms into weekly and monthly wait time percentiles."""
    histograms_df = waits.daily_histograms(Views(spark, data_dir).partial_segments)
    return waits.roll_up_percentiles(
        Lakehouse.temporary(spark).publish("summary_daily_waits", histograms_df)
    )


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average daily trips by month, service and weather class."""
    return demand.by_weather(Views(spark, data_dir).weather_demand)


def demand_vs_dry_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand on wet and snowy days with dry days in the same month."""
    return demand.compare_to_dry_days(Views(spark, data_dir).weather_demand)


def dashboard_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's line chart data: daily trips per service, zone segment and era."""
    return charts.daily_series(Views(spark, data_dir).segment_days)


def dashboard_driver_share(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Return the dashboard's driver share chart data for each reader, with access policies applied."""
    return charts.driver_share(
        read_governed_table(spark, data_dir, "gold_fee_summary", readers), by=["reader"]
    )


def dashboard_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's bar chart data: average daily trips by weather class for each month and service."""
    return charts.weather_bars(Views(spark, data_dir).weather_demand)


def profile_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files and reconcile each file's row count against the bronze table."""
    lakehouse = Lakehouse.temporary(spark, data_dir)

    def ingest_and_count(service: Service) -> DataFrame:
        ingest_trips(lakehouse, service, "run_1")
        return profiles.file_counts(
            lakehouse.extract.trips(service),
            lakehouse.read(service.bronze_table),
            service,
        )

    return union_all(map_concurrently(spark, ingest_and_count, SERVICES))


def profile_hvfhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of null and implausible values in raw ride-hail trips."""
    return profiles.anomaly_rates(
        Extract(spark, data_dir).trips(RIDE_HAIL), profiles.ANOMALY_CHECKS[RIDE_HAIL]
    )


def profile_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of refunds, zero distances, very short durations and missing values in raw street-hail trips."""
    return profiles.anomaly_rates(
        Extract(spark, data_dir).trips(STREET_HAIL),
        profiles.ANOMALY_CHECKS[STREET_HAIL],
    )


def profile_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw ride-hail trips per platform code, most frequent first."""
    return profiles.platform_codes(Extract(spark, data_dir).trips(RIDE_HAIL))


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of raw ride-hail trip duration and distance."""
    return profiles.tail_quantiles(Extract(spark, data_dir).trips(RIDE_HAIL))


def profile_out_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips whose pickup month differs from the month in their source file name."""
    extract = Extract(spark, data_dir)
    return union_all(
        profiles.out_of_period(extract.trips(service), service) for service in SERVICES
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate duplicates among raw ride-hail trips."""
    return deliveries.duplicate_candidates(
        standardize(Extract(spark, data_dir).trips(RIDE_HAIL), RIDE_HAIL)
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per file and service, as a quick check for redelivered data."""
    return deliveries.distinct_trip_estimates(Views(spark, data_dir).delivered)


def copy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with conflicting duplicates and sum the amounts that depend on which duplicate is kept."""
    return deliveries.duplicate_conflicts(Views(spark, data_dir).valid)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid rows by the lag from pickup month to file month."""
    return deliveries.late_arrival_counts(Views(spark, data_dir).valid)


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows and sum their fares per combination of failed rules."""
    return deliveries.quarantine_breakdown(
        TRIP_RULES.quarantine(Views(spark, data_dir).delivered)
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each platform's trips for every day of the study, flagging days far below the weekday baseline."""
    return deliveries.feed_gaps(Views(spark, data_dir).trips, STUDY.window)


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of revisions to weather readings between fetches."""
    return deliveries.weather_revisions(Views(spark, data_dir).observations)


def zone_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup zone and day over the full history."""
    return trips.count_by_zone_and_day(Views(spark, data_dir).trips)


def trips_with_zone(
    spark: SparkSession, data_dir: str, month: DateRange = STUDY.focus_month
) -> DataFrame:
    """Enrich one month's trips with the name, borough and service area of their pickup zone."""
    views = Views(spark, data_dir)
    return trips.with_pickup_zone(views.trips_within(month), views.zones)


def trips_with_zone_merge_join(
    spark: SparkSession, data_dir: str, month: DateRange = STUDY.focus_month
) -> DataFrame:
    """Compute ``trips_with_zone`` without a broadcast, using a salted sort-merge join to handle pickup zone skew."""
    views = Views(spark, data_dir)
    return trips.with_pickup_zone(
        views.trips_within(month), views.zones, broadcast=False
    )


def platform_trip_sequence(
    spark: SparkSession, data_dir: str, month: DateRange = STUDY.focus_month
) -> DataFrame:
    """Number one month's trips in pickup order within each platform."""
    return trips.add_platform_row_number(Views(spark, data_dir).trips_within(month))


def platform_day_sequence(
    spark: SparkSession, data_dir: str, month: DateRange = STUDY.focus_month
) -> DataFrame:
    """Number one month's trips in pickup order within each platform and day."""
    return trips.add_platform_day_row_number(Views(spark, data_dir).trips_within(month))


def platform_miles(
    spark: SparkSession, data_dir: str, month: DateRange = STUDY.focus_month
) -> DataFrame:
    """Compute one month's trip count and distance per platform, along with the total distance."""
    return trips.miles_by_platform(Views(spark, data_dir).trips_within(month))
