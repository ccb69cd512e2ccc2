"""Lakehouse tables as lazy views over an extract, for queries that don't need persisted tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollhouse.functions import count_rows
from tollhouse.operators.layout import repartition_to_cores
from tollhouse.plans import gold, weather
from tollhouse.plans.trips import (
    TRIP_RULES,
    deduplicate,
    is_ride_hail,
    standardize_all,
    with_derived_columns,
)
from tollhouse.plans.zones import derive_toll_zone, segment_trips
from tollhouse.sources.extract import Extract
from tollhouse.sources.scratch import materialize
from tollhouse.study import STUDY, DateRange, Study

# Trip columns required by the toll zone derivation and the gold tables.
GOLD_INPUT_COLUMNS = [
    "service",
    "platform_code",
    "pickup_date",
    "pickup_hour",
    "pu_zone_id",
    "do_zone_id",
    "passenger_fare",
    "tips",
    "driver_pay",
    "cbd_congestion_fee",
    "wait_min",
]


class Views:
    """Lazy views built from the same plans that the jobs persist, so Spark reads only what a query needs."""

    def __init__(
        self, spark: SparkSession, data_dir: str, study: Study = STUDY
    ) -> None:
        self.extract = Extract(spark, data_dir)
        self.study = study

    @cached_property
    def delivered(self) -> DataFrame:
        """Standardized rows from both services, before validation."""
        return standardize_all(self.extract.trips)

    @cached_property
    def conformed(self) -> DataFrame:
        return with_derived_columns(self.delivered, self.study)

    @cached_property
    def valid(self) -> DataFrame:
        """Delivered rows that pass every drop rule, before deduplication."""
        return TRIP_RULES.passing(self.delivered)

    @cached_property
    def trips(self) -> DataFrame:
        """Valid, deduplicated trips."""
        return deduplicate(self.valid, self.study)

    def trips_within(self, date_range: DateRange) -> DataFrame:
        return self.trips.filter(date_range.contains("pickup_date"))

    @cached_property
    def zones(self) -> DataFrame:
        return self.extract.read("zone_lookup").toDF(
            "zone_id", "borough", "zone", "service_zone"
        )

    @cached_property
    def crz_zones(self) -> DataFrame:
        return derive_toll_zone(
            self.trips_within(self.study.zone_window), self.zones, self.study
        )

    @cached_property
    def segments(self) -> DataFrame:
        """Study trips with their zone segment. Shares one scan and one shuffle with the toll zone derivation."""
        return self._with_own_toll_zone(self.trips_within(self.study.window))

    def stored_segments(self) -> DataFrame:
        """Return the ``segments`` columns that gold needs, materializing deduplicated trips for reuse across jobs."""
        return self._with_own_toll_zone(
            materialize(
                self.trips_within(self.study.window).select(*GOLD_INPUT_COLUMNS)
            )
        )

    @cached_property
    def partial_segments(self) -> DataFrame:
        """The same rows as ``segments``, for queries that filter them or select only key columns.

        Their shuffle lacks data needed to derive the toll zone, so that uses a separate scan of the zone window.
        """
        return segment_trips(self.trips, self.crz_zones, self.zones, self.study)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return gold.daily_totals(self.segments, self.study)

    @cached_property
    def ride_hail_totals(self) -> DataFrame:
        return gold.daily_totals(
            self.partial_segments.filter(is_ride_hail()), self.study
        )

    @cached_property
    def segment_days(self) -> DataFrame:
        """Trip counts per day, service and zone segment. Shares one daily route aggregation with the toll zone."""
        route_key = [
            "service",
            "pickup_date",
            "pu_zone_id",
            "do_zone_id",
            "cbd_congestion_fee",
        ]
        route_counts_df = (
            self.trips_within(self.study.window)
            .groupBy(route_key)
            .agg(count_rows("trips"))
        )
        return gold.segment_days(
            self._with_own_toll_zone(route_counts_df, weight="trips"), self.study
        )

    @cached_property
    def service_days(self) -> DataFrame:
        """Trip counts per day and service, computed without deriving the toll zone."""
        return gold.daily_trips(self.trips_within(self.study.window), self.study)

    @cached_property
    def wait_era(self) -> DataFrame:
        return gold.wait_era(gold.per_trip_wait_histogram(self.partial_segments))

    @cached_property
    def observations(self) -> DataFrame:
        return weather.observations(
            repartition_to_cores(self.extract.read("weather_docs"))
        )

    @cached_property
    def station_weather(self) -> DataFrame:
        """Daily weather for the study station. Documents are prefiltered by station before parsing."""
        station_id = self.study.weather_station
        documents = repartition_to_cores(
            weather.prefilter_by_station(self.extract.read("weather_docs"), station_id)
        )
        return weather.daily_weather(
            weather.observations(documents).filter(col("station_id") == station_id)
        )

    @cached_property
    def weather_demand(self) -> DataFrame:
        return gold.weather_demand(self.service_days, self.station_weather, self.study)

    def _with_own_toll_zone(
        self, trips_df: DataFrame, weight: str | None = None
    ) -> DataFrame:
        return segment_trips(
            trips_df,
            derive_toll_zone(trips_df, self.zones, self.study, weight),
            self.zones,
            self.study,
        )
