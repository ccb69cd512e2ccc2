"""Test conforming, deduplicating and segmenting trips against hand-computed results."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import sorted_rows
from tests.made_up import (
    AIRPORT,
    HARBOUR,
    MIDTOWN,
    UPTOWN,
    ZONES,
    make_cab_trip,
    make_df,
    make_ride,
    make_rides,
)
from tollhouse import STUDY
from tollhouse.analysis.deliveries import feed_gaps
from tollhouse.operators.joins import MAX_BROADCAST_ROWS
from tollhouse.plans import gold
from tollhouse.plans.trips import TRIP_RULES, conform, deduplicate, delivery_counts
from tollhouse.plans.zones import derive_toll_zone, segment_trips
from tollhouse.sources.services import RIDE_HAIL, STREET_HAIL
from tollhouse.study import DateRange


@pytest.fixture
def conformed(spark):
    return lambda rows, study=STUDY: conform(
        make_df(spark, "hvfhv_trips", rows), RIDE_HAIL, study
    )


@pytest.fixture
def zones(spark):
    return make_df(
        spark, "zone_id bigint, borough string, zone string, service_zone string", ZONES
    )


def test_street_hail_duration_is_derived_from_timestamps(spark):
    trip = conform(
        make_df(spark, "yellow_trips", [make_cab_trip("2025-03-09 02:30")]), STREET_HAIL
    ).first()
    assert (trip.platform_code, trip.platform, trip.trip_time_s) == (
        "YELLOW",
        "Yellow taxi",
        600,
    )
    assert (trip.pickup_date, trip.pickup_hour, trip.period) == (
        date(2025, 3, 9),
        2,
        "2025-03",
    )
    assert (trip.request_ts, trip.wait_min, trip.driver_pay) == (None, None, None)


def test_conform_handles_missing_toll_column_and_zone_column_schema_drift(spark):
    raw = make_df(spark, "hvfhv_trips", [make_ride()]).drop("cbd_congestion_fee")
    trips = conform(
        raw.withColumn("PULocationID", col("pulocationid").cast("int")), RIDE_HAIL
    )
    assert sorted_rows(trips, "pu_zone_id", "cbd_congestion_fee") == [(MIDTOWN, 0.0)]
    assert ("pu_zone_id", "bigint") in trips.dtypes


def test_toll_era_starts_at_midnight_on_configured_date(conformed):
    rows = [
        make_ride("2025-01-04 23:59:59.999"),
        make_ride("2025-01-05"),
        make_ride(pickup_datetime=None),
    ]
    assert [trip.fee_era for trip in conformed(rows).collect()] == [
        "pre_toll",
        "toll",
        "pre_toll",
    ]
    assert set(
        sorted_rows(
            conformed(rows, replace(STUDY, toll_start=date(2025, 1, 6))), "fee_era"
        )
    ) == {"pre_toll"}


@pytest.mark.parametrize("step", [1, -1])
def test_deduplicate_keeps_same_full_record_regardless_of_input_order(conformed, step):
    duplicates = [
        make_ride(source_file="A", trip_time=5),
        make_ride(source_file="B", request_datetime=None, tips=0.0),
        make_ride(source_file="B", tips=None, driver_pay=1.0),
        make_ride(source_file="B", tips=3.0, driver_pay=None),
        make_ride(source_file="B", tips=3.0, driver_pay=9.0),
        make_ride(source_file="B", tips=4.0, driver_pay=2.0),
        make_ride(source_file="a", tips=0.0),
    ]
    deduplicated = deduplicate(TRIP_RULES.clean(conformed(duplicates[::step])))
    assert sorted_rows(
        deduplicated, "source_file", "tips", "driver_pay", "wait_min"
    ) == [("B", 3.0, 9.0, 4.0)]


def test_trips_with_nulls_in_different_columns_stay_distinct_despite_hash_collision(
    conformed,
):
    trips = conformed(
        [
            make_ride(pulocationid=None, dolocationid=5),
            make_ride(pulocationid=5, dolocationid=None),
        ]
        * 2
    )
    assert sorted_rows(delivery_counts(trips), "copies") == [4]
    assert sorted_rows(deduplicate(trips), "pu_zone_id", "do_zone_id") == [
        (5, None),
        (None, 5),
    ]


def test_tolled_zone_requires_200_pickups_with_90_percent_charged(conformed, zones):
    def make_pickups(zone: int, num_charged: int, num_refunded: int) -> list[dict]:
        refunded = make_rides(
            "2025-02-28", num_refunded, pulocationid=zone, cbd_congestion_fee=-1.5
        )
        return (
            make_rides("2025-01-06", num_charged, pulocationid=zone)
            + refunded
            + make_rides("2025-01-05", 9, pulocationid=zone)
        )

    trips = conformed(
        make_pickups(MIDTOWN, 180, 20)
        + make_pickups(HARBOUR, 199, 0)
        + make_pickups(UPTOWN, 179, 21)
    )
    assert sorted_rows(
        derive_toll_zone(trips, zones), "zone_id", "pickups_2025", "fee_share", "in_crz"
    ) == [
        (HARBOUR, 199, Decimal(1), False),
        (UPTOWN, 200, Decimal("0.895"), False),
        (MIDTOWN, 200, Decimal("0.9"), True),
    ]


@pytest.mark.parametrize("listed_zones", [265, MAX_BROADCAST_ROWS + 1])
def test_trip_in_study_window_touches_zone_if_pickup_or_dropoff_is_tolled(
    spark, conformed, listed_zones
):
    zones = spark.range(listed_zones).toDF("zone_id")
    crz_zones = make_df(
        spark, "zone_id bigint, in_crz boolean", [(MIDTOWN, True), (AIRPORT, False)]
    )
    zone_pairs = [
        (AIRPORT, MIDTOWN),
        (AIRPORT, None),
        (MIDTOWN, MIDTOWN),
        (MIDTOWN, None),
    ]
    rows = [
        make_ride("2024-11-01", pulocationid=pickup, dolocationid=dropoff)
        for pickup, dropoff in zone_pairs
    ]
    segments = segment_trips(
        conformed([*rows, make_ride("2024-10-31 23:59")]), crz_zones, zones
    )
    assert sorted_rows(segments, "pu_zone_id", "do_zone_id", "crz_segment") == [
        (AIRPORT, MIDTOWN, "touches_zone"),
        (AIRPORT, None, "outside"),
        (MIDTOWN, MIDTOWN, "touches_zone"),
        (MIDTOWN, None, "touches_zone"),
    ]


def test_era_percentiles_use_all_waits_not_hourly_percentiles(conformed):
    def ride_with_wait(hour: int, wait_min: int) -> dict:
        return make_ride(
            datetime(2025, 1, 15, hour, 30),
            request_datetime=datetime(2025, 1, 15, hour, 30 - wait_min),
        )

    rows = [
        ride_with_wait(8, 1),
        ride_with_wait(8, 2),
        ride_with_wait(8, 3),
        ride_with_wait(9, 30),
        ride_with_wait(10, -1),
        make_ride(request_datetime=None),
    ]
    era_stats = gold.wait_era(
        gold.wait_histogram(conformed(rows).withColumn("crz_segment", lit("outside")))
    )
    metric_columns = [
        "trips",
        "trips_with_valid_wait",
        "negative_waits_excluded",
        "p50_wait_min",
        "p90_wait_min",
    ]
    assert sorted_rows(era_stats, "pickup_hour", *metric_columns) == [
        (8, 4, 3, 0, 2.0, 3.0),
        (9, 1, 1, 0, 30.0, 30.0),
        (10, 1, 0, 1, None, None),
        (None, 6, 4, 1, 2.0, 30.0),
    ]


def test_missing_and_low_volume_days_are_flagged_as_gaps(conformed):
    wednesday_counts = {
        "2025-01-01": 10,
        "2025-01-08": 4,
        "2025-01-22": 10,
        "2025-01-29": 11,
    }
    trips = conformed(
        [
            trip
            for day, count in wednesday_counts.items()
            for trip in make_rides(day, count)
        ]
    )
    gaps = feed_gaps(trips, DateRange(date(2025, 1, 1), date(2025, 1, 31))).filter(
        "is_gap"
    )
    assert sorted_rows(gaps, "service_date", "trips") == [
        (date(2025, 1, 8), 4),
        (date(2025, 1, 15), 0),
    ]
