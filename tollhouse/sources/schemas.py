"""Schemas for inputs, conformed trips and operational tables, plus schema evolution rules."""

from pyspark.sql.types import StructType

INPUT_SCHEMAS = {
    "hvfhv_trips": """
        hvfhs_license_num string, dispatching_base_num string, originating_base_num string,
        request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz,
        pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        pulocationid bigint, dolocationid bigint, trip_miles double, trip_time bigint,
        base_passenger_fare double, tolls double, bcf double, sales_tax double, congestion_surcharge double,
        airport_fee double, tips double, driver_pay double,
        shared_request_flag string, shared_match_flag string, wav_request_flag string,
        cbd_congestion_fee double, source_file string""",
    "yellow_trips": """
        vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count bigint, trip_distance double, store_and_fwd_flag string,
        pulocationid bigint, dolocationid bigint, payment_type bigint,
        fare_amount double, extra double, tip_amount double, tolls_amount double, total_amount double,
        congestion_surcharge double, airport_fee double, cbd_congestion_fee double, source_file string""",
    "zone_lookup": "locationid bigint, borough string, zone_name string, service_zone string",
    "weather_docs": "source_file string, doc_text string",
    "weather_wide": "station string, obs_date string, prcp string, snow string, tmax string, tmin string",
    "entitlement_changes": """
        change_id bigint, changed_at timestamp, change_kind string,
        user_email string, scope_value string, can_see_sensitive boolean""",
}

OPERATIONAL_SCHEMAS = {
    "file_manifest": """
        dataset string, landed_file string, unpacked_file string, file_period string,
        expected_rows bigint, registered_at timestamp""",
    "reconciliation_log": """
        run_id string, file_period string, dataset string, expected_rows bigint, bronze_rows bigint,
        silver_rows bigint, quarantined_rows bigint, status string, checked_at timestamp""",
    "release_log": "run_id string, periods string, certified_at timestamp, notes string",
    "release_status": "last_certified_at timestamp, certified_releases bigint, last_periods string",
    "incidents": "run_id string, reason string, raised_at timestamp",
    "entitlements": "user_email string, scope_value string, can_see_sensitive boolean",
}

RUN_VERDICT = """
    run_id string, periods array<string>, max_quarantine_pct double, gate string, reasons string, judged_at timestamp"""

ZONE_FILE = "LocationID bigint, Borough string, Zone string, service_zone string"

BRONZE_WEATHER = """
    source_file string, readable boolean, station string, start_date string, end_date string,
    fetched_at string, n_results bigint, results string, ingested_at timestamp, ingest_run_id string, batch_id int"""

WEATHER_READING = "obs_date date, station_id string, datatype string, fetched_at string, value double, versions bigint"

# Source columns from both services, with standardized names.
DELIVERED_TRIP = """
    service string, platform_code string,
    request_ts timestamp_ntz, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,
    pu_zone_id bigint, do_zone_id bigint, trip_miles double, trip_time_s bigint,
    passenger_fare double, tips double, driver_pay double, cbd_congestion_fee double, source_file string"""

# DELIVERED_TRIP plus derived columns.
CONFORMED_TRIP = """
    service string, platform_code string, platform string,
    request_ts timestamp_ntz, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz,
    pu_zone_id bigint, do_zone_id bigint, trip_miles double, trip_time_s bigint,
    passenger_fare double, tips double, driver_pay double, cbd_congestion_fee double, source_file string,
    pickup_date date, pickup_hour int, period string, fee_era string, wait_min double"""

QUARANTINED_TRIP = f"{CONFORMED_TRIP}, quarantine_reasons array<string>"


class SchemaConflict(ValueError):
    """Raised when an incoming column's type differs from its stored type."""


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Names match case-insensitively; types must not change."""
    types = {field.name.lower(): field.dataType.simpleString() for field in existing}
    for field in incoming:
        incoming_type = field.dataType.simpleString()
        if types.get(field.name.lower(), incoming_type) != incoming_type:
            raise SchemaConflict(
                f"column {field.name} changed from {types[field.name.lower()]} to {incoming_type}"
            )
    return StructType(
        [*existing, *[field for field in incoming if field.name.lower() not in types]]
    )
