"""Tests for ingesting landed files into the bronze, clean and quarantine tables."""

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from tests.comparison import sorted_rows
from tests.made_up import (
    ZONE_CSV,
    make_arrow_table,
    make_weather_document,
    make_df,
    parse_utc,
    land_trips,
    make_weather_reading,
    make_ride,
    make_rides,
    write_extract,
    write_parquet,
    write_text,
)
from tollhouse import STUDY, Lakehouse
from tollhouse.jobs.dev_slice import SliceConflict, land_slices
from tollhouse.jobs.silver import load_trips, refresh_weather
from tollhouse.jobs.weather_fetch import land_fetch
from tollhouse.jobs.zone_load import ZoneLoadResult, load_zones
from tollhouse.operators.rules import RuleViolation
from tollhouse.sources.files import UnreadablePath
from tollhouse.sources.schemas import SchemaConflict
from tollhouse.sources.services import RIDE_HAIL
from tollhouse.streaming.ingest import ingest_trips

DECEMBER = "fhvhv_tripdata_2024-12.parquet"
JANUARY = "fhvhv_tripdata_2025-01.parquet"


def test_each_file_is_ingested_once_regardless_of_modification_time(lake):
    ingest_trips(lake, RIDE_HAIL, "nothing_landed")
    land_trips(lake, RIDE_HAIL, "2025-01", [make_ride(), make_ride()])
    ingest_trips(lake, RIDE_HAIL, "first")
    land_trips(lake, RIDE_HAIL, "2024-12", [make_ride()])
    os.utime(Path(lake.landing.trips_folder.path) / DECEMBER, (1e9, 1e9))
    ingest_trips(lake, RIDE_HAIL, "second")
    ingest_trips(lake, RIDE_HAIL, "nothing_new")
    ingested_rows = sorted_rows(
        lake.read(RIDE_HAIL.bronze_table), "source_file", "ingest_run_id"
    )
    assert ingested_rows == [
        (DECEMBER, "second"),
        (JANUARY, "first"),
        (JANUARY, "first"),
    ]


def test_part_files_use_parent_directory_as_source_file(lake):
    part_table = make_arrow_table("hvfhv_trips", [make_ride()]).drop_columns(
        "source_file"
    )
    for name in ("part-0.parquet", "part-1.parquet"):
        write_parquet(Path(lake.landing.trips_folder.path) / JANUARY / name, part_table)
    land_trips(lake, RIDE_HAIL, "2024-12", [make_ride()])
    ingest_trips(lake, RIDE_HAIL, "first")
    assert sorted_rows(lake.read(RIDE_HAIL.bronze_table), "source_file") == [
        DECEMBER,
        JANUARY,
        JANUARY,
    ]
    assert sorted_rows(
        lake.landing.trips(RIDE_HAIL, skip=[JANUARY]), "source_file"
    ) == [DECEMBER]


def test_rejects_glob_characters_in_paths_to_prevent_repeated_batches(
    spark, lake, tmp_path
):
    with pytest.raises(UnreadablePath):
        Lakehouse(spark, str(tmp_path / "lake [1]"))

    land_trips(lake, RIDE_HAIL, "2025-01", [make_ride()])
    land_trips(lake, RIDE_HAIL, "2025-01[1]", [make_ride()])
    with pytest.raises(UnreadablePath, match=r"2025-01\[1\]"):
        ingest_trips(lake, RIDE_HAIL, "first")
    assert lake.read(RIDE_HAIL.bronze_table).isEmpty()

    write_text(
        lake.landing.weather_folder.path,
        "what?.json",
        make_weather_document("2025-01-11T00:00:00+00:00", []),
    )
    with pytest.raises(UnreadablePath):
        refresh_weather(lake, "first")


def test_new_column_propagates_to_silver_without_reloading_old_files(lake):
    land_trips(
        lake,
        RIDE_HAIL,
        "2024-12",
        [make_ride("2024-12-05"), make_ride(trip_time=1)],
        without=["cbd_congestion_fee"],
    )
    load_trips(lake, "first")
    assert "cbd_congestion_fee" not in lake.read(RIDE_HAIL.bronze_table).columns

    land_trips(lake, RIDE_HAIL, "2025-01", [make_ride()])
    load_trips(lake, "second")
    columns = ["source_file", "cbd_congestion_fee"]
    assert sorted_rows(lake.read(RIDE_HAIL.bronze_table), *columns) == [
        (DECEMBER, None),
        (DECEMBER, None),
        (JANUARY, 1.5),
    ]
    assert sorted_rows(lake.clean_trips(), *columns) == [
        (DECEMBER, 0.0),
        (JANUARY, 1.5),
    ]
    assert sorted_rows(lake.read(RIDE_HAIL.quarantine_table), "quarantine_reasons") == [
        ["duration_1_to_360_min"]
    ]
    duration_metrics_df = lake.read(RIDE_HAIL.metrics_table).filter(
        "rule_name = 'duration_1_to_360_min'"
    )
    assert sorted_rows(
        duration_metrics_df, "source_file", "passed_rows", "failed_rows"
    ) == [(DECEMBER, 1, 1), (JANUARY, 1, 0)]


def test_column_type_change_raises_schema_conflict(lake):
    land_trips(lake, RIDE_HAIL, "2024-12", [make_ride()])
    ingest_trips(lake, RIDE_HAIL, "first")
    write_parquet(
        Path(lake.landing.trips_folder.path) / JANUARY,
        pa.table({"trip_miles": ["far"]}),
    )
    with pytest.raises(SchemaConflict):
        ingest_trips(lake, RIDE_HAIL, "second")
    assert lake.read(RIDE_HAIL.bronze_table).count() == 1


def test_null_source_file_fails_entire_batch(spark, tmp_path):
    extract = write_extract(
        tmp_path / "extract",
        {
            "hvfhv_trips": [
                make_ride(),
                make_ride(trip_time=1),
                make_ride(source_file=None),
            ]
        },
    )
    lake = Lakehouse(spark, str(tmp_path), extract=extract)
    with pytest.raises(RuleViolation, match="has_source_file"):
        load_trips(lake, "first")
    assert (
        lake.clean_trips().isEmpty() and lake.read(RIDE_HAIL.quarantine_table).isEmpty()
    )


def test_zone_files_are_loaded_once_and_latest_takes_precedence(lake):
    assert load_zones(lake) == ZoneLoadResult(
        inserted_rows=0, stored_rows=0, distinct_ids=0
    )
    zones_dir = lake.landing.zones_folder.path
    write_text(zones_dir, "taxi_zone_lookup.csv", ZONE_CSV)
    write_text(zones_dir, "other_zones.csv", ZONE_CSV)
    assert [load_zones(lake), load_zones(lake)] == [
        ZoneLoadResult(2, 2, 2),
        ZoneLoadResult(0, 2, 2),
    ]

    updated_csv = 'LocationID,Borough,Zone,service_zone,note\n161,""," Mid, ""town""\\\nÉ",N/A,new\n'
    write_text(zones_dir, "taxi_zone_lookup_2.csv", updated_csv)
    assert load_zones(lake) == ZoneLoadResult(1, 3, 2)
    assert sorted_rows(lake.read("ref_taxi_zone"), "note") == ["new", None, None]
    assert sorted_rows(lake.read("dim_zone")) == [
        (132, "Queens", "Airport", "Airports"),
        (161, None, ' Mid, "town"\\\nÉ', "N/A"),
    ]


def test_later_fetches_update_or_nullify_readings_and_preserve_omitted_ones(
    spark, lake
):
    obs_date = "2025-01-10"
    weather_dir = lake.landing.weather_folder.path

    def refresh_and_read_weather() -> list:
        refresh_weather(lake, "run")
        return sorted_rows(
            lake.read("silver_weather_daily"), "obs_date", "prcp", "snow", "tmax"
        )

    assert refresh_and_read_weather() == []
    initial_readings = [
        make_weather_reading(obs_date, "PRCP", 1),
        make_weather_reading(obs_date, "SNOW", 2),
        make_weather_reading(obs_date, "TMAX", 3),
    ]
    write_text(
        weather_dir,
        "first.json",
        make_weather_document("2025-01-11T00:00:00+00:00", initial_readings, indent=2),
    )
    revised_document = make_weather_document(
        "2025-01-12T00:00:00+00:00", [make_weather_reading(obs_date, "SNOW", None)]
    )
    write_parquet(
        Path(weather_dir) / "bundle.parquet",
        make_arrow_table("weather_docs", [("second.json", revised_document)]),
    )
    write_text(weather_dir, "notes.txt", "not a document")
    # Deliberately truncate the document to produce malformed JSON.
    write_text(
        weather_dir,
        "broken.json",
        make_weather_document(
            "2025-01-13T00:00:00+00:00", [make_weather_reading(obs_date, "TMAX", 9)]
        )[:-1],
    )
    assert refresh_and_read_weather() == [(date(2025, 1, 10), 1.0, None, 3.0)]

    weather_df = make_df(
        spark, "weather_wide", [(STUDY.weather_station, obs_date, "7.5", "T", "", None)]
    )
    fetches = {
        land_fetch(lake, weather_df, STUDY.window, parse_utc("2025-04-01"))
        for _ in range(2)
    }
    assert len(fetches) == 2
    assert refresh_and_read_weather() == [(date(2025, 1, 10), 7.5, None, 3.0)]
    assert sorted_rows(lake.read("bronze_weather").groupBy("readable").count()) == [
        (False, 1),
        (True, 6),
    ]


def test_ingest_reads_parquet_footers_only_for_new_files(lake):
    land_trips(lake, RIDE_HAIL, "2024-12", [make_ride()])
    ingest_trips(lake, RIDE_HAIL, "first")
    # Corrupt the ingested file so that any attempt to reread it fails.
    write_text(lake.landing.trips_folder.path, DECEMBER, "no longer Parquet")
    land_trips(lake, RIDE_HAIL, "2025-01 (1+1)", [make_ride()])
    ingest_trips(lake, RIDE_HAIL, "second")
    ingested_files = sorted_rows(lake.read(RIDE_HAIL.bronze_table), "source_file")
    assert ingested_files == [DECEMBER, "fhvhv_tripdata_2025-01 (1+1).parquet"]


def test_land_slices_keeps_safe_file_names_and_prevents_path_traversal(spark, lake):
    safe_names = [
        "fhvhv_tripdata_2025-01 (1).parquet",
        "fhvhv_tripdata_février 100%=#.parquet",
        "resend.parquet",
    ]
    unsafe_names = [
        "../../outside",
        "fhvhv_tripdata_[1].parquet",
        "yellow_tripdata_2025-01.parquet",
        "",
    ]
    extra_rides = [make_ride(source_file=name) for name in safe_names + unsafe_names]
    landed_df = land_slices(
        lake,
        make_df(spark, "hvfhv_trips", make_rides("2025-01-15", 5)[::-1] + extra_rides),
        RIDE_HAIL,
        2,
    )
    assert [f"{ts:%H:%M}" for ts in sorted_rows(landed_df, "pickup_datetime")] == [
        "00:00",
        "00:01",
        *["08:00"] * 7,
    ]
    landed_names = {
        file.name for file in Path(lake.landing.trips_folder.path).glob("[!.]*")
    }
    assert (
        len(landed_names) == 8
        and landed_names > {JANUARY, *safe_names}
        and landed_names.isdisjoint(unsafe_names)
    )


def test_land_slices_rerun_adds_new_files_but_rejects_different_slice_size(spark, lake):
    january_rides = make_rides("2025-01-15", 5)
    all_rides = make_rides("2025-01-15", 5) + make_rides("2024-12-15", 5)
    land_slices(
        lake, make_df(spark, "hvfhv_trips", january_rides), RIDE_HAIL, rows_per_file=2
    )
    with pytest.raises(SliceConflict, match="has 2 rows, not 4"):
        land_slices(
            lake, make_df(spark, "hvfhv_trips", all_rides), RIDE_HAIL, rows_per_file=4
        )
    landed_df = land_slices(
        lake, make_df(spark, "hvfhv_trips", all_rides), RIDE_HAIL, rows_per_file=2
    )
    assert sorted_rows(landed_df, "source_file") == [DECEMBER] * 2 + [JANUARY] * 2
