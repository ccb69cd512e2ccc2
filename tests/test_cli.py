"""End-to-end tests that run the jobs through the CLI, as a scheduler would."""

import csv
from datetime import UTC, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import pytest

from tests.comparison import sorted_rows
from tests.made_up import (
    AIRPORT,
    ZONE_CSV,
    make_cab_trip,
    make_weather_document,
    land_trips,
    make_weather_reading,
    make_rides,
    write_text,
)
from tollhouse import Lakehouse
from tollhouse.cli import main
from tollhouse.governance.entitlements import grant_if_absent
from tollhouse.jobs.build import prepare_build
from tollhouse.jobs.dashboard import read_data_set
from tollhouse.sources.services import RIDE_HAIL, STREET_HAIL

OWNER = "owner@lake.example"
ANALYST = "analyst@lake.example"
TOMORROW = (datetime.now(UTC) + timedelta(days=1)).isoformat()


def run_cli(lake: Lakehouse, *arguments: str) -> int:
    return main(
        ["--root", lake.folder.parent.path, "--env", lake.environment, *arguments],
        lake.spark,
    )


def set_up(lake: Lakehouse) -> None:
    write_text(lake.landing.zones_folder.path, "taxi_zone_lookup.csv", ZONE_CSV)
    assert run_cli(lake, "setup", "--user", OWNER) == 0


def stored_files(lake: Lakehouse) -> set[Path]:
    return set(Path(lake.folder.path).rglob("*"))


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Lakehouse:
    """Build a lakehouse with one certified release and an analyst restricted to one platform, with pay masked."""
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("built")), "prod")
    set_up(lake)
    land_trips(
        lake,
        RIDE_HAIL,
        "2024-12",
        make_rides("2024-12-10", 250),
        without=["cbd_congestion_fee"],
    )
    lyft_rides = make_rides("2025-01-16", 10, hvfhs_license_num="HV0005")
    land_trips(lake, RIDE_HAIL, "2025-01", make_rides("2025-01-15", 190) + lyft_rides)
    land_trips(
        lake,
        STREET_HAIL,
        "2025-01",
        [make_cab_trip(), make_cab_trip(), make_cab_trip(trip_distance=-1.0)],
    )
    write_text(
        lake.landing.weather_folder.path,
        "a.json",
        make_weather_document(
            "2025-02-01", [make_weather_reading("2025-01-15", "SNOW", 4)]
        ),
    )
    assert run_cli(lake, "build", "--run-id", "first") == 0
    assert run_cli(lake, "entitle", ANALYST, "HV0005") == 0
    return lake


def test_build_reconciles_row_counts_and_certifies_release(built):
    count_columns = ["expected_rows", "bronze_rows", "silver_rows", "quarantined_rows"]
    assert sorted_rows(
        built.read("reconciliation_log"),
        "dataset",
        "file_period",
        *count_columns,
        "status"
    ) == [
        ("fhvhv", "2024-12", 250, 250, 250, 0, "OK"),
        ("fhvhv", "2025-01", 200, 200, 200, 0, "OK"),
        ("yellow", "2025-01", 3, 3, 2, 1, "OK"),
    ]
    status_df = built.read("release_status")
    assert sorted_rows(status_df, "certified_releases", "last_periods") == [
        (1, '["2024-12", "2025-01"]')
    ]
    assert sorted_rows(
        built.read("gold_weather_demand"), "service", "trips", "weather_class"
    ) == [
        ("hvfhv", 10, "no_data"),
        ("hvfhv", 190, "snow"),
        ("hvfhv", 250, "no_data"),
        ("yellow", 1, "snow"),
    ]
    assert built.read("incidents").isEmpty()
    assert run_cli(built, "sla", "--at", TOMORROW) == 0


def test_rerunning_setup_and_build_writes_no_files(built):
    files_before = stored_files(built)
    assert run_cli(built, "setup", "--user", OWNER) == run_cli(built, "build") == 0
    assert stored_files(built) == files_before


def test_failed_quality_gate_logs_all_reasons_and_blocks_release(lake, capsys):
    set_up(lake)
    rides = make_rides("2025-01-15", 200, pulocationid=AIRPORT) + make_rides(
        "2025-01-16", 6, trip_time=1
    )
    land_trips(lake, RIDE_HAIL, "2025-01", rides)
    prepare_build(lake, "stopped")
    land_trips(lake, RIDE_HAIL, "2025-01", rides[:-1])

    assert run_cli(lake, "build", "--run-id", "second") == 1
    ((run_id, reason),) = sorted_rows(lake.read("incidents"), "run_id", "reason")
    assert run_id == "second" and reason in capsys.readouterr().err
    expected_failures = (
        "mismatch: 1",
        "above 2.0: 2.439",
        "outside Manhattan: 132 Airport (Queens)",
    )
    assert all(failure in reason for failure in expected_failures)
    assert lake.read("release_log").isEmpty() and lake.read("release_status").isEmpty()
    assert (run_cli(lake, "sla"), run_cli(lake, "sla", "--at", TOMORROW)) == (0, 1)


def test_recheck_certifies_reconciled_month_that_failed_quality_gate(lake):
    set_up(lake)
    land_trips(
        lake,
        STREET_HAIL,
        "2025-01",
        [make_cab_trip(), make_cab_trip(trip_distance=None)],
    )
    assert run_cli(lake, "build", "--run-id", "failed") == 1
    assert (
        run_cli(lake, "build", "--run-id", "skipped", "--max-quarantine-pct", "50") == 0
    )
    assert (
        run_cli(
            lake,
            "build",
            "--run-id",
            "rechecked",
            "--max-quarantine-pct",
            "50",
            "--recheck",
            "2025-01",
        )
        == 0
    )
    assert sorted_rows(lake.read("release_log"), "run_id", "periods") == [
        ("rechecked", '["2025-01"]')
    ]


def test_repair_after_failed_zone_check_certifies_run_once(lake, capsys):
    set_up(lake)
    land_trips(
        lake, RIDE_HAIL, "2025-01", make_rides("2025-01-15", 3, pulocationid=AIRPORT)
    )
    assert run_cli(lake, "--zone-min-pickups", "1", "build", "--run-id", "doubted") == 1
    land_trips(lake, RIDE_HAIL, "2025-02", make_rides("2025-02-15", 1))

    assert [
        run_cli(lake, "repair", run_id) for run_id in ("unknown", "doubted", "doubted")
    ] == [1, 0, 0]
    assert sorted_rows(lake.read("release_log"), "run_id", "periods") == [
        ("doubted", '["2025-01"]')
    ]
    assert sorted_rows(lake.read("gold_daily_segment"), "crz_segment", "trips") == [
        ("outside", 3)
    ]
    assert (
        lake.read("reconciliation_log").count() == lake.read("incidents").count() == 1
    )
    capsys.readouterr()
    assert (
        run_cli(lake, "audit", "--print") == 0
        and "doubted" not in capsys.readouterr().out
    )


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_sql_export_writes_all_rows_in_order(spark, built, tmp_path, file_format):
    statement = "SELECT id, array(id) AS ids FROM range(1000) ORDER BY id DESC"
    assert (
        run_cli(
            built, "sql", "--out", str(tmp_path), "--format", file_format, statement
        )
        == 0
    )
    output_df = spark.read.load(
        str(tmp_path / "query"), file_format, header=True, inferSchema=True
    )
    assert [row.id for row in output_df.collect()] == list(range(999, -1, -1))


def test_audit_exports_all_users_and_report_exports_all_results(spark, built, capsys):
    grant_if_absent(
        built,
        spark.range(300).selectExpr(
            "concat('guest', id, '@lake.example') AS user_email"
        ),
    )
    assert run_cli(built, "audit") == run_cli(built, "report", "--reader", OWNER) == 0
    output_paths = {
        Path(line).name: line for line in capsys.readouterr().out.splitlines()
    }
    assert len(output_paths) == 2 + 11
    assert spark.read.csv(output_paths["access"], header=True).count() == 302
    shares = spark.read.csv(output_paths["driver_share_by_era"], header=True).collect()
    assert [(row.platform, row.fee_era) for row in shares] == [
        ("Lyft", "toll"),
        ("Uber", "toll"),
        ("Uber", "pre_toll"),
    ]


def test_describe_matches_storage_and_is_read_only(built, capsys):
    files_before = stored_files(built)
    assert (
        run_cli(built, "describe") == 0
        and run_cli(built, "describe", "no_such_table") == 1
    )
    metadata = {
        row["table_name"]: row
        for row in csv.DictReader(capsys.readouterr().out.splitlines())
    }
    assert stored_files(built) == files_before

    for name, row_count in (("bronze_hvfhv_trips", 450), ("gold_daily_segment", 4)):
        file_sizes = [
            file.stat().st_size
            for file in Path(built.location(name).path).rglob("part-*.parquet")
        ]
        stats = [
            int(metadata[name][metric])
            for metric in ("row_count", "n_files", "size_bytes")
        ]
        assert stats == [row_count, len(file_sizes), sum(file_sizes)]
    assert (
        metadata["dim_zone"]["column_types"]
        == "[zone_id bigint, borough string, zone string, service_zone string]"
    )
    get_policy = itemgetter("row_filter_column", "masked_columns", "rule_source")
    assert [
        get_policy(metadata[name])
        for name in ("gold_platform_daily", "gold_wait_era", "silver_trips")
    ] == [
        ("platform_code", "[avg_driver_share, total_driver_pay]", "table"),
        ("platform_code", "[]", "tag"),
        ("", "[]", ""),
    ]
    assert metadata["gold_wait_era"]["tags"] == "[platform_code:access_scope=partner]"


def test_build_before_setup_reports_missing_table(lake, capsys):
    assert run_cli(lake, "build") == 1
    assert "file_manifest" in capsys.readouterr().err


def test_setup_restores_history_from_extract(lake, awkward):
    assert run_cli(lake, "setup", "--restore", "release_log") == 1
    assert run_cli(lake, "--extract", awkward, "setup", "--restore", "release_log") == 0
    assert (lake.read("release_log").count(), lake.read("file_manifest").count()) == (
        4,
        0,
    )


def test_sql_applies_reader_access_policies_to_gold(built, capsys):
    statement = "SELECT concat_ws('/', 'seen', sum(trips), sum(total_driver_pay), 'end') FROM gold_daily_segment"
    for reader, expected in (
        (OWNER, "seen/451/6750.0/end"),
        (ANALYST, "seen/10/end"),
        ("stranger", "seen/end"),
    ):
        assert run_cli(built, "sql", "--print", "--reader", reader, statement) == 0
        assert expected in capsys.readouterr().out


def test_dashboard_data_sets_respect_viewer_entitlements(built):
    assert run_cli(built, "dashboard", OWNER, ANALYST) == 0
    assert sorted_rows(read_data_set(built, "driver_share", ANALYST)) == [
        ("Lyft - touches_zone", "after", None)
    ]
    assert (
        sorted_rows(read_data_set(built, "driver_share", OWNER), "driver_share")
        == [0.75] * 3
    )
    assert read_data_set(built, "daily_yellow", ANALYST).isEmpty()


def test_prod_slice_builds_in_dev(spark, built):
    assert run_cli(built, "dev-slice", "--into", "dev", "--rows", "2") == 0
    dev_lake = Lakehouse(spark, built.folder.parent.path, "dev")
    set_up(dev_lake)
    assert run_cli(dev_lake, "build", "--max-quarantine-pct", "50") == 0
    assert (
        sorted_rows(dev_lake.read("reconciliation_log"), "bronze_rows", "status")
        == [(2, "OK")] * 3
    )


def test_loads_weather_and_entitlement_changes_from_source_folder(lake, awkward):
    set_up(lake)
    assert (
        run_cli(lake, "weather", awkward)
        == run_cli(lake, "apply-changes", awkward)
        == run_cli(lake, "refresh")
        == 0
    )
    assert not lake.read("silver_weather_daily").isEmpty()
    assert lake.read("entitlements").count() > 1


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["report", "--print", "--reader", OWNER], "-60.0"),
        (["profile", "--print"], "distance_0_to_200_mi"),
        (
            ["show", "silver_yellow_quarantine", "--where", "trip_miles < 0"],
            "[distance_0_to_200_mi]",
        ),
        (["estimate", "--print"], "inside_share"),
        (["live"], "yellow_tripdata_2025-01.parquet"),
        (["release"], ',1,"[""2024-12"", ""2025-01""]"'),
        (["tag", "gold_crz_zones", "zone", "sensitivity", "location"], "location"),
        (["audit", "--print"], ANALYST),
        (["maintain"], "silver_hvfhv_clean"),
        (
            ["replay", "--print", "--max-miles", "200"],
            "yellow_tripdata_2025-01.parquet,3,1,1,0,1,1,1",
        ),
        (["compact", "entitlements"], "_write="),
        (["tune", "--shuffle-partitions", "2", "--split-sizes", "1MB"], "sort-merge"),
        (["compare-layouts", "--zone", "161"], "clustered"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "shows",
)
def test_command_prints_expected_output(built, capsys, arguments, shown):
    assert run_cli(built, *arguments) == 0
    assert shown in capsys.readouterr().out
