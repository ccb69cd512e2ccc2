"""Incremental silver and gold refreshes rewrite only changed data and match a full rebuild."""

from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_table, sorted_rows, run_reference_query
from tests.made_up import ZONE_CSV, make_df, land_trips, make_rides, write_text
from tollhouse import STUDY, Lakehouse
from tollhouse.jobs.gold import GOLD_TABLES, refresh_gold
from tollhouse.jobs.inventory import published_sizes
from tollhouse.jobs.maintenance import TRIP_TABLES, maintain_trip_tables
from tollhouse.jobs.refresh import refresh_lakehouse
from tollhouse.jobs.replay import replay_rules
from tollhouse.jobs.silver import merge_trips, rebuild_trips, refresh_weather
from tollhouse.jobs.zone_load import load_zones
from tollhouse.operators.frames import union_all
from tollhouse.plans.trips import Limits, conform
from tollhouse.sources.services import RIDE_HAIL, SERVICES
from tollhouse.sources.tables import Version

DAILY_TABLE = "gold_daily_segment"
STUDY_DAYS = [str(day) for day in STUDY.window.days()]

# One pickup below the threshold for classifying Midtown as a tolled zone.
INITIAL_RIDES = (
    make_rides("2024-11-20", 3)
    + make_rides("2024-12-10", 3)
    + make_rides("2025-01-15", 199)
)
# A duplicate that supersedes a stored trip, trips on a new date, and a trip outside the study window.
LATE_RIDES = (
    make_rides("2024-12-10", 1, source_file="earlier", tips=7.0)
    + make_rides("2024-12-11", 2)
    + make_rides("2009-01-01", 1)
)


def refresh_silver(lake: Lakehouse, rows: list[dict]) -> list[str] | None:
    write_text(lake.landing.zones_folder.path, "taxi_zone_lookup.csv", ZONE_CSV)
    load_zones(lake)
    refresh = merge_trips if lake.exists("silver_trips") else rebuild_trips
    return refresh(lake, conform(make_df(lake.spark, "hvfhv_trips", rows), RIDE_HAIL))


def land_and_refresh(lake: Lakehouse, period: str, rows: list[dict]) -> None:
    write_text(lake.landing.zones_folder.path, "taxi_zone_lookup.csv", ZONE_CSV)
    land_trips(lake, RIDE_HAIL, period, rows)
    refresh_lakehouse(lake, period)


def get_file_paths(lake: Lakehouse, table_name: str) -> set[str]:
    return set(sorted_rows(lake.files(table_name), "file_path"))


def corrupt_files(files: set[str]) -> None:
    """Overwrite data files with invalid content so that reading any of them would fail."""
    for file in files:
        Path(file.removeprefix("file:")).write_text("spoilt for the test")


def test_late_rows_rewrite_only_dates_with_superseded_records(spark, lake, tmp_path):
    rebuilt_lake = Lakehouse(spark, str(tmp_path), "from_scratch")
    for target_lake, rows in (
        (lake, INITIAL_RIDES),
        (rebuilt_lake, INITIAL_RIDES + LATE_RIDES),
    ):
        refresh_silver(target_lake, rows)
        refresh_weather(target_lake, "run")
        refresh_gold(target_lake)

    assert refresh_silver(lake, LATE_RIDES) == ["2024-12-10"]
    assert refresh_gold(lake)[DAILY_TABLE] == ["2024-12-10", "2024-12-11"]
    assert lake.table("gold_crz_zones").version().number == 1
    for name in ("silver_trips", "gold_crz_zones", *GOLD_TABLES):
        assert_same_table(lake.read(name), rebuilt_lake.read(name))

    assert refresh_gold(lake) == dict.fromkeys(GOLD_TABLES, [])
    assert refresh_silver(lake, INITIAL_RIDES + LATE_RIDES) == []
    assert_same_table(lake.read("silver_trips"), rebuilt_lake.read("silver_trips"))


def test_new_late_rows_are_appended_and_noop_refresh_reads_no_trips(lake):
    land_and_refresh(lake, "2025-01", INITIAL_RIDES)
    files_before = get_file_paths(lake, "silver_trips")
    corrupt_files(
        get_file_paths(lake, RIDE_HAIL.bronze_table)
        | get_file_paths(lake, RIDE_HAIL.clean_table)
    )
    land_and_refresh(
        lake,
        "2025-02",
        make_rides("2024-11-20", 5)
        + make_rides("2025-01-15", 1)
        + make_rides("2025-02-01", 4),
    )
    assert get_file_paths(lake, "silver_trips") > files_before
    assert sorted_rows(lake.read(DAILY_TABLE), "trips") == [3, 4, 5, 199]

    versions = {
        name: Version.latest(lake.location(name)).number for name in lake.table_names()
    }
    for name in (
        RIDE_HAIL.bronze_table,
        *TRIP_TABLES,
        "summary_waits",
        "summary_daily_totals",
    ):
        corrupt_files(get_file_paths(lake, name))
    refresh_lakehouse(lake, "nothing_new")
    assert {
        name: Version.latest(lake.location(name)).number for name in lake.table_names()
    } == versions


def test_maintenance_rewrites_only_changed_partitions_and_later_loads_succeed(lake):
    land_and_refresh(lake, "2025-01", INITIAL_RIDES)
    assert maintain_trip_tables(lake) == [RIDE_HAIL.clean_table]
    files_before = {
        name: get_file_paths(lake, name)
        for name in (RIDE_HAIL.clean_table, "silver_trips")
    }
    land_and_refresh(
        lake,
        "2024-12",
        make_rides("2024-12-10", 5, tips=7.0) + make_rides("2024-12-11", 1),
    )
    assert (maintain_trip_tables(lake), maintain_trip_tables(lake)) == (
        list(files_before),
        [],
    )
    for name, files in files_before.items():
        assert {file.split("/")[-2] for file in files ^ get_file_paths(lake, name)} == {
            "period=2024-12"
        }

    land_and_refresh(lake, "2025-02", make_rides("2025-02-01", 1))
    assert (lake.clean_trips().count(), lake.read("silver_trips").count()) == (212, 209)
    assert lake.read("silver_trips").filter("tips = 7").count() == 5


def test_updated_limits_reprocess_history_and_apply_to_later_loads(lake):
    land_and_refresh(
        lake,
        "2025-01",
        make_rides("2025-01-15", 2, trip_time=45)
        + make_rides("2025-01-16", 1, trip_miles=150.0),
    )
    land_and_refresh(lake, "2025-02", make_rides("2025-01-15", 1))
    bronze_files = get_file_paths(lake, RIDE_HAIL.bronze_table)
    limits = Limits(min_seconds=30, max_miles=100)
    corrupt_files({file.path for file in lake.landing.deliveries(RIDE_HAIL)})

    assert [row[2:] for row in sorted_rows(replay_rules(lake, limits))] == [
        (3, 2, 1, 2, 1, 2, 2),
        (1, 0, 0, 0, 1, 0, 2),
    ]
    assert [row[2:] for row in sorted_rows(replay_rules(lake, limits))] == [
        (3, 1, 1, 0, 2, 2, 2),
        (1, 0, 0, 0, 0, 0, 2),
    ]
    assert get_file_paths(lake, RIDE_HAIL.bronze_table) == bronze_files

    land_and_refresh(lake, "2025-03", make_rides("2025-01-17", 1, trip_time=30))
    assert sorted_rows(lake.read(DAILY_TABLE), "trips") == [1, 2]
    assert sorted_rows(lake.quarantined_trips(), "quarantine_reasons") == [
        ["distance_0_to_100_mi"]
    ]


def test_toll_zone_change_recomputes_dates_without_new_trips(lake):
    refresh_silver(lake, INITIAL_RIDES)
    refresh_gold(lake, [DAILY_TABLE])
    assert set(sorted_rows(lake.read(DAILY_TABLE), "crz_segment")) == {"outside"}

    assert refresh_silver(lake, make_rides("2025-02-01", 1)) == []
    assert refresh_gold(lake, [DAILY_TABLE]) == {DAILY_TABLE: STUDY_DAYS}
    assert set(sorted_rows(lake.read(DAILY_TABLE), "crz_segment")) == {"touches_zone"}


def test_new_zone_lookup_updates_toll_zone_without_recomputing_any_date(lake):
    refresh_silver(lake, INITIAL_RIDES)
    refresh_gold(lake, [DAILY_TABLE])
    write_text(
        lake.landing.zones_folder.path,
        "taxi_zone_lookup_2.csv",
        ZONE_CSV.replace("Midtown", "Centre"),
    )
    load_zones(lake)
    assert refresh_gold(lake, [DAILY_TABLE]) == {DAILY_TABLE: []}
    assert sorted_rows(lake.read("gold_crz_zones"), "zone") == ["Centre"]


def test_stale_table_catches_up_after_partial_refresh(lake):
    tables = [DAILY_TABLE, "gold_platform_daily"]
    refresh_silver(lake, INITIAL_RIDES)
    refresh_gold(lake, tables)
    refresh_silver(lake, LATE_RIDES)
    refresh_gold(lake, [DAILY_TABLE])
    assert refresh_gold(lake, tables) == {
        DAILY_TABLE: [],
        "gold_platform_daily": ["2024-12-10", "2024-12-11"],
    }


def test_changing_toll_start_date_triggers_full_rebuild(spark, tmp_path):
    for study, eras in (
        (STUDY, {"pre_toll", "toll"}),
        (replace(STUDY, toll_start=date(2024, 11, 1)), {"toll"}),
    ):
        lake = Lakehouse(spark, str(tmp_path), study=study)
        land_and_refresh(lake, "2025-01", INITIAL_RIDES)
        assert (
            set(sorted_rows(lake.read("silver_trips"), "fee_era"))
            == set(sorted_rows(lake.read(DAILY_TABLE), "fee_era"))
            == eras
        )


def test_refresh_recovers_from_post_commit_failures_without_loss_or_duplicates(
    spark, tmp_path, awkward, monkeypatch
):
    lake = Lakehouse(spark, str(tmp_path), extract=awkward)
    original_commit = Version.commit_next

    def commit_then_fail(version, table, properties, **changes):
        original_commit(version, table, properties, **changes)
        if version.number < 2:
            raise OSError("made-up outage")

    def try_refresh(attempt: int) -> bool:
        try:
            refresh_lakehouse(lake, f"run_{attempt}")
        except (OSError, StreamingQueryException) as error:
            assert "made-up outage" in str(error)
            return False
        return True

    monkeypatch.setattr(Version, "commit_next", commit_then_fail)
    assert next(filter(try_refresh, range(30))) > 5
    assert_same_table(
        published_sizes(lake), run_reference_query(awkward, "lakehouse_refresh")
    )
    metrics = union_all(lake.read(service.metrics_table) for service in SERVICES)
    assert_same_table(metrics, run_reference_query(awkward, "rule_metrics"))
    for name in (
        "silver_trips",
        "silver_weather_daily",
        "gold_crz_zones",
        *GOLD_TABLES,
    ):
        assert_same_table(lake.read(name), run_reference_query(awkward, name))
