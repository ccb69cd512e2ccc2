"""Streaming tables converge to the same result regardless of input order, batching or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_table, sorted_rows, run_reference_query
from tests.made_up import (
    make_arrow_table,
    edge_case_entitlements,
    edge_case_tables,
    make_weather_document,
    make_df,
    make_weather_reading,
    write_parquet,
    write_text,
)
from tollhouse.governance.entitlements import apply_change_stream
from tollhouse.plans.trips import standardize_all
from tollhouse.session import using_settings
from tollhouse.sources.extract import Extract
from tollhouse.sources.files import BATCH_SIZE_SETTING
from tollhouse.sources.tables import Version
from tollhouse.streaming import live

NUM_PARTS = 3


def daily_trips(lake, feed):
    return live.update_daily_trips(lake, standardize_all(feed.stream_trips))


def quarantine_rates(lake, feed):
    return live.update_quarantine_rates(lake, standardize_all(feed.stream_trips))


def latest_weather(lake, feed):
    return live.update_latest_weather(lake, feed.stream("weather_docs"))


def entitlements(lake, feed):
    if not lake.exists("entitlements"):
        lake.publish(
            "entitlements",
            make_df(lake.spark, "entitlements", edge_case_entitlements()),
        )
    apply_change_stream(lake, feed.stream("entitlement_changes"))
    return lake.read("entitlements")


def write_table_parts(directory: Path, *parts: int) -> None:
    """Write the given part files of each edge-case table, each holding a random subset of the rows."""
    for name, rows in edge_case_tables().items():
        shuffled = random.Random(3).sample(rows, len(rows))
        for part in parts:
            write_parquet(
                directory / f"{name}.parquet" / f"{part}.parquet",
                make_arrow_table(name, shuffled[part::NUM_PARTS]),
            )


@pytest.mark.parametrize(
    ("update", "stops_after", "statement"),
    [
        (daily_trips, "live_trip_keys", "stream_daily_trips"),
        (daily_trips, "live_daily_trips", "stream_daily_trips"),
        (quarantine_rates, "live_quarantine_rates", "stream_quarantine_alerts"),
        (latest_weather, "live_weather", "stream_latest_weather"),
        (entitlements, "entitlement_change_log", "stream_entitlement_changes"),
    ],
)
def test_result_is_unaffected_by_out_of_order_batches_and_failure_after_commit(
    spark, lake, awkward, tmp_path, monkeypatch, update, stops_after, statement
):
    feed_dir = tmp_path / "feed"
    original_commit = Version.commit_next
    feed = Extract(spark, str(feed_dir))

    def commit_then_fail(version, table, properties, **changes):
        original_commit(version, table, properties, **changes)
        if table.name == stops_after and properties.get("last_batch") == 1:
            raise OSError("made-up outage")

    monkeypatch.setattr(Version, "commit_next", commit_then_fail)
    with using_settings(spark, {BATCH_SIZE_SETTING: "1"}):
        write_table_parts(feed_dir, 0, 1)
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            update(lake, feed)
        write_table_parts(feed_dir, 2)
        assert_same_table(update(lake, feed), run_reference_query(awkward, statement))
    assert lake.table(stops_after).get_property("last_batch") == NUM_PARTS - 1


def test_live_tables_are_created_empty_without_input(lake):
    live.refresh_live_tables(lake)
    assert all(
        lake.read(name).isEmpty()
        for name in ("live_daily_trips", "live_quarantine_rates", "live_weather")
    )


def test_station_update_reads_and_rewrites_only_its_shard(lake):
    def ingest_weather(name: str, days: list[str], stations: str) -> set[str]:
        readings = [
            make_weather_reading(day, "PRCP", 1, station)
            for day in days
            for station in stations
        ]
        write_text(
            lake.landing.weather_folder.path,
            f"{name}.json",
            make_weather_document(name, readings),
        )
        live.update_latest_weather(lake, lake.landing.stream_weather())
        return set(sorted_rows(lake.files("live_weather"), "file_path"))

    files_before = ingest_weather("first", ["2025-01-10", "2025-02-10"], "ABCDEFGHIJ")
    files_after = ingest_weather("second", ["2025-02-11"], "A")
    assert (
        len(files_before) > 8
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )

    # Corrupt the other shards so that reading any of them would fail.
    for file in files_before & files_after:
        Path(file.removeprefix("file:")).write_text("spoilt for the test")
    assert ingest_weather("third", ["2025-02-12"], "A") > files_before & files_after
