"""Refresh the whole lakehouse in dependency order."""

from tollhouse.jobs.gold import refresh_gold
from tollhouse.jobs.silver import load_trips, refresh_trips, refresh_weather
from tollhouse.jobs.zone_load import load_zones
from tollhouse.lakehouse import Lakehouse
from tollhouse.session import run_concurrently


def refresh_lakehouse(lake: Lakehouse, run_id: str) -> None:
    """Process all landed data through to gold. Each step tracks its own progress, so reruns are safe."""

    def load_silver_trips() -> None:
        load_trips(lake, run_id)
        refresh_trips(lake)

    run_concurrently(
        lake.spark,
        load_silver_trips,
        lambda: refresh_weather(lake, run_id),
        lambda: load_zones(lake),
    )
    refresh_gold(lake)
