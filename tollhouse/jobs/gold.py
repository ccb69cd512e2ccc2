"""Incrementally refresh the gold tables from silver, rewriting only the days that changed."""

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from tollhouse.lakehouse import Lakehouse
from tollhouse.plans import gold
from tollhouse.plans.zones import derive_toll_zone, segment_trips
from tollhouse.session import map_concurrently, limit_task_size
from tollhouse.study import DateRange

log = logging.getLogger(__name__)

# Intermediate aggregates, each computed in one scan of the trips.
SUMMARIES = {
    "summary_daily_totals": gold.daily_totals,
    "summary_waits": gold.wait_histogram,
}

# Maps each gold table, except the toll zone, to the summary it is rolled up from.
GOLD_TABLES = {
    "gold_platform_daily": "summary_daily_totals",
    "gold_daily_segment": "summary_daily_totals",
    "gold_fee_summary": "summary_daily_totals",
    "gold_weather_demand": "summary_daily_totals",
    "gold_wait_times": "summary_waits",
    "gold_wait_era": "summary_waits",
}

# Tables that support incremental refresh: each day's rows depend only on that day's trips and the toll zone.
REFRESHED_BY_DAY = {
    *SUMMARIES,
    "gold_platform_daily",
    "gold_daily_segment",
    "gold_wait_times",
}


@dataclass(frozen=True)
class SourceState:
    """The state of a table's inputs, committed with the table so that an interrupted refresh can resume.

    Attributes:
        definition: Fingerprint of the study settings, last silver rebuild and zones. A change forces a full refresh.
        delivered_at: Silver version at which each day received rows since that rebuild. A change recomputes that day.
    """

    definition: str
    delivered_at: dict[str, int]


def refresh_gold(
    lake: Lakehouse, names: Collection[str] = tuple(GOLD_TABLES)
) -> dict[str, list[str]]:
    """Derive the toll zone from ``silver_trips``, then refresh the named gold tables.

    Returns the days rewritten in each table.
    """
    with limit_task_size(lake.spark):
        study = lake.study
        crz_zones = _refresh_toll_zone(lake)
        (zone_fingerprint,) = (
            crz_zones.filter("in_crz").agg(bit_xor(xxhash64("zone_id"))).first()
        )
        segments = segment_trips(
            lake.trips_within(study.window), crz_zones, lake.read("dim_zone"), study
        )
        return publish_gold(
            lake,
            segments,
            names,
            _get_source_state(lake, study.window, f"toll zone {zone_fingerprint}"),
        )


def publish_gold(
    lake: Lakehouse,
    segments: DataFrame,
    names: Collection[str],
    state: SourceState | None = None,
) -> dict[str, list[str]]:
    """Write the named gold tables, scanning the trips once per summary. Does a full refresh if ``state`` is None."""

    def publish_summary(summary: str) -> dict[str, list[str]]:
        _write_stale_days(
            lake, summary, SUMMARIES[summary](segments, lake.study), state
        )
        return roll_up(
            lake, [name for name in names if GOLD_TABLES[name] == summary], state
        )

    results = map_concurrently(
        lake.spark, publish_summary, {GOLD_TABLES[name] for name in names}
    )
    return {
        name: days for days_by_table in results for name, days in days_by_table.items()
    }


def roll_up(
    lake: Lakehouse, names: Collection[str], state: SourceState | None = None
) -> dict[str, list[str]]:
    """Write the named gold tables from the materialized summaries, without scanning the trips."""
    rewritten_days = map_concurrently(
        lake.spark,
        lambda name: _write_stale_days(lake, name, _build_gold_plan(lake, name), state),
        names,
    )
    return dict(zip(names, rewritten_days, strict=True))


def _get_source_state(
    lake: Lakehouse, dates: DateRange, zone_fingerprint: str
) -> SourceState:
    silver_properties = lake.table("silver_trips").version().properties
    delivered_at = silver_properties.get("delivered_at", {})
    versions_by_day = {
        day: delivered_at[day] for day in map(str, dates.days()) if day in delivered_at
    }
    return SourceState(
        f"{lake.study!r}, silver {silver_properties.get('rebuilt_at')}, {zone_fingerprint}",
        versions_by_day,
    )


def _refresh_toll_zone(lake: Lakehouse) -> DataFrame:
    """Return ``gold_crz_zones``, recomputing it only if its inputs (zone list, zone window trips, study) changed."""
    table = lake.table("gold_crz_zones")
    zones = lake.table("dim_zone")
    window = lake.study.zone_window
    state = asdict(
        _get_source_state(lake, window, f"zone list {zones.version().number}")
    )
    if table.get_property("source_state") != state:
        table.replace(
            derive_toll_zone(lake.trips_within(window), zones.read(), lake.study),
            source_state=state,
        )
    return table.read()


def _build_gold_plan(lake: Lakehouse, name: str) -> DataFrame:
    def build_weather_demand(totals: DataFrame) -> DataFrame:
        return gold.weather_demand(
            totals, lake.read("silver_weather_daily"), lake.study
        )

    plan_builders = {
        "gold_platform_daily": gold.platform_daily,
        "gold_daily_segment": gold.daily_segment,
        "gold_fee_summary": gold.fee_summary,
        "gold_weather_demand": build_weather_demand,
        "gold_wait_times": gold.wait_times,
        "gold_wait_era": gold.wait_era,
    }
    return plan_builders[name](lake.read(GOLD_TABLES[name]))


def _write_stale_days(
    lake: Lakehouse, name: str, df: DataFrame, state: SourceState | None
) -> list[str]:
    """Overwrite the table's stale days with rows from ``df`` and return those days."""
    table = lake.table(name)
    stored_state = table.get_property("source_state")
    if state and name == "gold_weather_demand":
        weather_version = lake.table("silver_weather_daily").version().number
        state = replace(
            state, definition=f"{state.definition}, weather {weather_version}"
        )
    if state and stored_state == asdict(state):
        return []
    if not (
        state
        and stored_state
        and name in REFRESHED_BY_DAY
        and stored_state["definition"] == state.definition
    ):
        table.replace(df, source_state=asdict(state) if state else None)
        return [str(day) for day in lake.study.window.days()]

    stale_days = sorted(
        day
        for day, version in state.delivered_at.items()
        if stored_state["delivered_at"].get(day) != version
    )
    table.replace_slices(df, "service_date", stale_days, source_state=asdict(state))
    log.info("%s: rewrote %d days", name, len(stale_days))
    return stale_days
