"""Incrementally refresh the silver tables from landed data."""

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import distinct_values, union_all
from tollhouse.plans.clustering import deduplicate_and_cluster_trips
from tollhouse.plans.late_trips import (
    shared_seconds,
    split_by_shared_seconds,
    select_trips_to_upsert,
)
from tollhouse.plans.trips import is_on_days, with_derived_columns
from tollhouse.plans.weather import (
    daily_weather,
    latest_readings,
    merge_readings,
    stored_observations,
)
from tollhouse.session import map_concurrently, sharing_settings, limit_task_size
from tollhouse.sources.schemas import WEATHER_READING
from tollhouse.sources.scratch import materialize
from tollhouse.sources.services import SERVICES, Service
from tollhouse.streaming.batches import last_batch
from tollhouse.streaming.ingest import ingest_trips, ingest_weather
from tollhouse.streaming.validate import validate_trips

log = logging.getLogger(__name__)

# Without this, codegen turns a long IN list of dates into a switch statement too large for the JVM to compile.
FORCE_INSET_CONF = {"spark.sql.optimizer.inSetSwitchThreshold": "0"}


def load_trips(lake: Lakehouse, run_id: str) -> None:
    """Append newly landed trips of both services to their bronze, clean and quarantine tables."""

    def load_service(service: Service) -> None:
        ingest_trips(lake, service, run_id)
        validate_trips(lake, service)

    map_concurrently(lake.spark, load_service, SERVICES)


def refresh_trips(lake: Lakehouse) -> None:
    """Merge deduplicated trips from the clean tables into ``silver_trips``, reading only unmerged batches.

    The table is fully rebuilt when the quality limits or the toll start date have changed.
    """
    table = lake.table("silver_trips")
    clean_tables = {
        service.name: lake.table(service.clean_table) for service in SERVICES
    }
    definition = [
        str(lake.study.toll_start),
        *[source.get_property("limits") for source in clean_tables.values()],
    ]
    loaded_batches = {name: last_batch(source) for name, source in clean_tables.items()}
    merged_batches = table.get_property("merged_batches")
    with limit_task_size(lake.spark), sharing_settings(lake.spark, FORCE_INSET_CONF):
        if table.get_property("definition") != definition:
            rebuild_trips(
                lake,
                lake.clean_trips(),
                definition=definition,
                merged_batches=loaded_batches,
            )
        elif loaded_batches != merged_batches:
            new_rows = union_all(
                source.read(after_batch=merged_batches[name])
                for name, source in clean_tables.items()
            )
            merge_trips(lake, new_rows, merged_batches=loaded_batches)


def rebuild_trips(lake: Lakehouse, clean: DataFrame, **properties: Any) -> None:
    """Overwrite ``silver_trips`` with the deduplicated trips from ``clean``."""
    table = lake.table("silver_trips").for_ranged_rows()
    trips = deduplicate_and_cluster_trips(clean, lake.study)
    table.replace(
        trips, rebuilt_at=table.version().number, delivered_at={}, **properties
    )


def merge_trips(lake: Lakehouse, clean: DataFrame, **properties: Any) -> list[str]:
    """Upsert the trips from ``clean`` into ``silver_trips`` and return the days that were rewritten.

    Duplicates share a pickup time, so only rows whose pickup second appears on both sides are compared. An
    existing day is rewritten only if an incoming duplicate supersedes a stored row. The merge is idempotent, so
    it is safe to retry after a failure between the two writes. ``delivered_at`` records the table version at which
    each day last received rows, which the gold refresh uses to find the days it still has to process.
    """
    table = lake.table("silver_trips").for_ranged_rows()
    days = _distinct_dates(clean, "pickup_date")
    delivered_at = table.get_property("delivered_at") | dict.fromkeys(
        days, table.version().number
    )

    existing = table.read().filter(is_on_days(days))
    overlap_seconds = materialize(shared_seconds(existing, clean))
    (existing_overlap, _), (incoming_overlap, incoming_only) = split_by_shared_seconds(
        existing, overlap_seconds
    ), split_by_shared_seconds(clean, overlap_seconds)
    upserts = materialize(select_trips_to_upsert(existing_overlap, incoming_overlap))
    rewritten_days = _distinct_dates(upserts.filter("displaces"), "pickup_ts")
    if rewritten_days:
        rewritten_trips = deduplicate_and_cluster_trips(
            existing.unionByName(clean).filter(is_on_days(rewritten_days)), lake.study
        )
        table.replace_slices(
            rewritten_trips, "pickup_date", rewritten_days, delivered_at=delivered_at
        )

    inserts = incoming_only.unionByName(
        with_derived_columns(upserts, lake.study)
    ).filter(~is_on_days(rewritten_days))
    table.append(
        deduplicate_and_cluster_trips(inserts, lake.study),
        delivered_at=delivered_at,
        **properties
    )
    log.info(
        "silver_trips: rows arrived for %d days, of which %d were rewritten",
        len(days),
        len(rewritten_days),
    )
    return rewritten_days


def refresh_weather(lake: Lakehouse, run_id: str) -> None:
    """Load new weather documents, which may revise any day, and refresh ``silver_weather_daily``.

    ``silver_weather_readings`` stores the latest fetch of every reading, so older documents aren't read again.
    """
    ingest_weather(lake, run_id)
    bronze, readings, daily = map(
        lake.table,
        ("bronze_weather", "silver_weather_readings", "silver_weather_daily"),
    )
    readings.create_if_missing(WEATHER_READING)
    loaded_batch_id = last_batch(bronze)
    merged_batch_id = last_batch(readings)
    if loaded_batch_id > merged_batch_id:
        new_documents = bronze.read(after_batch=merged_batch_id).filter(
            col("batch_id") > merged_batch_id
        )
        new_readings = latest_readings(stored_observations(new_documents))
        readings.replace(
            merge_readings(readings.read(), new_readings), last_batch=loaded_batch_id
        )
    if not daily.exists() or loaded_batch_id > last_batch(daily):
        daily.replace(daily_weather(readings.read()), last_batch=loaded_batch_id)


def _distinct_dates(df: DataFrame, column: str) -> list[str]:
    return sorted(distinct_values(df, col(column).cast("date").cast("string")))
