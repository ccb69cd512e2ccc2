"""Queries that run each streaming load on the extract in ``data_dir`` and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import union_all
from tollhouse.plans.trips import conform, standardize_all
from tollhouse.session import map_concurrently, run_concurrently
from tollhouse.sources.services import RIDE_HAIL, SERVICES, Service
from tollhouse.streaming import live
from tollhouse.streaming.ingest import INGEST_COLUMNS, ingest_trips, ingest_weather
from tollhouse.streaming.validate import (
    load_clean,
    load_quarantine,
    record_rule_metrics,
)


def bronze_hvfhv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ride-hail trips twice and return the bronze table. The second run is a no-op."""
    lake = Lakehouse.temporary(spark, data_dir)
    for run_id in ("run_1", "run_2"):
        ingest_trips(lake, RIDE_HAIL, run_id)
    return lake.read(RIDE_HAIL.bronze_table).drop(*INGEST_COLUMNS)


def bronze_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest weather documents twice and return their header fields. The second run is a no-op."""
    lake = Lakehouse.temporary(spark, data_dir)
    for run_id in ("run_1", "run_2"):
        ingest_weather(lake, run_id)
    return lake.read("bronze_weather").drop("results", "batch_id", *INGEST_COLUMNS)


def silver_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return trips from both services that pass every drop rule, and record rule metrics."""
    lake = Lakehouse.temporary(spark, data_dir)

    def load_service(service: Service) -> None:
        trips_df = conform(lake.extract.stream_trips(service), service)
        run_concurrently(
            spark,
            lambda: load_clean(trips_df, lake.table(service.clean_table)),
            lambda: record_rule_metrics(trips_df, lake.table(service.metrics_table)),
        )

    map_concurrently(spark, load_service, SERVICES)
    return lake.clean_trips()


def silver_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return trips from both services that fail a drop rule, with their quarantine reasons."""
    lake = Lakehouse.temporary(spark, data_dir)

    def load_service(service: Service) -> DataFrame:
        table = lake.table(service.quarantine_table)
        load_quarantine(conform(lake.extract.stream_trips(service), service), table)
        return table.read()

    return union_all(map_concurrently(spark, load_service, SERVICES))


def stream_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather documents and return the latest value of each reading."""
    lake = Lakehouse.temporary(spark, data_dir)
    return live.update_latest_weather(lake, lake.extract.stream("weather_docs"))


def stream_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both services and return totals of deduplicated valid trips per day and platform."""
    lake = Lakehouse.temporary(spark, data_dir)
    return live.update_daily_trips(lake, standardize_all(lake.extract.stream_trips))


def stream_quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips and return each file's quarantine rate and whether it exceeds the quality gate threshold."""
    lake = Lakehouse.temporary(spark, data_dir)
    return live.update_quarantine_rates(
        lake, standardize_all(lake.extract.stream_trips)
    )
