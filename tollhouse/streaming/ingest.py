"""Ingest raw rows from landing files into bronze exactly once, adding source and ingestion metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.layout import repartition_to_cores
from tollhouse.plans.weather import parse_documents
from tollhouse.session import limit_task_size
from tollhouse.sources.schemas import BRONZE_WEATHER, merge_schemas
from tollhouse.sources.services import Service
from tollhouse.streaming.batches import apply_new_batches

INGEST_COLUMNS = ["ingested_at", "ingest_run_id"]


def ingest_trips(lake: Lakehouse, service: Service, run_id: str) -> None:
    """Append the service's new files to its bronze table.

    A file stream's schema is fixed at startup, so the Parquet footers of new files are read first. New
    columns are added without reloading older files; a type change raises ``SchemaConflict``.
    """
    if not lake.landing.has_trips(service):
        return
    bronze = lake.stream_table(service.bronze_table)
    file_names = [delivery.name for delivery in lake.landing.deliveries(service)]
    inspected_files = bronze.get_property("inspected", [])
    schema = merge_schemas(
        bronze.recorded_schema(),
        lake.landing.trip_schema(service, skip=set(inspected_files)),
    )
    with limit_task_size(lake.spark):
        bronze.load(
            _add_ingestion_metadata(lake.landing.stream_trips(service, schema), run_id),
            inspected=file_names,
        )


def ingest_weather(lake: Lakehouse, run_id: str) -> None:
    """Append one row per new weather document to the bronze table, including malformed documents."""
    bronze = lake.table("bronze_weather")
    bronze.create_if_missing(BRONZE_WEATHER)

    def append_batch(documents_df: DataFrame, batch_id: int) -> None:
        parsed_df = _add_ingestion_metadata(
            parse_documents(repartition_to_cores(documents_df)), run_id
        )
        bronze.append(
            parsed_df.withColumn("batch_id", lit(batch_id)), last_batch=batch_id
        )

    apply_new_batches(lake.landing.stream_weather(), bronze, append_batch)


def _add_ingestion_metadata(df: DataFrame, run_id: str) -> DataFrame:
    return df.withColumns(
        {"ingested_at": current_timestamp(), "ingest_run_id": lit(run_id)}
    )
