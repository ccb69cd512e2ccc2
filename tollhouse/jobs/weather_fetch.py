"""Land the fallback weather source as JSON documents so that it is ingested like any other fetch."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, array_size, col

from tollhouse.lakehouse import Lakehouse
from tollhouse.plans.fallback_weather import build_fetch_documents
from tollhouse.plans.weather import typed_documents
from tollhouse.sources.files import Location
from tollhouse.sources.landing import as_documents
from tollhouse.study import DateRange


def land_fetch(
    lake: Lakehouse, records: DataFrame, dates: DateRange, fetched_at: datetime
) -> Location:
    """Write one JSON document per station and year to a new landing folder and return the folder.

    The output is JSON Lines, so the file count scales with data volume rather than the number of stations.
    """
    fetched_at_utc = fetched_at.astimezone(UTC)
    folder = (
        lake.landing.weather_folder
        / f"fetch-{fetched_at_utc:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    )
    build_fetch_documents(records, dates, fetched_at_utc.isoformat()).write.json(
        folder.path
    )
    return folder


def describe_fetch(folder: Location) -> DataFrame:
    """Read a landed fetch and return each document's header fields, result count and value range."""
    return typed_documents(as_documents(folder.spark.read.text(folder.path))).select(
        "doc.station",
        col("doc.start").alias("start_date"),
        col("doc.end").alias("end_date"),
        "doc.fetched_at",
        array_size("doc.results").cast("bigint").alias("n_results"),
        array_min("doc.results.value").alias("min_value"),
        array_max("doc.results.value").alias("max_value"),
    )
