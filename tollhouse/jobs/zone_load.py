"""Load the zone lookup table from landed files, processing each file exactly once."""

import logging
from dataclasses import dataclass

from pyspark.sql.functions import col, count_distinct, count_if, lit

from tollhouse.functions import count_rows
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import union_all
from tollhouse.plans.zones import zone_dimension
from tollhouse.sources.schemas import ZONE_FILE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ZoneLoadResult:
    """The number of rows one run inserted into ``ref_taxi_zone``, and the table's counts after the load."""

    inserted_rows: int
    stored_rows: int
    distinct_ids: int


def load_zones(lake: Lakehouse) -> ZoneLoadResult:
    """Append new zone files to ``ref_taxi_zone`` and publish ``dim_zone``. Without new files, nothing changes.

    The names of the loaded files are committed together with their rows, so no file is loaded twice.
    """
    ref_table = lake.table("ref_taxi_zone")
    dim_table = lake.table("dim_zone")
    ref_table.create_if_missing(f"{ZONE_FILE}, file_number int")
    already_loaded = ref_table.get_property("loaded_files", [])
    new_files = [
        file for file in lake.landing.zone_files() if file.name not in already_loaded
    ]
    loaded_files = already_loaded + [file.name for file in new_files]
    if new_files:
        zone_dfs = (
            lake.landing.read_zone_file(file).withColumn(
                "file_number", lit(file_number)
            )
            for file_number, file in enumerate(new_files, start=len(already_loaded) + 1)
        )
        ref_table.append(
            union_all(zone_dfs, fill_missing=True), loaded_files=loaded_files
        )

    zones = ref_table.read()
    if dim_table.get_property("loaded_files") != loaded_files:
        dim_table.replace(zone_dimension(zones), loaded_files=loaded_files)

    counts = zones.agg(
        count_if(col("file_number") > len(already_loaded)).alias("inserted_rows"),
        count_rows("stored_rows"),
        count_distinct("LocationID").alias("distinct_ids"),
    )
    result = ZoneLoadResult(**counts.first().asDict())
    if result.stored_rows != result.distinct_ids:
        log.warning(
            "ref_taxi_zone has %d rows for %d zone ids",
            result.stored_rows,
            result.distinct_ids,
        )
    return result
