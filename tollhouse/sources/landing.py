"""Readers for the landing area, where source files are staged for ingestion.

::

    trips/fhvhv_tripdata_*.parquet     ride-hail trips
    trips/yellow_tripdata_*.parquet    street-hail trips
    reference/taxi_zone_lookup*.csv    the zone lookup
    weather/*.json                     one document per file, possibly multiline
    weather/fetch-*/                   the output of one fetch, one document per line
    weather/*.parquet                  a batch of documents, as ``source_file`` and ``doc_text``

A trip delivery is one Parquet file or a directory of part files. A row's lineage is the name of its delivery,
unless the row already has a ``source_file``. Tables in an attached extract are also treated as landed data and
are read in place.
"""

from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType

from tollhouse.operators.frames import empty_frame, union_all
from tollhouse.sources.extract import Extract
from tollhouse.sources.files import Location, stream_reader
from tollhouse.sources.schemas import (
    INPUT_SCHEMAS,
    ZONE_FILE,
    SchemaConflict,
    merge_schemas,
)
from tollhouse.sources.services import Service

LINEAGE_SCHEMA = StructType().add("source_file", StringType())

# Quotes are escaped by doubling, backslashes are literal, and quoted values may span lines.
CSV_DIALECT = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "encoding": "UTF-8",
}


class Landing:
    """Reads landed data in batch or streaming mode.

    A checkpoint is tied to its stream's list of sources. Streams therefore watch every pattern even when
    no files match, and an environment must keep the extract it was first loaded with.
    """

    def __init__(self, folder: Location, extract: Extract | None = None) -> None:
        self.spark = folder.spark
        self.extract = extract
        self.trips_folder = folder / "trips"
        self.zones_folder = folder / "reference"
        self.weather_folder = folder / "weather"

    def make_folders(self) -> None:
        for folder in (self.trips_folder, self.zones_folder, self.weather_folder):
            folder.make_folder()

    def deliveries(self, service: Service) -> list[Location]:
        return self.trips_folder.glob(service.file_pattern)

    def has_trips(self, service: Service) -> bool:
        return bool(self.deliveries(service) or self._extracted(service.extract_table))

    def trip_schema(self, service: Service, skip: Collection[str] = ()) -> StructType:
        """Infer the merged schema from the service's Parquet footers, or return the default if there are no files.

        Deliveries named in ``skip`` aren't opened.
        """
        if not self.has_trips(service):
            return StructType.fromDDL(INPUT_SCHEMAS[service.extract_table])
        deliveries = [
            delivery
            for delivery in self.deliveries(service)
            if delivery.name not in skip
        ]
        paths = [
            location.path
            for location in (*deliveries, *self._extracted(service.extract_table))
        ]
        if not paths:
            return LINEAGE_SCHEMA
        try:
            return merge_schemas(
                self.spark.read.parquet(*paths, mergeSchema=True).schema, LINEAGE_SCHEMA
            )
        except (Py4JJavaError, PySparkException) as error:
            if "CANNOT_MERGE" in str(error):
                raise SchemaConflict(
                    f"landed {service.dataset} files disagree on the type of a column"
                ) from error
            raise

    def trips(
        self,
        service: Service,
        schema: StructType | None = None,
        skip: Collection[str] = (),
    ) -> DataFrame:
        """Read all landed rows for the service, excluding the deliveries named in ``skip``.

        Pass ``schema`` to select columns and avoid schema inference.
        """
        schema = schema or self.trip_schema(service)
        reader = self.spark.read.schema(schema)
        source_dfs = [
            reader.parquet(table.path)
            for table in self._extracted(service.extract_table)
        ]
        if paths := [
            delivery.path
            for delivery in self.deliveries(service)
            if delivery.name not in skip
        ]:
            source_dfs.append(_with_lineage(reader.parquet(*paths), service))
        return union_all(source_dfs) if source_dfs else empty_frame(self.spark, schema)

    def stream_trips(
        self, service: Service, schema: StructType | None = None
    ) -> DataFrame:
        self.trips_folder.check_entry_names()
        reader = stream_reader(self.spark).schema(schema or self.trip_schema(service))
        source_dfs = [
            _with_lineage(
                reader.parquet(self.trips_folder.pattern(service.file_pattern)), service
            )
        ]
        if self.extract:
            source_dfs.append(
                reader.parquet(self.extract.pattern(service.extract_table))
            )
        return union_all(source_dfs)

    def stream_weather(self) -> DataFrame:
        """Stream all weather documents as ``source_file`` and ``doc_text``."""
        folder = self.weather_folder
        folder.make_folder()
        folder.check_entry_names()
        source_dfs = [
            # There may be many JSON files. With a glob in the path, Spark would list each one separately.
            as_documents(
                stream_reader(self.spark).text(
                    folder.path, wholetext=True, pathGlobFilter="*.json"
                )
            ),
            as_documents(stream_reader(self.spark).text(folder.pattern("fetch-*"))),
            stream_reader(self.spark)
            .schema(INPUT_SCHEMAS["weather_docs"])
            .parquet(folder.pattern("*.parquet")),
        ]
        if self.extract:
            source_dfs.append(self.extract.stream("weather_docs"))
        return union_all(source_dfs)

    def zone_files(self) -> list[Location]:
        return self._extracted("zone_lookup") + self.zones_folder.glob(
            "taxi_zone_lookup*.csv"
        )

    def read_zone_file(self, file: Location) -> DataFrame:
        """Read a zone file with its source column names. Only the id is cast, so names are preserved as is."""
        if not file.name.endswith(".csv"):
            return self.extract.read("zone_lookup").toDF(
                *StructType.fromDDL(ZONE_FILE).names
            )
        zones_df = self.spark.read.options(**CSV_DIALECT).csv(
            file.path, mode="FAILFAST"
        )
        return zones_df.withColumn("LocationID", col("LocationID").cast("bigint"))

    def _extracted(self, table: str) -> list[Location]:
        """Return the table's location in the extract as a list, which is empty if the extract or table is missing."""
        return (
            self.extract.folder.glob(self.extract.location(table).name)
            if self.extract
            else []
        )


def _with_lineage(delivered_df: DataFrame, service: Service) -> DataFrame:
    """Fill null ``source_file`` values with the file name, or the parent directory name for part files."""
    file_name = col("_metadata.file_name")
    folder_name = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    delivery_name = when(
        file_name.startswith(service.file_prefix), file_name
    ).otherwise(folder_name)
    return delivered_df.withColumn(
        "source_file", coalesce("source_file", _percent_decode(delivery_name))
    )


def as_documents(text_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's text source to ``source_file`` and ``doc_text``."""
    return text_df.select(_percent_decode(col("_metadata.file_name")), "value").toDF(
        "source_file", "doc_text"
    )


def _percent_decode(name: Column) -> Column:
    """Decode a URI-encoded file name reported by Spark. Plus signs are preserved, not decoded as spaces."""
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
