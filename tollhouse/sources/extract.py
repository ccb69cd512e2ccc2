"""Read an extract: a directory with one Parquet table per input, such as an export of past deliveries.

An extract's trip and weather tables combine many source files. Each row records its origin in
``source_file``. Extracts are read-only.
"""

from pyspark.sql import DataFrame, SparkSession

from tollhouse.sources.files import Location, stream_reader
from tollhouse.sources.schemas import INPUT_SCHEMAS, OPERATIONAL_SCHEMAS
from tollhouse.sources.services import Service

SCHEMAS = INPUT_SCHEMAS | OPERATIONAL_SCHEMAS


class Extract:
    """Reads extract tables with explicit schemas. Each table is a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, str(folder))

    def location(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"

    def pattern(self, table: str) -> str:
        """Return the table path as a glob, because the streaming file source treats a plain path as a directory."""
        return self.folder.pattern(f"{{{table}.parquet}}")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.location(table).path)

    def stream(self, table: str) -> DataFrame:
        return (
            stream_reader(self.spark)
            .schema(SCHEMAS[table])
            .parquet(self.pattern(table))
        )

    def trips(self, service: Service) -> DataFrame:
        return self.read(service.extract_table)

    def stream_trips(self, service: Service) -> DataFrame:
        return self.stream(service.extract_table)
