"""Access to the landing area and named tables of one lakehouse environment."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollhouse.operators.frames import union_all
from tollhouse.operators.layout import Layout
from tollhouse.session import map_concurrently
from tollhouse.sources import schemas
from tollhouse.sources.extract import Extract
from tollhouse.sources.files import Location
from tollhouse.sources.landing import Landing
from tollhouse.sources.scratch import scratch_folder
from tollhouse.sources.services import SERVICES
from tollhouse.sources.tables import MissingTable, StreamTable, Table
from tollhouse.study import STUDY, DateRange, Study

# Tables written by Spark's streaming file sink, mapped to the schema to use while they are empty.
STREAM_TABLES = {
    service.bronze_table: schemas.INPUT_SCHEMAS[service.extract_table]
    for service in SERVICES
}

# Tables that aren't listed are written without partitioning or sorting.
LAYOUTS = {
    **{
        service.clean_table: Layout(("period",), ("pickup_date",), clustered=True)
        for service in SERVICES
    },
    "silver_trips": Layout(
        partition_by=("period",), sort_by=("pickup_date", "pu_zone_id"), clustered=True
    ),
    "gold_platform_daily": Layout(sort_by=("service_date",)),
    "gold_daily_segment": Layout(sort_by=("service_date",)),
    "gold_wait_times": Layout(sort_by=("service_date",)),
    "live_trip_keys": Layout(partition_by=("period",), sort_by=("pickup_date",)),
    "live_weather": Layout(partition_by=("shard",)),
    "trips_partitioned": Layout(partition_by=("pickup_date",)),
    "trips_clustered": Layout(sort_by=("pickup_date", "pu_zone_id"), clustered=True),
}


class Lakehouse:
    """A lakehouse stored under ``<root>/<environment>``. All state is in files, so any session can resume from it.

    Args:
        spark: The session that runs its jobs.
        root: A folder or URI accessible to all executors.
        environment: A name such as 'dev' or 'prod'. Environments are fully isolated.
        extract: A folder of Parquet tables to treat as landed data. It is read in place.
        study: The dates and thresholds of the toll under study.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "dev",
        extract: str | None = None,
        study: Study = STUDY,
    ) -> None:
        self.spark = spark
        self.environment = _validate_name(environment)
        self.study = study
        self.folder = Location(spark, str(root)) / environment
        self.extract = Extract(spark, extract) if extract else None
        self.landing = Landing(self.folder / "landing", self.extract)

    @classmethod
    def temporary(cls, spark: SparkSession, extract: str | None = None) -> "Lakehouse":
        """Create an empty lakehouse that exists for the lifetime of the Spark application."""
        return cls(spark, scratch_folder(spark).path, extract=extract)

    def location(self, name: str) -> Location:
        return self.folder / "tables" / _validate_name(name)

    def table(self, name: str) -> Table:
        if name in STREAM_TABLES:
            raise ValueError(f"{name} is filled by a stream; batch jobs only read it")
        return Table(self.location(name), LAYOUTS.get(name))

    def stream_table(self, name: str) -> StreamTable:
        return StreamTable(self.location(name), STREAM_TABLES[name])

    def table_names(self, pattern: str = "*") -> list[str]:
        return [table.name for table in (self.folder / "tables").glob(pattern)]

    def exists(self, name: str) -> bool:
        return self._any_table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table without row filters or column masks. User reads go through ``governance.policies.read_as``."""
        return self._any_table(name).read()

    def files(self, name: str) -> DataFrame:
        """Return the ``file_path`` and ``file_size`` of a table's current data files."""
        return self._any_table(name).files().select("file_path", "file_size")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def clean_trips(self) -> DataFrame:
        """Return the valid trips of both services, before deduplication."""
        return union_all(self.read(service.clean_table) for service in SERVICES)

    def quarantined_trips(self) -> DataFrame:
        """Return the invalid trips of both services, with their quarantine reasons."""
        return union_all(self.read(service.quarantine_table) for service in SERVICES)

    def trips_within(self, dates: DateRange) -> DataFrame:
        """Return the deduplicated trips picked up within ``dates``, using partition pruning on the month."""
        return self.read("silver_trips").filter(
            col("period").isin(dates.months()) & dates.contains("pickup_date")
        )

    def restore(self, *names: str) -> None:
        """Seed operational tables from their copies in the extract. Existing tables are skipped."""
        missing = [name for name in names if not self.exists(name)]
        if missing and not self.extract:
            raise MissingTable(
                f"there is no extract to restore {', '.join(missing)} from"
            )
        map_concurrently(
            self.spark,
            lambda name: self.table(name).replace(self.extract.read(name)),
            missing,
        )

    def _any_table(self, name: str) -> Table | StreamTable:
        return self.stream_table(name) if name in STREAM_TABLES else self.table(name)


def _validate_name(name: str) -> str:
    """Check that an environment or table name is safe to use as a folder name and SQL identifier."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a name consists of letters, digits and underscores, unlike {name!r}"
        )
    return name
