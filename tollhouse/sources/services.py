"""The two trip services and their file and table naming conventions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Service:
    """A trip service, identified by ``name`` in rows and tables and by ``dataset`` in files and manifest entries."""

    name: str
    dataset: str
    pickup_column: str

    @property
    def file_prefix(self) -> str:
        return f"{self.dataset}_tripdata_"

    @property
    def file_pattern(self) -> str:
        return f"{self.file_prefix}*.parquet"

    @property
    def extract_table(self) -> str:
        return f"{self.name}_trips"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}_trips"

    @property
    def clean_table(self) -> str:
        return f"silver_{self.name}_clean"

    @property
    def quarantine_table(self) -> str:
        return f"silver_{self.name}_quarantine"

    @property
    def metrics_table(self) -> str:
        return f"rule_metrics_{self.name}"


RIDE_HAIL = Service(name="hvfhv", dataset="fhvhv", pickup_column="pickup_datetime")
STREET_HAIL = Service(
    name="yellow", dataset="yellow", pickup_column="tpep_pickup_datetime"
)
SERVICES = (RIDE_HAIL, STREET_HAIL)
