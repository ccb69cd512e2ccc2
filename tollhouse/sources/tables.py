"""Parquet tables with atomic commits, so readers never see partial writes.

A ``StreamTable`` is written by Spark's file sink, which commits each batch exactly once. Spark has no such
guarantee for batch writes to plain Parquet: an overwrite deletes the old files first. Each write to a
``Table`` therefore goes to a new directory and becomes visible once a JSON version file references it::

    <table>/data/_write=<id>/...
    <table>/versions/0000000003.json

Running queries keep reading their snapshot, and a failed write leaves the table unchanged. Each table
supports one writer at a time.
"""

import dataclasses
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tollhouse.operators.frames import empty_frame
from tollhouse.operators.layout import Layout
from tollhouse.session import sharing_settings
from tollhouse.sources.files import Location, stream_reader
from tollhouse.sources.schemas import merge_schemas

FILE_LISTING_SCHEMA = "file_path string, file_size bigint"

# Even at its fastest level, Zstandard makes trip files about 20% smaller than Snappy.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# By default, each task sorts its rows by partition before writing. Keeping one writer open per month avoids
# that sort. Above this limit, Spark falls back to sorting the remaining rows, which can spill to disk.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class MissingTable(LookupError):
    """Raised when reading a table that has not been created yet."""


@dataclass(frozen=True)
class Write:
    """Metadata for one of a table's data directories.

    Attributes:
        id: The write ID used in the directory name.
        batch: The highest micro-batch ID its rows can come from.
        arranged: Whether the table's layout was applied to its rows.
        slices: All values covered by this write, per tracked column.
        replaced: The values whose rows were overwritten by a later write, per tracked column.
    """

    id: str
    batch: int = -1
    arranged: bool = True
    slices: dict[str, list[str]] = field(default_factory=dict)
    replaced: dict[str, list[str]] = field(default_factory=dict)

    def without(self, column: str, values: Collection[str]) -> "Write":
        excluded = set(values) & set(self.slices.get(column, values)) | set(
            self.replaced.get(column, [])
        )
        return (
            dataclasses.replace(
                self, replaced=self.replaced | {column: sorted(excluded)}
            )
            if excluded
            else self
        )

    def live_slices(self, column: str) -> list[str]:
        return sorted(set(self.slices[column]) - set(self.replaced.get(column, [])))

    @property
    def is_live(self) -> bool:
        return all(map(self.live_slices, self.slices))


@dataclass(frozen=True)
class Version:
    """A snapshot of a table's metadata. Version 0 is the state before the first write."""

    number: int = 0
    columns: dict[str, Any] | None = None
    writes: list[Write] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns) if self.columns else StructType()

    @classmethod
    def latest(cls, location: Location) -> "Version":
        version_file = (location / "versions").last("*.json")
        if version_file is None:
            return cls()
        metadata = json.loads(version_file.read_text())
        return cls(
            **metadata | {"writes": [Write(**write) for write in metadata["writes"]]}
        )

    def commit_next(
        self, location: Location, properties: dict[str, Any], **changes: Any
    ) -> None:
        """Commit the next version. Fails if a concurrent writer has already committed it."""
        version = dataclasses.replace(
            self,
            number=self.number + 1,
            properties=self.properties | properties,
            **changes,
        )
        (location / "versions" / f"{version.number:010d}.json").create_text(
            json.dumps(dataclasses.asdict(version))
        )


class Table:
    """A versioned table that supports batch overwrites and appends.

    Extra keyword arguments to a write are committed atomically with the data as table properties, which
    jobs use to track progress. Properties persist across later writes.
    """

    def __init__(self, location: Location, layout: Layout | None = None) -> None:
        self.spark = location.spark
        self.location = location
        self.layout = layout or Layout()
        self._data = location / "data"

    def for_ranged_rows(self) -> "Table":
        """Return this table configured for input that is already range-partitioned and sorted to match the layout."""
        return Table(self.location, dataclasses.replace(self.layout, ranged=True))

    def version(self) -> Version:
        return Version.latest(self.location)

    def exists(self) -> bool:
        return self.version().columns is not None

    def get_property(self, name: str, default: Any = None) -> Any:
        return self.version().properties.get(name, default)

    def set_properties(self, **properties: Any) -> None:
        self.version().commit_next(self.location, properties)

    def create_if_missing(self, schema: StructType | str) -> None:
        current = self.version()
        if current.columns is None:
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            current.commit_next(self.location, {}, columns=parsed_schema.jsonValue())

    def read(
        self, with_files: bool = False, after_batch: int | None = None
    ) -> DataFrame:
        """Read the current snapshot. ``with_files`` adds the ``file_path`` and ``file_size`` of each row's file.

        ``after_batch`` skips directories with no newer batches. A compacted directory can mix old and new batches.
        """
        version = self.version()
        if version.columns is None:
            raise MissingTable(f"there is no table at {self.location.path}")
        schema = (
            merge_schemas(version.schema, StructType.fromDDL(FILE_LISTING_SCHEMA))
            if with_files
            else version.schema
        )
        writes = [
            write
            for write in version.writes
            if after_batch is None or write.batch > after_batch
        ]
        if not writes:
            return empty_frame(self.spark, schema)

        df = self._scan(version.schema, writes)
        for write in writes:
            for column, values in write.replaced.items():
                df = df.filter(
                    ~(
                        (col("_write") == write.id) & col(column).isin(values)
                    ).eqNullSafe(True)
                )
        if with_files:
            df = df.select("*", "_metadata.file_path", "_metadata.file_size")
        return df.to(schema.toNullable())

    def files(self) -> DataFrame:
        """List ``file_path``, ``file_size`` and partition values of the current data files without opening them."""
        return _list_files(self._data, self._paths(self.version().writes))

    def replace(
        self,
        rows: DataFrame,
        files: int | None = None,
        arrange: bool = True,
        **properties: Any,
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from this table. See ``append`` for ``arrange``."""
        current = self.version()
        write = self._write(
            self.layout.arrange(rows, files) if arrange else rows,
            current.properties | properties,
        )
        writes = [dataclasses.replace(write, arranged=arrange)]
        current.commit_next(
            self.location, properties, columns=rows.schema.jsonValue(), writes=writes
        )

    def append(
        self, rows: DataFrame, arrange: bool = True, **properties: Any
    ) -> DataFrame:
        """Append ``rows`` and return them as read back from storage. New columns are null in existing rows.

        ``arrange=False`` avoids a shuffle and defers applying the table's layout until compaction.
        """
        current = self.version()
        schema = merge_schemas(current.schema, rows.schema)
        write = self._write(
            self.layout.arrange(rows) if arrange else rows,
            current.properties | properties,
        )
        writes = [*current.writes, dataclasses.replace(write, arranged=arrange)]
        current.commit_next(
            self.location, properties, columns=schema.jsonValue(), writes=writes
        )
        return self._scan(schema, [write]).to(schema.toNullable())

    def replace_slices(
        self,
        rows: DataFrame,
        column: str,
        values: Collection[str],
        files: int | None = None,
        **properties: Any,
    ) -> None:
        """Overwrite only the rows where ``column`` is in ``values``. No other rows are computed or written.

        Pass the values as strings, such as ISO dates. Spark casts them to the column's type.
        """
        current = self.version()
        schema = merge_schemas(current.schema, rows.schema)
        slices = sorted(set(values))
        replacement_df = self.layout.arrange(
            rows.filter(col(column).isin(slices)), files
        )
        new = self._write(replacement_df, current.properties | properties)
        new = dataclasses.replace(new, slices={column: slices} | new.slices)
        writes = [
            write
            for write in (*[old.without(column, slices) for old in current.writes], new)
            if write.is_live
        ]
        current.commit_next(
            self.location, properties, columns=schema.jsonValue(), writes=writes
        )

    def unused_folders(self) -> list[Location]:
        """List data directories not referenced by the current version, for cleanup by a retention policy."""
        referenced = [self._folder(write) for write in self.version().writes]
        return [
            folder for folder in self._data.glob("_write=*") if folder not in referenced
        ]

    def _folder(self, write: Write) -> Location:
        # Use Hive-style partition naming so Spark can read multiple writes in one scan.
        return self._data / f"_write={write.id}"

    def _paths(self, writes: Sequence[Write]) -> list[str]:
        """Return the data paths for ``writes``, excluding overwritten partitions."""

        def get_active_folders(write: Write) -> list[Location]:
            column = self.layout.first_partition
            if column in write.slices and column in write.replaced:
                return [
                    self._folder(write) / f"{column}={value}"
                    for value in write.live_slices(column)
                ]
            return [self._folder(write)]

        return [folder.path for write in writes for folder in get_active_folders(write)]

    def _scan(self, schema: StructType, writes: Sequence[Write]) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._data.path)
            .parquet(*self._paths(writes))
        )

    def _write(self, rows: DataFrame, properties: dict[str, Any]) -> Write:
        write = Write(f"w{uuid.uuid4().hex}", properties.get("last_batch", -1))
        writer = rows.write.options(**PARQUET_OPTIONS).partitionBy(
            *self.layout.partition_by
        )
        with sharing_settings(
            rows.sparkSession,
            CONCURRENT_WRITER_SETTINGS if self.layout.clustered else {},
        ):
            writer.parquet(self._folder(write).path)
        if column := self.layout.first_partition:
            values = [
                folder.name.partition("=")[2]
                for folder in self._folder(write).glob(f"{column}=*")
            ]
            # Directory names for null or escaped partition values don't match the original values.
            if not any(value.startswith("__") or "%" in value for value in values):
                return dataclasses.replace(write, slices={column: values})
        return write


class StreamTable:
    """An append-only table written by one stream. Reads as empty with ``initial_schema`` before the first load."""

    def __init__(self, location: Location, initial_schema: str) -> None:
        self.spark = location.spark
        self.location = location
        self.initial_schema = initial_schema
        self._data = location / "data"

    def exists(self) -> bool:
        return self._data.exists()

    def get_property(self, name: str, default: Any = None) -> Any:
        return Version.latest(self.location).properties.get(name, default)

    def recorded_schema(self) -> StructType:
        """Return the merged schema of all loads so far."""
        return Version.latest(self.location).schema

    def read(self) -> DataFrame:
        """Read all committed batches. Columns missing from a batch are null in its rows."""
        if not self.exists():
            return empty_frame(self.spark, self.initial_schema)
        schema = self.recorded_schema()
        return self.spark.read.schema(schema).parquet(self._data.path).to(schema)

    def files(self) -> DataFrame:
        """List ``file_path`` and ``file_size`` of the committed data files."""
        return _list_files(self._data, [self._data.path] if self.exists() else [])

    def read_stream(self) -> DataFrame:
        """Read the committed rows as a stream for downstream tables."""
        return (
            stream_reader(self.spark)
            .schema(self.recorded_schema())
            .parquet(self._data.path)
        )

    def load(self, stream_df: DataFrame, **properties: Any) -> None:
        """Append all data available since the last checkpoint, then stop.

        New columns and properties are committed together before the stream starts.
        """
        current = Version.latest(self.location)
        schema = merge_schemas(current.schema, stream_df.schema.toNullable())
        if (
            schema != current.schema
            or current.properties | properties != current.properties
        ):
            current.commit_next(self.location, properties, columns=schema.jsonValue())
        (
            stream_df.writeStream.format("parquet")
            .options(**PARQUET_OPTIONS)
            .option("checkpointLocation", (self.location / "checkpoint").path)
            .trigger(availableNow=True)
            .start(self._data.path)
            .awaitTermination()
        )


def _list_files(base: Location, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return empty_frame(base.spark, FILE_LISTING_SCHEMA)
    files_df = (
        base.spark.read.format("binaryFile")
        .option("basePath", base.path)
        .load(list(paths))
    )
    return files_df.drop("content", "modificationTime").withColumnsRenamed(
        {"path": "file_path", "length": "file_size"}
    )
