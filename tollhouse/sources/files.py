"""Path utilities for any Hadoop-compatible file system. No operation overwrites or deletes data."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Maximum bytes per micro-batch. Splits a large backlog into separate commits, so an interruption loses only one batch.
BATCH_SIZE_SETTING = "spark.tollhouse.maxBytesPerBatch"

# Spark treats paths with these characters as globs. In a stream, one such file causes its whole batch to repeat.
GLOB_CHARACTERS = "*?[]{}\\"


class UnreadablePath(ValueError):
    """Raised when a path contains a character that Spark would interpret as glob syntax."""


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    batch_size = spark.conf.get(BATCH_SIZE_SETTING, None)
    return reader.option("maxBytesPerTrigger", batch_size) if batch_size else reader


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __post_init__(self) -> None:
        if set(self.path) & set(GLOB_CHARACTERS):
            raise UnreadablePath(
                f"rename {self.path}: Spark misreads paths that hold any of {GLOB_CHARACTERS}"
            )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.path.rpartition("/")[0])

    def pattern(self, name_glob: str) -> str:
        """Return the full glob path for ``name_glob`` in this directory."""
        return f"{self.path.rstrip('/')}/{name_glob}"

    def check_entry_names(self) -> None:
        """Raise ``UnreadablePath`` if any entry name in this directory contains a glob character."""
        escaped = "".join(f"\\{character}" for character in GLOB_CHARACTERS)
        self.glob(f"*[{escaped}]*")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def glob(self, name_glob: str) -> list["Location"]:
        """List matching entries, sorted by name. Returns an empty list if the directory doesn't exist."""
        return [
            self / name
            for name in sorted(
                status.getPath().getName() for status in self._matches(name_glob)
            )
        ]

    def last(self, name_glob: str) -> "Location | None":
        """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
        matches = self._matches(name_glob)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_file = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return self._as_hadoop_path(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _matches(self, name_glob: str) -> Sequence[JavaObject]:
        return (
            self.file_system.globStatus(self._as_hadoop_path(self.pattern(name_glob)))
            or []
        )

    def _as_hadoop_path(self, path: str) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
