"""Shuffle-free merging of a small number of late-arriving rows into files already clustered by date."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    struct,
    substring_index,
    unix_date,
)

# A range overlaps its own files, the tail of an adjacent file and the late-arriving rows. If it reads more than this
# multiple of the target file size, the data is too scattered or too skewed to merge without a shuffle.
MAX_FILES_PER_RANGE = 5

# Key parts are (is_not_null, value) pairs, so that nulls sort first as in Spark. The date is in days since the epoch.
Key = tuple[tuple[bool, object], ...]


@dataclass(frozen=True, order=True)
class FileKeyRange:
    """The minimum and maximum key of a data file."""

    first: Key
    last: Key
    path: str
    size: int


def collect_file_key_ranges(
    df: DataFrame, partition_col: str, keys: Sequence[str]
) -> dict[str, list[FileKeyRange]]:
    """Collect file key ranges by partition. Requires ``file_path`` and ``file_size``; the first key must be a date."""
    file_cols = [partition_col, "file_path", "file_size"]
    key = struct(unix_date(keys[0]), *keys[1:])
    file_stats = (
        df.select(*file_cols, *keys)
        .distinct()
        .groupBy(*file_cols)
        .agg(F.min(key), F.max(key))
    )
    ranges_by_partition: dict[str, list[FileKeyRange]] = {}
    for partition_value, path, size, *bounds in file_stats.collect():
        min_key, max_key = (
            tuple((part is not None, part) for part in bound) for bound in bounds
        )
        ranges_by_partition.setdefault(partition_value, []).append(
            FileKeyRange(min_key, max_key, path, size)
        )
    return ranges_by_partition


def read_in_ranges(
    df: DataFrame, keys: Sequence[str], files: Sequence[FileKeyRange], target_bytes: int
) -> list[DataFrame]:
    """Return a single-partition DataFrame per consecutive key range, or an empty list if a shuffle is required.

    Each range starts at a file's minimum key and reads only the files that it overlaps.
    """
    starts, range_bytes = [], 0
    for file in sorted(files):
        if not starts or (
            range_bytes + file.size / 2 > target_bytes and file.first != starts[-1]
        ):
            starts, range_bytes = [*starts, file.first], 0
        range_bytes += file.size
    files_by_range = {
        (start, end): [
            file
            for file in files
            if file.last >= start and (end is None or file.first < end)
        ]
        for start, end in pairwise([*starts, None])
    }
    if any(
        sum(file.size for file in range_files) > MAX_FILES_PER_RANGE * target_bytes
        for range_files in files_by_range.values()
    ):
        return []

    def read_range(start: Key, end: Key | None) -> DataFrame:
        file_names = [
            file.path.rpartition("/")[2] for file in files_by_range[start, end]
        ]
        in_range = ~_is_before(keys, start) & (
            _is_before(keys, end) if end else lit(True)
        )
        return df.filter(
            substring_index("file_path", "/", -1).isin(file_names) & in_range
        ).coalesce(1)

    return [read_range(*bounds) for bounds in files_by_range]


def _is_before(keys: Sequence[str], bound: Key) -> Column:
    """Build a null-safe ``keys < bound`` predicate, expanded per column so that Parquet statistics can skip pages."""
    values = [
        date_from_unix_date(lit(bound[0][1])),
        *[lit(value) for _, value in bound[1:]],
    ]
    predicate = lit(False)
    for key, (is_not_null, _), value in reversed(
        [*zip(map(col, keys), bound, values, strict=True)]
    ):
        predicate = (
            key.isNull() | (key < value) | ((key <= value) & predicate)
            if is_not_null
            else key.isNull() & predicate
        )
    return predicate
