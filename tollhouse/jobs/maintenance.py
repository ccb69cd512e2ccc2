"""Table maintenance: file statistics and compaction."""

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StructType

from tollhouse.functions import count_rows
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import union_all
from tollhouse.operators.merging import collect_file_key_ranges, read_in_ranges
from tollhouse.plans.clustering import range_partition_trips
from tollhouse.session import map_concurrently, sharing_settings
from tollhouse.sources.schemas import CONFORMED_TRIP
from tollhouse.sources.services import SERVICES
from tollhouse.sources.tables import Table

MIN_FILE_BYTES = 4 * 2**20
MAX_FILE_BYTES = 256 * 2**20
# Each clustered file is sorted by a single task, and its rows take over 10x the file size in memory.
MAX_CLUSTERED_FILE_BYTES = 32 * 2**20

# Spark would otherwise run a union of single-partition DataFrames as one task.
TASK_PER_RANGE_CONF = {"spark.sql.unionOutputPartitioning": "false"}

TRIP_TABLES = [*[service.clean_table for service in SERVICES], "silver_trips"]


def file_summary(table: Table) -> DataFrame:
    """Return one row with ``table_files`` and ``table_bytes`` for the table's current data files."""
    return table.files().agg(
        count_rows("table_files"), zeroifnull(F.sum("file_size")).alias("table_bytes")
    )


def maintain_trip_tables(lake: Lakehouse) -> list[str]:
    """Cluster and compact the clean tables and ``silver_trips``, and return the names of those rewritten.

    Incremental load progress is preserved, so this is safe to run between loads.
    """
    results = map_concurrently(
        lake.spark, lambda name: compact(lake.table(name)), TRIP_TABLES
    )
    return [
        name
        for name, was_rewritten in zip(TRIP_TABLES, results, strict=True)
        if was_rewritten
    ]


def compact(table: Table) -> bool:
    """Compact fragmented data into target-sized files using the table's layout, without changing any rows.

    Data from multiple writes is always compacted, because their key ranges overlap and they may contain
    superseded rows. For partitioned tables, only the affected partitions are rewritten.
    """
    partition_column = table.layout.first_partition
    writes = table.version().writes
    if all(partition_column in write.slices for write in writes):
        return _compact_partitions(table, partition_column)
    file_count, size = file_summary(table).first()
    target_files = _target_file_count(table, size)
    is_fragmented = (
        len(writes) > 1
        or not writes[0].arranged
        or (file_count > target_files and not partition_column)
    )
    if is_fragmented:
        table.replace(table.read(), files=target_files)
    return is_fragmented


def _compact_partitions(table: Table, column: str) -> bool:
    partition_writes = [
        (value, write)
        for write in table.version().writes
        for value in write.live_slices(column)
    ]
    write_counts = Counter(value for value, _ in partition_writes)
    fragmented_partitions = {
        value
        for value, write in partition_writes
        if write_counts[value] > 1 or not write.arranged
    }
    if fragmented_partitions:
        (size,) = (
            table.files()
            .filter(col(column).isin(fragmented_partitions))
            .agg(F.sum("file_size"))
            .first()
        )
        if (
            table.layout.clustered
            and table.version().schema.names == StructType.fromDDL(CONFORMED_TRIP).names
        ):
            _compact_trips(
                table, column, fragmented_partitions, _target_file_bytes(table, size)
            )
        else:
            table.replace_slices(
                table.read(),
                column,
                fragmented_partitions,
                files=_target_file_count(table, size),
            )
    return bool(fragmented_partitions)


def _compact_trips(
    table: Table, column: str, months: set[str], file_bytes: int
) -> None:
    """Merge late-arriving rows into mostly clustered months by key range. Only the remaining months are shuffled."""
    sort_keys = table.layout.sort_by
    trips = table.read(with_files=True)
    clustered_write_ids = [
        write.id for write in table.version().writes if write.arranged
    ]
    compacted_dfs, shuffle_bytes_by_month = [], {}
    for month, files in collect_file_key_ranges(
        trips.filter(col(column).isin(months)), column, sort_keys
    ).items():
        total_bytes = sum(file.size for file in files)
        clustered_bytes = sum(
            file.size
            for file in files
            if any(write_id in file.path for write_id in clustered_write_ids)
        )
        range_dfs = 2 * clustered_bytes > total_bytes and read_in_ranges(
            trips.filter(col(column) == month), sort_keys, files, file_bytes
        )
        if range_dfs:
            compacted_dfs.append(union_all(range_dfs).drop("file_path", "file_size"))
        else:
            shuffle_bytes_by_month[month] = total_bytes
    if shuffle_bytes_by_month or not compacted_dfs:
        target_files = max(
            1, math.ceil(sum(shuffle_bytes_by_month.values()) / file_bytes)
        )
        compacted_dfs.append(
            range_partition_trips(
                trips.filter(col(column).isin(list(shuffle_bytes_by_month))),
                sort_keys,
                target_files,
            )
        )
    with sharing_settings(table.spark, TASK_PER_RANGE_CONF):
        table.for_ranged_rows().replace_slices(
            union_all(compacted_dfs).sortWithinPartitions(*sort_keys), column, months
        )


def _target_file_count(table: Table, size: int) -> int:
    return max(1, math.ceil(size / _target_file_bytes(table, size)))


def _target_file_bytes(table: Table, size: int) -> int:
    """Return the largest file size that still gives every core a file to read, clamped to the size limits."""
    bytes_per_core = size / table.spark.sparkContext.defaultParallelism
    max_bytes = MAX_CLUSTERED_FILE_BYTES if table.layout.clustered else MAX_FILE_BYTES
    return math.ceil(min(max(bytes_per_core, MIN_FILE_BYTES), max_bytes))
