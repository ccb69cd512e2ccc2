"""Estimate scan cost from Parquet footers. Executors read only the metadata, not the rows."""

import sys
from collections.abc import Collection, Iterable, Iterator, Mapping
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value, so executors need only pyarrow installed and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Inclusive (min, max) filter range per column.
Bounds = Mapping[str, tuple[int, int] | tuple[date, date]]


def read_row_group_stats(
    files_df: DataFrame, bounds: Bounds, columns: Collection[str]
) -> DataFrame:
    """Return one row per row group of each ``file_path``, with its ``rows`` and the compressed ``bytes`` of ``columns``.

    ``may_match`` is false if the row group's statistics show that no row falls within ``bounds``.
    """

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            footer = pq.read_metadata(_to_arrow_path(path))
            row_group_stats = [
                _describe_row_group(footer.row_group(index), bounds, columns)
                for index in range(footer.num_row_groups)
            ]
            if row_group_stats:
                yield pa.RecordBatch.from_pylist(
                    [{"file_path": path} | stats for stats in row_group_stats]
                )

    output_schema = "file_path string, rows long, bytes long, may_match boolean"
    return files_df.select("file_path").mapInArrow(read_footers, output_schema)


def _describe_row_group(
    row_group: pq.RowGroupMetaData, bounds: Bounds, columns: Collection[str]
) -> dict:
    chunks = {
        chunk.path_in_schema: chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
    }
    return {
        "rows": row_group.num_rows,
        "bytes": sum(
            chunk.total_compressed_size
            for name, chunk in chunks.items()
            if name in columns
        ),
        "may_match": all(
            _may_overlap_range(chunks[name].statistics, *bounds[name])
            for name in bounds.keys() & chunks.keys()
        ),
    }


def _may_overlap_range(
    statistics: pq.Statistics | None, low: int | date, high: int | date
) -> bool:
    if statistics is None:
        return True
    return (
        statistics.min <= high and statistics.max >= low
        if statistics.has_min_max
        else statistics.num_values > 0
    )


def _to_arrow_path(path: str) -> str:
    """Convert a local or S3 Hadoop URI to the format Arrow expects."""
    return path.removeprefix("file:").replace("s3a://", "s3://", 1)
