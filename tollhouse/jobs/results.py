"""Export results to files with Spark's writers, so results of any size are written without truncation."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tollhouse.session import map_concurrently
from tollhouse.sources.files import Location
from tollhouse.sources.landing import CSV_DIALECT

FORMATS = {
    "csv": CSV_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}


def write_results(
    results: Mapping[str, DataFrame], folder: Location, file_format: str
) -> dict[str, Location]:
    """Write each result to a new folder named after its title. The part files preserve row order."""
    locations = {
        title: folder / "_".join(re.findall(r"\w+", title.lower())) for title in results
    }

    def write_result(title: str) -> None:
        df = (
            _serialize_nested_columns(results[title])
            if file_format == "csv"
            else results[title]
        )
        df.write.format(file_format).options(**FORMATS[file_format]).save(
            locations[title].path
        )

    map_concurrently(folder.spark, write_result, results)
    return locations


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``file_order``, a sort key that restores the write order of a result read from Parquet."""
    return df.withColumn(
        "file_order", struct("_metadata.file_name", "_metadata.row_index")
    )


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings, since CSV does not support nested types."""
    nested_columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    return df.withColumns(
        {name: to_json(f"`{name.replace('`', '``')}`") for name in nested_columns}
    )
