"""Helpers for creating, combining and inspecting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tollhouse.functions import ColumnOrName


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. ``fill_missing`` fills missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from Python values or columns. Unlike ``createDataFrame``, starts no Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(ArrayType(row_type)))
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return literal_rows(spark, [], schema).limit(0)


def has_at_most_rows(df: DataFrame, limit: int) -> bool:
    """Check whether ``df`` has at most ``limit`` rows. Reads no columns and stops once the limit is exceeded."""
    return len(df.select().take(limit + 1)) <= limit


def distinct_values(df: DataFrame, column: ColumnOrName) -> list:
    """Collect the distinct values of a low-cardinality calendar column, such as month, for use in a filter."""
    return [value for (value,) in df.select(column).distinct().collect()]
