"""Shared input conventions and DataFrame helpers for the corpus operators."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tollhouse.operators.ranking import first_rows
from tollhouse.session import using_settings
from tollhouse.sources.scratch import materialize

# Assumes two or three numeric columns per row, which gives a hash table of about 64 MB.
MAX_BROADCAST_KEYS = 1_000_000


def documents(rows: DataFrame, key: str = "doc_id", content: str = "text") -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate by it, keeping the row with the smallest ``content`` value.

    The duplicate check reads only the key column, so text is not shuffled when the keys are already unique.
    """
    non_null_rows = rows.filter(col(key).isNotNull())
    if non_null_rows.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_rows
    packed_rows = non_null_rows.select(key, content, struct("*").alias("row"))
    return first_rows(packed_rows, [key], [content, col("row").cast("string")]).select(
        "row.*"
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in ``[0, num_buckets)``. Deterministic, so task retries assign the same buckets."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it per lambda call."""
    return transform(array(value), lambda x: func(x))[0]


def limit_arrow_batch_size(
    spark: SparkSession, megabytes: int
) -> AbstractContextManager:
    """Temporarily cap the size of Arrow batches sent to Python. The JVM and Python each hold several copies."""
    return using_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": f"{megabytes}m"}
    )


def prepare_join_lookup(keys: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining to a large DataFrame.

    The table is broadcast if its row count is small enough. Otherwise the join shuffles, and because this side
    is a plain table scan rather than an aggregate, adaptive query execution can split skewed partitions.
    """
    lookup = materialize(keys)
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_KEYS else lookup


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, leaving their columns unchanged."""
    excluded_ids = prepare_join_lookup(excluded.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
