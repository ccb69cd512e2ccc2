"""Strategies for joining a large DataFrame to a lookup table on a potentially skewed key."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tollhouse.operators.frames import has_at_most_rows

MAX_BROADCAST_ROWS = 100_000
MAX_SALTS = 2000

# Arguments: the left DataFrame, the lookup table, the join key and the join type ('inner' or 'left').
Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def choose_join_strategy(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> Join:
    """Choose a join for this lookup or any smaller one: broadcast up to ``max_rows`` rows, otherwise salted."""
    return _broadcast_join if has_at_most_rows(lookup, max_rows) else salted_join


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough. Intended for joins without key skew."""
    return broadcast(rows) if has_at_most_rows(rows, MAX_BROADCAST_ROWS) else rows


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Run a sort-merge join that salts hot keys to keep tasks balanced, regardless of lookup size.

    With n salts, the n most frequent keys are each spread over n tasks, and only their lookup rows are
    replicated. Every other key has less than 1/n of the rows. The salt is a hash of the row's values and input
    partition id, so duplicate rows are spread too, and a retried task assigns each row the same salt.
    """
    num_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    most_frequent = (
        rows.groupBy(key).count().orderBy(desc("count"), key).limit(num_salts)
    )
    hot_keys = broadcast(
        most_frequent.select(key, lit(num_salts)).toDF("_hot_key", "_salts")
    )
    salts_per_key = coalesce("_salts", lit(1))

    def tag_hot_keys(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left").drop(
            "_hot_key"
        )

    salted_df = tag_hot_keys(rows).withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), salts_per_key)
    )
    replicated_lookup = tag_hot_keys(lookup).withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt", "_salts"
    )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    return rows.join(broadcast(lookup), key, how)
