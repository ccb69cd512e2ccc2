"""Top-N selection and row numbering per group, without shuffling a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_date,
)

from tollhouse.functions import ColumnOrName, count_rows
from tollhouse.operators.joins import broadcast_if_small, choose_join_strategy
from tollhouse.sources.scratch import materialize


def row_number(group_cols: Sequence[str], order_by: Sequence[ColumnOrName]) -> Column:
    """Return the 1-based row number within each group. Columns given by name sort ascending with nulls last.

    Each group is processed by a single task, so use this only for small groups. Otherwise use ``number_rows``.
    """
    ordering = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    return F.row_number().over(Window.partitionBy(*group_cols).orderBy(*ordering))


def first_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, for groups of any size.

    Spark applies a small rank limit on the map side, so a group shuffles at most ``limit`` rows per input
    partition. For limits above Spark's threshold, that pre-filter is applied explicitly here.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_split", spark_partition_id())
        df = _filter_by_rank(
            with_partition_id, [*group_cols, "_split"], order_by, limit
        ).drop("_split")
    return _filter_by_rank(df, group_cols, order_by, limit)


def earliest_rows(
    df: DataFrame, group_col: str, timestamp_col: str, limit: int
) -> DataFrame:
    """Return ``first_rows`` ordered by timestamp, nulls last, pruning rows that can't qualify before the sort.

    Hourly counts per group, bounded by the date range, give the cutoff hour in which a group reaches ``limit``. Only
    rows up to that hour are ranked. A group below the limit keeps all its rows, including those with null timestamps.
    """
    hour = unix_date(col(timestamp_col).cast("date")).cast("bigint") * 24 + F.hour(
        timestamp_col
    )
    hourly_counts = df.groupBy(col(group_col).alias("_group"), hour.alias("_hour")).agg(
        count_rows("_rows")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy(asc_nulls_last("_hour"))
    )
    cutoffs = (
        hourly_counts.withColumn("_so_far", running_count)
        .filter(col("_so_far") >= limit)
        .groupBy("_group")
        .agg(F.min("_hour").alias("_last_hour"))
    )
    joined_df = df.join(
        broadcast_if_small(materialize(cutoffs)),
        col(group_col).eqNullSafe(col("_group")),
        "left",
    )
    candidates = joined_df.filter(
        isnull("_last_hour") | (hour <= col("_last_hour"))
    ).drop("_group", "_last_hour")
    return first_rows(candidates, [group_col], [timestamp_col], limit)


def _filter_by_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
) -> DataFrame:
    return (
        df.withColumn("_rank", row_number(group_cols, order_by))
        .filter(col("_rank") <= limit)
        .drop("_rank")
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, for groups of any size.

    One range sort spreads each group over as many partitions as it needs. A row's number is its position in
    the group within its partition, plus the group's row count in earlier partitions. The sorted rows are
    materialized so that counts and positions use the same partition boundaries even if an executor is lost.
    """
    sort_keys = [asc_nulls_last(column) for column in (*group_cols, *order_by)]
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )

    # Use a struct as the join key so that null group keys also match.
    join_key = struct("_partition", *group_cols)
    partition_stats = sorted_df.groupBy("_partition", *group_cols).agg(
        count_rows("_size"), F.max("_place").alias("_last_place")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_partition")
    )
    offsets = materialize(
        partition_stats.select(
            join_key.alias("_piece"),
            (running_count - col("_last_place")).alias("_shift"),
        )
    )
    join = choose_join_strategy(offsets)
    joined_df = join(
        sorted_df.withColumn("_piece", join_key), offsets, "_piece", "inner"
    )
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )
