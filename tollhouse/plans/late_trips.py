"""Deduplicate incoming trips against existing ones without shuffling rows that can't match."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    broadcast,
    col,
    expr,
    when,
    zeroifnull,
)

from tollhouse.functions import elapsed_seconds
from tollhouse.plans.clustering import delivered_columns, pack, unpack
from tollhouse.plans.trips import dedup_window, is_first_in_window, with_normalized_key


def shared_seconds(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build a bitmap of pickup seconds found in both inputs, one row per 64 seconds. The date range bounds its size."""
    bucket, bit_mask = _bitmap_bucket_and_bit()
    is_new = col("is_new")
    shared_bits = bit_or(when(is_new, bit_mask)).bitwiseAND(
        bit_or(when(~is_new, bit_mask))
    )
    bitmap = (
        _with_epoch_second(_union_with_new_flag(existing, incoming))
        .groupBy(bucket.alias("_span"))
        .agg(shared_bits.alias("_seconds"))
    )
    return bitmap.filter("_seconds != 0")


def split_by_shared_seconds(
    trips: DataFrame, bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those whose pickup second is set in the ``shared_seconds`` bitmap, and all others."""
    bucket, bit_mask = _bitmap_bucket_and_bit()
    joined = _with_epoch_second(trips).join(
        broadcast(bitmap), bucket == col("_span"), "left"
    )
    is_shared = zeroifnull("_seconds").bitwiseAND(bit_mask) != 0
    return joined.filter(is_shared).select(*trips.columns), joined.filter(
        ~is_shared
    ).select(*trips.columns)


def select_trips_to_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each trip's top-ranked row if it is an incoming one. ``displaces`` is true if it replaces an existing row."""
    combined = unpack(
        pack(_union_with_new_flag(existing, incoming)).repartition(
            "pickup_ts", "pu_zone_id"
        )
    )
    window = dedup_window(ties=["is_new"])
    all_new = bool_and("is_new").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged = with_normalized_key(combined).withColumns(
        {"is_best": is_first_in_window(window), "displaces": ~all_new}
    )
    return flagged.filter("is_best AND is_new").select(
        *delivered_columns(), "displaces"
    )


def _union_with_new_flag(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    columns = delivered_columns()
    return existing.selectExpr(*columns, "false AS is_new").union(
        incoming.selectExpr(*columns, "true AS is_new")
    )


def _with_epoch_second(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "_second",
        elapsed_seconds(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), "pickup_ts"),
    )


def _bitmap_bucket_and_bit() -> tuple[Column, Column]:
    """Return a pickup's 64-second bucket and its bit mask within that bucket."""
    return expr("shiftright(_second, 6)"), expr("shiftleft(1L, int(_second & 63))")
