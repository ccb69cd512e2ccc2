"""Data profiling for raw trips, used to set data quality thresholds and detect bad source files."""

from collections.abc import Iterable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    substring,
    when,
    zeroifnull,
)

from tollhouse.functions import count_rows, month_of, percent
from tollhouse.operators.quantiles import quantile, with_ranks_in_bands
from tollhouse.sources.services import RIDE_HAIL, STREET_HAIL, Service


class AnomalyCheck(NamedTuple):
    """A named SQL predicate that flags anomalous raw rows, with the decimal places for its reported percentage."""

    name: str
    condition: str
    decimals: int = 3


# Zone IDs 264 and 265 denote unknown locations. Rare anomalies are reported to four decimal places.
ANOMALY_CHECKS = {
    RIDE_HAIL: (
        AnomalyCheck("null_request", "request_datetime IS NULL"),
        AnomalyCheck("null_on_scene", "on_scene_datetime IS NULL"),
        AnomalyCheck("under_60s", "trip_time < 60"),
        AnomalyCheck("over_6h", "trip_time > 21600", 4),
        AnomalyCheck("over_200mi", "trip_miles > 200", 4),
        AnomalyCheck(
            "dropoff_not_after_pickup", "dropoff_datetime <= pickup_datetime", 4
        ),
        AnomalyCheck("negative_fare", "base_passenger_fare < 0", 4),
        AnomalyCheck("negative_wait", "pickup_datetime < request_datetime", 4),
        AnomalyCheck(
            "unknown_zone", "pulocationid IN (264, 265) OR dolocationid IN (264, 265)"
        ),
    ),
    STREET_HAIL: (
        AnomalyCheck("negative_fare", "fare_amount < 0"),
        AnomalyCheck("zero_distance", "trip_distance = 0"),
        AnomalyCheck(
            "under_60s",
            "tpep_dropoff_datetime - tpep_pickup_datetime < INTERVAL 1 MINUTE",
        ),
        AnomalyCheck("unknown_pu_zone", "pulocationid IN (264, 265)"),
        AnomalyCheck("null_passengers", "passenger_count IS NULL"),
    ),
}

# Median and extreme quantiles of the columns that the drop rules constrain.
TAIL_QUANTILES = {
    "trip_time": ("0.001", "0.01", "0.5", "0.99", "0.9999"),
    "trip_miles": ("0.001", "0.5", "0.99", "0.9999"),
}


def anomaly_rates(raw_df: DataFrame, checks: Iterable[AnomalyCheck]) -> DataFrame:
    """Return a single row with the total row count and the percentage of rows flagged by each check."""

    def build_rate_column(check: AnomalyCheck) -> Column:
        pct = percent(count_if(expr(check.condition)), count("*"))
        return F.round(pct, check.decimals).alias(f"pct_{check.name}")

    return raw_df.agg(count_rows("total_rows"), *map(build_rate_column, checks))


def platform_codes(ride_hail_df: DataFrame) -> DataFrame:
    """Count trips per raw license code, most frequent first, to help spot misspelled codes."""
    return (
        ride_hail_df.groupBy("hvfhs_license_num")
        .agg(count_rows("trips"))
        .orderBy(desc("trips"))
    )


def tail_quantiles(ride_hail_df: DataFrame) -> DataFrame:
    """Compute exact duration and distance quantiles in a single scan, with one row per metric and quantile."""
    histogram_df = (
        ride_hail_df.select(*[col(metric).cast("double") for metric in TAIL_QUANTILES])
        .unpivot([], list(TAIL_QUANTILES), "metric", "value")
        .filter(isnotnull("value"))
        .groupBy("metric", "value")
        .agg(count_rows("occurrences"))
    )

    def build_quantile_struct(metric: str, p: Decimal) -> Column:
        is_metric = col("metric") == metric
        return struct(
            lit(metric).alias("metric"),
            lit(p).cast("decimal(5, 4)").alias("quantile_p"),
            zeroifnull(F.max(when(is_metric, col("n_values")))).alias("n_values"),
            quantile(when(is_metric, col("value")), p).alias("quantile_value"),
        )

    quantile_structs = [
        build_quantile_struct(metric, Decimal(p))
        for metric, levels in TAIL_QUANTILES.items()
        for p in levels
    ]
    ranked_df = with_ranks_in_bands(histogram_df, ["metric"], "value", "occurrences")
    return ranked_df.agg(array(*quantile_structs).alias("estimates")).select(
        inline("estimates")
    )


def out_of_period(raw_df: DataFrame, service: Service) -> DataFrame:
    """Count trips whose pickup month differs from the month in their source file name."""
    file_month = substring("source_file", len(service.file_prefix) + 1, len("yyyy-MM"))
    pickup_month = month_of(col(service.pickup_column).cast("date"))
    return (
        raw_df.filter(pickup_month != file_month)
        .groupBy(
            lit(service.name).alias("service"),
            "source_file",
            pickup_month.alias("pickup_month"),
        )
        .agg(count_rows("trips"))
    )


def file_counts(
    landing_df: DataFrame, bronze_df: DataFrame, service: Service
) -> DataFrame:
    """Reconcile per-file row counts between the landing area and the bronze table, counting each independently."""
    landing_counts_df = landing_df.groupBy("source_file").agg(
        count_rows("file_rows"),
        F.min(service.pickup_column).alias("first_pickup"),
        F.max(service.pickup_column).alias("last_pickup"),
    )
    bronze_counts_df = bronze_df.groupBy("source_file").agg(count_rows("bronze_rows"))
    count_cols = ["file_rows", "bronze_rows"]
    return (
        landing_counts_df.join(bronze_counts_df, "source_file", "full")
        .fillna(0, count_cols)
        .select(
            lit(service.name).alias("service"),
            "source_file",
            *count_cols,
            "first_pickup",
            "last_pickup",
        )
    )
