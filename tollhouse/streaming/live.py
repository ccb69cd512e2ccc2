"""Live tables updated incrementally on every micro-batch, with support for out-of-order data.

They avoid watermarks, which would drop late rows, and Spark's state store, which would grow unbounded without
a watermark. State is persisted in tables instead, and each batch touches only the dates it contains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, pmod, when

from tollhouse.functions import month_of, percent, summed
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import distinct_values
from tollhouse.operators.layout import repartition_to_cores
from tollhouse.plans.reconciliation import MAX_QUARANTINE_PCT
from tollhouse.plans.trips import TRIP_KEY, TRIP_RULES, is_on_days, standardize_all
from tollhouse.plans.weather import latest_readings, merge_readings, observations
from tollhouse.session import run_concurrently
from tollhouse.sources.schemas import WEATHER_READING
from tollhouse.sources.scratch import materialize
from tollhouse.sources.tables import Table
from tollhouse.streaming.batches import apply_new_batches, is_batch_committed

# Number of shards per month of live weather, assigned by hashing the station ID.
STATION_BUCKETS = 8

LIVE_WEATHER_SCHEMA = f"{WEATHER_READING}, shard string"
LIVE_DAILY_TRIPS_SCHEMA = """
    pickup_date date, service string, platform_code string, trips bigint, total_miles double,
    total_passenger_fare double"""
LIVE_QUARANTINE_RATES_SCHEMA = """
    service string, source_file string, bronze_rows bigint, quarantined_rows bigint, quarantine_pct double,
    over_limit boolean, latest_valid_pickup timestamp_ntz"""


def refresh_live_tables(lake: Lakehouse) -> None:
    """Refresh all three live tables directly from the landing area."""
    trips_df = standardize_all(lake.landing.stream_trips)
    run_concurrently(
        lake.spark,
        lambda: update_daily_trips(lake, trips_df),
        lambda: update_quarantine_rates(lake, trips_df),
        lambda: update_latest_weather(lake, lake.landing.stream_weather()),
    )


def update_latest_weather(lake: Lakehouse, documents_df: DataFrame) -> DataFrame:
    """Upsert readings from a stream of weather documents into ``live_weather`` and return the table.

    Each batch reads and rewrites only the shards for the months and stations it contains.
    """
    table = lake.table("live_weather")
    table.create_if_missing(LIVE_WEATHER_SCHEMA)
    month = coalesce(month_of("obs_date"), lit("undated"))
    shard_key = concat_ws("_", month, pmod(F.hash("station_id"), lit(STATION_BUCKETS)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            latest_readings(observations(repartition_to_cores(batch_df)))
        )
        affected_shards = distinct_values(incoming_df, shard_key)
        existing_df = (
            table.read().filter(col("shard").isin(affected_shards)).drop("shard")
        )
        merged_df = merge_readings(existing_df, incoming_df).withColumn(
            "shard", shard_key
        )
        table.replace_slices(merged_df, "shard", affected_shards, last_batch=batch_id)

    apply_new_batches(documents_df, table, upsert_batch)
    return table.read().drop("shard")


def update_daily_trips(lake: Lakehouse, trips_df: DataFrame) -> DataFrame:
    """Aggregate a stream's deduplicated valid trips into ``live_daily_trips`` and return the table.

    ``live_trip_keys`` stores each trip key with the ID of the first batch that contained it. Each batch
    appends its new keys there, then adds their totals to the daily table. The tables track committed batches
    independently, so a failure between the two writes causes no data loss or double counting.
    """
    keys_table = lake.table("live_trip_keys")
    daily_table = lake.table("live_daily_trips")
    daily_table.create_if_missing(LIVE_DAILY_TRIPS_SCHEMA)
    grain = ["pickup_date", "service", "platform_code"]
    measures = ["trips", "total_miles", "total_passenger_fare"]

    def aggregate_new_trips(keys_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(keys_table, batch_id):
            new_df = keys_table.read().filter(col("batch_id") == batch_id)
        else:
            new_df = keys_table.append(
                _get_new_trip_keys(keys_df, keys_table).withColumn(
                    "batch_id", lit(batch_id)
                ),
                last_batch=batch_id,
            )
        delta_df = new_df.select(*grain, lit(1), "trip_miles", "passenger_fare").toDF(
            *grain, *measures
        )
        daily_table.replace(
            daily_table.read().union(delta_df).groupBy(*grain).agg(*summed(*measures)),
            last_batch=batch_id,
        )

    apply_new_batches(
        TRIP_RULES.passing(trips_df).select(*TRIP_KEY), daily_table, aggregate_new_trips
    )
    return daily_table.read()


def update_quarantine_rates(
    lake: Lakehouse, trips_df: DataFrame, max_pct: float = MAX_QUARANTINE_PCT
) -> DataFrame:
    """Update each file's quarantine rate in ``live_quarantine_rates`` and return the table."""
    table = lake.table("live_quarantine_rates")
    table.create_if_missing(LIVE_QUARANTINE_RATES_SCHEMA)
    is_rejected = TRIP_RULES.is_rejected()
    row_metrics_df = trips_df.select(
        "service",
        "source_file",
        lit(1).alias("bronze_rows"),
        is_rejected.cast("int").alias("quarantined_rows"),
        when(~is_rejected, col("pickup_ts")).alias("latest_valid_pickup"),
    )
    quarantine_pct = percent(F.sum("quarantined_rows"), F.sum("bronze_rows"))

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = table.read().select(*batch_df.columns).union(batch_df)
        rates_df = combined_df.groupBy("service", "source_file").agg(
            *summed("bronze_rows", "quarantined_rows"),
            quarantine_pct.alias("quarantine_pct"),
            (quarantine_pct > max_pct).alias("over_limit"),
            F.max("latest_valid_pickup").alias("latest_valid_pickup"),
        )
        table.replace(rates_df, last_batch=batch_id)

    apply_new_batches(row_metrics_df, table, update_rates)
    return table.read()


def _get_new_trip_keys(keys_df: DataFrame, keys_table: Table) -> DataFrame:
    """Return distinct trip keys not yet in ``keys_table``, checking only the pickup dates in ``keys_df``."""
    pickup_date = col("pickup_ts").cast("date")
    incoming_df = keys_df.distinct().alias("arrived")
    if keys_table.exists():
        affected_dates = distinct_values(keys_df, pickup_date.cast("string"))
        existing_df = (
            keys_table.read().filter(is_on_days(affected_dates)).alias("known")
        )
        join_conditions = [
            expr(f"arrived.{column} <=> known.{column}") for column in TRIP_KEY
        ]
        incoming_df = incoming_df.join(existing_df, join_conditions, "left_anti")
    return incoming_df.withColumns(
        {"pickup_date": pickup_date, "period": month_of(pickup_date)}
    )
