"""Revalidate all bronze history with new data quality limits and rebuild the downstream tables."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit

from tollhouse.jobs.gold import refresh_gold
from tollhouse.jobs.silver import refresh_trips
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import union_all
from tollhouse.plans.trips import Limits
from tollhouse.session import map_concurrently
from tollhouse.sources.services import SERVICES
from tollhouse.streaming.validate import FILE_KEY_COLUMNS, validate_trips


def replay_rules(lake: Lakehouse, limits: Limits) -> DataFrame:
    """Set the environment's limits, rebuild silver and gold, and return before and after row counts per file.

    Landed files are not read and bronze tables are not modified. The limits are persisted first and apply to
    later loads, so an interrupted replay is completed by the next replay, refresh or build.
    """
    quarantined_before = lake.quarantined_trips()
    trips_before = lake.read("silver_trips")
    lake.table("rule_limits").set_properties(limits=asdict(limits))
    map_concurrently(
        lake.spark, lambda service: validate_trips(lake, service), SERVICES
    )
    refresh_trips(lake)
    refresh_gold(lake)

    bronze_dfs = [
        lake.read(service.bronze_table).withColumn("service", lit(service.name))
        for service in SERVICES
    ]
    metric_dfs = {
        "bronze_rows": union_all(df.select(FILE_KEY_COLUMNS) for df in bronze_dfs),
        "quarantined_before": quarantined_before,
        "quarantined_after": lake.quarantined_trips(),
        "readmitted_rows": limits.rules().passing(quarantined_before),
        "trips_before": trips_before,
        "trips_after": lake.read("silver_trips"),
    }
    tagged = union_all(
        df.select(*FILE_KEY_COLUMNS, lit(metric).alias("figure"))
        for metric, df in metric_dfs.items()
    )
    file_counts = tagged.groupBy(FILE_KEY_COLUMNS).agg(
        *[count_if(col("figure") == metric).alias(metric) for metric in metric_dfs]
    )
    gold_counts = (
        lake.read("gold_daily_segment")
        .groupBy("service")
        .agg(F.sum("trips").alias("gold_trips"))
    )
    return file_counts.join(broadcast(gold_counts), "service", "left").fillna(
        0, "gold_trips"
    )
