"""Tests for the shuffle, sort and write costs of storing trips, using synthetic data and Spark task metrics."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    struct,
    zeroifnull,
)

from tests.comparison import assert_same_table, physical_plan, sorted_rows
from tests.made_up import ZONE_CSV, make_df, make_ride, write_text
from tollhouse.jobs import maintenance
from tollhouse.jobs.dev_slice import land_slices
from tollhouse.jobs.gold import refresh_gold
from tollhouse.jobs.refresh import refresh_lakehouse
from tollhouse.jobs.silver import load_trips, merge_trips, rebuild_trips, refresh_trips
from tollhouse.jobs.zone_load import load_zones
from tollhouse.plans.clustering import deduplicate_and_cluster_trips
from tollhouse.plans.late_trips import select_trips_to_upsert
from tollhouse.plans.trips import conform, deduplicate
from tollhouse.session import using_settings
from tollhouse.sources.scratch import materialize, scratch_folder
from tollhouse.sources.services import RIDE_HAIL
from tollhouse.streaming.ingest import ingest_trips
from tollhouse.streaming.validate import load_clean

# Session settings that would let a single task read an entire table.
LARGE_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": "1",
}


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield aggregated metrics for the tasks run inside the block, populated from the event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    log_dir = scratch_folder(spark)
    metrics = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        sc.applicationAttemptId(),
        log_dir.hadoop_path.toUri(),
        log_conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    assert tasks
    for task in tasks:
        rows_written = task["Output Metrics"]["Records Written"]
        shuffle = task["Shuffle Write Metrics"]
        metrics.update(
            shuffled=shuffle["Shuffle Records Written"],
            written=rows_written,
            spilled=task["Disk Bytes Spilled"],
        )
        metrics["most_rows_read"] = max(
            metrics["most_rows_read"], task["Input Metrics"]["Records Read"]
        )
        if rows_written and task["Input Metrics"]["Records Read"]:
            metrics.update(copying_memory=task["Peak Execution Memory"])


@contextmanager
def sorting_at_most(spark: SparkSession, max_rows: int) -> Iterator[None]:
    """Force sorts of more than `max_rows` rows to spill, so they show up in the task metrics."""
    conf = spark.sparkContext._jsc.sc().env().conf()
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(key, str(max_rows))
    try:
        yield
    finally:
        conf.remove(key)


def generate_raw_trips(
    spark: SparkSession, start: int, stop: int, step: int = 1, **overrides: object
) -> DataFrame:
    """Generate raw trips with pickups at 2025-01-01 plus id * 5 minutes. Every seventh id has a null pickup zone."""
    pickup_ts = expr("TIMESTAMP_NTZ '2025-01-01 00:00:00' + id * INTERVAL 5 MINUTES")
    derived_columns = {
        "request_datetime": pickup_ts - expr("INTERVAL 3 MINUTES"),
        "pickup_datetime": pickup_ts,
        "dropoff_datetime": pickup_ts + expr("INTERVAL 10 MINUTES"),
        "pulocationid": expr("nullif(id % 7, 0)"),
    }
    template_df = make_df(spark, "hvfhv_trips", [make_ride(**overrides)])
    return (
        spark.range(start, stop, step, 2)
        .crossJoin(broadcast(template_df))
        .withColumns(derived_columns)
        .to(template_df.schema)
    )


def generate_conformed_trips(
    spark: SparkSession, start: int, stop: int, step: int = 1, **overrides: object
) -> DataFrame:
    return conform(generate_raw_trips(spark, start, stop, step, **overrides), RIDE_HAIL)


def assert_clustered(table, least_files: int) -> None:
    key = struct("pickup_date", zeroifnull("pu_zone_id").alias("zone"))
    key_ranges = sorted(
        row[1:]
        for row in table.read(True)
        .groupBy("file_path")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    assert len(key_ranges) >= least_files and all(
        lower[1] <= upper[0] for lower, upper in pairwise(key_ranges)
    )


def test_compaction_merges_late_rows_into_clustered_files_without_full_shuffle(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(maintenance, "MIN_FILE_BYTES", 30_000)
    table = lake.table("silver_trips")
    initial_df = generate_conformed_trips(spark, 0, 12000)
    late_df = generate_conformed_trips(spark, 0, 12000, 97)
    table.replace(initial_df, files=12)
    table.append(late_df)
    with costs(spark) as metrics:
        assert maintenance.compact(table)
    assert metrics["shuffled"] < 1000
    assert_clustered(table, least_files=4)
    assert_same_table(table.read(), initial_df.union(late_df))


def test_compaction_preserves_edge_case_values_exactly(spark, lake):
    amounts = [
        None,
        0.0,
        -0.0,
        -3.5,
        0.1 + 0.2,
        1e-320,
        655.34,
        655.35,
        655.36,
        1e300,
        float("inf"),
        float("nan"),
    ]
    timestamps = [
        None,
        datetime(1900, 1, 1),
        datetime(2025, 1, 15, 7, 59, 0, 5),
        datetime(2025, 1, 15, 8, 1, 0, 5),
    ]
    rows = [make_ride(tips=amount, trip_miles=amount) for amount in amounts]
    rows += [make_ride(request_datetime=ts, dropoff_datetime=ts) for ts in timestamps]
    rows += [
        make_ride(trip_time=value, dolocationid=value)
        for value in (None, -1, 0, 65534, 65535, 65536)
    ]
    rows += [
        make_ride(datetime(2025, 3, 9, 1, 59)),
        make_ride(datetime(2025, 3, 9, 3, 1)),
    ]
    trips_df = conform(make_df(spark, "hvfhv_trips", rows), RIDE_HAIL).withColumn(
        "fee_era", lit("pre_toll")
    )
    table = lake.table(RIDE_HAIL.clean_table)
    table.append(trips_df, arrange=False)
    assert maintenance.compact(table)
    assert sorted(map(repr, table.read().collect())) == sorted(
        map(repr, trips_df.collect())
    )
    assert sorted_rows(maintenance.file_summary(table), "table_files") == [2]


def test_rebuild_deduplicates_and_clusters_in_one_shuffle(spark, lake):
    clean_df = generate_conformed_trips(spark, 0, 3000).union(
        generate_conformed_trips(spark, 0, 3000, 3, source_file="earlier", tips=7.0)
    )
    with costs(spark) as metrics, using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rebuild_trips(lake, clean_df)
    assert (metrics["shuffled"], metrics["written"]) == (4000, 3000)
    assert_clustered(lake.table("silver_trips"), least_files=8)
    assert_same_table(lake.read("silver_trips"), deduplicate(clean_df))


def test_revalidating_history_does_not_shuffle_trips(spark, lake):
    generate_raw_trips(spark, 0, 3000).write.parquet(
        (lake.landing.trips_folder / "fhvhv_tripdata_2025-01.parquet").path
    )
    load_trips(lake, "first")
    lake.table("rule_limits").set_properties(limits={"min_seconds": 30})
    with costs(spark) as metrics:
        load_trips(lake, "second")
    assert metrics["written"] >= 3000 and metrics["shuffled"] < 100


def test_multi_month_load_does_not_buffer_trips(spark, lake):
    generate_raw_trips(spark, 0, 30000, 10).write.parquet(
        (lake.landing.trips_folder / "fhvhv_tripdata_2025-01.parquet").path
    )
    with costs(spark) as metrics:
        load_trips(lake, "first")
    assert (lake.clean_trips().count(), metrics["copying_memory"]) == (3000, 0)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_clean_stream_avoids_sort_and_handles_many_months(spark, lake, tmp_path):
    table = lake.table(RIDE_HAIL.clean_table)
    source_dir = str(tmp_path / "trips")

    def load_with_metrics(trips_df: DataFrame) -> Counter:
        trips_df.coalesce(1).write.parquet(source_dir, mode="append")
        with costs(spark) as metrics:
            load_clean(
                spark.readStream.schema(trips_df.schema).parquet(source_dir), table
            )
        return metrics

    few_months_df = generate_conformed_trips(spark, 0, 30000, 100)
    eight_years_df = generate_conformed_trips(spark, 0, 840_000, 4000)
    assert load_with_metrics(few_months_df)["copying_memory"] == 0
    load_with_metrics(eight_years_df)
    assert_same_table(table.read(), few_months_df.union(eight_years_df))


def test_clean_stream_splits_backfill_across_tasks_without_buffering_trips(
    spark, lake, tmp_path
):
    table = lake.table(RIDE_HAIL.clean_table)
    source_dir = str(tmp_path / "trips")
    eight_years_df = generate_conformed_trips(spark, 0, 840_000, 1000)
    eight_years_df.repartitionByRange(120, "pickup_ts").write.parquet(source_dir)
    with costs(spark) as metrics, using_settings(spark, LARGE_PARTITION_CONF):
        load_clean(
            spark.readStream.schema(eight_years_df.schema).parquet(source_dir), table
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert metrics["copying_memory"] == 0 and metrics["most_rows_read"] < 840 / 2
    assert_same_table(table.read(), eight_years_df)


def test_slice_sorts_only_earliest_hours_and_pads_with_null_timestamp_rows(spark, lake):
    null_pickup_rows = [
        make_ride(source_file=name, pickup_datetime=None)
        for name in ("large", "short", "undated") * 30
    ]
    extra_df = make_df(
        spark, "hvfhv_trips", [*null_pickup_rows, make_ride(source_file="short")]
    )
    trips_df = generate_raw_trips(spark, 0, 6000, source_file="large").union(extra_df)
    with costs(spark) as metrics, sorting_at_most(spark, 1000):
        landed_df = land_slices(lake, trips_df, RIDE_HAIL, rows_per_file=20)
    assert metrics["spilled"] == 0
    counts_df = landed_df.groupBy("source_file").agg(
        count("*").alias("rows"), count("pickup_datetime").alias("dated")
    )
    assert sorted_rows(counts_df) == [
        ("large", 20, 20),
        ("short", 20, 1),
        ("undated", 20, 0),
    ]
    assert_same_table(
        landed_df.filter("source_file = 'large'"),
        generate_raw_trips(spark, 0, 20, source_file="large"),
    )


def test_merging_new_month_with_out_of_period_rows_avoids_full_rewrite(spark, lake):
    january_df = generate_conformed_trips(spark, 0, 8000).union(
        generate_conformed_trips(spark, 9000, 11000, 100)
    )
    february_df = generate_conformed_trips(spark, 9000, 11000).union(
        generate_conformed_trips(spark, 0, 8000, 100, trip_miles=9.5)
    )
    rebuild_trips(lake, january_df)
    with costs(spark) as metrics:
        assert merge_trips(lake, february_df) == []
    assert metrics["written"] < 2500
    assert_same_table(
        lake.read("silver_trips"), deduplicate(january_df.union(february_df))
    )


def test_redelivered_trips_are_shuffled_once_and_leave_table_unchanged(spark, lake):
    trips_df = (
        generate_conformed_trips(spark, 0, 100)
        .crossJoin(spark.range(30))
        .withColumn("do_zone_id", col("id"))
        .drop("id")
    )
    rebuild_trips(lake, trips_df)
    files_before = sorted_rows(lake.files("silver_trips"))
    redelivered_df = trips_df.filter("pickup_hour = 0").withColumn(
        "source_file", concat("source_file", lit(".again"))
    )
    with costs(spark) as metrics:
        assert merge_trips(lake, redelivered_df) == []
    assert metrics["shuffled"] < 3 * 360 and metrics["written"] < 36
    assert sorted_rows(lake.files("silver_trips")) == files_before


def test_ingest_splits_delivery_across_tasks(spark, lake):
    delivery_dir = lake.landing.trips_folder / "fhvhv_tripdata_2025-01.parquet"
    generate_raw_trips(spark, 0, 800).repartition(80).write.parquet(delivery_dir.path)
    with costs(spark) as metrics, using_settings(spark, LARGE_PARTITION_CONF):
        ingest_trips(lake, RIDE_HAIL, "first")
    assert metrics["written"] == 800 and metrics["most_rows_read"] < 800 / 2


def test_silver_refresh_splits_clean_table_scan_across_tasks(spark, lake):
    load_trips(lake, "nothing")
    lake.table(RIDE_HAIL.clean_table).append(
        generate_conformed_trips(spark, 0, 800).repartition(80), arrange=False
    )
    with costs(spark) as metrics, using_settings(spark, LARGE_PARTITION_CONF):
        refresh_trips(lake)
    assert metrics["written"] == 800 and metrics["most_rows_read"] < 800 / 2


def test_deduplicating_existing_and_incoming_trips_uses_one_sort_and_no_aggregate(
    spark,
):
    existing_df = materialize(generate_conformed_trips(spark, 0, 30, source_file="b"))
    higher_priority_df = generate_conformed_trips(spark, 0, 10, source_file="a")
    new_df = generate_conformed_trips(spark, 30, 40, source_file="c")
    identical_df = generate_conformed_trips(spark, 10, 20, source_file="b")
    lower_priority_df = generate_conformed_trips(spark, 0, 40, source_file="d")
    upserts_df = select_trips_to_upsert(
        existing_df,
        materialize(
            higher_priority_df.union(new_df)
            .union(identical_df)
            .union(lower_priority_df)
        ),
    )
    assert sorted_rows(upserts_df.groupBy("source_file", "displaces").count()) == [
        ("a", True, 10),
        ("c", False, 10),
    ]
    for plan in map(
        physical_plan, (upserts_df, deduplicate_and_cluster_trips(existing_df))
    ):
        assert (plan.count("Sort ["), plan.count("Aggregate")) == (1, 0)


def test_clustering_sorts_extreme_zone_ids_and_years_correctly(spark):
    zone_ids = [2**40, 2**15, 2**15 - 1, 7, 0, -1, -(2**40), None]
    timestamps = [
        datetime(year, 3, 9, hour, 0, 0, micro)
        for year in (2025, 1969)
        for hour in (23, 0)
        for micro in (5, 0)
    ]
    rows = [
        make_ride(ts, pulocationid=zone_id) for zone_id in zone_ids for ts in timestamps
    ]
    trips_df = deduplicate_and_cluster_trips(
        conform(make_df(spark, "hvfhv_trips", rows * 2), RIDE_HAIL)
    )
    actual = trips_df.collect()
    assert (
        len(actual) == len(rows)
        and actual
        == trips_df.orderBy("pickup_date", "pu_zone_id", "pickup_ts").collect()
    )


def test_file_layout_reuses_deduplication_sort(spark, lake):
    layout = lake.table("silver_trips").for_ranged_rows().layout
    plan = physical_plan(
        layout.arrange(
            deduplicate_and_cluster_trips(
                materialize(generate_conformed_trips(spark, 0, 100))
            )
        )
    )
    assert (plan.count("- Exchange "), plan.count("Sort [")) == (1, 1)


def test_deduplication_strategies_agree_on_zeros_nulls_and_nans(spark):
    amounts = [None, -0.0, 0.0, float("nan"), float("inf"), 1e300, 2.5, 2.501, 2.502]
    rows = [
        make_ride(base_passenger_fare=fare, tips=tips)
        for fare in amounts
        for tips in (None, float("nan"), 1.0)
    ]
    clean_df = conform(
        make_df(spark, "hvfhv_trips", [*rows, make_ride(trip_miles=-0.0)]), RIDE_HAIL
    )
    clustered_rows = deduplicate_and_cluster_trips(clean_df).collect()
    aggregated_rows = deduplicate(clean_df).collect()
    assert len(clustered_rows) == 9 and sorted(map(repr, clustered_rows)) == sorted(
        map(repr, aggregated_rows)
    )


def test_lakehouse_refresh_shuffles_each_trip_once(spark, lake):
    trips_df = (
        generate_raw_trips(spark, 0, 10)
        .crossJoin(spark.range(500))
        .withColumn("dolocationid", col("id"))
        .drop("id")
    )
    trips_df.write.parquet(
        (lake.landing.trips_folder / "fhvhv_tripdata_2025-01.parquet").path
    )
    write_text(lake.landing.zones_folder.path, "taxi_zone_lookup.csv", ZONE_CSV)
    with costs(spark) as metrics:
        refresh_lakehouse(lake, "first")
    assert lake.read("silver_trips").count() == 5000 <= metrics["shuffled"] < 5500


def test_gold_refresh_splits_trip_scan_across_tasks(spark, lake):
    write_text(lake.landing.zones_folder.path, "taxi_zone_lookup.csv", ZONE_CSV)
    load_zones(lake)
    lake.table("silver_trips").replace(
        generate_conformed_trips(spark, 0, 8000, 10), files=80
    )
    with costs(spark) as metrics, using_settings(spark, LARGE_PARTITION_CONF):
        refresh_gold(lake, ["gold_daily_segment"])
    assert metrics["most_rows_read"] < 800 / 2
    assert lake.read("gold_daily_segment").agg(F.sum("trips")).first()[0] == 800
