"""Job entry points, each run on a temporary lakehouse with the extract in ``data_dir`` as its input.

Every function returns a report on the data that the job wrote.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count, lit, zeroifnull

from tollhouse.analysis.report import build_report
from tollhouse.functions import count_rows, sum_if, summed
from tollhouse.governance.preview import READERS
from tollhouse.governance.tags import apply_standard_tags
from tollhouse.jobs import build, inventory, layouts, maintenance
from tollhouse.jobs.dashboard import refresh_dashboard
from tollhouse.jobs.dev_slice import ROWS_PER_FILE, land_slices
from tollhouse.jobs.gold import publish_gold
from tollhouse.jobs.refresh import refresh_lakehouse
from tollhouse.jobs.release import (
    STATUS_VIEW,
    create_release_status_view,
    refresh_release_status,
)
from tollhouse.jobs.replay import replay_rules
from tollhouse.jobs.results import with_file_order, write_results
from tollhouse.jobs.setup import create_operations_tables, run_setup
from tollhouse.jobs.silver import load_trips, refresh_weather
from tollhouse.jobs.weather_fetch import describe_fetch, land_fetch
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import literal_rows, empty_frame, union_all
from tollhouse.operators.ranking import number_rows, row_number
from tollhouse.plans import gold, releases
from tollhouse.plans.reconciliation import CHECK_COLUMNS
from tollhouse.plans.trips import Limits
from tollhouse.plans.views import Views
from tollhouse.plans.zones import touches_zone
from tollhouse.session import map_concurrently, run_concurrently
from tollhouse.sources.extract import Extract
from tollhouse.sources.schemas import OPERATIONAL_SCHEMAS
from tollhouse.sources.services import RIDE_HAIL, SERVICES, Service
from tollhouse.sources.tables import Table
from tollhouse.streaming.ingest import ingest_trips
from tollhouse.study import STUDY, DateRange

# Every quarantine rate exceeds this limit, so a build that uses it exercises the incident path.
FORCED_FAILURE_LIMIT = -1.0

ATTEMPT_COLUMNS = """
    attempt_no int, gate string, bad_zones array<string>, touching_trips bigint, checks bigint, incidents bigint,
    certified_releases bigint"""

HEALTH_CHECK_DATES = DateRange(date(2022, 1, 1), date(2025, 2, 28))
HEALTH_CHECK_TIME = time(23, 30)

FALLBACK_FETCHED_AT = datetime(2025, 4, 1, tzinfo=UTC)

# Lower minimum duration and lower maximum distance than the default limits.
TUNED_LIMITS = Limits(min_seconds=30, max_miles=100)

# Gold tables read by the report and the dashboard, in addition to the toll zone table.
REPORTED_TABLES = [
    "gold_daily_segment",
    "gold_fee_summary",
    "gold_wait_era",
    "gold_weather_demand",
]


def build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one build and return its row checks, its quality gate outcome and the resulting release count."""
    lake = _lakehouse_with_history(spark, data_dir)
    run = build.attempt_build(lake, "run_1")
    checks = (
        empty_frame(spark, OPERATIONAL_SCHEMAS["reconciliation_log"])
        if run.row_checks is None
        else run.row_checks
    )
    return checks.select(
        "run_id",
        *CHECK_COLUMNS,
        lit(run.outcome).alias("gate"),
        _certified_release_count(lake),
    )


def build_job_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a build to fail its quality gate and return the recorded incident."""
    lake = _lakehouse_with_history(spark, data_dir)
    run = build.attempt_build(lake, "run_1", FORCED_FAILURE_LIMIT)
    gate_result = run.verdict
    metrics = literal_rows(
        spark,
        (
            [
                (
                    run.run_id,
                    gate_result.checks,
                    gate_result.mismatches,
                    gate_result.quarantine_pct,
                )
            ]
            if gate_result
            else []
        ),
        "run_id string, checks bigint, mismatches bigint, quarantine_pct double",
    )
    return metrics.join(lake.read("incidents"), "run_id").select(
        *metrics.columns, _certified_release_count(lake), "reason"
    )


def build_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a build after its first bronze load, then run two normal builds. Return a summary of each run."""
    lake = _lakehouse_with_history(spark, data_dir)

    def summarize_run(run: build.BuildResult, outcome: str) -> tuple:
        row_counts = (
            inventory.lakehouse_totals(lake)
            .select("bronze_rows", "silver_trips")
            .first()
        )
        check_count = run.verdict.checks if run.verdict else 0
        return (
            run.run_id,
            run.files_registered,
            len(run.periods),
            check_count,
            *row_counts,
            outcome,
        )

    interrupted_run = build.prepare_build(lake, "run_1")
    ingest_trips(lake, RIDE_HAIL, interrupted_run.run_id)
    summaries = [summarize_run(interrupted_run, "stopped")]
    for run_id in ("run_2", "run_3"):
        run = build.attempt_build(lake, run_id)
        summaries.append(summarize_run(run, run.outcome))
    return literal_rows(
        spark,
        summaries,
        """run_id string, files_registered bigint, periods_chosen bigint, checks bigint,
        bronze_rows bigint, silver_trips bigint, outcome string""",
    )


def zone_incident_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with a toll zone threshold of one charged pickup and repair on failure. Return each attempt's outcome."""
    lake = _lakehouse_with_history(spark, data_dir)
    low_threshold_lake = Lakehouse(
        spark,
        lake.folder.parent.path,
        extract=data_dir,
        study=replace(STUDY, zone_min_pickups=1),
    )

    def summarize_attempt(attempt_no: int, run: build.BuildResult) -> DataFrame:
        gate_rows = [(attempt_no, run.outcome, run.verdict.misplaced_zones)]
        zone_trip_count = lake.read("gold_daily_segment").agg(
            zeroifnull(sum_if("trips", touches_zone()))
        )
        return literal_rows(
            spark, gate_rows, "attempt_no int, gate string, bad_zones array<string>"
        ).select(
            "*",
            zone_trip_count.scalar().alias("touching_trips"),
            _row_count(
                lake.read("reconciliation_log").filter(col("run_id") == run.run_id),
                "checks",
            ),
            _row_count(lake.read("incidents"), "incidents"),
            _certified_release_count(lake),
        )

    first_run = build.attempt_build(low_threshold_lake, "run_1")
    if first_run.outcome == "skipped":
        return empty_frame(spark, ATTEMPT_COLUMNS)
    summary = summarize_attempt(1, first_run)
    if first_run.outcome == "pass":
        return summary
    return summary.union(
        summarize_attempt(
            2, build.attempt_build(lake, first_run.run_id, job=build.repair_build)
        )
    )


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every bronze, silver and gold table and return the size of each."""
    lake = Lakehouse.temporary(spark, data_dir)
    refresh_lakehouse(lake, "run_1")
    return inventory.published_sizes(lake)


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the columns, rows, files, tags and access rules of every table after a refresh."""
    lake = Lakehouse.temporary(spark, data_dir)
    refresh_lakehouse(lake, "run_1")
    apply_standard_tags(lake)
    return inventory.describe(lake)


def rule_change_replay(
    spark: SparkSession, data_dir: str, limits: Limits = TUNED_LIMITS
) -> DataFrame:
    """Refresh, then revalidate all history with new limits. Return before and after row counts per file."""
    lake = Lakehouse.temporary(spark, data_dir)
    refresh_lakehouse(lake, "run_1")
    return replay_rules(lake, limits)


def study_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study results from the gold tables. Return the label and headline metric of every written row."""
    lake = Lakehouse.temporary(spark)
    views = Views(spark, data_dir)
    segments, *_ = run_concurrently(
        spark,
        views.stored_segments,
        lambda: lake.publish("silver_weather_daily", views.station_weather),
        lambda: lake.publish("gold_crz_zones", views.crz_zones),
    )
    publish_gold(lake, segments, REPORTED_TABLES)
    report = build_report(lake, reader=None)
    locations = write_results(
        {name: answer.rows for name, answer in report.items()},
        lake.folder / "results",
        "parquet",
    )

    report_rows = union_all(
        with_file_order(
            spark.read.schema(answer.rows.schema).parquet(locations[name].path)
        ).select(
            lit(name).alias("answer"),
            array_join(
                array(*[col(column).cast("string") for column in answer.key]), "|", ""
            ).alias("row_label"),
            col(answer.headline).cast("double").alias("headline"),
            "file_order",
        )
        for name, answer in report.items()
    )
    return number_rows(report_rows, ["answer"], ["file_order"], "row_no").select(
        "answer", "row_no", "row_label", "headline"
    )


def setup_job(
    spark: SparkSession, data_dir: str, user: str = "deployer@lake.example"
) -> DataFrame:
    """Run setup twice on an existing environment and return the row count of each table and view."""
    lake = Lakehouse.temporary(spark, data_dir)
    lake.restore("file_manifest", "reconciliation_log", "release_log", "entitlements")
    run_setup(lake, user)
    run_setup(lake, user)
    tables = {name: lake.read(name) for name in [*OPERATIONAL_SCHEMAS, "ref_taxi_zone"]}
    sizes = inventory.table_sizes(
        tables | {STATUS_VIEW: create_release_status_view(lake)}
    )
    return sizes.select(col("table_name").alias("object_name"), "row_count")


def register_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed files and return the new manifest entries."""
    lake = Lakehouse.temporary(spark, data_dir)
    lake.restore("file_manifest")
    file_names = [entry.landed_file for entry in build.register_files(lake)]
    return (
        lake.read("file_manifest")
        .filter(col("landed_file").isin(file_names))
        .drop("registered_at")
    )


def reconcile_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and load the landed files, then return reconciliation checks for every registered dataset and month."""
    lake = Lakehouse.temporary(spark, data_dir)
    lake.restore("file_manifest", "reconciliation_log")
    run_concurrently(
        spark, lambda: build.register_files(lake), lambda: load_trips(lake, "run_1")
    )
    return build.reconcile(lake, "run_1").select(*CHECK_COLUMNS)


def release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the release status from the release log and return the status view."""
    lake = Lakehouse.temporary(spark, data_dir)
    lake.restore("release_log")
    return refresh_release_status(lake)


def sla_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the nightly health check as of every date in the log history."""
    read = Extract(spark, data_dir).read
    return releases.health_history(
        read("file_manifest"),
        read("release_log"),
        HEALTH_CHECK_DATES,
        HEALTH_CHECK_TIME,
    )


def weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fallback source as weather documents for the study period, then read them back and summarize them."""
    lake = Lakehouse.temporary(spark, data_dir)
    return describe_fetch(
        land_fetch(
            lake, lake.extract.read("weather_wide"), STUDY.window, FALLBACK_FETCHED_AT
        )
    )


def weather_revision_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily weather in the demand table before and after loading the fallback source as a new fetch."""
    lake = Lakehouse.temporary(spark, data_dir)
    service_days, _ = run_concurrently(
        spark,
        lambda: lake.publish(
            "summary_service_days", Views(spark, data_dir).service_days
        ),
        lambda: refresh_weather(lake, "run_1"),
    )

    def publish_demand() -> DataFrame:
        return lake.publish(
            "gold_weather_demand",
            gold.weather_demand(service_days, lake.read("silver_weather_daily")),
        )

    demand_before = publish_demand()
    land_fetch(
        lake, lake.extract.read("weather_wide"), STUDY.window, FALLBACK_FETCHED_AT
    )
    refresh_weather(lake, "run_2")
    return gold.revised_weather(demand_before, publish_demand())


def dev_slice(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Land a small subset of every trip file in a development environment. Return its rows, numbered by pickup time."""
    dev_lake = Lakehouse.temporary(spark)
    extract = Extract(spark, data_dir)
    file_key = ["service", "source_file"]

    def land_service_slices(service: Service) -> DataFrame:
        landed = land_slices(dev_lake, extract.trips(service), service, rows_per_file)
        return landed.select(
            lit(service.name), "source_file", service.pickup_column
        ).toDF(*file_key, "pickup_ts")

    slices = union_all(map_concurrently(spark, land_service_slices, SERVICES))
    return slices.select(
        *file_key, row_number(file_key, ["pickup_ts"]).alias("slice_row"), "pickup_ts"
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Write the dashboard datasets for each reader and return row counts per reader and dataset."""
    lake = Lakehouse.temporary(spark, data_dir)
    views = Views(spark, data_dir)

    def prepare_access_and_status() -> None:
        lake.restore("entitlements", "release_log")
        apply_standard_tags(lake)
        refresh_release_status(lake)

    segments, *_ = run_concurrently(
        spark,
        views.stored_segments,
        lambda: lake.publish("silver_weather_daily", views.station_weather),
        prepare_access_and_status,
    )
    publish_gold(lake, segments, REPORTED_TABLES)
    return refresh_dashboard(lake, readers)


def layout_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one month of trips partitioned by day, then overwrite it. Return trip and file statistics per day."""
    table = Lakehouse.temporary(spark).table("trips_partitioned")
    table.replace(Views(spark, data_dir).trips_within(STUDY.focus_month))
    table.replace(table.read())
    file_stats = (
        table.read(with_files=True)
        .groupBy("pickup_date", "file_path", "file_size")
        .agg(*_trips_and_miles())
    )
    return file_stats.groupBy("pickup_date").agg(
        *summed("trips", "total_miles"),
        count_rows("n_files"),
        F.sum("file_size").alias("size_bytes"),
    )


def layout_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster one month of trips by day and zone, then compact. Return totals per day and zone, and the table size."""
    table = Lakehouse.temporary(spark).table("trips_clustered")
    table.replace(Views(spark, data_dir).trips_within(STUDY.focus_month))
    maintenance.compact(table)
    file_stats = maintenance.file_summary(table).first().asDict()
    totals = table.read().groupBy("pickup_date", "pu_zone_id").agg(*_trips_and_miles())
    return totals.withColumns(
        {name: lit(value).cast("bigint") for name, value in file_stats.items()}
    )


def selective_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query one week of trips for one zone against each storage layout."""
    return layouts.query_layouts(
        _month_in_both_layouts(spark, data_dir), layouts.pickup_bounds()
    )


def layout_read_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each layout's scan cost for one zone and week. The one that reads fewer bytes is marked ``chosen``."""
    return layouts.compare_costs(
        _month_in_both_layouts(spark, data_dir), layouts.pickup_bounds()
    )


def _lakehouse_with_history(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create an empty lakehouse seeded with the manifest and logs of earlier runs."""
    lake = Lakehouse.temporary(spark, data_dir)
    lake.restore("file_manifest", "reconciliation_log", "release_log")
    create_operations_tables(lake)
    return lake


def _certified_release_count(lake: Lakehouse) -> Column:
    return _row_count(lake.read("release_log"), "certified_releases")


def _row_count(rows: DataFrame, name: str) -> Column:
    return rows.agg(count("*")).scalar().alias(name)


def _trips_and_miles() -> list[Column]:
    return [count_rows("trips"), F.sum("trip_miles").alias("total_miles")]


def _month_in_both_layouts(spark: SparkSession, data_dir: str) -> dict[str, Table]:
    return layouts.write_layouts(
        Lakehouse.temporary(spark),
        Views(spark, data_dir).trips_within(STUDY.focus_month),
    )
