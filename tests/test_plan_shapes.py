"""Check physical plan properties that matter at scale but are not visible in results on small data."""

import re

import pytest

from tests.comparison import physical_plan
from tollhouse import STUDY
from tollhouse.analysis import queries as analysis
from tollhouse.governance import queries as governance
from tollhouse.plans import queries as plans
from tollhouse.plans.views import Views
from tollhouse.session import using_settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable auto-broadcast so that only joins the library hints after a size check are broadcast."""
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def scanned_columns(plan: str) -> set[str]:
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    return set(re.findall(r"(\w+):", schemas))


def test_conform_does_not_shuffle(spark, awkward):
    assert "Exchange" not in physical_plan(plans.conform_trips(spark, awkward))


def test_deduplication_uses_partial_aggregation_and_single_shuffle(spark, awkward):
    _, map_side_plan = physical_plan(Views(spark, awkward).trips).split("Exchange")
    assert "partial_min" in map_side_plan


def test_trip_counts_prune_deduplication_tiebreaker_columns(spark, awkward):
    columns = scanned_columns(physical_plan(analysis.zone_day_counts(spark, awkward)))
    assert "pulocationid" in columns and not columns & {
        "source_file",
        "tips",
        "driver_pay",
        "request_datetime",
    }


def test_date_filters_and_drop_rules_are_pushed_down_through_deduplication(
    spark, awkward
):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: \[(.*?)\]",
            physical_plan(analysis.platform_miles(spark, awkward)),
        )
    )
    assert "GreaterThanOrEqual(pickup_datetime,2025-01-01" in pushed_filters
    assert "LessThan(tpep_pickup_datetime,2025-02-01" in pushed_filters
    assert "LessThanOrEqual(trip_miles,200.0)" in pushed_filters


def test_date_range_read_prunes_month_partitions(spark, lake, awkward):
    lake.publish("silver_trips", Views(spark, awkward).trips)
    plan = physical_plan(lake.trips_within(STUDY.focus_month))
    assert re.search(r"PartitionFilters: \[[^\]]*period#\d+ = 2025-01", plan)


def test_trip_segmentation_broadcasts_zone_lookups(spark, awkward):
    plan = physical_plan(plans.trip_segments(spark, awkward))
    assert len(re.findall(r"BroadcastHashJoin \[(?:pu|do)_zone_id", plan)) == 2


@pytest.mark.parametrize("view", ["daily_totals", "segment_days"])
def test_toll_zone_and_daily_totals_share_single_trip_scan(spark, awkward, view):
    totals = getattr(Views(spark, awkward), view)
    totals.collect()
    final_plan, _ = physical_plan(totals).split("== Initial Plan ==")
    assert final_plan.count("FileScan parquet [hvfhs_license_num") == 1


def test_filters_do_not_reparse_weather_json(spark, awkward):
    assert not re.findall(
        r"Filter.*from_json", physical_plan(plans.weather_observations(spark, awkward))
    )


@pytest.mark.parametrize(
    "query",
    [
        plans.rule_metrics,
        plans.crz_threshold_sensitivity,
        plans.weather_observations,
        plans.year_windows,
        plans.quality_gate,
        analysis.demand_vs_dry_days,
        analysis.wait_before_after,
        analysis.profile_quantiles,
        analysis.feed_gaps,
        governance.governed_platform_daily,
        governance.sql_policy_platform_totals,
        governance.access_audit,
    ],
)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, awkward, query
):
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|EvalPython",
        physical_plan(query(spark, awkward)),
    )
