"""Compare every query with its reference SQL implementation, run in DuckDB."""

import inspect

import pytest

from tests.comparison import SQL, assert_same_table, run_reference_query
from tollhouse.analysis import queries as analysis
from tollhouse.governance import queries as governance
from tollhouse.jobs import queries as jobs
from tollhouse.plans import queries as plans
from tollhouse.streaming import queries as streaming

QUERIES_WITH_REFERENCE_SQL = [
    query
    for module in (plans, analysis, governance, streaming, jobs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in SQL
]

# Queries with columns SQL can't reproduce (e.g. free text, file sizes), paired with reference SQL for the other columns.
QUERIES_WITH_PARTIAL_REFERENCE_SQL = [
    (plans.quality_gate, "gate_verdicts"),
    (jobs.build_job_incident, "incident_figures"),
    (jobs.layout_partitioned, "month_by_day"),
    (jobs.layout_clustered, "month_by_day_and_zone"),
]


@pytest.fixture(params=["awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir), run_reference_query(data_dir, query.__name__)
    )


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_PARTIAL_REFERENCE_SQL)
def test_covered_columns_match_partial_reference_sql(spark, data_dir, query, statement):
    expected = run_reference_query(data_dir, statement)
    assert_same_table(query(spark, data_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "query",
    [
        plans.silver_trips,
        plans.silver_weather_daily,
        plans.gold_crz_zones,
        plans.gold_daily_segment,
        plans.gold_fee_summary,
        plans.gold_wait_era,
        plans.gold_weather_demand,
        analysis.demand_before_after,
        analysis.profile_quantiles,
        analysis.platform_trip_sequence,
        governance.stream_entitlement_changes,
        jobs.dev_slice,
        jobs.build_job,
    ],
)
def test_main_tables_match_reference_sql_on_larger_sample(spark, sample, query):
    assert_same_table(query(spark, sample), run_reference_query(sample, query.__name__))


def test_approx_distinct_trips_are_close_to_exact_counts(spark, sample):
    exact_counts = {
        (row["service"], row["source_file"]): row
        for row in run_reference_query(sample, "exact_distinct_trips").to_pylist()
    }
    estimates = analysis.approx_distinct_trips(spark, sample).collect()
    assert len(estimates) == len(exact_counts)
    for estimate in estimates:
        expected = exact_counts[estimate.service, estimate.source_file]
        assert estimate.bronze_rows == expected["bronze_rows"]
        assert estimate.distinct_trips == pytest.approx(
            expected["distinct_trips"], rel=0.02, abs=1
        )
