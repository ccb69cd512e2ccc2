"""Test analyses against small hand-computed cases, and check row order where it is guaranteed."""

from datetime import date

import pytest

from tests.comparison import sorted_rows, run_reference_query
from tests.made_up import (
    AIRPORT,
    MIDTOWN,
    ZONES,
    make_cab_trip,
    make_weather_document,
    make_df,
    parse_utc,
    make_weather_reading,
    make_ride,
    make_rides,
    write_extract,
)
from tollhouse import STUDY
from tollhouse.analysis import queries as analysis
from tollhouse.governance.queries import sql_policy_platform_totals
from tollhouse.jobs import queries as jobs
from tollhouse.plans import queries as plans
from tollhouse.plans import releases


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on an extract of the given tables and the default zone lookup."""
    return lambda query, **tables: query(
        spark, write_extract(tmp_path, {"zone_lookup": ZONES} | tables)
    )


def sort_by_columns(rows: list[dict], *columns: str) -> list[dict]:
    """Sort rows ascending with nulls first. A leading minus sorts that column descending with nulls last."""
    for column in reversed(columns):
        name = column.removeprefix("-")
        rows = sorted(
            rows,
            key=lambda row: (row[name] is not None, row[name]),
            reverse=name != column,
        )
    return rows


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (analysis.demand_before_after, ["service", "crz_segment"]),
        (analysis.demand_gap, ["service"]),
        (analysis.demand_gap_without_holidays, ["service"]),
        (analysis.demand_by_weather, ["period", "service", "weather_class"]),
        (analysis.demand_vs_dry_days, ["period", "service", "weather_class"]),
        (analysis.crz_zone_list, ["zone"]),
        (analysis.fee_incidence, ["-trips"]),
        (analysis.profile_platforms, ["-trips"]),
        (plans.periods_to_process, ["file_period"]),
    ],
)
def test_query_results_are_sorted(spark, sample, query, order):
    rows = query(spark, sample).toArrow().to_pylist()
    assert len(rows) > 1 and rows == sort_by_columns(rows, *order)


def test_study_report_contains_all_query_results_in_order(spark, awkward):
    weather_keys = "period service weather_class"
    sort_and_key_columns = {
        "crz_zone_list": ("zone", "zone_id"),
        "demand_before_after": ("", "service crz_segment"),
        "demand_by_weather": ("", weather_keys),
        "demand_gap": ("", "service"),
        "demand_gap_without_holidays": ("", "service"),
        "demand_vs_dry_days": ("", weather_keys),
        "driver_share_by_era": (
            "platform crz_segment -fee_era",
            "platform crz_segment fee_era",
        ),
        "fee_incidence": ("-trips", "platform"),
        "negative_waits": ("", ""),
        "wait_before_after": (
            "platform crz_segment -fee_era",
            "platform_code crz_segment fee_era",
        ),
        "wait_by_hour": (
            "platform pickup_hour -fee_era",
            "pickup_hour platform_code fee_era",
        ),
    }
    expected = []
    for query_name, (sort_columns, key_columns) in sort_and_key_columns.items():
        for row_number, row in enumerate(
            sort_by_columns(
                run_reference_query(awkward, query_name).to_pylist(),
                *sort_columns.split(),
                *key_columns.split(),
            ),
            1,
        ):
            label = "|".join(
                "" if row[column] is None else str(row[column])
                for column in key_columns.split()
            )
            metric = row.get("pct_change", list(row.values())[-1])
            expected.append(
                (
                    query_name,
                    row_number,
                    label,
                    None if metric is None else pytest.approx(float(metric)),
                )
            )
    assert sorted_rows(jobs.study_report_job(spark, awkward)) == expected


def test_zone_incident_repair_restores_minimum_threshold(ask):
    trips = make_rides("2025-01-15", 200, dolocationid=MIDTOWN) + make_rides(
        "2025-01-16", 3, pulocationid=AIRPORT
    )
    assert sorted_rows(ask(jobs.zone_incident_repair, hvfhv_trips=trips)) == [
        (1, "fail", ["132 Airport (Queens)"], 203, 1, 1, 0),
        (2, "pass", [], 200, 1, 1, 1),
    ]
    assert sorted_rows(ask(jobs.zone_incident_repair)) == []


def test_feed_gaps_flags_long_outage_but_not_sparse_feed(ask):
    interrupted_feed = [
        trip
        for day in STUDY.window.days()[:50]
        for trip in make_rides(str(day), 4 if day.day == 25 else 10)
    ]
    daily_df = ask(
        analysis.feed_gaps,
        hvfhv_trips=interrupted_feed
        + make_rides("2024-11-05", 2, hvfhs_license_num="HV0004"),
    )
    expected_gaps = [
        ("Uber", day, 10.0) for day in (date(2024, 11, 25), *STUDY.window.days()[50:])
    ]
    assert (
        sorted_rows(
            daily_df.filter("is_gap"), "platform", "service_date", "usual_trips"
        )
        == expected_gaps
    )


def test_duplicates_with_null_and_non_null_amounts_conflict(ask):
    pay_by_time = {
        "08:00": [None, 15],
        "09:00": [None, 0],
        "10:00": [None, None],
        "11:00": [3, 5, 4],
        "12:00": [None],
    }
    trips = [
        make_ride(f"2025-01-15 {time}", driver_pay=pay)
        for time, amounts in pay_by_time.items()
        for pay in amounts
    ]
    assert sorted_rows(ask(analysis.copy_conflicts, hvfhv_trips=trips)) == [
        ("hvfhv", 5, 4, 3, 3, 0, 15.0 + 2.0, 0)
    ]


def test_only_later_fetches_count_as_weather_revisions(ask):
    first_fetch = [
        ("01", 1),
        ("01", 2),
        ("02", 1),
        ("03", 1),
        ("04", 1),
        ("04", 6),
        ("77", 1),
    ]
    second_fetch = [("02", 4), ("03", None), ("04", 6), ("88", 9)]
    documents = [
        (
            fetched_at,
            make_weather_document(
                fetched_at,
                [
                    make_weather_reading(f"2025-01-{day}", "PRCP", value)
                    for day, value in readings
                ],
            ),
        )
        for fetched_at, readings in (
            ("2025-02-01", first_fetch),
            ("2025-02-02", second_fetch),
        )
    ]
    assert sorted_rows(ask(analysis.weather_revisions, weather_docs=documents)) == [
        ("PRCP", 4, 3, 1, 1, 3.0)
    ]


def test_releases_are_audited_as_of_release_time(spark, ask):
    released_at = parse_utc("2022-02-01")
    quarantined_by_run = {"sound": 0, "lenient": 5, "stopped": 0}
    checks = [
        (
            run_id,
            "2022-01",
            "fhvhv",
            100,
            100,
            100 - quarantined,
            quarantined,
            "OK",
            released_at,
        )
        for run_id, quarantined in quarantined_by_run.items()
    ]
    release_rows = [
        (run_id, "[]", released_at, "") for run_id in ("sound", "lenient", "unchecked")
    ]
    tolled_queens_trips = make_rides("2025-01-15", 200, pulocationid=AIRPORT)
    audit_df = ask(
        plans.release_audit,
        hvfhv_trips=tolled_queens_trips,
        reconciliation_log=checks,
        release_log=release_rows,
    )
    findings = {
        "sound": "consistent",
        "stopped": "never_certified",
        "unchecked": "certified_without_checks",
    }
    assert dict(sorted_rows(audit_df, "run_id", "finding")) == findings | {
        "lenient": "certified_despite_gate"
    }

    gate_log_df = make_df(
        spark,
        "run_id string, gate string, judged_at timestamp",
        [("lenient", "pass", released_at)],
    )
    audit_df = releases.audit_releases(
        make_df(spark, "reconciliation_log", checks),
        make_df(spark, "release_log", release_rows),
        gate_log_df,
    )
    assert dict(sorted_rows(audit_df, "run_id", "finding")) == findings | {
        "lenient": "consistent"
    }


def test_lateness_counts_months_between_pickup_and_file(ask):
    trips = [
        make_ride(),
        make_ride("2024-11-30", source_file="fhvhv_tripdata_2025-01.parquet"),
        make_ride(source_file="resend"),
    ]
    assert sorted_rows(
        ask(analysis.late_arrivals, hvfhv_trips=trips), "months_late"
    ) == [0, 2, None]


def test_quarantined_rows_are_counted_once_by_reason_combination(ask):
    trips = [
        make_ride(),
        make_ride(trip_time=1),
        make_ride(trip_time=1),
        make_ride(trip_time=1, trip_miles=None),
    ]
    assert sorted_rows(ask(analysis.quarantine_breakdown, hvfhv_trips=trips)) == [
        ("hvfhv", "duration_1_to_360_min", 2, 1, 40.0),
        ("hvfhv", "duration_1_to_360_min + distance_0_to_200_mi", 1, 1, 20.0),
    ]


def test_demand_share_and_speed_before_and_after_toll(ask):
    pre_toll_trips = make_rides("2024-12-03", 61) + make_rides(
        "2024-12-03", 183, pulocationid=AIRPORT
    )
    trips = pre_toll_trips + make_rides("2025-01-14", 220, trip_miles=3.0)
    demand_columns = [
        "zone_id",
        "in_crz",
        "pickups_per_day_before",
        "pickups_per_day_after",
        "pct_change",
    ]
    assert sorted_rows(
        ask(analysis.zone_demand_change, hvfhv_trips=trips), *demand_columns
    ) == [
        (AIRPORT, False, 3.0, 0.0, -100.0),
        (MIDTOWN, True, 1.0, 4.0, 300.0),
    ]
    assert sorted_rows(ask(analysis.weekly_zone_share, hvfhv_trips=trips)) == [
        ("hvfhv", date(2024, 12, 2), 244, 61, 25.0, 0.0),
        ("hvfhv", date(2025, 1, 13), 220, 220, 100.0, 75.0),
    ]
    assert sorted_rows(
        ask(analysis.speed_before_after, hvfhv_trips=trips).filter("pickup_hour = 0")
    ) == [
        ("outside", 0, 15.0, None, None),
        ("touches_zone", 0, 15.0, 18.0, 20.0),
    ]


def test_merge_join_drops_trips_without_matching_zone(ask):
    trips = [make_cab_trip(pulocationid=zone) for zone in (AIRPORT, 9, None)]
    joined_df = ask(analysis.trips_with_zone_merge_join, yellow_trips=trips)
    assert sorted_rows(joined_df, "pu_zone_id", "borough") == [(AIRPORT, "Queens")]


def test_sql_policy_functions_filter_and_mask_untagged_result(ask):
    trips = make_rides("2025-01-15", 2) + [make_ride(hvfhs_license_num="HV0005")]
    grants = [
        ("owner@lake.example", "HV0003", True),
        ("analyst@lake.example", "HV0005", False),
    ]
    assert sorted_rows(
        ask(sql_policy_platform_totals, hvfhv_trips=trips, entitlements=grants)
    ) == [
        ("analyst@lake.example", "HV0005", "toll", 1, None),
        ("owner@lake.example", "HV0003", "toll", 2, 30.0),
    ]
