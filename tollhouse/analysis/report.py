"""Build the study report and data profiles from a lakehouse's stored tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tollhouse.analysis import deliveries, demand, fees, profiles, trips, waits
from tollhouse.governance.policies import Audience
from tollhouse.lakehouse import Lakehouse
from tollhouse.plans.trips import standardize
from tollhouse.plans.weather import stored_observations
from tollhouse.sources.services import RIDE_HAIL, SERVICES


class ReportResult(NamedTuple):
    """A query result: its ``rows`` in display order, its ``key`` columns and its ``headline`` metric column."""

    rows: DataFrame
    key: list[str]
    headline: str


def build_report(lakehouse: Lakehouse, reader: str | None) -> dict[str, ReportResult]:
    """Build the report from gold tables without scanning trips. Apply access policies unless ``reader`` is None."""
    audience = None if reader is None else Audience(lakehouse, [reader])

    def read_gold(table: str) -> DataFrame:
        return (
            audience.read(table).drop("reader") if audience else lakehouse.read(table)
        )

    def build_platform_result(
        df: DataFrame, sort_col: str, key_cols: list[str], headline: str
    ) -> ReportResult:
        return ReportResult(
            df.orderBy("platform", sort_col, desc("fee_era"), *key_cols),
            key_cols,
            headline,
        )

    daily_df = read_gold("gold_daily_segment")
    fee_summary_df = read_gold("gold_fee_summary")
    wait_era_df = read_gold("gold_wait_era")
    weather_demand_df = read_gold("gold_weather_demand")
    comparison = lakehouse.study.comparison
    comparison_without_holidays = lakehouse.study.comparison_without_holidays
    return {
        "demand_before_after": ReportResult(
            demand.compare_before_after(daily_df, comparison),
            ["service", "crz_segment"],
            "pct_change",
        ),
        "demand_gap": ReportResult(
            demand.difference_in_differences(daily_df, comparison),
            ["service"],
            "gap_pct_points",
        ),
        "demand_gap_without_holidays": ReportResult(
            demand.difference_in_differences(daily_df, comparison_without_holidays),
            ["service"],
            "gap_pct_points",
        ),
        "crz_zone_list": ReportResult(
            trips.toll_zone_list(read_gold("gold_crz_zones")), ["zone_id"], "fee_share"
        ),
        "fee_incidence": ReportResult(
            fees.incidence(fee_summary_df), ["platform"], "avg_fee_when_charged"
        ),
        "driver_share_by_era": build_platform_result(
            fees.driver_share_by_era(fee_summary_df),
            "crz_segment",
            ["platform", "crz_segment", "fee_era"],
            "driver_share",
        ),
        "wait_before_after": build_platform_result(
            waits.percentiles_by_era(wait_era_df),
            "crz_segment",
            ["platform_code", "crz_segment", "fee_era"],
            "p90_wait_min",
        ),
        "wait_by_hour": build_platform_result(
            waits.p90_by_hour(wait_era_df),
            "pickup_hour",
            ["pickup_hour", "platform_code", "fee_era"],
            "p90_wait_min",
        ),
        "negative_waits": ReportResult(
            waits.count_excluded_trips(waits.filter_all_hours_rollup(wait_era_df)),
            [],
            "pct",
        ),
        "demand_by_weather": ReportResult(
            demand.by_weather(weather_demand_df), demand.WEATHER_GRAIN, "trips_per_day"
        ),
        "demand_vs_dry_days": ReportResult(
            demand.compare_to_dry_days(weather_demand_df),
            demand.WEATHER_GRAIN,
            "pct_vs_dry_days_same_month",
        ),
    }


def data_profiles(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Profile the bronze, clean and quarantine tables to help set data quality rules."""
    service_profiles = {}
    for service in SERVICES:
        bronze_df = lakehouse.read(service.bronze_table)
        service_profiles |= {
            f"{service.name}: rows per file": profiles.file_counts(
                lakehouse.landing.trips(service), bronze_df, service
            ),
            f"{service.name}: symptoms": profiles.anomaly_rates(
                bronze_df, profiles.ANOMALY_CHECKS[service]
            ),
            f"{service.name}: outside the file's month": profiles.out_of_period(
                bronze_df, service
            ),
            f"{service.name}: duplicates": deliveries.duplicate_candidates(
                standardize(bronze_df, service)
            ),
        }
    ride_hail_df = lakehouse.read(RIDE_HAIL.bronze_table)
    date_range = lakehouse.study.window
    return service_profiles | {
        "platform codes": profiles.platform_codes(ride_hail_df),
        "duration and distance": profiles.tail_quantiles(ride_hail_df),
        "quarantine": deliveries.quarantine_breakdown(lakehouse.quarantined_trips()),
        "conflicting copies": deliveries.duplicate_conflicts(lakehouse.clean_trips()),
        "late rows": deliveries.late_arrival_counts(lakehouse.clean_trips()),
        "gaps in the feeds": deliveries.feed_gaps(
            lakehouse.trips_within(date_range), date_range
        ).filter("is_gap"),
        "weather revisions": deliveries.weather_revisions(
            stored_observations(lakehouse.read("bronze_weather"))
        ),
    }
