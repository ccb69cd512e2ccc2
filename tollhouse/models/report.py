"""Model estimates and trip-level comparisons computed from lakehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tollhouse.analysis.demand import weekly_zone_share
from tollhouse.analysis.trips import change_by_zone, speed_by_hour
from tollhouse.analysis.waits import roll_up_percentiles
from tollhouse.functions import count_rows, summed
from tollhouse.lakehouse import Lakehouse
from tollhouse.models import demand, pay, waits, zones
from tollhouse.plans.gold import DAY_COLUMNS, with_weather
from tollhouse.plans.zones import segment_trips


def build_estimates(lake: Lakehouse) -> dict[str, DataFrame]:
    """Return the estimates keyed by report question. Uses trip-level data, so it requires silver read access."""
    study = lake.study
    comparison = lake.study.comparison
    dim_zone = lake.read("dim_zone")
    crz_zones = lake.read("gold_crz_zones")
    weather = lake.read("silver_weather_daily")
    trips = lake.trips_within(study.window)
    segments = segment_trips(trips, crz_zones, dim_zone, study)
    daily = (
        lake.read("gold_daily_segment")
        .groupBy(*DAY_COLUMNS, "service", "crz_segment")
        .agg(*summed("trips"))
    )
    daily_with_weather = with_weather(daily, "service_date", weather, study)
    wait_errors = waits.score_last_month(trips, dim_zone, weather, study).agg(
        count_rows("scored_trips"),
        expr("avg(abs(predicted_wait_min - wait_min)) AS mean_error_min"),
    )
    return {
        "How sure is the demand gap?": demand.bootstrap_gap_interval(daily, comparison),
        "Did both segments move together before?": weekly_zone_share(
            lake.read("gold_daily_segment"), comparison
        ),
        "What is left of it after weekday and weather?": demand.estimate_toll_effect(
            daily_with_weather, comparison
        ),
        "What do rain and snow do to demand?": demand.estimate_weather_effect(
            lake.read("gold_weather_demand")
        ),
        "Where did demand go?": change_by_zone(
            trips, dim_zone, crz_zones, comparison
        ).orderBy("pct_change"),
        "Did traffic get faster?": speed_by_hour(segments, comparison).orderBy(
            "crz_segment", "pickup_hour"
        ),
        "Do equal trips pay the same as before?": pay.compare_pay_to_baseline(segments),
        "How did waits move week by week?": roll_up_percentiles(
            lake.read("summary_waits")
        ).orderBy("period_start"),
        "How well can waits be predicted?": wait_errors,
        "How much of each zone is tolled?": zones.estimate_inside_shares(
            lake.trips_within(study.zone_window), dim_zone
        ),
        "Where do trips carry vehicles?": zones.rank_zones_by_flow(trips).orderBy(
            desc("score")
        ),
        "Which zones have the same daily rhythm?": zones.cluster_hourly_profiles(
            trips, dim_zone, crz_zones
        ),
    }
