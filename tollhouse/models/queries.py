"""Query entry points that fit each model to the extract in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tollhouse.models import demand, pay, waits, zones
from tollhouse.plans.gold import with_weather
from tollhouse.plans.views import Views
from tollhouse.sources.scratch import materialize
from tollhouse.study import STUDY


def demand_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand gap with a 95% confidence interval bootstrapped over days."""
    return demand.bootstrap_gap_interval(
        Views(spark, data_dir).segment_days, STUDY.comparison
    )


def toll_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the toll's effect on demand using difference-in-differences, controlling for weekday and weather."""
    views = Views(spark, data_dir)
    daily = with_weather(views.segment_days, "service_date", views.station_weather)
    return demand.estimate_toll_effect(daily, STUDY.comparison)


def weather_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of rain and snow on daily demand, controlling for month and weekday."""
    return demand.estimate_weather_effect(Views(spark, data_dir).weather_demand)


def driver_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare driver pay under the toll with the pre-toll baseline for equivalent trips."""
    return pay.compare_pay_to_baseline(Views(spark, data_dir).partial_segments)


def wait_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict wait times for the last month's ride-hail trips with a model trained on earlier months."""
    views = Views(spark, data_dir)
    return waits.score_last_month(
        views.trips, views.zones, materialize(views.station_weather)
    )


def zone_inside_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each zone that lies inside the tolled area."""
    views = Views(spark, data_dir)
    return zones.estimate_inside_shares(
        views.trips_within(STUDY.zone_window), views.zones
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over trip flows, before and under the toll."""
    return zones.rank_zones_by_flow(Views(spark, data_dir).trips_within(STUDY.window))


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by their hourly demand profile."""
    views = Views(spark, data_dir)
    return zones.cluster_hourly_profiles(
        views.trips_within(STUDY.window), views.zones, views.crz_zones
    )
