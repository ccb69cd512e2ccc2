"""Build the zone dimension, derive the toll zone from fees, and assign trips to zone segments.

In table and column names, 'crz' is the congestion relief zone: the tolled area.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    format_string,
    greatest,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tollhouse.functions import count_rows, max_if, share, sum_if
from tollhouse.operators.joins import Join, choose_join_strategy
from tollhouse.operators.ranking import first_rows
from tollhouse.plans.trips import is_charged
from tollhouse.study import STUDY, Study


def touches_zone() -> Column:
    return expr("crz_segment = 'touches_zone'")


def is_misplaced(study: Study) -> Column:
    """True outside the toll borough, where a tolled zone indicates a bad derivation. Null if the borough is unknown."""
    return col("borough") != study.toll_borough


def misplaced_zones(crz_zones_df: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return one row whose ``misplaced_zones`` array lists the tolled zones outside the toll borough.

    Entries are sorted by id and formatted as 'id name (borough)'.
    """
    label = format_string("%s %s (%s)", "zone_id", coalesce("zone", lit("")), "borough")
    sorted_zones = sort_array(collect_list(struct("zone_id", label.alias("label"))))
    return crz_zones_df.filter(col("in_crz") & is_misplaced(study)).agg(
        sorted_zones["label"].alias("misplaced_zones")
    )


def zone_dimension(raw_zones_df: DataFrame) -> DataFrame:
    """Deduplicate the loaded zones by id, keeping the row from the latest file."""
    zones_df = raw_zones_df.select(
        "LocationID", "Borough", "Zone", "service_zone", "file_number"
    ).toDF("zone_id", "borough", "zone", "service_zone", "file_number")
    latest_first = [desc("file_number"), "borough", "zone", "service_zone"]
    return first_rows(zones_df, ["zone_id"], latest_first).drop("file_number")


def derive_toll_zone(
    trips_df: DataFrame,
    zones_df: DataFrame,
    study: Study = STUDY,
    weight: str | None = None,
) -> DataFrame:
    """Compute the share of charged trips per pickup zone and flag the zones that qualify as tolled.

    The tolled area has no published list of zones, but every trip that starts in it pays the fee. Trips are
    aggregated before the join, so it processes one row per zone. For pre-aggregated input,
    ``weight`` names the trip count column.

    The zone window is applied with conditional aggregation instead of a filter. This prevents predicate pushdown
    into ``trips_df``, so a query that also uses it elsewhere computes it only once.
    """
    in_window = study.zone_window.contains("pickup_date")

    def count_trips(condition: Column) -> Column:
        return zeroifnull(sum_if(weight, condition)) if weight else count_if(condition)

    pickup_count = count_trips(in_window)
    fee_stats_df = trips_df.groupBy("pu_zone_id").agg(
        max_if("pu_zone_id", in_window).alias("zone_id"),
        pickup_count.alias("pickups_2025"),
        share(count_trips(in_window & is_charged()), pickup_count).alias("fee_share"),
    )
    is_tolled = (col("pickups_2025") >= study.zone_min_pickups) & _meets_min_fee_share(
        study
    )
    return fee_stats_df.join(zones_df, "zone_id").select(
        "zone_id",
        "zone",
        "borough",
        "pickups_2025",
        "fee_share",
        is_tolled.alias("in_crz"),
    )


def segment_trips(
    trips_df: DataFrame,
    crz_zones_df: DataFrame,
    zones_df: DataFrame,
    study: Study = STUDY,
) -> DataFrame:
    """Filter trips to the study window and add ``crz_segment``: whether the pickup or dropoff is in the toll zone.

    The tolled zones are a subset of ``zones_df``, so its size determines whether they are broadcast.
    """
    tolled_zones_df = crz_zones_df.filter("in_crz").select(
        "zone_id", lit("touches_zone")
    )
    joined_df = _join_pickup_and_dropoff(
        trips_df.filter(study.window.contains("pickup_date")),
        tolled_zones_df,
        choose_join_strategy(zones_df),
    )
    return joined_df.selectExpr(
        *trips_df.columns, "coalesce(at_pickup, at_dropoff, 'outside') AS crz_segment"
    )


def threshold_sensitivity(
    trips_df: DataFrame,
    crz_zones_df: DataFrame,
    thresholds: Sequence[int],
    study: Study = STUDY,
) -> DataFrame:
    """Count tolled zones and the trips touching them for each pickup threshold, in one pass over the trips.

    A trip touches the toll zone if the busier of its two endpoints meets the threshold. Zones and trips can
    therefore both be keyed by pickup count, and each threshold aggregates the rows at or above it.
    """
    candidates_df = crz_zones_df.filter(_meets_min_fee_share(study))
    study_trips_df = trips_df.filter(study.window.contains("pickup_date"))
    trips_by_pickups_df = (
        _join_pickup_and_dropoff(
            study_trips_df,
            candidates_df.select("zone_id", "pickups_2025"),
            choose_join_strategy(candidates_df),
        )
        .groupBy(greatest("at_pickup", "at_dropoff").alias("pickups_2025"))
        .agg(count_rows("trips"))
    )
    zones_by_pickups_df = candidates_df.select(
        "pickups_2025", "zone_id", is_misplaced(study).alias("misplaced")
    )

    def build_metrics(min_pickups: int) -> Column:
        meets_threshold = col("pickups_2025") >= min_pickups
        return struct(
            lit(min_pickups).alias("min_pickups"),
            count_if(meets_threshold & isnotnull("zone_id")).alias("zones"),
            count_if(meets_threshold & col("misplaced")).alias("bad_zones"),
            zeroifnull(sum_if("trips", meets_threshold)).alias("touching_trips"),
        )

    return (
        zones_by_pickups_df.unionByName(trips_by_pickups_df, allowMissingColumns=True)
        .agg(array(*map(build_metrics, thresholds)).alias("outcomes"))
        .select(inline("outcomes"))
    )


def _meets_min_fee_share(study: Study) -> Column:
    return col("fee_share") >= study.zone_min_fee_share


def _join_pickup_and_dropoff(
    trips_df: DataFrame, lookup_df: DataFrame, join: Join
) -> DataFrame:
    """Add ``at_pickup`` and ``at_dropoff`` from a (zone id, value) lookup. Unmatched zones get null."""
    for join_key, value_column in (
        ("pu_zone_id", "at_pickup"),
        ("do_zone_id", "at_dropoff"),
    ):
        trips_df = join(
            trips_df, lookup_df.toDF(join_key, value_column), join_key, "left"
        )
    return trips_df
