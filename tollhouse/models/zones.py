"""Zone-level models: overlap with the tolled area, trip flow ranking and demand profile clustering."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    least,
    lit,
    stack,
    when,
    zeroifnull,
)

from tollhouse.functions import count_rows, sum_if, summed
from tollhouse.models.solvers import k_means, page_rank
from tollhouse.plans.trips import KNOWN_ZONES_CONDITION, is_charged
from tollhouse.sources.scratch import materialize

ITERATIONS = 20
INITIAL_SHARE = 0.5
DAMPING = 0.85

# Periodic checkpoints keep query plans short and limit recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 5

HOURLY_PROFILE_CLUSTERS = 4
HOURLY_PROFILE_MIN_TRIPS = 200


def estimate_inside_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate the share of each zone inside the tolled area from toll-era trips.

    A trip is charged if either endpoint is inside, so a zone's raw fee rate also reflects where its trips go.
    Each iteration attributes charges to the two endpoints based on their current shares. Iterations run on
    per-route counts, with one shuffle each.
    """
    routes = trips.groupBy("pu_zone_id", "do_zone_id").agg(
        count_rows("trips"), count_if(is_charged()).alias("charged")
    )
    for zone_col in ("pu_zone_id", "do_zone_id"):
        routes = routes.join(zones.select(col("zone_id").alias(zone_col)), zone_col)
    both_directions = stack(
        lit(2), "pu_zone_id", "do_zone_id", "do_zone_id", "pu_zone_id"
    ).alias("zone_id", "other_id")
    endpoints = materialize(routes.select(both_directions, "trips", "charged"))
    totals = endpoints.groupBy("zone_id").agg(
        F.sum("trips").alias("trip_ends"), F.sum("charged").alias("charged_ends")
    )

    # Each edge holds the share of its other_id zone. A zero-trip self-loop holds the zone's own share.
    self_loops = totals.selectExpr(
        "zone_id", "zone_id AS other_id", "0 AS trips", "0 AS charged"
    )
    edges = endpoints.union(self_loops).withColumn("share", lit(INITIAL_SHARE))
    for iteration in range(1, ITERATIONS + 1):
        edges = _propagate_shares(edges)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            edges = materialize(edges)
    return totals.join(
        edges.where("trips = 0").selectExpr("zone_id", "share AS inside_share"),
        "zone_id",
    )


def _propagate_shares(edges: DataFrame) -> DataFrame:
    """Update each zone's share, then reverse every edge to propagate it to the zone's neighbours."""
    zone_window = Window.partitionBy("zone_id")
    charged = col("charged")
    own_share = col("own")
    other_share = col("share")
    attributed_charges = sum_if(
        charged * own_share / (own_share + other_share - own_share * other_share),
        charged > 0,
    ).over(zone_window)
    new_share = least(
        coalesce(attributed_charges, lit(0)) / F.sum("trips").over(zone_window),
        lit(1.0),
    )
    with_own_share = edges.withColumn(
        "own", F.max(when(col("trips") == 0, other_share)).over(zone_window)
    )
    return with_own_share.select(
        "other_id", "zone_id", "trips", "charged", new_share
    ).toDF(*edges.columns)


def rank_zones_by_flow(trips: DataFrame) -> DataFrame:
    """Rank zones per fee era using trip-weighted PageRank over the routes between known zones.

    The range of known zone ids limits each era to fewer than 70,000 routes, regardless of trip volume.
    """

    def rank_zones(key: tuple[str], routes: pd.DataFrame) -> pd.DataFrame:
        routes = routes.sort_values(["pu_zone_id", "do_zone_id"])
        zone_ids = np.union1d(routes["pu_zone_id"], routes["do_zone_id"])
        origin, destination = (
            np.searchsorted(zone_ids, routes[zone_col])
            for zone_col in ("pu_zone_id", "do_zone_id")
        )
        trip_counts = routes["trips"].to_numpy()
        return pd.DataFrame(
            {
                "fee_era": key[0],
                "zone_id": zone_ids,
                "pickups": np.bincount(origin, trip_counts, len(zone_ids)).astype(
                    "int64"
                ),
                "dropoffs": np.bincount(destination, trip_counts, len(zone_ids)).astype(
                    "int64"
                ),
                "score": page_rank(
                    origin, destination, trip_counts, len(zone_ids), DAMPING, ITERATIONS
                ),
            }
        )

    return (
        trips.where(KNOWN_ZONES_CONDITION)
        .groupBy("fee_era", "pu_zone_id", "do_zone_id")
        .agg(count_rows("trips"))
        .groupBy("fee_era")
        .applyInPandas(
            rank_zones,
            "fee_era string, zone_id bigint, pickups bigint, dropoffs bigint, score double",
        )
    )


def cluster_hourly_profiles(
    trips: DataFrame,
    zones: DataFrame,
    crz_zones: DataFrame,
    num_clusters: int = HOURLY_PROFILE_CLUSTERS,
    min_trips: int = HOURLY_PROFILE_MIN_TRIPS,
) -> DataFrame:
    """Cluster high-volume zones by hourly pickup profile to find comparable zones across the toll boundary.

    The clustering input is one row of 24 counts per zone in the lookup. A cluster's id is its smallest zone id.
    """

    def assign_clusters(profiles: pd.DataFrame) -> pd.DataFrame:
        hourly = np.stack(profiles["hourly"])
        labels, distances = k_means(
            hourly / hourly.sum(axis=1, keepdims=True), num_clusters
        )
        cluster_ids = profiles["zone_id"].groupby(labels).transform("min")
        return profiles[["zone_id", "trips"]].assign(
            peak_hour=hourly.argmax(axis=1), cluster_id=cluster_ids, distance=distances
        )

    pickups_by_hour = array(
        *[zeroifnull(sum_if("trips", col("pickup_hour") == hour)) for hour in range(24)]
    )
    return (
        trips.groupBy(col("pu_zone_id").alias("zone_id"), "pickup_hour")
        .agg(count_rows("trips"))
        .groupBy("zone_id")
        .agg(*summed("trips"), pickups_by_hour.alias("hourly"))
        .where(col("trips") >= min_trips)
        .join(zones.select("zone_id"), "zone_id")
        .groupBy()
        .applyInPandas(
            assign_clusters,
            "zone_id bigint, trips bigint, peak_hour int, cluster_id bigint, distance double",
        )
        .join(crz_zones.select("zone_id", "in_crz"), "zone_id", "left")
        .fillna(False, "in_crz")
        .select("zone_id", "trips", "peak_hour", "in_crz", "cluster_id", "distance")
    )
