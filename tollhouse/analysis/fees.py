"""Toll incidence and driver pay metrics, computed from the ride-hail rows of the fee summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, try_divide

from tollhouse.functions import money_ratio, percent, summed
from tollhouse.plans.trips import is_ride_hail, is_toll_era


def incidence(fee_summary_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of toll-era trips charged and their mean fee per platform, ordered by descending trip count."""
    charged_trips = F.sum("trips_with_fee")
    return (
        fee_summary_df.filter(is_ride_hail() & is_toll_era())
        .groupBy(*by, "platform")
        .agg(
            *summed("trips"),
            F.round(percent(charged_trips, F.sum("trips")), 1).alias(
                "pct_trips_with_fee"
            ),
            F.round(try_divide(F.sum("total_cbd_fee"), charged_trips), 2).alias(
                "avg_fee_when_charged"
            ),
        )
        .orderBy(*by, desc("trips"), "platform")
    )


def driver_share_by_era(fee_summary_df: DataFrame) -> DataFrame:
    """Compute average fare, average driver pay and driver share of fares per platform, zone segment and era."""
    return (
        fee_summary_df.filter(is_ride_hail())
        .groupBy("platform", "crz_segment", "fee_era")
        .agg(
            *summed("trips"),
            (F.sum("total_passenger_fare") / F.sum("trips")).alias(
                "avg_passenger_fare"
            ),
            (F.sum("total_driver_pay") / F.sum("trips")).alias("avg_driver_pay"),
            overall_driver_share(),
        )
    )


def overall_driver_share() -> Column:
    """Return total driver pay divided by total base fare, excluding the toll (passed through) and tips (paid to drivers)."""
    return F.round(
        money_ratio(F.sum("total_driver_pay"), F.sum("total_passenger_fare")), 3
    ).alias("driver_share")
