"""Driver pay under the toll compared with a per-platform baseline model fitted on pre-toll trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, covar_pop, isnull, struct, var_pop, when

from tollhouse.functions import count_rows, max_if
from tollhouse.plans.trips import is_ride_hail, is_toll_era

# Miles and minutes are treated as collinear if their unexplained variance fraction (1 - r^2) is below this.
COLLINEARITY_TOLERANCE = 1e-12


def compare_pay_to_baseline(segments: DataFrame) -> DataFrame:
    """Compare mean pay under the toll with the pre-toll model's prediction, per platform and zone segment.

    The model is base pay plus a rate per mile and per minute. It is linear, so the mean prediction equals
    the prediction for the mean trip, and a single pass over the trips covers both fitting and scoring.
    """
    trips_with_pay = segments.filter(is_ride_hail()).dropna(
        subset=["platform", "driver_pay"]
    )
    # Pre-toll trips from both segments are pooled into one training group per platform, with a null segment.
    group_stats = (
        trips_with_pay.withColumn("minutes", col("trip_time_s") / 60)
        .groupBy(
            "platform", when(is_toll_era(), col("crz_segment")).alias("crz_segment")
        )
        .agg(
            _least_squares().alias("own_fit"),
            count_rows("toll_trips"),
            avg("driver_pay").alias("avg_actual_pay"),
            avg("trip_miles").alias("miles"),
            avg("minutes").alias("minutes"),
        )
    )
    is_training = isnull("crz_segment")
    return (
        group_stats.withColumn(
            "fit", max_if("own_fit", is_training).over(Window.partitionBy("platform"))
        )
        .filter(~is_training)
        .selectExpr(
            "platform",
            "crz_segment",
            "fit.*",
            "toll_trips",
            "avg_actual_pay",
            "fit.base_pay + fit.per_mile * miles + fit.per_minute * minutes AS avg_expected_pay",
        )
        .fillna(0, "train_trips")
    )


def _least_squares() -> Column:
    """Build an aggregate for the OLS fit of pay on miles and minutes. Coefficients are null if not identifiable.

    With two predictors, the normal equations are solved from variances and covariances, which Spark merges
    across tasks without losing precision.
    """
    var_miles = var_pop("trip_miles")
    var_minutes = var_pop("minutes")
    cov_miles_minutes = covar_pop("trip_miles", "minutes")
    cov_miles_pay = covar_pop("trip_miles", "driver_pay")
    cov_minutes_pay = covar_pop("minutes", "driver_pay")

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    divisor = when(
        determinant > var_miles * var_minutes * COLLINEARITY_TOLERANCE, determinant
    )
    per_mile = (
        cov_miles_pay * var_minutes - cov_minutes_pay * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_minutes_pay * var_miles - cov_miles_pay * cov_miles_minutes
    ) / divisor
    base_pay = (
        avg("driver_pay") - per_mile * avg("trip_miles") - per_minute * avg("minutes")
    )
    return struct(
        count_rows("train_trips"),
        base_pay.alias("base_pay"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
    )
