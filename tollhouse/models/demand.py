"""Models of daily demand. Each service has at most two observations per day of the study."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expm1,
    get,
    lit,
    percentile,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    weekday,
    when,
    xxhash64,
)

from tollhouse.functions import change_in_mean, max_if, sum_if
from tollhouse.models.solvers import estimate_coefficient
from tollhouse.plans.trips import is_toll_era
from tollhouse.plans.zones import touches_zone
from tollhouse.study import Comparison

BAD_WEATHER = ("wet", "snow")

# With this many resamples, the Monte Carlo error of each 95% confidence bound is about 1% of the interval width.
RESAMPLES = 5000


def estimate_toll_effect(daily: DataFrame, comparison: Comparison) -> DataFrame:
    """Estimate the toll's effect on log demand per service using difference-in-differences.

    ``daily`` holds the trip count and ``weather_class`` per day, service and zone segment. The model controls
    for weekday and weather, and excludes days between the two comparison windows.
    """

    def fit(key: tuple[str], daily_pdf: pd.DataFrame) -> pd.DataFrame:
        daily_pdf = daily_pdf[daily_pdf["compared"]].sort_values(
            ["service_date", "touches"]
        )
        dummies = pd.get_dummies(daily_pdf[["weekday", "weather_class"]].astype(str))
        controls = np.column_stack(
            [np.ones(len(daily_pdf)), daily_pdf["touches"], daily_pdf["after"], dummies]
        ).astype(float)
        effect, std_error = estimate_coefficient(
            np.log(daily_pdf["trips"]),
            daily_pdf["touches"] & daily_pdf["after"],
            controls,
        )
        return pd.DataFrame([(*key, len(daily_pdf), effect, std_error)])

    predictors = {
        "touches": touches_zone(),
        "after": is_toll_era(),
        "weekday": weekday("service_date"),
        "compared": comparison.before.contains("service_date")
        | comparison.after.contains("service_date"),
    }
    return (
        daily.withColumns(predictors)
        .groupBy("service")
        .applyInPandas(
            fit, "service string, observations bigint, effect double, std_error double"
        )
        .select("service", "observations", "effect", _pct_effect(), "std_error")
    )


def estimate_weather_effect(weather_demand: DataFrame) -> DataFrame:
    """Estimate rain and snow effects on log demand per service, relative to dry days of the same month and weekday."""

    def fit(key: tuple[str], daily_pdf: pd.DataFrame) -> pd.DataFrame:
        daily_pdf = daily_pdf[daily_pdf["weather_class"] != "no_data"].sort_values(
            "service_date"
        )
        calendar_dummies = pd.get_dummies(daily_pdf[["period", "weekday"]].astype(str))
        weather_dummies = {
            name: daily_pdf["weather_class"] == name for name in BAD_WEATHER
        }
        rows = []
        for name, indicator in weather_dummies.items():
            other_dummies = [
                weather_dummies[other] for other in BAD_WEATHER if other != name
            ]
            controls = np.column_stack(
                [np.ones(len(daily_pdf)), calendar_dummies, *other_dummies]
            ).astype(float)
            effect, _ = estimate_coefficient(
                np.log(daily_pdf["trips"]), indicator, controls
            )
            rows.append((*key, name, indicator.sum(), effect))
        return pd.DataFrame(rows)

    return (
        weather_demand.withColumn("weekday", weekday("service_date"))
        .groupBy("service")
        .applyInPandas(
            fit, "service string, weather_class string, days bigint, effect double"
        )
        .select("*", _pct_effect())
    )


def bootstrap_gap_interval(
    daily: DataFrame, comparison: Comparison, num_resamples: int = RESAMPLES
) -> DataFrame:
    """Compute the demand gap per service with a 95% bootstrap confidence interval.

    Days are resampled within each window, keeping both segments' counts paired. Sampling hashes the service,
    window, resample and draw index, so the result doesn't depend on partitioning or retries. Resample 0 is
    the original sample and gives the point estimate.
    """
    in_before = comparison.before.contains("service_date")
    in_after = comparison.after.contains("service_date")
    days_by_window = (
        daily.groupBy("service", "service_date")
        .agg(
            sum_if("trips", touches_zone()).alias("touching"),
            sum_if("trips", ~touches_zone()).alias("outside"),
        )
        .groupBy("service", when(in_before | in_after, in_after).alias("is_after"))
        # The array is bounded at one entry per day of the window.
        .agg(
            sort_array(
                collect_list(struct("service_date", "touching", "outside"))
            ).alias("days")
        )
    )

    is_original = col("resample") == 0
    random_index = pmod(
        xxhash64("service", "is_after", "resample", "draw"), size("days")
    ).cast("int")
    sampled_days = (
        days_by_window.withColumn(
            "resample", explode(sequence(lit(0), lit(num_resamples)))
        )
        .withColumn("draw", explode(sequence(lit(0), size("days") - 1)))
        .withColumn(
            "day", get("days", when(is_original, col("draw")).otherwise(random_index))
        )
    )

    resampled_gap = when(~is_original, col("gap"))
    return (
        sampled_days.groupBy("service", "resample")
        .agg(
            (
                _change_between_windows("day.touching")
                - _change_between_windows("day.outside")
            ).alias("gap")
        )
        .groupBy("service")
        .agg(
            max_if("gap", is_original).alias("gap_pct_points"),
            percentile(resampled_gap, 0.025).alias("ci_low"),
            percentile(resampled_gap, 0.975).alias("ci_high"),
        )
    )


def _change_between_windows(trips_col: str) -> Column:
    before = when(~col("is_after"), col(trips_col))
    after = when(col("is_after"), col(trips_col))
    return change_in_mean(F.sum(before), count(before), F.sum(after), count(after))


def _pct_effect() -> Column:
    """Convert an effect on log demand to a percentage change in demand."""
    return (expm1("effect") * 100).alias("pct_effect")
