"""Compare the models with reference implementations on trip-level data prepared by DuckDB."""

from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.comparison import sorted_rows, run_reference_query
from tests.made_up import make_df, make_ride, make_rides
from tollhouse import STUDY
from tollhouse.models import demand, pay, queries, waits
from tollhouse.models.solvers import k_means
from tollhouse.plans.trips import TRIP_KEY, conform
from tollhouse.plans.views import Views
from tollhouse.sources.services import RIDE_HAIL


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def table(data_dir: str, query_name: str) -> pd.DataFrame:
    return run_reference_query(data_dir, query_name).to_pandas()


def listed_zones(data_dir: str) -> pd.Series:
    return pd.read_parquet(f"{data_dir}/zone_lookup.parquet").locationid


def least_squares(outcome: pd.Series, *predictors) -> tuple[np.ndarray, np.ndarray]:
    """Fit an OLS regression and return its coefficients and standard errors, with the intercept last."""
    design = np.column_stack([*predictors, np.ones(len(outcome))]).astype(float)
    pseudoinverse = np.linalg.pinv(design, rcond=1e-10)
    coefficients = pseudoinverse @ outcome
    variance = ((outcome - design @ coefficients) ** 2).sum() / (
        len(outcome) - np.linalg.matrix_rank(design)
    )
    return coefficients, np.sqrt(variance * (pseudoinverse**2).sum(axis=1))


def weekday_dummies(dates: pd.Series) -> pd.DataFrame:
    return pd.get_dummies(dates.map(date.weekday))


def test_toll_effect_matches_dummy_variable_regression(spark, data_dir):
    weather = table(data_dir, "gold_weather_demand")[
        ["service_date", "service", "weather_class"]
    ]
    daily = table(data_dir, "segment_days").merge(
        weather.rename(columns={"service_date": "day"})
    )
    daily = daily[~daily.day.between(date(2025, 1, 1), date(2025, 1, 4))]
    fits = queries.toll_effect_model(spark, data_dir).collect()
    assert len(fits) == 2
    for fit in fits:
        group = daily[daily.service == fit.service]
        treated = group.crz_segment == "touches_zone"
        post = group.day >= STUDY.toll_start
        effects, std_errors = least_squares(
            np.log(group.trips),
            treated & post,
            treated,
            post,
            weekday_dummies(group.day),
            pd.get_dummies(group.weather_class),
        )
        assert fit[1:] == pytest.approx(
            (len(group), effects[0], 100 * (np.exp(effects[0]) - 1), std_errors[0])
        )


def test_weather_effects_match_dummy_variable_regression(spark, data_dir):
    daily = table(data_dir, "gold_weather_demand").query("weather_class != 'no_data'")
    expected = []
    for service, group in daily.groupby("service"):
        snow = group.weather_class == "snow"
        wet = group.weather_class == "wet"
        effects, _ = least_squares(
            np.log(group.trips),
            snow,
            wet,
            weekday_dummies(group.service_date),
            pd.get_dummies(group.period),
        )
        expected += [
            (service, "snow", snow.sum(), pytest.approx(effects[0])),
            (service, "wet", wet.sum(), pytest.approx(effects[1])),
        ]
    assert (
        sorted_rows(queries.weather_effect_model(spark, data_dir).drop("pct_effect"))
        == expected
    )


def test_unidentifiable_effects_are_null(spark):
    daily = make_df(
        spark,
        "service string, service_date date, weather_class string, trips bigint",
        [
            ("wet on Mondays", date(2025, 1, 6), "wet", 5),
            ("wet on Mondays", date(2025, 1, 7), "dry", 9),
            ("wet on Mondays", date(2025, 1, 13), "wet", 6),
            ("without data", date(2025, 1, 2), "no_data", 1),
        ],
    ).selectExpr(
        "*", "'2025-01' AS period", "'toll' AS fee_era", "'touches_zone' AS crz_segment"
    )
    assert sorted_rows(demand.estimate_weather_effect(daily), "days", "effect") == [
        (0, None),
        (0, None),
        (0, None),
        (2, None),
    ]
    assert sorted_rows(
        demand.estimate_toll_effect(daily, STUDY.comparison), "observations", "effect"
    ) == [(0, None), (3, None)]
    assert (
        sorted_rows(
            demand.bootstrap_gap_interval(daily, STUDY.comparison).drop("service")
        )
        == [(None, None, None)] * 2
    )


def test_gap_interval_approximates_bootstrap_with_more_resamples(spark, data_dir):
    rng = np.random.default_rng(0)
    counts = table(data_dir, "segment_days").pivot(
        index=["service", "day"], columns="crz_segment", values="trips"
    )
    exact_gaps = table(data_dir, "exact_demand_gap").set_index("service").gap_pct_points

    def bootstrap_means(daily: pd.DataFrame) -> np.ndarray:
        return np.nanmean(
            rng.choice(
                daily[["touches_zone", "outside"]].to_numpy(), (50_000, len(daily))
            ),
            axis=1,
        )

    intervals = queries.demand_gap_interval(spark, data_dir).collect()
    assert len(intervals) == 2
    for service, gap, *bounds in intervals:
        daily = counts.loc[service]
        growth = bootstrap_means(daily.loc[STUDY.toll_start :]) / bootstrap_means(
            daily.loc[: date(2024, 12, 31)]
        )
        low, high = np.percentile(100 * (growth[:, 0] - growth[:, 1]), [2.5, 97.5])
        assert gap == pytest.approx(exact_gaps[service])
        assert bounds == pytest.approx([low, high], abs=(high - low) / 20)


def test_pay_model_matches_trip_level_regression(spark, data_dir):
    trips = (
        table(data_dir, "trip_segments")
        .query("service == 'hvfhv'")
        .dropna(subset=["platform", "driver_pay"])
    )
    fits = queries.driver_pay_model(spark, data_dir).collect()
    assert (
        len(fits)
        == trips.query("fee_era == 'toll'").groupby(["platform", "crz_segment"]).ngroups
    )
    for fit in fits:
        group = trips[trips.platform == fit.platform]
        train = group[group.fee_era != "toll"]
        scored = group[
            (group.fee_era == "toll") & (group.crz_segment == fit.crz_segment)
        ]
        assert (fit.train_trips, fit.toll_trips) == (len(train), len(scored))
        assert fit.avg_actual_pay == pytest.approx(scored.driver_pay.mean())
        coefficients = (fit.base_pay, fit.per_mile, fit.per_minute)
        design = np.column_stack(
            [np.ones(len(train)), train.trip_miles, train.trip_time_s / 60]
        )
        if len(train) < 3:
            assert (*coefficients, fit.avg_expected_pay) == (None,) * 4
        else:
            assert coefficients == pytest.approx(
                np.linalg.lstsq(design, train.driver_pay)[0], abs=1e-8
            )
            predictions = (
                fit.base_pay
                + fit.per_mile * scored.trip_miles
                + fit.per_minute * scored.trip_time_s / 60
            )
            assert fit.avg_expected_pay == pytest.approx(predictions.mean())


def test_pay_coefficients_are_null_for_constant_speed_or_distance(spark):
    rows = [
        (platform, era, miles, 90 * n, 3.0 + n % 4)
        for era in ("pre_toll", "toll")
        for n in range(1, 40)
        for platform, miles in (("one speed", 0.3 * n), ("one length", 0.1))
    ]
    schema = "platform string, fee_era string, trip_miles double, trip_time_s bigint, driver_pay double"
    trips = make_df(spark, schema, rows).selectExpr(
        "*", "'hvfhv' AS service", "'outside' AS crz_segment"
    )
    fits = pay.compare_pay_to_baseline(trips.repartition(7))
    assert (
        sorted_rows(fits, "train_trips", "per_mile", "avg_expected_pay")
        == [(39, None, None)] * 2
    )


def test_wait_model_beats_median_baseline_on_holdout_month(spark, sample):
    valid_waits = table(sample, "trip_segments").query("wait_min >= 0")
    is_holdout = valid_waits.period == "2025-02"
    scored = queries.wait_time_model(spark, sample).toArrow().to_pandas()
    assert len(scored) == is_holdout.sum() and (scored.predicted_wait_min >= 0).all()
    baseline_mae = (
        (scored.wait_min - valid_waits.wait_min[~is_holdout].median()).abs().mean()
    )
    assert (
        scored.wait_min - scored.predicted_wait_min
    ).abs().mean() < 0.9 * baseline_mae


def test_predictions_are_independent_of_holdout_labels_and_partitioning(spark, awkward):
    views = Views(spark, awkward)
    perturbed_trips = views.trips.withColumn(
        "wait_min", expr("wait_min * if(period = '2025-02', 9, 1)")
    ).repartition(5)
    original_predictions, perturbed_predictions = (
        sorted_rows(
            waits.score_last_month(trips, views.zones, views.station_weather),
            *TRIP_KEY,
            "predicted_wait_min",
        )
        for trips in (views.trips, perturbed_trips)
    )
    assert original_predictions and original_predictions == perturbed_predictions


@pytest.mark.parametrize(("training_trips", "prediction"), [(0, None), (1, 4.0)])
def test_wait_model_handles_zero_or_one_training_row(
    spark, awkward, training_trips, prediction
):
    views = Views(spark, awkward)
    holdout_ride = make_ride(
        "2025-02-03 17:00", hvfhs_license_num=None, pulocationid=None
    )
    trips = conform(
        make_df(
            spark,
            "hvfhv_trips",
            [*make_rides("2024-11-05", training_trips), holdout_ride],
        ),
        RIDE_HAIL,
    )
    scored = waits.score_last_month(trips, views.zones, views.station_weather)
    assert sorted_rows(scored, "predicted_wait_min") == [prediction]


def reference_zone_shares(data_dir: str) -> list[tuple]:
    trips = table(data_dir, "trip_segments")
    has_known_zones = (
        trips[["pu_zone_id", "do_zone_id"]]
        .isin(set(listed_zones(data_dir)))
        .all(axis=1)
    )
    trips = trips[has_known_zones & (trips.pickup_date >= STUDY.zone_window.first)]
    zone_ids = np.r_[trips.pu_zone_id, trips.do_zone_id]
    other_zone_ids = np.r_[trips.do_zone_id, trips.pu_zone_id]
    charged = pd.Series(np.tile(trips.cbd_congestion_fee > 0, 2))
    shares = pd.Series(0.5, np.unique(zone_ids))
    for _ in range(20):
        share = shares[zone_ids].to_numpy()
        other_share = shares[other_zone_ids].to_numpy()
        shares = (
            (charged * share / (share + other_share - share * other_share))
            .fillna(0)
            .groupby(zone_ids)
            .mean()
        )
    return [
        (zone, len(group), group.sum(), pytest.approx(shares[zone]))
        for zone, group in charged.groupby(zone_ids)
    ]


def test_inside_shares_match_trip_level_iteration(spark, data_dir):
    assert sorted_rows(
        queries.zone_inside_share(spark, data_dir)
    ) == reference_zone_shares(data_dir)


def test_flow_ranks_match_pagerank_power_iteration(spark, data_dir):
    trips = table(data_dir, "trip_segments").query(
        "1 <= pu_zone_id <= 263 and 1 <= do_zone_id <= 263"
    )
    expected = []
    for era, group in trips.groupby("fee_era"):
        ids = sorted({*group.pu_zone_id, *group.do_zone_id})
        flows = pd.crosstab(group.pu_zone_id, group.do_zone_id).reindex(
            index=ids, columns=ids, fill_value=0
        )
        transitions = flows.div(flows.sum(axis=1), axis=0).fillna(1 / len(ids))
        scores = pd.Series(1 / len(ids), ids)
        for _ in range(20):
            scores = 0.15 / len(ids) + 0.85 * scores @ transitions
        expected += [
            (
                era,
                zone,
                flows.loc[zone].sum(),
                flows[zone].sum(),
                pytest.approx(scores[zone]),
            )
            for zone in ids
        ]
    assert sorted_rows(queries.zone_flow_rank(spark, data_dir)) == expected


def test_high_volume_zones_are_assigned_to_nearest_centroid(spark, data_dir):
    trips = table(data_dir, "trip_segments")
    hourly = pd.crosstab(trips.pu_zone_id, trips.pickup_hour)
    hourly = hourly[
        (hourly.sum(axis=1) >= 200) & hourly.index.isin(listed_zones(data_dir))
    ]
    profiles = hourly.div(hourly.sum(axis=1), axis=0)
    tolled_zones = set(table(data_dir, "gold_crz_zones").query("in_crz").zone_id)

    actual = (
        queries.zone_rhythm_clusters(spark, data_dir)
        .toPandas()
        .set_index("zone_id")
        .sort_index()
    )
    assert list(actual[["trips", "peak_hour", "in_crz"]].itertuples()) == [
        (zone, counts.sum(), counts.idxmax(), zone in tolled_zones)
        for zone, counts in hourly.iterrows()
    ]
    centroids = profiles.groupby(actual.cluster_id).mean()
    assert len(centroids) == min(4, len(profiles))
    assert all(
        cluster == members.index.min()
        for cluster, members in actual.groupby("cluster_id")
    )
    for zone, profile in profiles.iterrows():
        distances = ((centroids - profile) ** 2).sum(axis=1) ** 0.5
        assert [distances[actual.cluster_id[zone]], distances.min()] == pytest.approx(
            [actual.distance[zone]] * 2
        )


def test_identical_points_share_a_cluster_when_k_exceeds_distinct_points():
    labels, distances = k_means(np.array([[0.0], [1.0], [0.0], [1.0], [1.0]]), k=4)
    assert labels[0] == labels[2] != labels[1] == labels[3] == labels[4]
    assert not distances.any()


@pytest.mark.parametrize(
    "query",
    [
        queries.toll_effect_model,
        queries.zone_inside_share,
        queries.zone_flow_rank,
        queries.zone_rhythm_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
