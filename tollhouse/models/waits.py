"""Rider wait time prediction from location, time, platform and weather."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, expr, greatest, lit, log1p, weekday

from tollhouse.functions import count_rows
from tollhouse.operators.joins import choose_join_strategy
from tollhouse.plans.gold import with_weather
from tollhouse.plans.trips import TRIP_KEY, has_valid_wait, is_ride_hail
from tollhouse.sources.scratch import materialize
from tollhouse.study import STUDY, Study

# The model's categorical features. Unknown platforms share one category, as do zones missing from the lookup,
# so cardinality doesn't grow with the number of trips.
FEATURE_COLUMNS = [
    "platform",
    "zone_id",
    "borough",
    "pickup_hour",
    "weekday",
    "fee_era",
    "weather_class",
]

# An effect observed in this many trips is shrunk by about half. Sparse zones shrink towards their borough.
PRIOR_TRIPS = 10

# Log waits are summed as fixed-point integers so that the result doesn't depend on summation order.
FIXED_POINT_SCALE = 10**6


@dataclass(frozen=True)
class WaitModel:
    """Ridge regression on log wait time. Predictions are typical waits rather than arithmetic means."""

    regression: PipelineModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> "WaitModel":
        """Fit the model on trips that have the ``with_features`` columns and a valid ``wait_min``.

        Trips with identical features are first aggregated into one weighted row, which gives the same fit.
        """
        log_wait = (log1p("wait_min") * FIXED_POINT_SCALE).cast("bigint")
        mean_log_wait = F.sum(log_wait) / count("*") / FIXED_POINT_SCALE
        train_df = materialize(
            trips.groupBy(*FEATURE_COLUMNS).agg(
                count_rows("trips"), mean_log_wait.alias("label")
            )
        )
        (total_trips,) = train_df.agg(F.sum("trips")).first()
        if not total_trips:
            return cls(regression=None)

        string_cols, index_cols, onehot_cols = (
            _feature_column_names(suffix) for suffix in ("text", "level", "indicator")
        )
        stages = [
            StringIndexer(
                inputCols=string_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols),
            VectorAssembler(inputCols=onehot_cols, outputCol="features"),
            LinearRegression(
                weightCol="trips",
                regParam=PRIOR_TRIPS / total_trips,
                standardization=False,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(_with_string_features(train_df)))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_wait_min``. Unseen categories have no effect; an untrained model predicts null."""
        if self.regression is None:
            return trips.withColumn("predicted_wait_min", lit(None).cast("double"))
        minutes = F.round(greatest(expm1("prediction"), lit(0.0)), 2)
        return self.regression.transform(_with_string_features(trips)).select(
            *trips.columns, minutes.alias("predicted_wait_min")
        )


def score_last_month(
    trips: DataFrame, zones: DataFrame, weather: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Predict wait times for ride-hail trips in the study's last month with a model trained on earlier months."""
    valid_trips = trips.filter(
        study.window.contains("pickup_date") & is_ride_hail() & has_valid_wait()
    )
    features_df = with_features(valid_trips, zones, weather, study)
    is_holdout = col("pickup_date") >= study.window.last.replace(day=1)
    model = WaitModel.fit(features_df.filter(~is_holdout))
    return model.predict(features_df.filter(is_holdout)).select(
        *TRIP_KEY, "wait_min", "predicted_wait_min"
    )


def with_features(
    trips: DataFrame, zones: DataFrame, weather: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Add the zone, weather and weekday ``FEATURE_COLUMNS`` to trips from the study period."""
    join = choose_join_strategy(zones)
    joined_df = join(
        trips,
        zones.selectExpr("zone_id AS pu_zone_id", "zone_id", "borough"),
        "pu_zone_id",
        "left",
    )
    return with_weather(joined_df, "pickup_date", weather, study).withColumn(
        "weekday", weekday("pickup_date")
    )


def _with_string_features(df: DataFrame) -> DataFrame:
    """Add a non-null string copy of each feature as input for ``StringIndexer``."""
    string_exprs = [
        expr(f"ifnull(string({feature}), 'unknown')") for feature in FEATURE_COLUMNS
    ]
    return df.withColumns(
        dict(zip(_feature_column_names("text"), string_exprs, strict=True))
    )


def _feature_column_names(suffix: str) -> list[str]:
    return [f"{feature}_{suffix}" for feature in FEATURE_COLUMNS]
