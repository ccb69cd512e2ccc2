"""Standardize, validate and deduplicate raw trip records."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat_ws,
    count_if,
    expr,
    hour,
    lag,
    lit,
    lower,
    sha2,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tollhouse.functions import count_rows, elapsed_seconds, month_of, summed
from tollhouse.operators.frames import union_all
from tollhouse.operators.rules import Rule, RuleSet
from tollhouse.sources.schemas import CONFORMED_TRIP, DELIVERED_TRIP
from tollhouse.sources.services import RIDE_HAIL, SERVICES, STREET_HAIL, Service
from tollhouse.study import STUDY, Study

# Platform code for all street-hail trips, and the code-to-name mapping. Unknown licence codes map to null.
STREET_HAIL_CODE = "YELLOW"
PLATFORM_NAME_SQL = """
    CASE WHEN service = 'yellow' THEN 'Yellow taxi'
         WHEN platform_code = 'HV0002' THEN 'Juno'
         WHEN platform_code = 'HV0003' THEN 'Uber'
         WHEN platform_code = 'HV0004' THEN 'Via'
         WHEN platform_code = 'HV0005' THEN 'Lyft'
    END"""

# Source-to-standard column names per service. Columns that need no renaming are omitted.
COLUMN_MAPPINGS = {
    RIDE_HAIL: {
        "hvfhs_license_num": "platform_code",
        "request_datetime": "request_ts",
        "pickup_datetime": "pickup_ts",
        "dropoff_datetime": "dropoff_ts",
        "pulocationid": "pu_zone_id",
        "dolocationid": "do_zone_id",
        "trip_time": "trip_time_s",
        "base_passenger_fare": "passenger_fare",
    },
    STREET_HAIL: {
        "tpep_pickup_datetime": "pickup_ts",
        "tpep_dropoff_datetime": "dropoff_ts",
        "trip_distance": "trip_miles",
        "pulocationid": "pu_zone_id",
        "dolocationid": "do_zone_id",
        "fare_amount": "passenger_fare",
        "tip_amount": "tips",
    },
}

# Business key. Trips have no id, so rows that match on these columns are treated as duplicates.
TRIP_KEY = [
    "service",
    "platform_code",
    "pickup_ts",
    "dropoff_ts",
    "pu_zone_id",
    "do_zone_id",
    "trip_miles",
    "passenger_fare",
]

# All columns that can differ between duplicates, in tiebreak order. Columns that are nullable in valid rows
# sort nulls last; the struct enforces this with an isnull flag.
TIEBREAK_COLUMNS = [
    "source_file",
    "request_ts",
    "trip_time_s",
    "tips",
    "driver_pay",
    "cbd_congestion_fee",
]
NULLS_LAST = {"request_ts", "tips", "driver_pay"}
TIEBREAK_STRUCT_SQL = f"struct({', '.join(f'isnull({name}), {name}' if name in NULLS_LAST else name for name in TIEBREAK_COLUMNS)})"

# Zone ids above 263 mean "unknown".
KNOWN_ZONES_CONDITION = "pu_zone_id BETWEEN 1 AND 263 AND do_zone_id BETWEEN 1 AND 263"


@dataclass(frozen=True)
class Limits:
    """Inclusive bounds on the duration and distance of a valid trip."""

    min_seconds: int = 60
    max_seconds: int = 21600
    min_miles: float = 0
    max_miles: float = 200

    def __post_init__(self) -> None:
        if not (
            self.min_seconds <= self.max_seconds and self.min_miles <= self.max_miles
        ):
            raise ValueError(f"no trip could meet {self}")

    def rules(self) -> RuleSet:
        """Build the data quality rules. Refunds, unknown zones and clock errors occur in real trips and only warn."""
        minutes_label = (
            f"{self.min_seconds / 60:g}_to_{self.max_seconds / 60:g}".replace(".", "p")
        )
        miles_label = f"{self.min_miles:g}_to_{self.max_miles:g}".replace(".", "p")
        return RuleSet(
            Rule("has_source_file", "fail", "source_file IS NOT NULL"),
            Rule("dropoff_after_pickup", "drop", "dropoff_ts > pickup_ts"),
            Rule(
                f"duration_{minutes_label}_min",
                "drop",
                f"trip_time_s BETWEEN {self.min_seconds} AND {self.max_seconds}",
            ),
            Rule(
                f"distance_{miles_label}_mi",
                "drop",
                f"trip_miles BETWEEN {self.min_miles} AND {self.max_miles}",
            ),
            Rule("known_zones", "warn", KNOWN_ZONES_CONDITION),
            Rule("fare_non_negative", "warn", "passenger_fare >= 0"),
            Rule("wait_non_negative", "warn", "pickup_ts >= request_ts"),
        )


TRIP_RULES = Limits().rules()


def is_on_days(days: Collection[str]) -> Column:
    """True for pickups on any of the given ISO dates. Also filters on ``period`` to enable partition pruning."""
    return col("period").isin({day.rpartition("-")[0] for day in days}) & col(
        "pickup_date"
    ).isin(list(days))


def is_ride_hail() -> Column:
    return expr(f"service = '{RIDE_HAIL.name}'")


def is_charged() -> Column:
    """True if the trip was charged the toll. Refunds (negative fees) are excluded."""
    return expr("cbd_congestion_fee > 0")


def is_toll_era() -> Column:
    return expr("fee_era = 'toll'")


def has_valid_wait() -> Column:
    return expr("wait_min >= 0")


def standardize(raw_df: DataFrame, service: Service) -> DataFrame:
    """Rename and cast one service's raw columns to the standard schema.

    Columns the service doesn't report are null. Pre-toll files have no fee column, so the fee defaults to 0.
    """
    has_fee_column = "cbd_congestion_fee" in map(str.lower, raw_df.columns)
    fill_columns = {
        "service": lit(service.name),
        "cbd_congestion_fee": (
            zeroifnull("cbd_congestion_fee") if has_fee_column else lit(0.0)
        ),
    }
    if service == STREET_HAIL:
        fill_columns |= {
            "platform_code": lit(STREET_HAIL_CODE),
            "trip_time_s": elapsed_seconds("pickup_ts", "dropoff_ts"),
            "request_ts": lit(None),
            "driver_pay": lit(None),
        }
    return (
        raw_df.withColumnsRenamed(COLUMN_MAPPINGS[service])
        .withColumns(fill_columns)
        .to(StructType.fromDDL(DELIVERED_TRIP))
    )


def standardize_all(read_raw: Callable[[Service], DataFrame]) -> DataFrame:
    """Read each service with ``read_raw``, standardize its rows and union the results."""
    return union_all(standardize(read_raw(service), service) for service in SERVICES)


def conform(raw_df: DataFrame, service: Service, study: Study = STUDY) -> DataFrame:
    """Conform one service's raw rows to the silver schema. Supports batch and streaming DataFrames."""
    return with_derived_columns(standardize(raw_df, service), study)


def with_derived_columns(
    standardized_df: DataFrame, study: Study = STUDY, keep: Collection[str] = ()
) -> DataFrame:
    """Add platform name, pickup date, hour, month, toll era and wait time. Columns in ``keep`` aren't recomputed."""
    pickup_date = expr("date(pickup_ts)")
    derived_columns = {
        "platform": expr(PLATFORM_NAME_SQL),
        "pickup_date": pickup_date,
        "pickup_hour": hour("pickup_ts"),
        **day_labels(pickup_date, study),
        "wait_min": elapsed_seconds("request_ts", "pickup_ts") / 60,
    }
    columns_to_add = {
        name: value for name, value in derived_columns.items() if name not in keep
    }
    return standardized_df.withColumns(columns_to_add).to(
        StructType.fromDDL(CONFORMED_TRIP)
    )


def day_labels(pickup_date: Column, study: Study) -> dict[str, Column]:
    """Return the month and toll era columns for a pickup date. Null dates are labeled pre-toll."""
    return {
        "period": month_of(pickup_date),
        "fee_era": when(pickup_date >= study.toll_start, "toll").otherwise("pre_toll"),
    }


def deduplicate(
    valid_df: DataFrame, study: Study = STUDY, sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one complete conformed row per trip, chosen deterministically regardless of input order.

    Partial aggregation collapses any number of duplicates within each task before the shuffle. Aggregating also
    lets Spark prune the tiebreak when a query selects only key columns. Derived columns are cheaper to compute
    afterwards than to shuffle. Pickup time comes first in the key because it is nearly unique.

    Pass ``sort_columns`` when the input is already partitioned by those columns and pickup time; duplicates must
    match on them. A single sort then deduplicates the trips and orders the output, with no aggregation.
    """
    if sort_columns:
        flagged_df = with_normalized_key(valid_df).withColumn(
            "_is_best", is_first_in_window(dedup_window(sort_columns))
        )
        trips_df = flagged_df.filter("_is_best").sortWithinPartitions(*sort_columns)
    else:
        key_columns = dict.fromkeys(["pickup_ts", *TRIP_KEY])
        trips_df = (
            valid_df.groupBy(*key_columns)
            .agg(expr(f"min({TIEBREAK_STRUCT_SQL}) AS kept"))
            .select("*", "kept.*")
        )
    return with_derived_columns(trips_df, study, keep=sort_columns)


def with_normalized_key(trips_df: DataFrame) -> DataFrame:
    """Normalize -0.0 and NaN in the floating-point columns of ``TRIP_KEY``, as ``groupBy`` does."""
    float_columns = ("trip_miles", "passenger_fare")
    return trips_df.withColumns(
        {
            column: expr(f"nanvl({column} + 0D, double('NaN'))")
            for column in float_columns
        }
    )


def dedup_window(
    leading_columns: Sequence[str] = (), ties: Sequence[str] = ()
) -> WindowSpec:
    """Return a window over each trip's duplicates, ordered by ``TIEBREAK_COLUMNS`` and then ``ties``.

    The trips themselves are sorted by ``leading_columns`` and pickup time.
    """
    tiebreak_order = [
        asc_nulls_last(name) if name in NULLS_LAST else asc(name)
        for name in TIEBREAK_COLUMNS
    ]
    return Window.partitionBy(
        *dict.fromkeys([*leading_columns, "pickup_ts", *TRIP_KEY])
    ).orderBy(*tiebreak_order, *ties)


def is_first_in_window(window: WindowSpec) -> Column:
    """True for the first row of each window partition. Filtering on ``row_number`` would compare every key twice."""
    return lag(lit(True)).over(window).isNull()


def row_key() -> Column:
    """Return a stable trip id: the hex SHA-256 of the business key.

    ``concat_ws`` skips nulls, so keys that differ only in which column is null collide.
    Deduplication therefore compares the key columns directly.
    """
    return sha2(
        concat_ws("|", *[expr(f"string({column})") for column in TRIP_KEY]), 256
    )


def delivery_counts(delivered_df: DataFrame) -> DataFrame:
    """Count rows and source files per ``row_key``. Keys are shuffled as binary, which halves their size."""
    return (
        delivered_df.groupBy(unhex(row_key()).alias("row_key"), "source_file")
        .agg(count_rows("copies"))
        .groupBy("row_key")
        .agg(
            *summed("copies"),
            count_rows("n_files"),
            F.min("source_file").alias("first_file"),
        )
        .withColumn("row_key", lower(F.hex("row_key")))
    )


def row_accounting(
    delivered_df: DataFrame, trips_df: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Reconcile row counts per source file: quarantined, duplicate, outside the study window, or loaded to gold."""
    file_key = ["service", "source_file"]
    bronze_counts_df = delivered_df.groupBy(*file_key).agg(
        count_rows("bronze_rows"),
        count_if(TRIP_RULES.is_rejected()).alias("quarantined_rows"),
    )
    trip_counts_df = trips_df.groupBy(*file_key).agg(
        count_rows("kept_rows"),
        count_if(study.window.contains("pickup_date")).alias("study_rows"),
    )
    return (
        bronze_counts_df.join(trip_counts_df, file_key, "left")
        .fillna(0, ["kept_rows", "study_rows"])
        .selectExpr(
            *file_key,
            "bronze_rows",
            "quarantined_rows",
            "bronze_rows - quarantined_rows - kept_rows AS duplicate_rows",
            "kept_rows - study_rows AS outside_study_rows",
            "study_rows",
        )
    )
