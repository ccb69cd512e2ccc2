"""Data quality metrics for source feeds: duplicates, conflicts, late arrivals, invalid rows and gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    median,
    month,
    regexp_extract,
    sequence,
    struct,
    weekday,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tollhouse.functions import count_rows, sum_if
from tollhouse.plans.trips import TRIP_KEY
from tollhouse.plans.weather import READING_KEY
from tollhouse.study import DateRange

# 2^16 HyperLogLog registers give a standard error of about 0.4% and use at most 64 KB.
SKETCH_BITS = 16

# Monetary columns that may differ between duplicates of a trip.
AMOUNTS = ["tips", "driver_pay", "cbd_congestion_fee"]

# A day is flagged as a gap if its trip count is below this fraction of the weekday baseline.
GAP_THRESHOLD_RATIO = 0.5
# Below this baseline, low or zero daily counts are treated as noise rather than gaps.
MIN_BASELINE_TRIPS = 10


def duplicate_candidates(trips_df: DataFrame) -> DataFrame:
    """Return a single-row summary counting rows with a duplicate business key or a null in any key column."""
    has_null_key = greatest(*map(isnull, TRIP_KEY))
    return (
        trips_df.groupBy(*TRIP_KEY)
        .agg(count_rows("copies"))
        .agg(
            F.sum("copies").alias("total_rows"),
            sum_if("copies", has_null_key).alias("null_key_rows"),
            count_if(~has_null_key).alias("distinct_keys"),
        )
        .fillna(0)
        .withColumn("duplicate_rows", col("total_rows") - col("distinct_keys"))
    )


def distinct_trip_estimates(trips_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips per file and per service, without shuffling trip keys.

    Service-level rows have a null ``source_file`` and merge the per-file HyperLogLog sketches. Spark's hash
    skips nulls, so a null indicator for each column is hashed too.
    """
    key_hash = xxhash64(*TRIP_KEY, *map(isnull, TRIP_KEY))
    file_keys = ["service", "source_file"]
    row_count = F.sum("file_rows")
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        trips_df.groupBy(*file_keys)
        .agg(
            count_rows("file_rows"),
            hll_sketch_agg(key_hash, SKETCH_BITS).alias("sketch"),
        )
        .groupingSets([file_keys, ["service"]], *file_keys)
        .agg(
            row_count.alias("bronze_rows"),
            least(distinct_estimate, row_count).alias("distinct_trips"),
        )
    )


def duplicate_conflicts(valid_df: DataFrame) -> DataFrame:
    """Count duplicated and conflicting trips per service, and sum the amounts that depend on which duplicate is kept.

    Duplicates conflict if an amount differs between them or is null in only some of them. A trip's
    ``*_at_stake`` value is the maximum minus the minimum amount across its duplicates, treating nulls as 0.
    """

    def has_conflict(amount_col: str) -> Column:
        return (F.max(amount_col) > F.min(amount_col)) | count(amount_col).between(
            1, count("*") - 1
        )

    per_trip_df = valid_df.groupBy(*TRIP_KEY).agg(
        count_rows("copies"),
        greatest(*map(has_conflict, AMOUNTS)).alias("conflicts"),
        *[
            (F.max(zeroifnull(amount_col)) - F.min(zeroifnull(amount_col))).alias(
                amount_col
            )
            for amount_col in AMOUNTS
        ],
    )
    return per_trip_df.groupBy("service").agg(
        count_rows("trips"),
        count_if(col("copies") > 1).alias("repeated_trips"),
        count_if("conflicts").alias("conflicting_trips"),
        F.max("copies").alias("most_copies"),
        *[
            zeroifnull(F.sum(amount_col)).alias(f"{amount_col}_at_stake")
            for amount_col in AMOUNTS
        ],
    )


def late_arrival_counts(valid_df: DataFrame) -> DataFrame:
    """Count valid rows by the lag from pickup month to file month, to show what a watermark would have dropped.

    ``months_late`` is negative for pickups after the file's month, and null if the file name has no month.
    """

    def extract_file_date_part(group_index: int) -> Column:
        return regexp_extract(
            "source_file", r"_([0-9]{4})-([0-9]{2})", group_index
        ).try_cast("int")

    daily_counts_df = valid_df.groupBy(
        "service", "source_file", col("pickup_ts").cast("date").alias("day")
    ).agg(count_rows("rows"))
    months_late = (
        (extract_file_date_part(1) - year("day")) * 12
        + extract_file_date_part(2)
        - month("day")
    )
    return daily_counts_df.groupBy("service", months_late.alias("months_late")).agg(
        F.sum("rows").alias("valid_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def quarantine_breakdown(quarantined_df: DataFrame) -> DataFrame:
    """Count quarantined rows per combination of failed rules. Unlike per-rule counts, these sum to the total."""
    return quarantined_df.groupBy(
        "service", array_join("quarantine_reasons", " + ").alias("broken_rules")
    ).agg(
        count_rows("quarantined_rows"),
        count_distinct("source_file").alias("files"),
        F.sum("passenger_fare").alias("total_passenger_fare"),
    )


def feed_gaps(
    trips_df: DataFrame,
    date_range: DateRange,
    threshold_ratio: float = GAP_THRESHOLD_RATIO,
    min_baseline_trips: int = MIN_BASELINE_TRIPS,
) -> DataFrame:
    """Compare each non-null platform's trip count with its weekday baseline for every date in the range.

    Row count checks confirm that a file was fully loaded, but not that the source included every day. Missing or
    low-volume days are flagged as ``is_gap``. The baseline is the median over days with trips, so a long outage
    can't lower it. Weekdays on which a platform always has few or no trips are never flagged.
    """
    counts_df = (
        trips_df.filter(date_range.contains("pickup_date") & isnotnull("platform"))
        .groupBy("platform", "pickup_date")
        .agg(count_rows("trips"))
        .groupBy("platform")
        # The collected map is bounded to one entry per date.
        .agg(
            map_from_entries(collect_list(struct("pickup_date", "trips"))).alias(
                "trips_by_day"
            )
        )
    )
    weekday_window = Window.partitionBy("platform", weekday("service_date"))
    nonzero_median = median(when(col("trips") > 0, col("trips")))
    baseline = col("usual_trips")
    return (
        counts_df.withColumn(
            "service_date",
            explode(sequence(lit(date_range.first), lit(date_range.last))),
        )
        .select(
            "platform",
            "service_date",
            zeroifnull(expr("trips_by_day[service_date]")).alias("trips"),
        )
        .withColumn(
            "usual_trips", coalesce(nonzero_median.over(weekday_window), lit(0.0))
        )
        .withColumn(
            "is_gap",
            (baseline >= min_baseline_trips)
            & (col("trips") < baseline * threshold_ratio),
        )
    )


def weather_revisions(observations_df: DataFrame) -> DataFrame:
    """Count the readings per ``datatype`` that were fetched more than once, revised between fetches, or withdrawn.

    Duplicate readings within a fetch resolve to the maximum value, as they do in the weather tables.
    Observations with a null date or station have an incomplete key and are excluded.
    """
    keyed_df = observations_df.dropna(subset=["obs_date", "station_id"])
    fetches_df = keyed_df.groupBy(*READING_KEY, "fetched_at").agg(
        F.max("value").alias("value")
    )
    readings_df = fetches_df.groupBy(*READING_KEY).agg(
        count_rows("versions"),
        (F.max("value") - F.min("value")).alias("spread"),
        F.max(struct("fetched_at", "value"))["value"].alias("latest"),
    )
    return readings_df.groupBy("datatype").agg(
        count_rows("readings"),
        count_if(col("versions") > 1).alias("repeated"),
        count_if(col("spread") > 0).alias("revised"),
        count_if(isnotnull("spread") & isnull("latest")).alias("withdrawn"),
        F.max("spread").alias("largest_revision"),
    )
