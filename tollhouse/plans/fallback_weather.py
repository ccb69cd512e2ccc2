"""Transformations for the fallback weather source: wide daily records in which every column is a string."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    try_element_at,
    upper,
    when,
    year,
    zeroifnull,
)

from tollhouse.functions import (
    aliased,
    present,
    strict_date,
    strict_number,
    year_windows,
)
from tollhouse.plans.weather import ELEMENTS, STATION_PREFIX
from tollhouse.study import DateRange

CELLS = [element.lower() for element in ELEMENTS]


def cast_records(records: DataFrame) -> DataFrame:
    """Cast columns to their target types, preserving unparseable values in ``rescued_data``."""
    typed_cols = {
        "obs_date": strict_date("obs_date"),
        **{name: strict_number(name) for name in CELLS},
    }

    def rescue_value(name: str) -> Column:
        cast_failed = isnull(f"typed.{name}") & (trim(name) != "")
        return when(cast_failed, concat(lit(f"{name}="), name))

    return records.withColumn("typed", struct(*aliased(typed_cols))).select(
        "station",
        "typed.*",
        present(map(rescue_value, typed_cols)).alias("rescued_data"),
    )


def unpivot(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one observation per numeric reading, in the format of a weather document's results."""
    return (
        records.unpivot(
            ["station", "obs_date", *passthrough_cols], CELLS, "cell", "text"
        )
        .select(
            concat("obs_date", lit("T00:00:00")).alias("obs_time"),
            upper("cell").alias("datatype"),
            _prefixed_station(),
            lit("").alias("attributes"),
            strict_number("text").alias("value"),
            *passthrough_cols,
        )
        .filter(isnotnull("value"))
    )


def backfill_windows(records: DataFrame) -> DataFrame:
    """Split each station's date range by calendar year and count the days reported in each window."""
    station_days = (
        records.select("station", strict_date("obs_date").alias("day"))
        .distinct()
        .dropna()
    )
    yearly_coverage = station_days.groupBy("station", year("day").alias("year")).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("day").alias("days"),
    )
    station_windows = yearly_coverage.groupBy("station").agg(
        year_windows(F.min("first_day"), F.max("last_day")).alias("windows"),
        # One entry per calendar year.
        map_from_entries(collect_list(struct("year", "days"))).alias("days_by_year"),
    )
    return station_windows.select("station", "days_by_year", inline("windows")).select(
        "station",
        "window_start",
        "window_end",
        (datediff("window_end", "window_start") + 1)
        .cast("bigint")
        .alias("window_days"),
        zeroifnull(try_element_at("days_by_year", "year")).alias("days_reported"),
    )


def build_fetch_documents(
    records: DataFrame, dates: DateRange, fetched_at: str
) -> DataFrame:
    """Build one document per station and calendar year in the range, even if it has no observations.

    Duplicate records are shuffled as a single row with a count and expanded only in the final document.
    """
    records = records.filter(isnotnull("station"))
    record_counts = (
        records.filter(dates.contains(strict_date("obs_date")))
        .groupBy("station", "obs_date", *CELLS)
        .agg(count("*").cast("int").alias("copies"))
    )
    result = struct(
        col("obs_time").alias("date"), "datatype", "station", "attributes", "value"
    )
    counted_results = (
        unpivot(record_counts, "copies")
        .groupBy(
            "station", substring("obs_time", 1, len("yyyy")).cast("int").alias("year")
        )
        .agg(
            sort_array(collect_list(struct(result.alias("result"), "copies"))).alias(
                "counted"
            )
        )
    )
    windows = year_windows(lit(dates.first), lit(dates.last))
    station_windows = (
        records.select(_prefixed_station())
        .distinct()
        .select("station", inline(windows))
    )
    expanded_results = flatten(
        transform("counted", lambda item: array_repeat(item["result"], item["copies"]))
    )
    return station_windows.join(counted_results, ["station", "year"], "left").select(
        "station",
        col("window_start").cast("string").alias("start"),
        col("window_end").cast("string").alias("end"),
        lit(fetched_at).alias("fetched_at"),
        coalesce(expanded_results, array()).alias("results"),
    )


def _prefixed_station() -> Column:
    return concat(lit(STATION_PREFIX), "station").alias("station")
