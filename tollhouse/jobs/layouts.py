"""Write the same trips in partitioned and clustered layouts to compare data skipping on a selective query."""

from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    when,
)

from tollhouse.functions import count_rows, percent, sum_if
from tollhouse.jobs.maintenance import file_summary
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import union_all
from tollhouse.sources.footers import Bounds, read_row_group_stats
from tollhouse.sources.tables import Table
from tollhouse.study import DateRange

# A typical selective query: one zone for one week.
SAMPLE_ZONE = 132
SAMPLE_WEEK = DateRange(date(2025, 1, 13), date(2025, 1, 19))


def pickup_bounds(zone: int = SAMPLE_ZONE, dates: DateRange = SAMPLE_WEEK) -> Bounds:
    """Return the filter bounds for a pickup zone and date range."""
    return {"pickup_date": (dates.first, dates.last), "pu_zone_id": (zone, zone)}


def write_layouts(lake: Lakehouse, trips: DataFrame) -> dict[str, Table]:
    """Write the trips in both layouts with the same file count, so that layout is the only difference."""
    partitioned = lake.table("trips_partitioned")
    clustered = lake.table("trips_clustered")
    partitioned.replace(trips)
    clustered.replace(
        partitioned.read(), files=file_summary(partitioned).first().table_files
    )
    return {"partitioned": partitioned, "clustered": clustered}


def query_layouts(tables: Mapping[str, Table], bounds: Bounds) -> DataFrame:
    """Return the count and average distance of the trips within ``bounds`` for each layout."""
    return union_all(
        table.read()
        .filter(_is_within(bounds))
        .agg(
            lit(layout).alias("layout"),
            count_rows("trips"),
            avg("trip_miles").alias("avg_miles"),
        )
        for layout, table in tables.items()
    )


def compare_costs(tables: Mapping[str, Table], bounds: Bounds) -> DataFrame:
    """Return ``read_cost`` for each layout, flagging the one that scans the fewest bytes as ``chosen``."""
    costs = union_all(
        read_cost(table, bounds).select(lit(layout).alias("layout"), "*")
        for layout, table in tables.items()
    )
    # An unpartitioned window is safe here: there is only one row per layout.
    return costs.withColumn(
        "chosen",
        row_number().over(Window.orderBy("bytes_read", "files_read", "layout")) == 1,
    )


def read_cost(
    table: Table, bounds: Bounds, columns: Collection[str] = ("trip_miles",)
) -> DataFrame:
    """Return one row counting the files, row groups, rows and bytes scanned to read ``columns`` within ``bounds``.

    Row groups are skipped by partition pruning or column statistics. For the rest, only the bytes of projected
    and filter columns are counted. Everything except ``rows_matched`` comes from the Parquet footers.
    """
    files = table.files()
    partition_bounds = {
        name: value_range
        for name, value_range in bounds.items()
        if name in files.columns
    }
    partition_matches = files.select(
        "file_path", _is_within(partition_bounds).alias("folder_matches")
    )
    is_scanned = (col("may_match") & col("folder_matches")).eqNullSafe(True)
    table_stats = {
        name: lit(value).cast("bigint")
        for name, value in file_summary(table).first().asDict().items()
    }
    return (
        read_row_group_stats(files, bounds, {*columns, *bounds})
        .join(partition_matches, "file_path")
        .agg(
            table_stats["table_files"].alias("table_files"),
            count_distinct(when(is_scanned, col("file_path"))).alias("files_read"),
            count_rows("table_row_groups"),
            count_if(is_scanned).alias("row_groups_read"),
            table_stats["table_bytes"].alias("table_bytes"),
            sum_if("bytes", is_scanned).alias("bytes_read"),
            F.round(
                percent(sum_if("bytes", is_scanned), table_stats["table_bytes"]), 1
            ).alias("pct_bytes_read"),
            sum_if("rows", is_scanned).alias("rows_read"),
        )
        .withColumn(
            "rows_matched",
            table.read().filter(_is_within(bounds)).agg(count("*")).scalar(),
        )
        .fillna(0)
    )


def _is_within(bounds: Bounds) -> Column:
    return _all_of(col(name).between(low, high) for name, (low, high) in bounds.items())


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))
