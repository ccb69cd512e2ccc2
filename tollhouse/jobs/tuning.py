"""Benchmark typical ``silver_trips`` queries under different settings to guide cluster sizing."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tollhouse.analysis import trips as trip_reports
from tollhouse.lakehouse import Lakehouse
from tollhouse.session import using_settings

SHUFFLE_PARTITIONS = ("8", "200", "4000")
SPLIT_SIZES = ("128MB", "16MB")


@dataclass(frozen=True)
class Timing:
    """Elapsed time for one variant (``choice``) of a benchmark (``question``)."""

    question: str
    choice: str
    seconds: float


def run_benchmarks(
    lake: Lakehouse,
    shuffle_partitions: Sequence[str] = SHUFFLE_PARTITIONS,
    split_sizes: Sequence[str] = SPLIT_SIZES,
) -> Iterator[Timing]:
    """Sequentially benchmark shuffle partition counts, split sizes, join strategies and window partitioning."""
    trips = lake.read("silver_trips")
    zones = lake.read("dim_zone")
    month_trips = trips.filter(trips.period.isin(lake.study.focus_month.months()))

    def run_benchmark(
        name: str,
        variant: str,
        build_plan: Callable[[], DataFrame],
        conf: Mapping[str, str],
    ) -> Timing:
        with using_settings(lake.spark, conf):
            return Timing(name, variant, time_plan(build_plan))

    for num_partitions in shuffle_partitions:
        overrides = {"spark.sql.shuffle.partitions": num_partitions}
        yield run_benchmark(
            "shuffle partitions",
            num_partitions,
            lambda: trip_reports.count_by_zone_and_day(trips),
            overrides,
        )
    for split_size in split_sizes:
        overrides = {"spark.sql.files.maxPartitionBytes": split_size}
        yield run_benchmark(
            "split size",
            split_size,
            lambda: trip_reports.miles_by_platform(month_trips),
            overrides,
        )
    yield run_benchmark(
        "zone join",
        "broadcast",
        lambda: trip_reports.with_pickup_zone(month_trips, zones),
        {},
    )
    yield run_benchmark(
        "zone join",
        "sort-merge",
        lambda: trip_reports.with_pickup_zone(month_trips, zones, broadcast=False),
        {},
    )
    yield run_benchmark(
        "numbering",
        "per platform",
        lambda: trip_reports.add_platform_row_number(month_trips),
        {},
    )
    yield run_benchmark(
        "numbering",
        "per platform and day",
        lambda: trip_reports.add_platform_day_row_number(month_trips),
        {},
    )


def time_plan(build_plan: Callable[[], DataFrame]) -> float:
    """Execute the full plan twice against the noop sink and time the second run. The first is a warm-up."""

    def run() -> None:
        build_plan().write.format("noop").mode("append").save()

    run()
    start = time.perf_counter()
    run()
    return time.perf_counter() - start
