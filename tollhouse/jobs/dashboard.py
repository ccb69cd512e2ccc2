"""Materialize the dashboard datasets with each reader's entitlements applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tollhouse.analysis import charts, demand, fees, waits
from tollhouse.governance.policies import Audience
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import literal_rows, union_all
from tollhouse.operators.layout import Layout
from tollhouse.session import map_concurrently
from tollhouse.sources.services import SERVICES
from tollhouse.sources.tables import Table

READER_PARTITION_COLUMNS = ("reader",)


def refresh_dashboard(lake: Lakehouse, readers: Sequence[str]) -> DataFrame:
    """Overwrite every dataset and return the ``row_count`` written for each ``reader`` and ``data_set``.

    Each dataset is written in one Spark job, partitioned by reader. Row filters and column masks are applied
    to the inputs, so a reader's partition never contains data they aren't allowed to see.
    """
    data_sets = _build_data_sets(lake, Audience(lake, readers))

    def write_data_set(name: str) -> DataFrame:
        table = _dashboard_table(lake, name)
        table.replace(data_sets[name])
        return table.read().select(
            "reader", lit(name).alias("data_set"), lit(True).alias("is_stored")
        )

    written_dfs = map_concurrently(lake.spark, write_data_set, data_sets)
    all_pairs = literal_rows(
        lake.spark,
        [(reader, name, False) for reader in readers for name in data_sets],
        "reader string, data_set string, is_stored boolean",
    )
    row_count = count_if("is_stored").alias("row_count")
    return (
        union_all([all_pairs, *written_dfs])
        .groupBy("reader", "data_set")
        .agg(row_count)
    )


def read_data_set(lake: Lakehouse, name: str, reader: str) -> DataFrame:
    """Return one reader's rows from a materialized dataset."""
    return (
        _dashboard_table(lake, name)
        .read()
        .filter(col("reader") == reader)
        .drop("reader")
    )


def _dashboard_table(lake: Lakehouse, name: str) -> Table:
    return Table(
        lake.location(f"dashboard_{name}"),
        Layout(partition_by=READER_PARTITION_COLUMNS),
    )


def _build_data_sets(lake: Lakehouse, audience: Audience) -> dict[str, DataFrame]:
    daily = audience.read("gold_daily_segment")
    fee_summary = audience.read("gold_fee_summary")
    series = charts.daily_series(daily, lake.study, by=READER_PARTITION_COLUMNS)
    return {
        "status": audience.read("release_status"),
        **{
            f"daily_{service.name}": series.filter(col("service") == service.name)
            for service in SERVICES
        },
        "before_after": demand.compare_before_after(
            daily, lake.study.comparison, by=READER_PARTITION_COLUMNS
        ),
        "fee_toll": fees.incidence(fee_summary, by=READER_PARTITION_COLUMNS),
        "driver_share": charts.driver_share(fee_summary, by=READER_PARTITION_COLUMNS),
        "wait": waits.p90_by_hour(
            audience.read("gold_wait_era"), by=READER_PARTITION_COLUMNS
        ),
        "weather": charts.weather_bars(
            audience.read("gold_weather_demand"), by=READER_PARTITION_COLUMNS
        ),
    }
