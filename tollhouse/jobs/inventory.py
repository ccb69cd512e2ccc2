"""Lakehouse inventory reports. Each report is pinned to the table versions current when it was requested."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from tollhouse.functions import count_rows, sum_if
from tollhouse.governance import tags
from tollhouse.jobs.gold import GOLD_TABLES
from tollhouse.lakehouse import STREAM_TABLES, Lakehouse
from tollhouse.operators.frames import literal_rows, union_all
from tollhouse.sources.services import SERVICES

# Consumer-facing tables maintained by a refresh, excluding internal summaries and metrics.
PUBLISHED_TABLES = [
    *STREAM_TABLES,
    *[service.clean_table for service in SERVICES],
    *[service.quarantine_table for service in SERVICES],
    "bronze_weather",
    "dim_zone",
    "silver_trips",
    "silver_weather_daily",
    "gold_crz_zones",
    *GOLD_TABLES,
]


def published_sizes(lake: Lakehouse) -> DataFrame:
    """Return ``table_sizes`` for every published table."""
    return table_sizes({name: lake.read(name) for name in PUBLISHED_TABLES})


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``row_count`` and the sum of its ``trips`` column, or null if it has none."""

    def compute_size(name: str, df: DataFrame) -> DataFrame:
        trips_expr = "sum(trips)" if "trips" in df.columns else "bigint(NULL)"
        return df.agg(
            lit(name).alias("table_name"),
            count_rows("row_count"),
            expr(f"{trips_expr} AS trips"),
        )

    return union_all(compute_size(name, df) for name, df in tables.items())


def describe(
    lake: Lakehouse, names: Iterable[str] = tuple(PUBLISHED_TABLES)
) -> DataFrame:
    """Return each stored table's row count, schema, file statistics, tags and access rules. Read-only."""
    tables = {name: lake.read(name) for name in names}
    metadata = literal_rows(
        lake.spark,
        [
            (name, list(map(" ".join, df.dtypes)), *_get_access_rules(lake, name))
            for name, df in tables.items()
        ],
        """table_name string, column_types array<string>, tags array<string>, row_filter_column string,
        masked_columns array<string>, rule_source string""",
    )
    files = union_all(
        lake.files(name).withColumn("table_name", lit(name)) for name in tables
    )
    file_stats = files.groupBy("table_name").agg(
        count_rows("n_files"), F.sum("file_size").alias("size_bytes")
    )
    report = (
        metadata.join(table_sizes(tables), "table_name")
        .join(file_stats, "table_name", "left")
        .fillna(0)
    )
    return report.select(
        "table_name",
        "row_count",
        "column_types",
        "n_files",
        "size_bytes",
        *metadata.columns[2:],
    )


def service_totals(lake: Lakehouse) -> DataFrame:
    """Return each service's row counts by stage, from raw to deduplicated, and its deduplicated fare total."""
    all_services = literal_rows(
        lake.spark, [(service.name,) for service in SERVICES], "service string"
    )
    return (
        _trips_by_stage(lake)
        .unionByName(all_services, allowMissingColumns=True)
        .groupBy("service")
        .agg(
            *_count_stages(
                "bronze_rows", "clean_rows", "quarantined_rows", "silver_trips"
            ),
            F.sum("passenger_fare").alias("total_passenger_fare"),
        )
    )


def lakehouse_totals(lake: Lakehouse) -> DataFrame:
    """Return one row counting raw, quarantined and deduplicated trips, and tolled zones. Missing tables count as 0."""
    trip_stages = ["bronze_rows", "quarantined_rows", "silver_trips"]
    counts = (
        _trips_by_stage(lake)
        .filter(col("stage").isin(trip_stages))
        .select("stage", "row_count")
    )
    if lake.exists("gold_crz_zones"):
        counts = counts.union(
            lake.read("gold_crz_zones")
            .filter("in_crz")
            .select(lit("crz_zones"), lit(1))
        )
    return counts.agg(*_count_stages(*trip_stages, "crz_zones"))


def _get_access_rules(
    lake: Lakehouse, table: str
) -> tuple[list[str], str | None, list[str], str | None]:
    """Return a table's tags, row filter columns, masked financial columns and the source of those rules."""
    columns_by_tag = tags.governed_columns(lake, table)
    filter_columns = sorted(columns_by_tag[tags.PARTNER])
    masked_columns = sorted(columns_by_tag[tags.FINANCIAL])
    tag_labels = sorted(
        f"{column}:{tag.name}={tag.value}" for column, tag in tags.get_tags(lake, table)
    )
    rule_source = (
        "table"
        if table in tags.BUILT_IN_RULES
        else "tag" if filter_columns or masked_columns else None
    )
    return tag_labels, ", ".join(filter_columns) or None, masked_columns, rule_source


def _trips_by_stage(lake: Lakehouse) -> DataFrame:
    """Return ``row_count`` by ``service`` and ``stage``, plus total ``passenger_fare`` for deduplicated trips."""
    row_count = count_rows("row_count")
    null_fare = lit(None).cast("double").alias("passenger_fare")
    stage_counts = [
        lake.read(table).agg(
            lit(service.name).alias("service"),
            lit(stage).alias("stage"),
            row_count,
            null_fare,
        )
        for service in SERVICES
        for stage, table in (
            ("bronze_rows", service.bronze_table),
            ("clean_rows", service.clean_table),
            ("quarantined_rows", service.quarantine_table),
        )
        if table in STREAM_TABLES or lake.exists(table)
    ]
    if lake.exists("silver_trips"):
        totals = (
            lake.read("silver_trips")
            .groupBy("service")
            .agg(row_count, F.sum("passenger_fare").alias("passenger_fare"))
        )
        stage_counts.append(totals.withColumn("stage", lit("silver_trips")))
    return union_all(stage_counts)


def _count_stages(*stages: str) -> list[Column]:
    return [
        zeroifnull(sum_if("row_count", col("stage") == stage)).alias(stage)
        for stage in stages
    ]
