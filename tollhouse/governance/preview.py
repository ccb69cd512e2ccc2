"""Preview access policies on gold tables built from an extract in a temporary lakehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tollhouse.governance.policies import Audience
from tollhouse.governance.tags import apply_standard_tags
from tollhouse.jobs.gold import GOLD_TABLES, publish_gold
from tollhouse.lakehouse import Lakehouse
from tollhouse.plans.views import Views
from tollhouse.session import run_concurrently

# One reader per access level: full access, one platform without pay, two platforms with pay, and no access.
READERS = (
    "owner@lake.example",
    "analyst@lake.example",
    "both@lake.example",
    "nobody@lake.example",
)


def create_governed_lakehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lakehouse:
    """Create a temporary lakehouse with the given gold tables, the standard tags and a copy of the entitlements."""
    lake = Lakehouse.temporary(spark, data_dir)
    views = Views(spark, data_dir)
    # Only ride-hail trips have wait times.
    only_ride_hail = all(GOLD_TABLES[name] == "summary_waits" for name in table_names)
    segments = views.partial_segments if only_ride_hail else views.segments
    run_concurrently(
        spark,
        lambda: publish_gold(lake, segments, table_names),
        lambda: lake.restore("entitlements"),
    )
    apply_standard_tags(lake)
    return lake


def read_governed_table(
    spark: SparkSession, data_dir: str, table_name: str, readers: Sequence[str]
) -> DataFrame:
    """Write a complete gold table, then read it with each reader's access policies applied."""
    return Audience(
        create_governed_lakehouse(spark, data_dir, table_name), readers
    ).read(table_name)
