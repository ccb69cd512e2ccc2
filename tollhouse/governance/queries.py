"""Governed reads and entitlement edits, each run on a temporary lakehouse built from the extract in ``data_dir``."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tollhouse.functions import count_rows, summed
from tollhouse.governance import entitlements, tags
from tollhouse.governance.policies import Audience, audit_access
from tollhouse.governance.preview import (
    READERS,
    create_governed_lakehouse,
    read_governed_table,
)
from tollhouse.governance.sql_access import define_access_functions
from tollhouse.jobs.gold import publish_gold, roll_up
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import union_all
from tollhouse.operators.joins import salted_join
from tollhouse.plans import gold
from tollhouse.plans.views import Views
from tollhouse.sources.scratch import materialize


def governed_platform_daily(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Return the daily platform metrics visible to each reader."""
    return read_governed_table(spark, data_dir, "gold_platform_daily", readers)


def tag_policy_daily_segment(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Aggregate the trips and driver pay visible to each reader by platform."""
    visible_df = read_governed_table(spark, data_dir, "gold_daily_segment", readers)
    return visible_df.groupBy("reader", "platform_code").agg(
        *summed("trips"), F.sum("total_driver_pay").alias("driver_pay")
    )


def tag_policy_fee_summary(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Return the trips, pay and maximum driver share visible to each reader, by platform and fee era."""
    visible_df = read_governed_table(spark, data_dir, "gold_fee_summary", readers)
    return visible_df.groupBy("reader", "platform_code", "fee_era").agg(
        *summed("trips"),
        F.sum("total_driver_pay").alias("driver_pay"),
        F.max("avg_driver_share").alias("max_share"),
    )


def tag_policy_wait_tables(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Count the rows and trips visible to each reader in both wait time tables under the tag-based row filter."""
    table_names = ("gold_wait_times", "gold_wait_era")
    audience = Audience(
        create_governed_lakehouse(spark, data_dir, *table_names), readers
    )
    visible_df = union_all(
        audience.read(name).select(
            "reader", lit(name).alias("table_name"), "platform_code", "trips"
        )
        for name in table_names
    )
    return visible_df.groupBy("reader", "table_name", "platform_code").agg(
        count_rows("rows_visible"), *summed("trips")
    )


def sql_policy_platform_totals(
    spark: SparkSession, data_dir: str, readers: Sequence[str] = READERS
) -> DataFrame:
    """Total trips and pay by platform and fee era, applying the SQL access functions per reader instead of tags."""
    lake = _lakehouse_with_entitlements(spark, data_dir)
    views = Views(spark, data_dir)
    define_access_functions(lake)
    totals_df = (
        views.trips_within(lake.study.window)
        .groupBy("platform_code", "fee_era")
        .agg(count_rows("trips"), F.sum("driver_pay").alias("pay"))
        .withColumn("reader", explode(lit(list(readers))))
    )
    return spark.sql(
        f"""SELECT reader, platform_code, fee_era, trips, {lake.environment}_mask_pay(reader, pay) AS driver_pay
        FROM {{totals}} WHERE {lake.environment}_may_see(reader, platform_code)""",
        totals=totals_df,
    )


def column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gold table tags after a refresh. Tagging a column that has a built-in mask is rejected."""
    table_names = [*tags.STANDARD_TAGS, *tags.BUILT_IN_RULES]
    lake = Lakehouse.temporary(spark)
    publish_gold(lake, Views(spark, data_dir).stored_segments(), table_names)
    tags.apply_standard_tags(lake)
    with suppress(tags.TagRefused):
        tags.set_tag(lake, "gold_platform_daily", "total_driver_pay", tags.FINANCIAL)
    roll_up(lake, table_names)
    return tags.list_tags(lake, table_names)


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the daily gold table is visible to each entitled user."""
    views = Views(spark, data_dir)
    daily_segment_df = materialize(gold.daily_segment(views.daily_totals))
    return audit_access(daily_segment_df, views.extract.read("entitlements"))


def entitlement_grant_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending 'ensure' changes and return the entitlements with inserted rows flagged."""
    lake = _lakehouse_with_entitlements(spark, data_dir)
    requests_df = entitlements.filter_by_change_kind(
        lake.extract.read("entitlement_changes"), "ensure"
    )
    existing_df = lake.read("entitlements")
    inserted_df = entitlements.grant_if_absent(lake, requests_df)
    return existing_df.withColumn("inserted", lit(False)).union(
        inserted_df.withColumn("inserted", lit(True))
    )


def entitlement_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending 'update' changes and return the entitlements with updated rows flagged."""
    lake = _lakehouse_with_entitlements(spark, data_dir)
    updates_df = entitlements.filter_by_change_kind(
        lake.extract.read("entitlement_changes"), "update"
    )
    entitlements.apply_changes(lake, updates_df)
    updated_users_df = entitlements.distinct_users(updates_df).withColumn(
        "updated", lit(True)
    )
    return salted_join(
        lake.read("entitlements"), updated_users_df, "user_email", "left"
    ).fillna(False, "updated")


def stream_entitlement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending changes from a stream and return the resulting entitlements."""
    lake = _lakehouse_with_entitlements(spark, data_dir)
    entitlements.apply_change_stream(lake, lake.extract.stream("entitlement_changes"))
    return lake.read("entitlements")


def _lakehouse_with_entitlements(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.temporary(spark, data_dir)
    lake.restore("entitlements")
    return lake
