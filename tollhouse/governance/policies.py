"""Row filtering and pay column masking. Both are applied at read time and leave the stored data unchanged."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    explode,
    grouping,
    isnotnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from tollhouse.functions import count_rows, sum_if, summed
from tollhouse.governance.tags import FINANCIAL, PARTNER, governed_columns
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.joins import broadcast_if_small, choose_join_strategy

ALL_SCOPES = "*"


class Audience:
    """A group of readers with a snapshot of their entitlements, taken at construction.

    A reader sees a row if they are entitled to all scopes, or to the row's value in each scope column.
    Columns are unmasked if any of their entitlements, regardless of scope, allows sensitive values.
    Emails and scopes must match exactly, and a reader without entitlements sees no scoped rows.
    """

    def __init__(self, lake: Lakehouse, readers: Sequence[str]) -> None:
        self.lake = lake
        self.readers = list(dict.fromkeys(readers))
        grants_df = (
            lake.read("entitlements")
            .filter(col("user_email").isin(self.readers))
            .distinct()
        )
        self._grants = broadcast_if_small(grants_df)

    def read(self, table_name: str) -> DataFrame:
        """Return each reader's filtered and masked rows of a table, with their email in a leading ``reader`` column.

        Governed columns are identified by their tags, so a new table is covered as soon as it is tagged.
        """
        columns_by_tag = governed_columns(self.lake, table_name)
        return self.govern(
            self.lake.read(table_name),
            scoped=columns_by_tag[PARTNER],
            masked=columns_by_tag[FINANCIAL],
        )

    def govern(
        self, df: DataFrame, scoped: Collection[str], masked: Collection[str]
    ) -> DataFrame:
        """Apply the same policies as ``read`` to any DataFrame. Fails closed: a missing governed column raises."""
        missing_columns = {*scoped, *masked} - set(df.columns)
        if missing_columns:
            raise ValueError(
                f"governed columns are missing from the table: {sorted(missing_columns)}"
            )

        grants_df = self._grants.toDF("_user", "_scope", "_unmasked")
        matches_reader = col("_user") == col("reader")
        visible_df = df.select(
            explode(lit(self.readers).cast("array<string>")).alias("reader"), "*"
        )
        for column in scoped:
            visible_df = visible_df.join(
                grants_df,
                matches_reader & col("_scope").isin(ALL_SCOPES, col(column)),
                "left_semi",
            )
        if masked:
            # Safe to broadcast: there is at most one row per reader.
            unmasked_users_df = broadcast(
                grants_df.filter("_unmasked").select("_user", "_unmasked").distinct()
            )
            masks = {column: when(col("_unmasked"), col(column)) for column in masked}
            visible_df = (
                visible_df.join(unmasked_users_df, matches_reader, "left")
                .withColumns(masks)
                .drop("_user", "_unmasked")
            )
        return visible_df


def read_as(lake: Lakehouse, table_name: str, reader: str | None = None) -> DataFrame:
    """Read a table with a reader's access policies applied. Defaults to the session user."""
    return (
        Audience(lake, [session_user(lake.spark) if reader is None else reader])
        .read(table_name)
        .drop("reader")
    )


def session_user(spark: SparkSession) -> str:
    return spark.range(1, numPartitions=1).select(F.session_user()).first()[0]


def audit_access(daily_segment_df: DataFrame, entitlements_df: DataFrame) -> DataFrame:
    """Return the row count, trips and driver pay visible to each user in the daily gold table.

    The table is pre-aggregated by scope, so the cost is O(users + rows) rather than O(users * rows).
    """
    # The grand total is keyed by '*', so null out a literal '*' platform code to avoid a collision.
    scope = when(grouping("platform_code") == 1, ALL_SCOPES).otherwise(
        nullif("platform_code", lit(ALL_SCOPES))
    )
    scope_totals_df = daily_segment_df.rollup("platform_code").agg(
        scope.alias("scope_value"),
        count_rows("gold_rows"),
        *summed("trips", "total_driver_pay"),
    )
    user_scopes_df = (
        entitlements_df.filter(isnotnull("user_email"))
        .groupBy("user_email", "scope_value")
        .agg(bool_or(col("can_see_sensitive").eqNullSafe(True)).alias("opens_pay"))
    )
    is_wildcard_scope = col("scope_value").eqNullSafe(ALL_SCOPES)
    can_see_all = bool_or(is_wildcard_scope)
    can_see_pay = bool_or("opens_pay")

    def sum_visible(measure: str) -> Column:
        return when(can_see_all, sum_if(measure, is_wildcard_scope)).otherwise(
            F.sum(measure)
        )

    join_fn = choose_join_strategy(scope_totals_df)
    return (
        join_fn(user_scopes_df, scope_totals_df, "scope_value", "left")
        .groupBy("user_email")
        .agg(
            can_see_all.alias("sees_all"),
            can_see_pay.alias("sees_pay"),
            zeroifnull(sum_visible("gold_rows")).alias("visible_rows"),
            zeroifnull(sum_visible("trips")).alias("visible_trips"),
            when(can_see_pay, sum_visible("total_driver_pay")).alias(
                "visible_driver_pay"
            ),
        )
    )
