"""Apply grants, keyed updates and an out-of-order change stream to the entitlements table.

Changes are ordered by ``changed_at``, then ``change_id``. The final state is computed from per-user
aggregates, so no task has to buffer or sort all changes for a hot key.

Changes can arrive late, so every change is logged, including direct edits. A user's rows are rebuilt by replaying
their log on a baseline: a snapshot of the table before its first change. A direct edit is timestamped after all
of the user's logged changes, so that an older, late-arriving change can't overwrite it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    now,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tollhouse.governance.policies import ALL_SCOPES
from tollhouse.governance.sql_access import refresh_access_functions
from tollhouse.lakehouse import Lakehouse
from tollhouse.operators.frames import literal_rows, union_all
from tollhouse.operators.joins import broadcast_if_small, salted_join
from tollhouse.sources.schemas import INPUT_SCHEMAS, OPERATIONAL_SCHEMAS
from tollhouse.sources.scratch import materialize
from tollhouse.sources.tables import Table
from tollhouse.streaming.batches import apply_new_batches, is_batch_committed

ACCESS_COLUMNS = ["scope_value", "can_see_sensitive"]
CHANGE_LOG = "entitlement_change_log"


def add_entitlement(
    lake: Lakehouse, user: str, scope: str, can_see_sensitive: bool
) -> None:
    """Insert an entitlement, regardless of the user's existing entitlements."""
    _apply_edits(
        lake,
        "insert",
        literal_rows(
            lake.spark,
            [(user, scope, can_see_sensitive)],
            OPERATIONAL_SCHEMAS["entitlements"],
        ),
    )


def set_access(lake: Lakehouse, user: str, scope: str, can_see_sensitive: bool) -> None:
    """Update all of a user's existing entitlements. Nothing is inserted if the user has none."""
    _apply_edits(
        lake,
        "update",
        literal_rows(
            lake.spark,
            [(user, scope, can_see_sensitive)],
            OPERATIONAL_SCHEMAS["entitlements"],
        ),
    )


def grant_if_absent(lake: Lakehouse, users_df: DataFrame) -> DataFrame:
    """Grant full access to each ``user_email`` without entitlements and return the new rows. Others are unchanged."""
    new_users_df = distinct_users(users_df).join(
        distinct_users(lake.read("entitlements")), "user_email", "left_anti"
    )
    grants_df = _with_full_access(materialize(new_users_df))
    if not grants_df.isEmpty():
        _apply_edits(lake, "ensure", grants_df)
    return grants_df


def apply_changes(
    lake: Lakehouse, changes_df: DataFrame, batch_id: int | None = None
) -> None:
    """Log timestamped changes and atomically rebuild the affected users' rows. Other users' rows are unchanged."""
    table, baseline, change_log = map(
        lake.table, ("entitlements", "entitlements_baseline", CHANGE_LOG)
    )
    batch_properties = {} if batch_id is None else {"last_batch": batch_id}
    version = table.version()
    if not baseline.exists():
        baseline.replace(table.read())
    elif version.properties.get("replayed_version", version.number) != version.number:
        _reconcile_unlogged_edits(table, baseline, change_log)
    if batch_id is None or not is_batch_committed(change_log, batch_id):
        changes_df = change_log.append(
            changes_df.to(StructType.fromDDL(INPUT_SCHEMAS["entitlement_changes"])),
            **batch_properties,
        )

    affected_users_df = broadcast_if_small(materialize(distinct_users(changes_df)))
    baseline_df, history_df = (
        source.read().join(affected_users_df, "user_email", "left_semi")
        for source in (baseline, change_log)
    )
    merged_df = (
        table.read()
        .join(affected_users_df, "user_email", "left_anti")
        .union(replay(baseline_df, history_df))
    )
    table.replace(
        merged_df, replayed_version=table.version().number + 1, **batch_properties
    )
    refresh_access_functions(lake)


def apply_change_stream(lake: Lakehouse, changes_df: DataFrame) -> None:
    """Apply new micro-batches from a change stream to the ``entitlements`` table."""
    apply_new_batches(
        changes_df,
        lake.table("entitlements"),
        lambda batch_df, batch_id: apply_changes(lake, batch_df, batch_id),
    )


def filter_by_change_kind(changes_df: DataFrame, *kinds: str) -> DataFrame:
    return changes_df.filter(col("change_kind").isin(*kinds))


def distinct_users(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_email`` values."""
    return rows.select("user_email").dropna().distinct()


def replay(entitlements: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the entitlements as if all changes had been applied sequentially.

    Rows are never deleted, so an 'ensure' inserts one only if the user has no initial rows and it is
    their first 'ensure' or 'insert' change. Each row takes the values of the user's latest update,
    provided that update came after the row was inserted.
    """
    changes_df = changes_df.filter(isnotnull("user_email")).withColumn(
        "position", struct("changed_at", "change_id")
    )
    inserted_df = filter_by_change_kind(changes_df, "insert").select(
        "user_email", "position", *ACCESS_COLUMNS
    )
    ensured_df = _with_full_access(
        filter_by_change_kind(changes_df, "ensure", "insert")
        .groupBy("user_email")
        .agg(F.min(struct("position", "change_kind")).alias("first"))
        .filter(col("first.change_kind") == "ensure")
        .join(distinct_users(entitlements), "user_email", "left_anti")
        .select("user_email", "first.position")
    )
    latest_updates_df = (
        filter_by_change_kind(changes_df, "update")
        .groupBy("user_email")
        .agg(F.max(struct("position", *ACCESS_COLUMNS)).alias("last_update"))
    )

    is_update_newer = isnull("position") | (
        col("last_update.position") > col("position")
    )
    is_updated = isnotnull("last_update") & is_update_newer
    access_exprs = [
        when(is_updated, col(f"last_update.{name}")).otherwise(col(name)).alias(name)
        for name in ACCESS_COLUMNS
    ]
    combined_df = union_all([entitlements, inserted_df, ensured_df], fill_missing=True)
    return salted_join(combined_df, latest_updates_df, "user_email", "left").select(
        "user_email", *access_exprs
    )


def _apply_edits(lake: Lakehouse, kind: str, rows: DataFrame) -> None:
    """Apply rows as changes timestamped now, or just after the user's latest change in case of clock skew."""
    change_log = lake.table(CHANGE_LOG)
    change_log.create_if_missing(INPUT_SCHEMAS["entitlement_changes"])
    future_timestamps_df = (
        change_log.read()
        .filter("changed_at >= now()")
        .groupBy("user_email")
        .agg(F.max("changed_at").alias("last"))
    )
    changed_at = coalesce(timestamp_micros(unix_micros("last") + 1), now())
    change_metadata = {
        "change_id": lit(0),
        "changed_at": changed_at,
        "change_kind": lit(kind),
    }
    apply_changes(
        lake,
        rows.join(future_timestamps_df, "user_email", "left").withColumns(
            change_metadata
        ),
    )


def _reconcile_unlogged_edits(table: Table, baseline: Table, change_log: Table) -> None:
    """Reset the baseline to the current rows and clear the change log, only for users changed by unlogged writes."""
    actual_df = table.read()
    expected_df = materialize(replay(baseline.read(), change_log.read()))
    edited_users_df = materialize(
        distinct_users(
            actual_df.exceptAll(expected_df).union(expected_df.exceptAll(actual_df))
        )
    )
    unaffected_df = baseline.read().join(edited_users_df, "user_email", "left_anti")
    baseline.replace(
        unaffected_df.union(actual_df.join(edited_users_df, "user_email", "left_semi"))
    )
    change_log.replace(
        change_log.read().join(edited_users_df, "user_email", "left_anti")
    )
    table.set_properties(replayed_version=table.version().number + 1)


def _with_full_access(users_df: DataFrame) -> DataFrame:
    return users_df.withColumns(
        {"scope_value": lit(ALL_SCOPES), "can_see_sensitive": lit(True)}
    )
