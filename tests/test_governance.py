"""Tests for row filters, column masks, tags and entitlement updates. All email addresses are fictitious."""

import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import nulls_last, sorted_rows
from tests.made_up import (
    make_arrow_table,
    edge_case_changes,
    edge_case_entitlements,
    make_df,
    parse_utc,
    write_parquet,
)
from tollhouse import Lakehouse
from tollhouse.governance import entitlements, tags
from tollhouse.governance.policies import read_as, session_user
from tollhouse.governance.queries import column_tags
from tollhouse.governance.sql_access import ReaderSession, define_access_functions
from tollhouse.sources.extract import Extract

BONUSES = [("HV0003", 1.0), ("HV0005", 2.0), (None, 3.0)]
VISIBLE_ROWS_BY_USER = {
    "owner@lake.example": BONUSES,
    "analyst@lake.example": [("HV0005", None)],
    "both@lake.example": [("HV0003", 1.0)],
    "nobody@lake.example": [],
    "demo@lake.example": [],
    "' OR true --": [],
}


@pytest.fixture
def governed(spark, lake):
    """Return a lakehouse with a custom table that has no built-in policy and is governed only by tags."""
    lake.publish(
        "entitlements", make_df(spark, "entitlements", edge_case_entitlements())
    )
    lake.publish(
        "gold_bonuses", make_df(spark, "partner string, bonus double", BONUSES)
    )
    tags.set_tag(lake, "gold_bonuses", "partner", tags.PARTNER)
    tags.set_tag(lake, "gold_bonuses", "bonus", tags.FINANCIAL)
    return lake


def test_tag_based_policies_apply_to_new_table(governed):
    assert {
        reader: sorted_rows(read_as(governed, "gold_bonuses", reader))
        for reader in VISIBLE_ROWS_BY_USER
    } == VISIBLE_ROWS_BY_USER
    assert sorted_rows(governed.read("gold_bonuses")) == BONUSES


def test_sql_functions_match_dataframe_policies(spark, governed):
    define_access_functions(governed)
    statement = "SELECT partner, dev_mask_pay(:reader, bonus) FROM {bonuses} WHERE dev_may_see(:reader, partner)"
    bonuses_df = governed.read("gold_bonuses")
    assert {
        reader: sorted_rows(
            spark.sql(statement, {"reader": reader}, bonuses=bonuses_df)
        )
        for reader in VISIBLE_ROWS_BY_USER
    } == VISIBLE_ROWS_BY_USER


def test_filter_does_not_leak_masked_values(governed):
    assert (
        read_as(governed, "gold_bonuses", "analyst@lake.example")
        .filter("bonus = 2")
        .isEmpty()
    )


def test_session_user_entitlement_updates_apply_on_next_read(spark, governed):
    current_user = session_user(spark)
    entitlements.set_access(governed, current_user, "*", True)
    assert sorted_rows(read_as(governed, "gold_bonuses")) == []
    entitlements.add_entitlement(governed, current_user, "HV0003", False)
    assert sorted_rows(read_as(governed, "gold_bonuses")) == [("HV0003", None)]
    entitlements.set_access(governed, current_user, "*", True)
    assert sorted_rows(read_as(governed, "gold_bonuses")) == BONUSES
    assert governed.read("entitlements").count() == len(edge_case_entitlements()) + 1


def test_read_fails_closed_when_governed_column_is_renamed(governed):
    governed.publish(
        "gold_bonuses",
        governed.read("gold_bonuses").withColumnRenamed("bonus", "extra"),
    )
    with pytest.raises(ValueError, match="bonus"):
        read_as(governed, "gold_bonuses", "analyst@lake.example")


@pytest.mark.parametrize(
    ("table", "column", "tag"),
    [
        ("gold_bonuses", "bonus", tags.Tag("sensitivity", "finance")),
        ("gold_bonuses", "bonuses", tags.FINANCIAL),
        ("gold_platform_daily", "total_driver_pay", tags.FINANCIAL),
    ],
)
def test_set_tag_rejects_unknown_tags_unknown_columns_and_policy_conflicts(
    governed, table, column, tag
):
    with pytest.raises(tags.TagRefused):
        tags.set_tag(governed, table, column, tag)


def test_tags_persist_after_refresh(spark, awkward):
    assert [tuple(row) for row in column_tags(spark, awkward).collect()] == [
        ("gold_daily_segment", "platform_code", "access_scope", "partner"),
        ("gold_daily_segment", "total_driver_pay", "sensitivity", "financial"),
        ("gold_fee_summary", "avg_driver_share", "sensitivity", "financial"),
        ("gold_fee_summary", "platform_code", "access_scope", "partner"),
        ("gold_fee_summary", "total_driver_pay", "sensitivity", "financial"),
        ("gold_wait_era", "platform_code", "access_scope", "partner"),
        ("gold_wait_times", "platform_code", "access_scope", "partner"),
    ]


def test_grant_if_absent_is_idempotent_and_does_not_widen_existing_access(
    spark, governed
):
    users_df = make_df(
        spark,
        "user_email string",
        [("analyst@lake.example",), ("new@lake.example",), (None,)] * 2,
    )
    grants_per_run = [
        sorted_rows(entitlements.grant_if_absent(governed, users_df)) for _ in range(2)
    ]
    assert grants_per_run == [[("new@lake.example", "*", True)], []]


def apply_changes_sequentially(rows: list[tuple], changes: list[tuple]) -> list[tuple]:
    for _, _, operation, user, *access in sorted(
        changes, key=lambda change: (change[1], change[0])
    ):
        if user is None:
            continue
        if operation == "insert":
            rows = [*rows, (user, *access)]
        elif operation == "update":
            rows = [(user, *access) if row[0] == user else row for row in rows]
        elif operation == "ensure" and all(row[0] != user for row in rows):
            rows = [*rows, (user, "*", True)]
    return sorted(rows, key=nulls_last)


@pytest.mark.parametrize("count", [0, 40, 150, 1000])
def test_replay_matches_applying_changes_sequentially(spark, count):
    initial_rows = edge_case_entitlements()
    changes = edge_case_changes(random.Random(count), count)
    replayed_df = entitlements.replay(
        make_df(spark, "entitlements", initial_rows),
        make_df(spark, "entitlement_changes", changes),
    )
    assert sorted_rows(replayed_df) == apply_changes_sequentially(initial_rows, changes)


def stream_change(
    lake: Lakehouse,
    change_date: str,
    operation: str,
    user: str,
    scope: str,
    can_view_pay: bool,
) -> None:
    feed = Extract(lake.spark, (lake.folder / "feed").path)
    changes_dir = feed.location("entitlement_changes")
    change_id = len(changes_dir.glob("*.parquet"))
    change = make_arrow_table(
        "entitlement_changes",
        [(change_id, parse_utc(change_date), operation, user, scope, can_view_pay)],
    )
    write_parquet(Path(changes_dir.path) / f"{change_id}.parquet", change)
    entitlements.apply_change_stream(lake, feed.stream("entitlement_changes"))


def get_user_entitlements(lake: Lakehouse, user: str) -> list[tuple]:
    return [row[1:] for row in sorted_rows(lake.read("entitlements")) if row[0] == user]


def test_streamed_change_does_not_overwrite_direct_update(governed):
    user = "new@lake.example"
    stream_change(governed, "2025-03-01", "insert", user, "*", True)
    entitlements.set_access(governed, user, "HV0005", False)
    stream_change(governed, "2025-03-02", "update", user, "*", True)
    stream_change(governed, "2999-01-01", "insert", user, "YELLOW", True)
    assert get_user_entitlements(governed, user) == [
        ("HV0005", False),
        ("YELLOW", True),
    ]

    entitlements.set_access(governed, user, "HV0003", False)
    assert get_user_entitlements(governed, user) == [("HV0003", False)] * 2


def test_late_change_does_not_restore_revoked_access_after_updates_to_other_users(
    spark, governed
):
    user = "owner@lake.example"
    other_user = "analyst@lake.example"
    stream_change(governed, "2025-03-10", "update", user, "HV0005", False)
    entitlements.add_entitlement(governed, other_user, "*", True)
    governed.publish(
        "entitlements",
        governed.read("entitlements").filter(f"user_email != '{other_user}'"),
    )
    stream_change(governed, "2025-03-01", "update", user, "*", True)
    stream_change(governed, "2025-03-01", "update", other_user, "*", True)
    assert (
        set(get_user_entitlements(governed, user)),
        get_user_entitlements(governed, other_user),
    ) == ({("HV0005", False)}, [])


def test_micro_batch_replays_only_affected_users(governed, monkeypatch):
    original_replay = entitlements.replay
    replayed_users = []

    def replay_spy(start, changes):
        replayed_users.append(
            {*sorted_rows(start, "user_email"), *sorted_rows(changes, "user_email")}
        )
        return original_replay(start, changes)

    monkeypatch.setattr(entitlements, "replay", replay_spy)
    stream_change(
        governed, "2025-03-01", "insert", "owner@lake.example", "YELLOW", True
    )
    stream_change(governed, "2025-03-02", "insert", "both@lake.example", "YELLOW", True)
    assert replayed_users == [{"owner@lake.example"}, {"both@lake.example"}]


def test_sql_policies_reflect_updates_in_writer_existing_and_new_sessions(
    spark, governed
):
    reader = "owner@lake.example"
    policy_query = (
        f"SELECT dev_may_see('{reader}', 'HV0003'), dev_mask_pay('{reader}', 9.0D)"
    )
    define_access_functions(governed)
    existing_session = ReaderSession(governed, reader)
    for access, expected_result, expected_bonuses in [
        (None, (True, 9.0), BONUSES),
        (("HV0005", False), (False, None), [("HV0005", None)]),
        (("*", True), (True, 9.0), BONUSES),
    ]:
        if access:
            entitlements.set_access(governed, reader, *access)
        assert sorted_rows(spark.sql(policy_query)) == [expected_result]
        for session in (existing_session, ReaderSession(governed, reader)):
            assert sorted_rows(session.sql(policy_query)) == [expected_result]
            assert (
                sorted_rows(
                    session.sql("WITH own AS (FROM gold_bonuses) SELECT * FROM own;")
                )
                == expected_bonuses
            )


def test_reader_session_exposes_only_gold_tables(governed):
    session = ReaderSession(governed, "analyst@lake.example")
    data_dir = governed.location("gold_bonuses") / "data"
    for statement in (
        "SELECT * FROM entitlements",
        f"SELECT * FROM parquet.`{data_dir.path}`",
        f"CREATE TEMPORARY VIEW leak USING parquet OPTIONS (path '{data_dir.path}')",
        "SET spark.sql.runSQLOnFiles = true",
    ):
        with pytest.raises(AnalysisException):
            session.sql(statement)
    assert set(sorted_rows(session.sql("SELECT user_email FROM dev_grants"))) == {
        "analyst@lake.example"
    }
