"""Test table storage, maintenance and scratch space."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.comparison import sorted_rows
from tests.made_up import make_df
from tollhouse import Lakehouse
from tollhouse.jobs import layouts, maintenance
from tollhouse.jobs.queries import layout_read_cost
from tollhouse.session import run_concurrently, using_settings
from tollhouse.sources.schemas import SchemaConflict
from tollhouse.sources.scratch import materialize
from tollhouse.sources.tables import MissingTable

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def table(lake):
    return lake.table("numbers")


def test_read_raises_until_table_is_created(table):
    with pytest.raises(MissingTable):
        table.read()
    table.create_if_missing("id bigint")
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


def test_reads_use_snapshot_isolation(spark, table):
    table.replace(spark.range(3))
    snapshot = table.read()
    table.replace(snapshot.selectExpr("id + 10 AS id"))
    assert (sorted_rows(snapshot), sorted_rows(table.read())) == (
        [0, 1, 2],
        [10, 11, 12],
    )


def test_failed_write_leaves_rows_and_properties_unchanged(spark, table):
    table.replace(spark.range(2), step=1)
    failing_df = spark.range(8, numPartitions=8).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, step=2)
    assert (sorted_rows(table.read()), table.get_property("step")) == ([0, 1], 1)


def test_second_commit_from_same_base_version_fails(table):
    base_version = table.version()
    base_version.commit_next(table.location, {"writer": "first"})
    with pytest.raises(FileExistsError):
        base_version.commit_next(table.location, {"writer": "second"})
    assert table.get_property("writer") == "first"


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(make_df(spark, "id int", [(1,)]))
    appended = table.append(make_df(spark, "ID int, label string", [(2, "new")]))
    with pytest.raises(SchemaConflict, match="from int to string"):
        table.append(make_df(spark, "id string", [("3",)]))
    assert (sorted_rows(appended), sorted_rows(table.read())) == (
        [(2, "new")],
        [(1, None), (2, "new")],
    )


def test_replace_slices_preserves_other_rows(spark, table):
    def make_version_df(version: int):
        return make_df(
            spark,
            "day date, version int",
            [(MONDAY, version), (TUESDAY, version), (None, version)],
        )

    table.replace(make_version_df(1))
    table.replace_slices(make_version_df(2), "day", [str(MONDAY)])
    table.replace_slices(make_version_df(3), "day", [str(MONDAY)])
    assert sorted_rows(table.read()) == [(MONDAY, 3), (TUESDAY, 1), (None, 1)]
    assert len(table.unused_folders()) == 1

    table.replace_slices(make_version_df(4).limit(0), "day", [str(TUESDAY)])
    assert sorted_rows(table.read()) == [(MONDAY, 3), (None, 1)]


def test_compaction_merges_files_and_preserves_rows_and_properties(spark, table):
    table.append(spark.range(10, numPartitions=3), last_batch=0)
    table.append(spark.range(10, numPartitions=2), last_batch=1)
    file_sizes = [
        file.stat().st_size for file in Path(table.location.path).rglob("part-*")
    ]
    assert sorted_rows(maintenance.file_summary(table)) == [(5, sum(file_sizes))]

    assert maintenance.compact(table)
    assert not maintenance.compact(table)
    assert maintenance.file_summary(table).first().table_files == 1
    assert (sorted_rows(table.read()), table.get_property("last_batch")) == (
        sorted([*range(10)] * 2),
        1,
    )


def test_one_week_read_skips_most_files_in_both_layouts(spark, sample):
    costs = layout_read_cost(spark, sample).collect()
    assert len({cost.rows_matched for cost in costs}) == 1
    assert all(0 < cost.files_read < cost.table_files / 3 for cost in costs)
    assert [cost.bytes_read for cost in costs if cost.chosen] == [
        min(cost.bytes_read for cost in costs)
    ]


def test_single_zone_read_skips_most_silver_data_with_many_files_per_day(spark, lake):
    trips = spark.range(8000).selectExpr(
        "DATE '2025-01-13' + int(id % 2) AS pickup_date",
        "id DIV 2 % 200 AS pu_zone_id",
        "id / 7 AS trip_miles",
        "sha1(string(id)) AS not_read",
        "'2025-01' AS period",
    )
    table = lake.table("silver_trips")
    with using_settings(spark, {"parquet.block.size": "1"}):
        table.replace(trips, files=16)
    cost = layouts.read_cost(table, layouts.pickup_bounds(zone=132)).first()
    # On each of the two days, the zone may span two files.
    assert (cost.table_files, cost.rows_matched) == (
        16,
        40,
    ) and 2 <= cost.files_read <= 4
    assert (
        cost.table_row_groups > 64
        and cost.row_groups_read <= 4
        and cost.rows_read <= 400
    )
    assert cost.bytes_read / cost.rows_read < cost.table_bytes / 8000 / 4


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_table_and_environment_names_reject_path_traversal(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="letters, digits"):
        lake.table("../elsewhere")
    with pytest.raises(ValueError, match="letters, digits"):
        Lakehouse(spark, str(tmp_path), environment="..")


def test_concurrent_steps_all_finish_before_an_error_is_raised(spark, table):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: table.replace(spark.range(1)))
    assert sorted_rows(table.read()) == [0]
