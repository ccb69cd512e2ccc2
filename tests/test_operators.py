"""Compare the generic operators with plain Python reference implementations on skewed data."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.comparison import nulls_last, physical_plan, sorted_rows
from tests.made_up import make_df
from tollhouse.operators.frames import has_at_most_rows, literal_rows, empty_frame
from tollhouse.operators.joins import choose_join_strategy, salted_join
from tollhouse.operators.layout import Layout
from tollhouse.operators.quantiles import quantile, with_ranks, with_ranks_in_bands
from tollhouse.operators.ranking import first_rows, number_rows
from tollhouse.operators.rules import Rule, RuleSet, RuleViolation
from tollhouse.session import using_settings

# Disable partition coalescing and auto-broadcast so that small test data is planned like large data.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

RULES = RuleSet(
    Rule("has_id", "fail", "id IS NOT NULL"),
    Rule("positive", "drop", "amount > 0"),
    Rule("small_or_even", "drop", "amount < 10 OR amount % 2 = 0"),
    Rule("rated", "warn", "stars > 0"),
)
RULE_INPUT_SCHEMA = "id int, amount int, stars int"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with using_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 7 + ["a", "b", None]
    return [
        (rng.choice(keys), rng.choice([None, 0, 0, rng.randrange(-50, 5000)]), n)
        for n in range(4000)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return make_df(spark, "key string, value int, id int", skewed_rows).repartition(
        5, "id"
    )


def reference_row_numbers(rows: list[tuple]) -> list[tuple]:
    groups = groupby(sorted(rows, key=nulls_last), key=lambda row: row[0])
    return [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, start=1)
    ]


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition. Select all columns so partitions keep their real byte size."""
    partition_counts = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("count", [1, 3, 1500])
def test_first_rows_returns_top_n_per_group(skewed, skewed_rows, count):
    expected = [
        row[:-1] for row in reference_row_numbers(skewed_rows) if row[-1] <= count
    ]
    assert sorted_rows(first_rows(skewed, ["key"], ["value", "id"], count)) == expected


def test_row_numbers_within_group_are_consecutive_across_partitions(
    skewed, skewed_rows
):
    assert sorted_rows(
        number_rows(skewed, ["key"], ["value", "id"], "number")
    ) == reference_row_numbers(skewed_rows)


@pytest.mark.parametrize("rank", [with_ranks, with_ranks_in_bands])
def test_histogram_quantiles_are_exact(skewed, skewed_rows, rank):
    probabilities = [
        Decimal(p) for p in ("0.001", "0.1", "0.5", "0.7", "0.9", "0.9999", "1")
    ]
    histogram = skewed.dropna(subset="value").groupBy("key", "value").count()
    actual = (
        rank(histogram, ["key"], "value", "count")
        .groupBy("key")
        .agg(*[quantile("value", p) for p in probabilities])
    )

    def expected_quantiles(key: str | None) -> tuple:
        values = sorted(
            value
            for row_key, value, _ in skewed_rows
            if row_key == key and value is not None
        )
        return key, *[values[math.ceil(p * len(values)) - 1] for p in probabilities]

    assert sorted_rows(actual) == [
        expected_quantiles(key) for key in ("a", "b", "hot", None)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("key", ["key", "value"])
def test_salted_join_matches_unsalted_join(skewed, key, how):
    lookup = skewed.filter("id < 2000").groupBy(key).agg(F.max("id").alias("label"))
    assert sorted_rows(salted_join(skewed, lookup, key, how)) == sorted_rows(
        skewed.join(lookup, key, how)
    )


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_join_distributes_identical_rows_across_partitions(spark, hot_key):
    duplicates = spark.range(4000, numPartitions=40).select(
        lit(hot_key).cast("bigint").alias("id")
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            largest_task_share(salted_join(duplicates, spark.range(100), "id", "left"))
            < 0.25
        )


@pytest.mark.parametrize(("max_rows", "shuffles"), [(10, False), (9, True)])
def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, max_rows, shuffles):
    lookup = spark.range(10)
    joined = choose_join_strategy(lookup, max_rows)(skewed, lookup, "id", "inner")
    assert ("SortMergeJoin" in physical_plan(joined), joined.count()) == (shuffles, 10)


def test_clustering_splits_hot_key_and_preserves_range_order(skewed):
    clustered = Layout(sort_by=("key",), clustered=True).arrange(
        skewed.dropna(subset="key"), files=8
    )
    partition_key_pairs = sorted_rows(clustered.select(spark_partition_id(), "key"))
    assert all(
        previous[1] <= current[1] for previous, current in pairwise(partition_key_pairs)
    )
    assert largest_task_share(clustered) < 0.25


def test_hot_key_above_advisory_partition_size_is_split_across_tasks(spark, skewed):
    with using_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    ):
        assert largest_task_share(Layout(partition_by=("key",)).arrange(skewed)) < 0.25


def test_literal_rows_preserve_schema_for_null_or_empty_input(spark):
    assert sorted_rows(
        literal_rows(spark, [(1, None), (None, "a")], "n bigint, text string")
    ) == [(1, None), (None, "a")]
    empty_df = empty_frame(spark, "n bigint, day date")
    assert empty_df.dtypes == [("n", "bigint"), ("day", "date")]
    assert has_at_most_rows(empty_df, 0)


def test_every_row_is_either_clean_or_quarantined_with_reasons(spark):
    df = make_df(
        spark,
        RULE_INPUT_SCHEMA,
        [(1, 5, 0), (2, 12, None), (3, -2, 1), (4, 11, 1), (5, None, 1)],
    )
    assert (
        sorted_rows(RULES.clean(df), "id")
        == sorted_rows(RULES.passing(df), "id")
        == [1, 2]
    )
    assert sorted_rows(RULES.quarantine(df), "id", "quarantine_reasons") == [
        (3, ["positive"]),
        (4, ["small_or_even"]),
        (5, ["positive", "small_or_even"]),
    ]


def test_null_violates_fail_and_drop_rules_but_not_warn_rules(spark):
    metrics = RULES.metrics(
        make_df(spark, RULE_INPUT_SCHEMA, [(None, None, None), (1, 1, 0), (2, 1, 1)]),
        by=[],
    )
    assert sorted_rows(metrics) == [
        ("has_id", "fail", 2, 1),
        ("positive", "drop", 2, 1),
        ("rated", "warn", 2, 1),
        ("small_or_even", "drop", 2, 1),
    ]


@pytest.mark.parametrize(
    ("split", "amount"), [(RULES.clean, -1), (RULES.quarantine, 1)]
)
def test_fail_rule_raises_even_if_row_would_be_filtered_out(spark, split, amount):
    with pytest.raises(RuleViolation, match="has_id"), RULES.reporting_violations():
        split(make_df(spark, RULE_INPUT_SCHEMA, [(None, amount, 1)])).count()
