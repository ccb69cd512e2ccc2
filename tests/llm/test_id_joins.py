import re

import pytest

from tests.comparison import physical_plan, sorted_rows
from tollhouse.llm import id_joins
from tollhouse.llm.id_joins import join_by_id, split_by_bloom_filter


@pytest.fixture
def docs(spark):
    return spark.range(-10, 20_000).selectExpr(
        "nullif(id, 5) AS doc_id", "string(id) AS text", "'own' AS word"
    )


@pytest.fixture
def facts(spark):
    """Two rows for every 50th id, with a narrower join key type than ``docs``. Some keys are unmatched or null."""
    return spark.range(1000).selectExpr(
        "int(nullif(id DIV 2 * 50, 100)) AS doc_id", "id AS bits"
    )


@pytest.mark.parametrize("filter_words", [1, id_joins.MAX_FILTER_WORDS])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_by_id_matches_standard_join_regardless_of_bloom_filter_saturation(
    monkeypatch, docs, facts, filter_words, how
):
    monkeypatch.setattr(id_joins, "MAX_FILTER_WORDS", filter_words)
    assert sorted_rows(join_by_id(docs, facts, keep_all=how == "left")) == sorted_rows(
        docs.join(facts, "doc_id", how)
    )


def test_bloom_filter_has_few_false_positives_and_none_when_empty(docs, facts):
    num_candidates, num_pruned = (
        df.count()
        for df in split_by_bloom_filter(docs, facts.select("doc_id").distinct())
    )
    assert (
        399 <= num_candidates < 399 + 100
        and num_candidates + num_pruned == docs.count()
    )
    assert [df.count() for df in split_by_bloom_filter(docs, facts.limit(0))] == [
        0,
        docs.count(),
    ]


def test_bloom_filter_is_applied_before_shuffle(docs, facts):
    plan = physical_plan(join_by_id(docs, facts, keep_all=True))
    operators = re.findall(
        r"ShuffledHashJoin|Exchange hashpartitioning\(doc_id|BroadcastHashJoin", plan
    )
    assert operators[:3] == [
        "ShuffledHashJoin",
        "Exchange hashpartitioning(doc_id",
        "BroadcastHashJoin",
    ]
