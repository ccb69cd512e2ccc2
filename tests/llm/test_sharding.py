import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tests.llm.made_up import collect_by_doc_id, make_corpus_df
from tollhouse.llm.sharding import (
    assign_shards,
    select_feasible_moves,
    group_links,
    write_shards,
)


def shards_and_loads(assignments_df):
    rows = collect_by_doc_id(assignments_df, "shard", "size", "slot")
    loads, next_slot = Counter(), Counter()
    for _, (shard, size, slot) in sorted(rows.items()):
        assert slot == next_slot[shard]
        next_slot[shard] += 1
        loads[shard] += size
    return {doc_id: row[0] for doc_id, row in rows.items()}, [
        loads[shard] for shard in sorted(loads)
    ]


def test_colocates_groups_and_splits_oversized_group(spark):
    rng = random.Random(0)
    groups = [
        -1 if doc_id % 3 == 0 else doc_id // 10 if doc_id < 900 else None
        for doc_id in range(3000)
    ]
    table = pa.table(
        {
            "doc_id": range(3000),
            "size": [rng.randint(1, 400) for _ in groups],
            "group": groups,
        }
    )
    docs = spark.createDataFrame(table)
    shard_by_doc, loads = shards_and_loads(
        assign_shards(docs, group_links(docs, "group"))
    )

    assert loads == pytest.approx([sum(loads) / 8] * 8, rel=0.011)
    shards_per_group = Counter(
        group
        for group, _ in {
            (group, shard_by_doc[doc_id]) for doc_id, group in enumerate(groups)
        }
    )
    assert {
        group for group, shard_count in shards_per_group.items() if shard_count > 1
    } == {-1, None}


def test_label_propagation_cuts_far_fewer_links_than_random_when_all_documents_are_linked(
    spark,
):
    rng = random.Random(1)
    links = [
        (doc_id, doc_id // 10 * 10 + rng.randrange(10))
        for doc_id in range(1000)
        for _ in range(4)
    ]
    invalid_links = [(1, None), (2, 5000), (None, None)]
    docs = spark.range(1000).selectExpr("id AS doc_id", "nullif(id % 5, 0) AS size")
    links_df = spark.createDataFrame(
        pa.table(list(zip(*links, *invalid_links, strict=True)), ["doc_id", "other_id"])
    )
    shard_by_doc, loads = shards_and_loads(
        assign_shards(docs, links_df, shards=4, slack=0.05, max_passes=6)
    )

    assert len(shard_by_doc) == 1000 and max(loads) <= 1.05 * sum(loads) / 4
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in links
    ) < 0.15 * len(links)


def test_writes_shard_documents_in_slot_order(spark, tmp_path):
    docs = make_corpus_df(
        spark, {doc_id: f"text {doc_id}" for doc_id in range(30)}, shard=["own"] * 30
    )
    write_shards(
        docs,
        docs.selectExpr("doc_id", "doc_id % 3 AS shard", "9 - doc_id DIV 3 AS slot"),
        f"{tmp_path}/out",
    )
    texts = pq.read_table(tmp_path / "out" / "shard=1")["text"].to_pylist()
    assert texts == [f"text {doc_id}" for doc_id in range(28, 0, -3)]


def test_full_shards_allow_swaps_and_reject_lowest_gain_moves():
    Move = Row("source", "target", "gain", "crowd", "size")
    forward_move = Move(0, 1, 3, 0, 5)
    reverse_move = Move(1, 0, 1, 0, 5)
    overflow_move = Move(2, 1, 1, 0, 2)
    accepted_moves, loads = select_feasible_moves(
        [forward_move, reverse_move, overflow_move], [10, 10, 10], capacity=11
    )
    assert sorted(accepted_moves) == [forward_move, reverse_move] and loads == [
        10,
        10,
        10,
    ]
    assert select_feasible_moves(
        [forward_move, Move(1, 2, 1, 0, 5)], [10, 10, 10], capacity=11
    ) == ([], [10, 10, 10])
