from itertools import pairwise

import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_doc_id,
    make_corpus_df,
    assign_random_ids,
)
from tollhouse.llm import corpus as shared
from tollhouse.llm.components import connected_components
from tollhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicates


def collect_duplicate_groups(spark, texts, config):
    rows_by_id = collect_by_doc_id(
        find_near_duplicates(make_corpus_df(spark, texts), config),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert all(
        is_kept == (doc_id == component)
        for doc_id, (_, component, is_kept) in rows_by_id.items()
    )
    return {doc_id: row[:2] for doc_id, row in rows_by_id.items()}


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_all_pairs_reference(spark, width):
    generator = Writer(1)
    originals = [generator.text(generator.randint(30, 200)) for _ in range(25)] + [
        generator.text(20_000)
    ]
    variants = [
        generator.edited(text, num_edits)
        for text in originals
        for num_edits in (0, 1, 3, 8)
    ]
    edit_chain = [generator.text(100)]
    for _ in range(30):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *originals, *variants, *edit_chain, originals[0].upper()]
    )
    assert collect_duplicate_groups(
        spark, texts, SimilarityConfig(width)
    ) == plain.near_duplicates(texts, width)


@pytest.mark.parametrize("leaf_size", [1, 12])
def test_splitting_and_tiling_dense_cluster_preserves_edges_near_threshold(
    spark, monkeypatch, leaf_size
):
    monkeypatch.setattr(shared, "MAX_BROADCAST_KEYS", -1)
    generator = Writer(2)
    base_text = generator.text(100)
    shared_prefix = generator.text(60)
    variants = [
        generator.edited(base_text, generator.randint(2, 6)) for _ in range(120)
    ]
    texts = assign_random_ids(
        variants
        + [
            f"{shared_prefix} {generator.text(generator.randint(4, 30))}"
            for _ in range(80)
        ]
    )
    expected = plain.near_duplicates(texts, 2)
    assert 20 < len({component for _, component in expected.values()}) < 180
    assert (
        collect_duplicate_groups(spark, texts, SimilarityConfig(2, leaf_size=leaf_size))
        == expected
    )


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = {}
    for pair_id in range(600):
        words = [f"w{pair_id}x{i}" for i in range(101)]
        texts |= {
            2 * pair_id: " ".join(words),
            2 * pair_id + 1: " ".join(words[: 81 if pair_id % 6 else 80]),
        }
    actual = collect_duplicate_groups(spark, texts, SimilarityConfig(2))
    assert [
        pair_id for pair_id in range(600) if actual[2 * pair_id + 1][1] != 2 * pair_id
    ] == list(range(0, 600, 6))


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityConfig(threshold=1).trees
        == 1
        < SimilarityConfig(recall=0.9).trees
        < SimilarityConfig().trees
    )
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = Writer(3).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *[(500, leaf) for leaf in range(200, 300)],
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    edge_table = pa.table(
        list(zip(*edges, (None, 1), strict=True)), ["doc_id", "other_id"]
    )
    expected = plain.components({node for edge in edges for node in edge}, edges)
    actual = collect_by_doc_id(
        connected_components(spark.createDataFrame(edge_table)), "component"
    )
    assert actual == {node: root for node, root in expected.items() if node != root}
