import numpy as np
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
from tollhouse.llm import substrings
from tollhouse.llm.substrings import remove_repeated_substrings
from tollhouse.llm.words import split_words, word_hashes


def assert_matches_reference(spark, texts, width, anchor_words=8):
    actual = collect_by_doc_id(
        remove_repeated_substrings(make_corpus_df(spark, texts), width, anchor_words),
        "text",
        "n_words",
        "n_removed",
        "spans",
    )
    assert {
        doc_id: plain.words_of(row[0]) for doc_id, row in actual.items()
    } == plain.remove_repeated_spans(texts, width)
    for doc_id, (text, n_words, n_removed, spans) in actual.items():
        assert (
            n_words
            == len(plain.words_of(texts[doc_id]))
            == n_removed + len(plain.words_of(text))
        )
        assert n_removed == sum(span["end"] - span["start"] for span in spans)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = {
        1: "x  a b\nc d\ty\n",
        2: "a b c z b c d",
        3: "A b c",
        4: None,
        5: "p q r p q r",
    }
    assert collect_by_doc_id(
        remove_repeated_substrings(make_corpus_df(spark, texts), 3, 2), "text", "spans"
    ) == {
        1: ("x  y\n", [{"start": 1, "end": 5}]),
        2: ("z ", [{"start": 0, "end": 3}, {"start": 4, "end": 7}]),
        3: ("A b c", []),
        4: (None, []),
        5: ("", [{"start": 0, "end": 6}]),
    }


def test_passages_near_length_threshold_and_in_long_text(spark):
    generator = Writer(1)
    passages = [
        generator.text(length) for length in (33, 34, 35, 36, 80) for _ in range(6)
    ]
    texts_with_passages = [
        f"{generator.text(generator.randint(0, 40))} {passage} {generator.text(9)}"
        for passage in passages * 2
    ]
    long_text = f"{generator.text(150_000)} {passages[-1]}"
    assert_matches_reference(
        spark,
        assign_random_ids(
            [*EDGE_CASE_TEXTS, *texts_with_passages, *passages[::4], long_text]
        ),
        35,
    )


@pytest.mark.parametrize(("width", "anchor_words"), [(12, 2), (12, 12), (1, 1)])
def test_splitting_skewed_anchors_preserves_matches_across_parts(
    spark, monkeypatch, width, anchor_words
):
    monkeypatch.setattr(substrings, "SEEDS_PER_PART", 2)
    generator = Writer(2)
    texts = assign_random_ids(
        " ".join(generator.choices("ab", k=generator.randint(5, 40)))
        for _ in range(120)
    )
    assert_matches_reference(spark, texts, width, anchor_words)


def test_distinguishes_words_with_32_bit_hash_collisions(spark):
    words = np.array([f"v{i}" for i in range(400_000)])
    low_bits = word_hashes(split_words(pa.array([" ".join(words)]))).astype(np.uint32)
    unique_hashes, counts = np.unique(low_bits, return_counts=True)
    colliding_words = words[low_bits == unique_hashes[counts > 1][0]]
    generator = Writer(3)
    prefixes = [generator.text(34) for _ in range(5)]
    texts = assign_random_ids(
        f"{prefix} {word}" for prefix in prefixes for word in colliding_words
    )
    assert (
        collect_by_doc_id(
            remove_repeated_substrings(make_corpus_df(spark, texts)), "text"
        )
        == texts
    )
