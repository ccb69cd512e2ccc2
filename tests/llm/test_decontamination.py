import random

import pyarrow as pa
import pytest

from tests.comparison import sorted_rows
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_doc_id,
    make_corpus_df,
    assign_random_ids,
)
from tollhouse.llm.decontamination import (
    MatchConfig,
    find_leaks,
    flag_documents,
    join_within_hamming_radius,
)


def make_benchmark_df(spark, items):
    return make_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_find_leaks_ignores_case_and_punctuation(spark):
    items = {
        1: "Wie groß ist die Summe von zwei und drei?",
        2: "too short",
        3: None,
        4: "",
    }
    contaminated_text = "a b c WIE GROSS ist | die\nSumme, von zwei und drei d"
    texts = {10: contaminated_text, 11: "too short", 12: "die Summe von zwei", 13: None}
    docs = make_corpus_df(spark, texts)
    leaks = find_leaks(docs, make_benchmark_df(spark, items))
    assert sorted_rows(leaks) == [(10, 1, 3, 9, 1.0), (11, 2, 0, 2, 1.0)]
    assert collect_by_doc_id(flag_documents(docs, leaks), "contaminated") == {
        10: True,
        11: True,
        12: False,
        13: False,
    }


def test_find_leaks_detects_edited_partial_and_short_items(spark):
    # The benchmark items and their corrupted variants are synthetic.
    short_words = [f"s{i}" for i in range(15)]
    long_words = [f"l{i}" for i in range(59)]
    template = " ".join(f"t{i}" for i in range(17))
    items = {
        1: " ".join(short_words),
        2: " ".join(long_words),
        3: "one two three four",
        4: "Zyx",
    }
    items |= {10 + i: f"{template} a{i} b c d" for i in range(16)}
    excerpts = [
        [*short_words[:7], "other", *short_words[8:]],
        long_words[4:54],
        long_words[:47],
        short_words[:8],
        [template],
    ]
    excerpts += [["One, two three four"], ["one two three"], ["zyx zyx"]]
    texts = {
        doc_id: " ".join(["before", *excerpt, "after"])
        for doc_id, excerpt in enumerate(excerpts)
    }
    leaks = find_leaks(make_corpus_df(spark, texts), make_benchmark_df(spark, items))
    assert sorted_rows(leaks) == [
        (0, 1, 1, 15, 6 / 16),
        (1, 2, 1, 59, 46 / 64),
        (5, 3, 1, 4, 1.0),
        (7, 4, 1, 1, 1.0),
    ]


@pytest.mark.parametrize("width", [3, 5])
def test_find_leaks_matches_brute_force_reference(spark, width):
    generator = Writer(width)
    template = generator.text(12)
    questions = [generator.text(length) for length in (5, 14, 40, 60, 90)]
    questions += [f"{template} {generator.text(20)}" for _ in range(5)]
    questions += [questions[2], "la di da " * 8]
    variants = [
        generator.edited(question, num_edits)
        for question in questions
        for num_edits in (0, 1, 1, 2, 4)
    ]
    variants += [question.rsplit(" ", 2)[0] for question in questions] + [
        template,
        " ".join(questions),
    ]
    padded_variants = [
        f"{generator.text(generator.randint(0, 20))} {text} {generator.text(generator.randint(0, 3))}"
        for text in variants
    ]
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *padded_variants, *variants[::5], generator.text(50_000)]
    )
    items = assign_random_ids(questions)

    leaks = find_leaks(
        make_corpus_df(spark, texts),
        make_benchmark_df(spark, items),
        MatchConfig(width),
    )
    actual = sorted_rows(leaks, "doc_id", "item_id", "similarity")
    expected = plain.leaks(texts, items, width, 0.8)
    assert sum(similarity < 1 for similarity in expected.values()) > 10
    assert {
        (doc_id, item_id): similarity for doc_id, item_id, similarity in actual
    } == pytest.approx(expected)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, blocks=4)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, matching):
    rng = random.Random(0)
    item_hashes = [rng.getrandbits(64) for _ in range(20)]
    distances = [matching.radius + delta for delta in (-1, 0, 0, 0, 1) * 10]
    window_hashes = [
        item_hash ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for item_hash in item_hashes
        for distance in distances
    ]

    def make_fingerprint_df(id_col, fingerprint_col, values):
        table = pa.table(
            {
                id_col: range(len(values)),
                fingerprint_col: pa.array(values, pa.uint64()).view(pa.int64()),
            }
        )
        return spark.createDataFrame(table).selectExpr("*", "9 AS size")

    matches = join_within_hamming_radius(
        make_fingerprint_df("start", "fingerprint", window_hashes),
        make_fingerprint_df("item_id", "item_fingerprint", item_hashes),
        matching,
    )
    assert sorted_rows(matches, "start", "item_id") == [
        (start, item_id)
        for start, window_hash in enumerate(window_hashes)
        for item_id, item_hash in enumerate(item_hashes)
        if (window_hash ^ item_hash).bit_count() <= matching.radius
    ]
