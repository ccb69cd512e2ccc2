import pytest

from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_doc_id,
    make_corpus_df,
    assign_random_ids,
)
from tollhouse.llm.line_runs import remove_repeated_runs


def test_keeps_first_occurrence_and_ignores_short_spans(spark):
    texts = {
        5: "x\n a\r\n\nb\nc\nd\ny",
        1: "a\nb\nc\nd",
        7: "a\nb\nz",
        8: "p\nq\np\nq\np\nq",
        9: None,
    }
    assert collect_by_doc_id(
        remove_repeated_runs(make_corpus_df(spark, texts)),
        "text",
        "n_lines",
        "n_removed",
        "removed_lines",
    ) == {
        1: ("a\nb\nc\nd", 4, 0, []),
        5: ("x\ny", 7, 5, [1, 2, 3, 4, 5]),
        7: ("a\nb\nz", 3, 0, []),
        8: ("p\nq", 6, 4, [2, 3, 4, 5]),
        9: (None, 0, 0, []),
    }


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_winnowing_finds_all_duplicate_spans(spark, min_lines):
    generator = Writer(min_lines)
    lines = ["", " ", "a", "b", "b ", "c", "d", "e"]
    short_texts = [
        "\n".join(generator.choices(lines, k=generator.randint(1, 14)))
        for _ in range(150)
    ]
    long_text = "\n".join(f"line {i % 25_000}" for i in range(40_000))
    texts = assign_random_ids([*EDGE_CASE_TEXTS, *short_texts, long_text])
    actual = collect_by_doc_id(
        remove_repeated_runs(make_corpus_df(spark, texts), min_lines), "text"
    )
    assert actual == plain.deduplicate_spans(texts, min_lines)


def test_deduplicates_short_spans_with_high_word_count_or_document_frequency(spark):
    eight_words = "a b c d e f g h"
    seven_words = "a b c d e f g"
    line_pair = "i j k l\n\nm n o p"
    texts = {
        1: eight_words,
        2: f" {eight_words}\r",
        3: seven_words,
        4: seven_words,
        5: f"{line_pair}\nown\n{line_pair}",
        6: "Yes\nno\nYes",
    }
    texts |= {doc_id: f"Share this\ntext {doc_id}\n}}" for doc_id in range(10, 20)}
    texts |= {doc_id: f"Yes\ntext {doc_id}" for doc_id in range(20, 28)}
    expected_changes = {2: "", 5: f"{line_pair}\nown"} | {
        doc_id: f"text {doc_id}\n}}" for doc_id in range(11, 20)
    }
    assert (
        collect_by_doc_id(remove_repeated_runs(make_corpus_df(spark, texts)), "text")
        == texts | expected_changes
    )


def test_mixed_length_span_deduplication_matches_brute_force_reference(spark):
    generator = Writer(4)
    lines = ["", "}", *[generator.text(generator.randint(1, 10)) for _ in range(150)]]
    zipf_weights = [1 / rank for rank in range(1, len(lines) + 1)]
    short_texts = [
        "\n".join(generator.choices(lines, zipf_weights, k=generator.randint(1, 9)))
        for _ in range(200)
    ]
    texts = assign_random_ids([*EDGE_CASE_TEXTS, *short_texts])
    actual = collect_by_doc_id(
        remove_repeated_runs(make_corpus_df(spark, texts)), "text"
    )
    assert (
        actual
        == plain.deduplicate_lines(texts, 3, 8, 10)
        != plain.deduplicate_spans(texts, 3)
    )
