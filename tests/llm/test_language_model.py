import math
from collections import Counter

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    Writer,
    collect_by_doc_id,
    make_corpus_df,
    assign_random_ids,
)
from tollhouse.llm import corpus_counts
from tollhouse.llm.count_encodings import LogFrequencyFilter
from tollhouse.llm.language_model import PRIOR, score_documents, train_model


def ngrams(text: str | None, order: int) -> list[tuple]:
    return plain.windows(
        [0] * (order - 1) + plain.words_of(text, lower_case=True) + [1], order
    )


def reference_scores(train_texts: list, text: str | None, order: int) -> tuple:
    """Return the token count, known token count, baseline and score, assuming no Bloom filter false positives."""
    counts = Counter(
        ngram
        for train_text in train_texts
        for length in range(1, order + 1)
        for ngram in ngrams(train_text, length)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_quantized_count(ngram: tuple) -> float:
        if ngram[-1] == 0:
            return len(train_texts)
        quantized = (
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2 if counts[ngram] else 0
        )
        return (
            quantized
            if len(ngram) == 1
            else min(
                quantized,
                get_quantized_count(ngram[1:]),
                get_quantized_count(ngram[:-1]),
            )
        )

    def estimate_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (get_quantized_count(ngram) + 0.1) / smoothed_total
        weight = get_quantized_count(ngram[:-1]) + PRIOR
        return (
            get_quantized_count(ngram) + weight * estimate_probability(ngram[1:])
        ) / (get_quantized_count(ngram[:-1]) + weight)

    token_counts = [counts[ngram] for ngram in ngrams(text, 1)]
    score = sum(
        math.log10(estimate_probability(ngram)) for ngram in ngrams(text, order)
    )
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts),
        score,
    )


def generate_phrases(generator: Writer, count: int) -> list[str]:
    phrase_pool = [Writer(seed).text(4) for seed in range(30)]
    return [
        " ".join(generator.choices(phrase_pool, k=generator.randint(3, 12)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("order", "max_broadcast_bytes"), [(2, 1 << 30), (3, 0)])
def test_scores_match_reference(spark, monkeypatch, order, max_broadcast_bytes):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 2000)
    generator = Writer(order)
    train_texts = [*EDGE_CASE_TEXTS, *generate_phrases(generator, 60)]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *generate_phrases(generator, 10),
            generator.text(30),
            train_texts[-1].upper(),
        ]
    )
    model = train_model(
        make_corpus_df(spark, assign_random_ids(train_texts)),
        order,
        LogFrequencyFilter(probes=40),
    )
    scored = score_documents(make_corpus_df(spark, texts), model, max_broadcast_bytes)
    actual = collect_by_doc_id(scored, "n_tokens", "n_known", "base_score", "score")
    assert actual == {
        doc_id: pytest.approx(reference_scores(train_texts, text, order))
        for doc_id, text in texts.items()
    }


def test_unseen_fluent_text_scores_above_shuffled_and_long_text_is_not_truncated(spark):
    generator = Writer(1)
    model = train_model(
        make_corpus_df(spark, assign_random_ids(generate_phrases(generator, 300)))
    )
    fluent_words = " ".join(generate_phrases(generator, 5)).split()
    texts = {
        1: " ".join(fluent_words),
        2: " ".join(generator.sample(fluent_words, len(fluent_words))),
        3: "word " * 1_000_000,
    }
    actual = collect_by_doc_id(
        score_documents(make_corpus_df(spark, texts), model),
        "score",
        "base_score",
        "n_tokens",
    )
    assert actual[1][1] == pytest.approx(actual[2][1])
    assert actual[1][0] > actual[1][1] > actual[2][0]
    assert actual[3][2] == 1_000_001


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scored = score_documents(
        make_corpus_df(spark, {1: "a b", 2: None}),
        train_model(make_corpus_df(spark, {})),
    )
    assert collect_by_doc_id(scored, "n_tokens", "n_known", "base_score", "score") == {
        1: (3, 0, 0, 0),
        2: (1, 0, 0, 0),
    }


def test_bloom_filter_error_is_one_sided_and_within_expected_rate():
    bloom_filter = LogFrequencyFilter()
    keys = np.arange(40_000, dtype=np.uint32)
    counts = np.repeat([1, 2, 3, 1000, 0], 8000)
    encoded = np.frombuffer(
        bloom_filter.encode(keys[counts > 0], counts[counts > 0]), np.uint8
    )
    estimates = bloom_filter.read(
        encoded, np.zeros(len(keys), int), np.full(len(keys), len(encoded)), keys
    )
    expected = np.repeat([1, 2.5, 2.5, 767.5, 0], 8000)
    assert (estimates >= expected).all() and (estimates > expected).mean() < 0.012
