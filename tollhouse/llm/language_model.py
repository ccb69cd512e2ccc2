"""Score texts with an n-gram language model whose counts are quantized in a log-frequency Bloom filter.

Every n-gram in the training texts is counted and takes about 12 bits in the filter. Texts are tokenized into
words, with ASCII letters lowercased, followed by one end token. Each order is interpolated with the next lower one::

    p(word | context) = (count(context, word) + weight * p(word | shorter context)) / (count(context) + weight)
    weight = count(context) + PRIOR

Unigrams use additive smoothing with ``PSEUDOCOUNT``. Each n-gram count is capped at the counts of its prefix and
suffix, which removes most Bloom filter false positives. A unigram model with exact counts serves as a baseline.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tollhouse.llm.arrays import GOLDEN_GAMMA, mix64
from tollhouse.llm.corpus import documents
from tollhouse.llm.corpus_counts import (
    MAX_BROADCAST_BYTES,
    CorpusCounts,
    count_keys,
    text_volume,
)
from tollhouse.llm.count_encodings import ExactCounts, LogFrequencyFilter
from tollhouse.llm.words import split_words, word_hashes

PSEUDOCOUNT = 0.1
PRIOR = 100.0
BYTES_PER_TOKEN = 5
# Sentinel hashes for the start and end tokens.
START, END = mix64(np.array([1, 2], np.uint64))


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to smoothed log probabilities using training corpus statistics. Runs on the executors."""

    texts: int
    tokens: int
    vocabulary: int

    def baseline(
        self, counts: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        num_known = np.add.reduceat(counts[0] > 0, offsets[:-1], dtype=np.int64)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": num_known,
            "base_score": self.score(counts, offsets)["score"],
        }

    def score(self, counts: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return each text's log10 probability.

        ``counts`` has one row per order and one column per token, holding the count of the n-gram ending there.
        """
        capped_counts = counts[0]
        probability = (capped_counts + PSEUDOCOUNT) / (
            self.tokens + PSEUDOCOUNT * (self.vocabulary + 1)
        )
        for ngram_counts in counts[1:]:
            context_counts = np.roll(capped_counts, 1)
            context_counts[offsets[:-1]] = self.texts
            capped_counts = np.minimum(
                ngram_counts, np.minimum(context_counts, capped_counts)
            )
            probability = (capped_counts + (context_counts + PRIOR) * probability) / (
                2 * context_counts + PRIOR
            )
        return {
            "score": np.add.reduceat(np.log10(np.minimum(probability, 1)), offsets[:-1])
        }


@dataclass(frozen=True)
class LanguageModel:
    ngrams: CorpusCounts
    words: CorpusCounts
    smoothing: Smoothing


def train_model(
    docs: DataFrame,
    order: int = 2,
    bloom_filter: LogFrequencyFilter = LogFrequencyFilter(),
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order``. Nothing is pruned, so the filter grows with the corpus."""
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = documents(docs.select("doc_id", "text")).select("text")
    num_texts, num_bytes = text_volume(texts)
    word_counts = count_keys(
        texts, partial(ngram_keys, 1), ExactCounts(), num_bytes // BYTES_PER_TOKEN
    )
    ngram_counts = count_keys(
        texts, partial(ngram_keys, order), bloom_filter, order * word_counts.total
    )
    return LanguageModel(
        ngram_counts,
        word_counts,
        Smoothing(num_texts, word_counts.total, word_counts.distinct),
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's log10 probability as ``score``, its per-token ``perplexity`` and baseline metrics.

    The baseline metrics are ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``. A null or empty
    text is scored as a single end token. A model trained on an empty corpus gives every token probability 1.

    The filter is broadcast if it fits in ``max_broadcast_bytes``; otherwise lookups are shuffled to its shards.
    Rows with null IDs are dropped, rows are deduplicated by ID, and extra columns are ignored. Empty input
    returns no rows.
    """
    texts = documents(docs.select(col("doc_id").cast("long"), "text"))
    smoothing = model.smoothing
    baseline_columns = "n_tokens long, n_known long, base_score double"
    baseline = model.words.summarise(
        texts, smoothing.baseline, baseline_columns, max_broadcast_bytes
    )
    scores = model.ngrams.summarise(
        texts, smoothing.score, "score double", max_broadcast_bytes
    )
    return baseline.join(scores, "doc_id").withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def ngram_keys(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams ending at each token (one row per order) and each text's token offsets."""
    words = split_words(texts)
    tokens = np.insert(word_hashes(words, lower_case=True), words.bounds[1:], END)
    offsets = words.bounds + np.arange(len(words.bounds))
    keys = [tokens]
    for length in range(2, order + 1):
        context = np.roll(keys[-1], 1)
        context[offsets[:-1]] = START ^ np.uint64(length)
        keys.append(mix64(context * GOLDEN_GAMMA + tokens))
    return np.stack(keys), offsets
