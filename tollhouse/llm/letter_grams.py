"""Executor-side steps of language identification: character n-gram feature extraction and linear SVMs."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tollhouse.llm.arrays import SLICE_BYTES, slices, text_sizes

FEATURE_BITS = 12
NUM_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 4
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Slope of the sigmoid that maps a margin to a confidence: a text exactly on the SVM margin scores 0.95.
CONFIDENCE_SLOPE = 3.0


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of feature vectors, one row per text.

    Features are the square roots of the relative frequencies of hashed letter n-grams. A text with no letters
    gets a zero vector.
    """
    for batch_slice in slices(text_sizes(texts) + NUM_FEATURES // 2, SLICE_BYTES):
        encoded = texts[batch_slice].cast(pa.large_binary()).fill_null(b"").to_pylist()
        counts = _ngram_counts(
            [f" {text.decode(errors='replace')} " for text in encoded]
        )
        yield np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _ngram_counts(texts: Sequence[str]) -> np.ndarray:
    """Count each text's hashed within-word n-grams, including the leading and trailing word boundaries."""
    joined = "".join(texts)
    row_offsets = np.repeat(
        NUM_FEATURES * np.arange(len(texts), dtype=np.uint32),
        [len(text) for text in texts],
    )
    counts = np.zeros(len(texts) * NUM_FEATURES, np.int64)
    for start in range(0, len(joined), SLICE_BYTES):
        offsets = row_offsets[start : start + SLICE_BYTES]
        letters = _letter_code_points(
            joined[start : start + len(offsets) + MAX_NGRAM_LENGTH].ljust(
                len(offsets) + MAX_NGRAM_LENGTH
            )
        )
        shifted = [
            letters[shift : shift + len(offsets)] for shift in range(MAX_NGRAM_LENGTH)
        ]
        hashes = np.ones(len(offsets), np.uint32)
        in_word = shifted[0] != 0
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (hashes ^ shifted[shift]) * HASH_MULTIPLIER
            in_word = (
                in_word | (shifted[shift] != 0)
                if shift < 2
                else in_word & (shifted[shift - 1] != 0)
            )
            counts += np.bincount(
                (offsets + (hashes >> (32 - FEATURE_BITS)))[in_word],
                minlength=len(counts),
            )
    return counts.reshape(-1, NUM_FEATURES).astype(np.float32)


def _letter_code_points(text: str) -> np.ndarray:
    """Return the lowercase code point of each letter, and 0 for every other character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    return lookup.take(code_points)


def fit_linear_svm(
    rows: np.ndarray, labels: np.ndarray, cost: float = 10.0, max_epochs: int = 50
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Returns the weights followed by the bias.
    """
    signed_rows = np.column_stack([rows, np.ones(len(rows), np.float32)]) * labels[
        :, None
    ].astype(np.float32)
    ridge = 0.5 / cost
    hessian_diag = np.einsum("ij,ij->i", signed_rows, signed_rows) + ridge
    weights = np.zeros(signed_rows.shape[1], np.float32)
    duals = np.zeros(len(rows), np.float32)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            step = max(
                (1 - signed_rows[i] @ weights - ridge * duals[i]) / hessian_diag[i],
                -duals[i],
            )
            if step:
                duals[i] += step
                weights += step * signed_rows[i]
                max_step = max(max_step, abs(step))
        if max_step < 0.005:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one linear SVM for each pair of classes in ``names``.

    ``machines`` holds the SVM coefficients in ``combinations`` order. A positive margin votes for the first class
    of the pair.
    """

    names: tuple[str, ...]
    machines: np.ndarray

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its confidence.

        The confidence is derived from the class's smallest pairwise margin and also breaks ties.
        """
        margins = rows @ self.machines[:, :-1].T + self.machines[:, -1]
        votes = np.zeros((len(self.names), len(rows)))
        min_margins = np.full((len(self.names), len(rows)), np.inf)
        for pair, margin in zip(
            combinations(range(len(self.names)), 2), margins.T, strict=True
        ):
            for class_index, class_margin in zip(pair, (margin, -margin), strict=True):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        confidence = (1 + np.tanh(CONFIDENCE_SLOPE * min_margins / 2)) / 2
        predictions = np.argmax(votes + confidence, axis=0)
        return (
            np.array(self.names, object)[predictions],
            confidence[predictions, np.arange(len(rows))],
        )
