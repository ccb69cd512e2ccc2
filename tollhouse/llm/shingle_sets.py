"""Executor-side steps of the similarity join: computing MinHash signatures and comparing shingle sets.

A *tile* is a bounded-size group whose members are compared pairwise. Shingles are 64-bit hashes.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from tollhouse.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    sizes_to_offsets,
    mix64,
    parent_indices,
    pack,
    concat_ranges,
    run_offsets,
    slices,
    rebatch_by_size,
    text_sizes,
    unpack,
    rebatch_by_group,
)
from tollhouse.llm.words import ngram_hashes, split_words, word_hashes

# Number of two-byte MinHash values in a signature.
SIGNATURE_LENGTH = 128
SHINGLES_PER_PRODUCT = 4096

Batches = Iterable[pa.RecordBatch]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles and the per-text offsets.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = split_words(texts)
    padded = np.insert(
        word_hashes(words, lower_case=True), np.repeat(words.bounds[1:], width - 1), 0
    )
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = ngram_hashes(padded, width)[
        concat_ranges(words.bounds[:-1] + (width - 1) * np.arange(len(texts)), sizes)
    ]

    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first)[offsets]


def sketch(width: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, a digest for detecting identical sets, and its MinHash signature."""
    permutations = (
        mix64(
            GOLDEN_GAMMA * np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    for batch in rebatch_by_size(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        sizes, hashes32 = np.diff(offsets), shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        minima = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * permutation, starts)
                for permutation in permutations
            ]
        )
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets)
        ]
        signatures = pack(
            minima.astype(np.uint16).ravel(),
            SIGNATURE_LENGTH * sizes_to_offsets(sizes > 0),
        )
        yield pa.record_batch(
            [batch["doc_id"], sizes, digests, signatures],
            ["doc_id", "n_shingles", "digest", "tokens"],
        )


def likeliest_partners(
    min_agreement: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Pair each tile member with its best signature match among smaller ids, if that reaches ``min_agreement``."""
    for batch in rebatch_by_group(batches, "tile"):
        partner, best_agreement = np.zeros((2, len(batch)), np.int64)
        for left, right, agreement in _candidate_pairs(
            batch, batch["doc_id"].to_numpy(), min_agreement
        ):
            is_best = agreement >= best_agreement[right]
            partner[right[is_best]], best_agreement[right[is_best]] = (
                left[is_best],
                agreement[is_best],
            )
        ids = batch["doc_id"]
        pairs = pa.record_batch(
            {"doc_id": ids, "partner": ids.take(partner), "agreement": best_agreement}
        )
        yield pairs.filter(best_agreement > 0)


def possibly_linked(min_agreement: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield tile members that share at least ``min_agreement`` MinHash values with a member of another component."""
    for batch in rebatch_by_group(batches, "tile"):
        is_candidate = np.zeros(len(batch), bool)
        for left, right, _ in _candidate_pairs(
            batch, batch["component"].to_numpy(), min_agreement
        ):
            is_candidate[left] = is_candidate[right] = True
        yield batch.select(["tile", "doc_id", "component"]).filter(is_candidate)


def confirmed_links(
    width: int, threshold: Fraction, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Link components whose tile members reach the exact Jaccard threshold, with at most one link per member."""
    for batch in rebatch_by_group(batches, "tile"):
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        components = batch["component"].to_numpy()
        roots = np.arange(len(batch))
        for chunk in slices(
            np.add.reduceat(text_sizes(batch["text"]), tile_offsets[:-1]), SLICE_BYTES
        ):
            first_row = tile_offsets[chunk.start]
            shingles, offsets = shingle_sets(
                batch["text"][first_row : tile_offsets[chunk.stop]], width
            )
            for start, end in pairwise(tile_offsets[chunk.start : chunk.stop + 1]):
                set_offsets = offsets[start - first_row : end - first_row + 1]
                adjacency = _adjacency_matrix(
                    shingles[set_offsets[0] : set_offsets[-1]],
                    np.diff(set_offsets),
                    threshold,
                )
                roots[start:end] = start + _component_roots(adjacency)
        links = pa.record_batch([components, components[roots]], ["doc_id", "other_id"])
        yield links.filter(components != components[roots])


def _candidate_pairs(
    batch: pa.RecordBatch, labels: np.ndarray, min_agreement: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row pairs in the same tile with different labels and at least ``min_agreement`` equal MinHash values.

    The comparison is vectorized across all tiles, one row distance at a time.
    """
    tile = batch["tile"].to_numpy()
    signatures = unpack(batch["tokens"], np.uint16)[0].reshape(-1, SIGNATURE_LENGTH)
    right = np.arange(len(batch))
    for distance in count(1):
        right = right[right >= distance]
        right = right[tile[right - distance] == tile[right]]
        if not len(right):
            return
        rows = right[labels[right - distance] != labels[right]]
        agreement = np.count_nonzero(
            signatures[rows - distance] == signatures[rows], axis=1
        )
        is_candidate = agreement >= min_agreement
        yield rows[is_candidate] - distance, rows[is_candidate], agreement[is_candidate]


def _adjacency_matrix(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Flag the pairs of sets that reach the Jaccard threshold, counting intersections by incidence matrix products."""
    order = np.argsort(shingles, kind="stable")
    doc_freq = np.diff(run_offsets(shingles[order]))
    rows = parent_indices(sizes)[order][np.repeat(doc_freq > 1, doc_freq)]
    columns = parent_indices(doc_freq[doc_freq > 1])
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise(run_offsets(columns // SHINGLES_PER_PRODUCT)):
        incidence = np.zeros(
            (len(sizes), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return threshold.denominator * intersections >= threshold.numerator * (
        np.add.outer(sizes, sizes) - intersections
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
