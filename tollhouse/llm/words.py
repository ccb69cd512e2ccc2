"""Vectorized tokenization and word hashing for text batches, without allocating a Python object per word.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tollhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    unpack,
)


class WordOffsets(NamedTuple):
    """Word offsets into the UTF-8 buffer of a batch of texts."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> WordOffsets:
    data, text_bounds = unpack(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordOffsets(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def word_hashes(words: WordOffsets, lower_case: bool = False) -> np.ndarray:
    """Compute a 64-bit hash of each word in 8-byte chunks. ``lower_case`` lowercases ASCII letters only."""
    data = np.concatenate([words.data, np.zeros(8, np.uint8)])
    if lower_case:
        data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    uint64_view = np.ndarray(len(words.data), "<u8", data, strides=(1,))

    chunk_counts = (words.ends - words.starts + 7) >> 3
    chunk_starts = np.repeat(words.starts, chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    remaining_bytes = (np.repeat(words.ends, chunk_counts) - chunk_starts).astype(
        np.uint64
    )
    chunk_values = uint64_view[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.cumsum(mix64(chunk_values + remaining_bytes * GOLDEN_GAMMA))
    return np.diff(
        prefix_sums[sizes_to_offsets(chunk_counts)[1:] - 1], prepend=np.uint64(0)
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each complete sliding window of ``ngram_size`` words."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + num_ngrams]
    return mix64(ngrams)
