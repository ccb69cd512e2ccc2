"""Binary encodings for the counts of hashed keys: exact counts and a log-frequency Bloom filter.

``encode`` serializes one shard from its sorted, distinct keys. ``read`` looks up counts in any number of
concatenated shards, given the byte offset and size of the shard that each key belongs to.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from tollhouse.llm.arrays import mix64, concat_ranges

# Each probe tests this many bits within one 64-bit word, so it needs only one memory access.
BITS_PER_PROBE = 4


@dataclass(frozen=True)
class ExactCounts:
    """Exact encoding as sorted (64-bit key, count) pairs, using 16 bytes per key."""

    key_type = np.uint64

    def encode(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        return np.column_stack([keys, counts.astype(np.uint64)]).tobytes()

    def read(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        # Shards are range-partitioned by key, so their concatenation is still sorted.
        pairs = data.view(np.uint64).reshape(-1, 2)
        if not len(pairs):
            return np.zeros(len(keys))
        candidates = pairs[np.searchsorted(pairs[:-1, 0], keys)]
        return np.where(candidates[:, 0] == keys, candidates[:, 1], 0).astype(float)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter that inserts each key once per level, up to its quantized count (Talbot and Osborne, 2007).

    A count's level is ``1 + floor(log(count, base))``, so most keys need one entry of about six bits per probe.
    A lookup tests successive levels until the first miss. It never underestimates the level, and overestimates
    it by one with a probability of about ``0.075 ** probes``.

    Attributes:
        base: Ratio between the counts of consecutive levels.
        probes: Number of filter words in which each entry sets bits.
    """

    base: int = 2
    probes: int = 2

    # With about a million keys per shard, 32-bit key collisions are far rarer than the filter's false positives.
    key_type = np.uint32

    def __post_init__(self) -> None:
        if self.base < 2 or self.probes < 1:
            raise ValueError("the base must be at least 2, and there must be a probe")

    @property
    def level_starts(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1."""
        return self.base ** np.arange(int(62 / math.log2(self.base)))

    def encode(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        levels = np.searchsorted(self.level_starts, counts, side="right")
        entries = _pack_key_levels(np.repeat(keys, levels), concat_ranges(1, levels))
        words = np.zeros(
            math.ceil(len(entries) * self.probes * BITS_PER_PROBE / math.log(2) / 64),
            np.uint64,
        )
        for word_indices, masks in self._probes(entries, len(words)):
            np.bitwise_or.at(words, word_indices, masks)
        return words.tobytes()

    def read(
        self, data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Estimate each key's count as the midpoint of its level's range, or 0 if the key is not found."""
        counts = np.zeros(len(keys))
        active_indices = np.flatnonzero(sizes)
        for level, min_count in enumerate(self.level_starts, 1):
            if not len(active_indices):
                break
            word_offsets = offsets[active_indices] >> 3
            all_set = np.ones(len(active_indices), bool)
            for word_indices, masks in self._probes(
                _pack_key_levels(keys[active_indices], level),
                sizes[active_indices] >> 3,
            ):
                all_set &= (
                    data.view(np.uint64).take(word_offsets + word_indices) & masks
                    == masks
                )
            active_indices = active_indices[all_set]
            counts[active_indices] = (min_count * (1 + self.base) - 1) / 2
        return counts

    def _probes(
        self, entries: np.ndarray, num_words: np.ndarray | int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each probe, yield every entry's word index in ``[0, num_words)`` and its bit mask for that word."""
        for _ in range(self.probes):
            entries = mix64(entries)
            masks = reduce(
                np.bitwise_or,
                (1 << (entries >> 6 * bit & 63) for bit in range(BITS_PER_PROBE)),
            )
            yield (entries >> 32).view(np.int64) * num_words >> 32, masks


def _pack_key_levels(keys: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
    return keys.astype(np.uint64) | np.asarray(levels, np.uint64) << 32


Encoding = ExactCounts | LogFrequencyFilter
