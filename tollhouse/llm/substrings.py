"""Substring deduplication using winnowing and seed-and-extend matching.

Every window of ``min_words`` words selects its n-gram with the smallest hash as its anchor, so identical windows
are guaranteed to share one, and only about one position in fourteen is an anchor. Anchors are the join key
between documents. A *seed* is an occurrence of a shared anchor, shuffled with the context words on both sides
(``flanks``). All seeds of an anchor are extended together: two of them match if and only if their common left
and right context completes a window. A passage with n copies therefore produces n rows rather than n squared,
without missing any pairwise match. Overlapping matches are then merged into maximal repeats.

Anchors and their context words are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from tollhouse.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    parent_indices,
    pack,
    concat_ranges,
    run_offsets,
    rebatch_by_size,
    unpack,
    rebatch_by_group,
)
from tollhouse.llm.corpus import hash_bucket, documents
from tollhouse.llm.words import WordOffsets, ngram_hashes, split_words, word_hashes
from tollhouse.sources.scratch import materialize

# An anchor with more seeds than this is salted into several parts to limit skew.
SEEDS_PER_PART = 256
POSITION_MASK = np.uint64(0xFFFFFFFF)

RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"

Batches = Iterable[pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 8
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and repeats are detected on the original input.
    Words are compared verbatim, ignoring the whitespace between them. ``anchor_words`` only affects performance.

    Returns each document's ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed``, and the removed ``spans`` (start, end) as zero-based word offsets with exclusive ends. Null text
    has no words and stays null. Rows with a null id are dropped, rows are deduplicated by id, other columns are
    ignored, and empty input returns no rows.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("windows and anchors must have at least one word")
    winnowing = Winnowing(min_words, min(anchor_words, min_words))
    # Both joins with the texts are in one query plan, so Spark shuffles the texts once and reuses the exchange.
    texts = documents(docs.select(col("doc_id").cast("long"), "text"))

    anchors = texts.mapInArrow(
        winnowing.anchors, "doc_id long, number int, anchor long"
    )
    anchor_counts = anchors.groupBy("anchor").count().filter("count > 1")
    n_parts = ceil(col("count") / greatest(sqrt("count"), lit(SEEDS_PER_PART)))
    shared_anchors = anchors.join(
        materialize(anchor_counts.select("anchor", n_parts.alias("parts"))), "anchor"
    )
    anchors_by_doc = shared_anchors.groupBy("doc_id").agg(
        collect_list(struct("number", "parts")).alias("wanted")
    )

    seed_schema = (
        "doc_id long, start long, anchor long, parts long, behind long, flanks binary"
    )
    seeds = texts.join(anchors_by_doc, "doc_id").mapInArrow(
        winnowing.seeds, seed_schema
    )
    salted_key = col("anchor").bitwiseXOR(hash_bucket(col("parts"), "doc_id", "start"))
    grouped = (
        seeds.repartition(salted_key)
        .withColumn("group", salted_key)
        .sortWithinPartitions("group", "doc_id", "start")
    )
    matches = _match_across_parts(
        grouped.mapInArrow(
            winnowing.extend, "doc_id long, start long, end long, open_window long"
        )
    )

    repeats = matches.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("matches")
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove_spans, RESULT_SCHEMA
    )


def _match_across_parts(matches: DataFrame) -> DataFrame:
    """Keep confirmed matches, plus candidate windows (``open_window``) that also occur in another part of their anchor.

    An anchor with n seeds has at most ceil(sqrt(n)) parts, which also bounds the number of rows per window.
    """
    by_window_hash = Window.partitionBy(
        coalesce("open_window", xxhash64("doc_id", "start"))
    )
    return matches.withColumn("parts", count("*").over(by_window_hash)).filter(
        "open_window IS NULL OR parts > 1"
    )


class Anchors(NamedTuple):
    """The anchors in a batch of texts, each with the consecutive windows that select it. Positions are word offsets."""

    hashes: np.ndarray
    positions: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Winnowing:
    """Executor-side steps of substring deduplication: anchor selection, seeding and extension."""

    window_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The number of words needed to extend an anchor to a full window."""
        return self.window_words - self.anchor_words

    def anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"])
            anchors = self._winnow(words, word_hashes(words))
            counts = np.diff(anchors.bounds)
            columns = [
                batch["doc_id"].take(parent_indices(counts)),
                concat_ranges(0, counts).astype(np.int32),
                anchors.hashes,
            ]
            yield pa.record_batch(columns, ["doc_id", "number", "anchor"])

    def seeds(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the anchors in ``wanted`` with the context their windows cover; ``behind`` is the left context size."""
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"])
            hashes = word_hashes(words)
            anchors = self._winnow(words, hashes)
            doc_idx = batch["wanted"].value_parent_indices().to_numpy()
            shared_anchors = batch["wanted"].flatten()
            anchor_idx = (
                anchors.bounds[doc_idx] + shared_anchors.field("number").to_numpy()
            )

            first_window = anchors.first_window[anchor_idx]
            positions = anchors.positions[anchor_idx]
            sizes = anchors.windows[anchor_idx] - 1 + self.reach
            context_idx = concat_ranges(first_window, sizes)
            context_idx += self.anchor_words * (
                context_idx >= np.repeat(positions, sizes)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": first_window - words.bounds[doc_idx],
                    "anchor": anchors.hashes[anchor_idx],
                    "parts": shared_anchors.field("parts"),
                    "behind": positions - first_window,
                    "flanks": pack(hashes[context_idx], sizes_to_offsets(sizes)),
                }
            )

    def extend(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the spans where a seed matches another seed for at least one full window.

        Each part of a salted anchor also emits its distinct windows as candidates for matching across parts.
        """
        for batch in rebatch_by_group(batches, "group"):
            seed_idx, shift, hashes = self._extensions(batch)
            start = batch["start"].to_numpy()[seed_idx] + shift
            _, unique_idx, inverse, counts = np.unique(
                hashes, return_index=True, return_inverse=True, return_counts=True
            )
            first, last = _true_runs(counts[inverse] > 1, run_offsets(seed_idx))
            candidate_idx = unique_idx[
                batch["parts"].to_numpy()[seed_idx[unique_idx]] > 1
            ]
            open_window = pa.concat_arrays(
                [pa.nulls(len(first), pa.int64()), pa.array(hashes[candidate_idx])]
            )
            first = np.concatenate([first, candidate_idx])
            last = np.concatenate([last, candidate_idx])
            columns = [
                batch["doc_id"].take(seed_idx[first]),
                start[first],
                start[last] + self.window_words,
                open_window,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "end", "open_window"])

    def _extensions(
        self, seeds: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the seed index, offset within the context, and hash of every window that a seed extends to."""
        context, offsets = unpack(seeds["flanks"], np.uint64)
        sizes = np.diff(offsets)
        distance_from_anchor = concat_ranges(-seeds["behind"].to_numpy(), sizes).view(
            np.uint64
        )
        prefix_sums = np.insert(
            np.cumsum(mix64(context + distance_from_anchor * GOLDEN_GAMMA)), 0, 0
        ).view(np.int64)
        seed_idx = parent_indices(sizes - self.reach + 1)
        shift = concat_ranges(0, sizes - self.reach + 1)
        start = offsets[seed_idx] + shift
        return (
            seed_idx,
            shift,
            seeds["anchor"].to_numpy()[seed_idx]
            + prefix_sums[start + self.reach]
            - prefix_sums[start],
        )

    def _winnow(self, words: WordOffsets, hashes: np.ndarray) -> Anchors:
        ngrams = ngram_hashes(hashes, self.anchor_words)
        # Pack the position into the low bits so that each minimum carries its index and ties go to the leftmost n-gram.
        minima = (ngrams & ~POSITION_MASK) | np.arange(len(ngrams), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step

        windows = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.window_words + 1, 0)
        )
        selected = (minima[windows] & POSITION_MASK).astype(np.int64)
        runs = run_offsets(selected)
        positions = selected[runs[:-1]]
        offsets = np.searchsorted(positions, words.bounds)
        return Anchors(
            ngrams[positions].view(np.int64),
            positions,
            windows[runs[:-1]],
            np.diff(runs),
            offsets,
        )


def _true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values, splitting runs at the given boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge each document's matches into maximal spans and remove them along with their trailing whitespace."""
    for batch in rebatch_by_size(batches):
        words = split_words(batch["text"])
        offsets = words.bounds[batch["matches"].value_parent_indices()]
        matches = batch["matches"].flatten()
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(coverage_deltas, offsets + matches.field("start").to_numpy(), 1)
        np.add.at(coverage_deltas, offsets + matches.field("end").to_numpy(), -1)
        first, last = _true_runs(np.cumsum(coverage_deltas[:-1]) > 0, words.bounds)
        span_offsets = np.searchsorted(first, words.bounds)
        doc_idx = parent_indices(np.diff(span_offsets))

        byte_start = words.starts[first]
        byte_end = np.minimum(
            np.append(words.starts, len(words.data))[last + 1],
            words.text_bounds[doc_idx + 1],
        )
        remaining = np.delete(
            words.data, concat_ranges(byte_start, byte_end - byte_start)
        )
        texts = pack(
            remaining,
            words.text_bounds - sizes_to_offsets(byte_end - byte_start)[span_offsets],
        ).view(pa.string())
        spans = pa.StructArray.from_arrays(
            [first - words.bounds[doc_idx], last + 1 - words.bounds[doc_idx]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.if_else(batch["text"].is_valid(), texts, None),
                "n_words": words.counts,
                "n_removed": np.diff(sizes_to_offsets(last + 1 - first)[span_offsets]),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            }
        )
