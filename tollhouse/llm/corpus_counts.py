"""Count hashed keys, such as n-grams, across a corpus and look up those counts for each document.

Counts are partitioned by hash range into shards of bounded size, so the number of shards grows with the corpus.
Texts are processed in bundles of a few megabytes. Keys are deduplicated within each bundle before the shuffle,
so frequent keys do not cause skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, octet_length

from tollhouse.llm.arrays import sizes_to_offsets, pack, run_offsets, unpack
from tollhouse.llm.corpus import limit_arrow_batch_size, hash_bucket
from tollhouse.llm.count_encodings import Encoding
from tollhouse.sources.scratch import materialize

BATCH_MEGABYTES = 3
KEYS_PER_SHARD = 1 << 20
MIN_SHARDS = 512
MAX_BROADCAST_BYTES = 128 << 20
# Counts are collected and broadcast in blocks of about this size, one block at a time.
BLOCK_BYTES = 12 << 20

# Maps texts to their 64-bit keys (one column per token) and the column offsets of each text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Maps the counts of those keys and the same offsets to output columns with one value per text.
Summarizer = Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]
Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class CorpusCounts:
    """A materialized ``table`` of shards, with its ``distinct`` key count, ``total`` count and ``size`` in bytes."""

    keys_of: KeyExtractor
    encoding: Encoding
    shards: int
    table: DataFrame
    distinct: int
    total: int
    size: int

    def summarise(
        self,
        texts: DataFrame,
        summarizer: Summarizer,
        columns: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Return each document's ``doc_id`` and the ``columns`` that ``summarizer`` computes from its key counts.

        Counts within ``max_broadcast_bytes`` are broadcast, which avoids shuffling the text. Otherwise keys are
        shuffled to their shards and the counts are shuffled back. Both strategies give the same result, which is
        materialized so that the counts can be released.
        """
        schema = f"doc_id long, {columns}"
        if self.size > max_broadcast_bytes:
            return materialize(self._by_shuffle(texts, summarizer, schema))
        shards_per_block = max(
            self.shards * BLOCK_BYTES // max(self.size, BLOCK_BYTES), 1
        )
        blocks = [
            self._broadcast(range(start, start + shards_per_block))
            for start in range(0, self.shards, shards_per_block)
        ]
        look_up = partial(
            _look_up_counts,
            self.keys_of,
            self.encoding,
            self.shards,
            blocks,
            summarizer,
        )
        with limit_arrow_batch_size(texts.sparkSession, BATCH_MEGABYTES):
            summaries = materialize(texts.mapInArrow(look_up, schema))
        for block in blocks:
            block.destroy()
        return summaries

    def _broadcast(self, shards: range) -> Broadcast:
        """Broadcast consecutive shards as a tuple of (shard range, concatenated data, byte offsets)."""
        shard_rows = self.table.filter(col("shard").between(shards[0], shards[-1]))
        data_by_shard = dict(shard_rows.select("shard", "data").collect())
        buffers = [data_by_shard.get(shard, b"") for shard in shards]
        block = (
            shards,
            np.frombuffer(b"".join(buffers), np.uint8),
            sizes_to_offsets(np.array(list(map(len, buffers)))),
        )
        return self.table.sparkSession.sparkContext.broadcast(block)

    def _by_shuffle(
        self, texts: DataFrame, summarizer: Summarizer, schema: str
    ) -> DataFrame:
        extract_keys = self.keys_of
        encoding = self.encoding
        shards = self.shards
        num_bundles = math.ceil(text_volume(texts)[1] / (BATCH_MEGABYTES << 20)) or 1
        bundled_texts = texts.withColumn(
            "bundle", hash_bucket(num_bundles, "doc_id")
        ).groupBy("bundle")

        def build_requests(bundle: pa.Table) -> pa.Table:
            keys, _ = np.unique(extract_keys(bundle["text"])[0], return_counts=True)
            request_columns, offsets = _partition_by_shard(keys, encoding, shards)
            return pa.table(
                {"bundle": pa.repeat(bundle["bundle"][0], len(offsets) - 1)}
                | request_columns
            )

        def summarize_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            counts, _ = unpack(responses.sort_by("shard")["counts"], np.float64)
            return pa.table(
                _summarize_batch(extract_keys, summarizer, bundle, lambda _: counts)
            )

        requests = bundled_texts.applyInArrow(
            build_requests, "bundle long, shard long, keys binary"
        )
        combined = requests.unionByName(
            self.table.select("shard", "data"), allowMissingColumns=True
        )
        sorted_rows = combined.repartition("shard").sortWithinPartitions(
            "shard", asc_nulls_first("bundle")
        )
        responses = sorted_rows.mapInArrow(
            partial(_serve_count_requests, encoding),
            "bundle long, shard long, counts binary",
        )
        return bundled_texts.cogroup(responses.groupBy("bundle")).applyInArrow(
            summarize_bundle, schema
        )


def text_volume(texts: DataFrame) -> tuple[int, int]:
    """Return the number of texts and their total size in bytes, counting one extra byte per text."""
    num_texts, num_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    return num_texts, num_texts + (num_bytes or 0)


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, encoding: Encoding, expected_keys: int
) -> CorpusCounts:
    """Count keys across all texts. ``expected_keys`` includes duplicates and only determines the shard count."""
    shards = max(math.ceil(expected_keys / KEYS_PER_SHARD), MIN_SHARDS)

    def merge_counts(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, encoding.key_type)
        counts = np.empty(0, np.int64)
        for batch in batches:
            keys, inverse = np.unique(
                np.append(keys, unpack(batch["keys"], keys.dtype)[0]),
                return_inverse=True,
            )
            counts = np.bincount(
                inverse, np.append(counts, unpack(batch["counts"], np.uint32)[0])
            ).astype(np.int64)
        stats = {"distinct": len(keys), "total": counts.sum()}
        row = {
            "shard": group_key[0].as_py(),
            "data": encoding.encode(keys, counts),
        } | stats
        yield pa.RecordBatch.from_pylist([row])

    partial_counts = texts.mapInArrow(
        partial(_count_batch_keys, extract_keys, encoding, shards),
        "shard long, keys binary, counts binary",
    )
    merged = partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "shard long, data binary, distinct long, total long"
    )
    with limit_arrow_batch_size(texts.sparkSession, BATCH_MEGABYTES):
        table = materialize(merged)
    totals = table.agg(
        F.sum("distinct"), F.sum("total"), F.sum(octet_length("data"))
    ).first()
    return CorpusCounts(
        extract_keys, encoding, shards, table, *[value or 0 for value in totals]
    )


def _get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> 32).view(np.int64) * shards >> 32


def _partition_by_shard(
    keys: np.ndarray, encoding: Encoding, shards: int
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Pack sorted keys into one row per non-empty shard, returning the columns and the row offsets into ``keys``."""
    shard_ids = _get_shard_ids(keys, shards)
    offsets = run_offsets(shard_ids)
    return {
        "shard": pa.array(shard_ids[offsets[:-1]]),
        "keys": pack(keys.astype(encoding.key_type), offsets),
    }, offsets


def _count_batch_keys(
    extract_keys: KeyExtractor, encoding: Encoding, shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for bundle in batches:
        keys, counts = np.unique(extract_keys(bundle["text"])[0], return_counts=True)
        shard_columns, offsets = _partition_by_shard(keys, encoding, shards)
        yield pa.record_batch(
            shard_columns | {"counts": pack(counts.astype(np.uint32), offsets)}
        )


def _summarize_batch(
    extract_keys: KeyExtractor,
    summarizer: Summarizer,
    bundle: pa.Table | pa.RecordBatch,
    get_counts: Callable[[np.ndarray], np.ndarray],
) -> dict:
    keys, offsets = extract_keys(bundle["text"])
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return {"doc_id": bundle["doc_id"]} | summarizer(
        get_counts(unique_keys)[inverse].reshape(keys.shape), offsets
    )


def _look_up_counts(
    extract_keys: KeyExtractor,
    encoding: Encoding,
    shards: int,
    blocks: list[Broadcast],
    summarizer: Summarizer,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    def get_counts(keys: np.ndarray) -> np.ndarray:
        shard_ids = _get_shard_ids(keys, shards)
        counts = []
        for shard_range, data, offsets in (block.value for block in blocks):
            key_slice = slice(
                *np.searchsorted(shard_ids, [shard_range.start, shard_range.stop])
            )
            shard_indices = shard_ids[key_slice] - shard_range.start
            block_keys = keys[key_slice].astype(encoding.key_type)
            counts.append(
                encoding.read(
                    data,
                    offsets[shard_indices],
                    np.diff(offsets)[shard_indices],
                    block_keys,
                )
            )
        return np.concatenate(counts)

    for bundle in batches:
        yield pa.record_batch(
            _summarize_batch(extract_keys, summarizer, bundle, get_counts)
        )


def _serve_count_requests(
    encoding: Encoding, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Look up requested counts batch by batch. A shard's data row must precede its requests; empty shards have none."""
    current_shard, data = None, np.empty(0, np.uint8)
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy())):
            rows = batch[start:end]
            if rows["shard"][0].as_py() != current_shard:
                current_shard = rows["shard"][0].as_py()
                data = unpack(rows["data"][:1])[0].copy()
            requests = rows.filter(rows["bundle"].is_valid())
            keys, offsets = unpack(requests["keys"], encoding.key_type)
            counts = encoding.read(
                data, np.zeros(len(keys), np.int64), np.full(len(keys), len(data)), keys
            )
            yield requests.select(["bundle", "shard"]).append_column(
                "counts", pack(counts, offsets)
            )
