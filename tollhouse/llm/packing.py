"""Pack tokenized documents into training sequences using shortest-pack-first histogram packing.

The packing plan is built only from the histogram of piece lengths (Krell, Kosec, Perez and Fitzgibbon, 2021), so
its size depends on the sequence length rather than the corpus size. Pieces are ranked within each length, and
a piece's length and rank determine its placement in the plan.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tollhouse.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    unpack,
)
from tollhouse.llm.corpus import limit_arrow_batch_size, documents
from tollhouse.llm.tokens import Encoder
from tollhouse.operators.ranking import number_rows
from tollhouse.sources.scratch import materialize

# Larger batches contain more repeated words, and each distinct word is encoded only once.
BATCH_MEGABYTES = 16

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_COLUMNS = [
    "length",
    "repeats",
    "first_rank",
    "last_rank",
    "first_sequence",
    "first_offset",
]


class Pattern(NamedTuple):
    """A sequence layout, as runs of (length, repeats), and the number of sequences that use it."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, num_sequences: int) -> "Pattern":
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), num_sequences)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize the documents and assign every piece to a sequence of at most ``capacity`` tokens.

    ``end_id`` is appended to each document's token ids, so null or empty text yields only that id. Documents are
    split only if they exceed ``capacity``, into full sequences plus a remainder. The tokenizer file is read on the
    driver. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty
    input produces empty output.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``, ``token_ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset``. The last two are zero-based and leave no gaps.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    tokenize_fn = partial(
        _tokenize_into_pieces,
        spark.sparkContext.broadcast(tokenizer_json),
        end_id,
        capacity,
        id_dtype,
    )
    texts = documents(docs.select(col("doc_id").cast("long"), "text"))
    with limit_arrow_batch_size(spark, BATCH_MEGABYTES):
        pieces = materialize(texts.mapInArrow(tokenize_fn, PIECE_SCHEMA))

    histogram = dict(pieces.groupBy("length").count().collect())
    placements = spark.createDataFrame(
        _build_placements(plan_patterns(histogram, capacity))
    )
    ranked = number_rows(
        pieces.select("doc_id", "start", "length"),
        ["length"],
        ["doc_id", "start"],
        "rank",
    )
    assignments = ranked.join(broadcast(placements), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    assignments = assignments.selectExpr(
        "doc_id",
        "start",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )
    return pieces.join(assignments, ["doc_id", "start"]).select(
        "doc_id",
        "start",
        "length",
        _unpack_token_ids("ids", id_dtype).alias("token_ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` padded to ``capacity`` and the piece ``lengths`` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    padding = array_repeat(lit(pad_id), (capacity - col("used")).cast("int"))
    token_ids = concat(flatten("pieces.token_ids"), padding)
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest existing packs, opening new packs when none has room.

    Identical packs are updated together as one pattern, and each length adds at most two patterns.
    """
    pattern_heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if pattern_heap and pattern_heap[0].used + length <= capacity:
                pattern, repeats = heapq.heappop(pattern_heap), 1
            else:
                repeats = min(capacity // length, remaining)
                pattern = Pattern(0, (), remaining // repeats)
            num_extended = min(pattern.sequences, remaining)
            heapq.heappush(
                pattern_heap, pattern.extended(length, repeats, num_extended)
            )
            if num_extended < pattern.sequences:
                heapq.heappush(
                    pattern_heap,
                    pattern._replace(sequences=pattern.sequences - num_extended),
                )
            remaining -= num_extended * repeats
    return sorted(pattern_heap, reverse=True)


def _build_placements(patterns: Iterable[Pattern]) -> pa.Table:
    """Build one row per pattern run, with the rank range of its pieces and its starting sequence and offset."""
    placements = []
    last_rank_by_length = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            previous_rank = last_rank_by_length.get(length, 0)
            last_rank_by_length[length] = previous_rank + repeats * pattern.sequences
            placements.append(
                (
                    length,
                    repeats,
                    previous_rank + 1,
                    last_rank_by_length[length],
                    sequence_id,
                    offset,
                )
            )
            offset += length * repeats
        sequence_id += pattern.sequences
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T),
        PLACEMENT_COLUMNS,
    )


def _tokenize_into_pieces(
    definition: Broadcast,
    end_id: int,
    capacity: int,
    id_dtype: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    for batch in batches:
        for rows, ids, offsets in encoder.encode(batch["text"]):
            doc_tokens = np.diff(offsets) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_indices = parent_indices(piece_counts)
            starts = capacity * concat_ranges(0, piece_counts)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            packed_ids = pack(
                np.insert(ids, offsets[1:], end_id).astype(id_dtype),
                sizes_to_offsets(lengths),
            )
            columns = [
                batch["doc_id"][rows].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                packed_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )
        pa.default_memory_pool().release_unused()


def _unpack_token_ids(packed_col: str, id_dtype: np.dtype) -> Column:
    """Unpack binary token ids into an ``array<int>`` column.

    Ids are stored and shuffled in the smallest dtype that fits them, and widened only at the end.
    """

    @arrow_udf("array<int>")
    def unpack_to_int32(column: pa.Array) -> pa.Array:
        ids, offsets = unpack(column, id_dtype)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return unpack_to_int32(packed_col)
