"""Exact top-k inner product search with term-at-a-time scoring.

Candidates and queries are both partitioned into blocks of bounded size, and a task processes one block of each.
It builds an inverted index of its candidates, accumulates the postings, multiplied by each query's weight, into
dense score arrays, and selects the top k of every array with a partial sort. A window function then merges the
results across blocks. Nothing is broadcast, so the query set can be as large as the candidate set.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    struct,
    transform,
)

from tollhouse.llm.arrays import parent_indices, run_offsets
from tollhouse.llm.corpus import hash_bucket, documents
from tollhouse.operators.ranking import first_rows, row_number

# Number of scores accumulated at once, kept small enough to fit in the CPU cache.
SCORE_CELLS = 1 << 18

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` into sparse ``terms`` (term, weight): the dimension index and ``floor(scale * x)``.

    Zero weights are omitted. Vectors that are null or contain a null or non-finite component are dropped.
    """
    dense = col("embedding").cast("array<double>")
    is_finite = forall(dense, lambda x: F.abs(x) < math.inf)
    terms = transform(
        dense,
        lambda x, term: struct(term.alias("term"), floor(scale * x).alias("weight")),
    )
    return vectors.filter(is_finite).select(
        "vec_id", F.filter(terms, lambda entry: entry["weight"] != 0).alias("terms")
    )


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and ``terms``, an array of integer (term, weight) pairs with unique terms. A
    missing term has weight 0, so vectors may differ in length, and an empty vector always scores 0. Ties go to the
    smaller id, and a candidate with the query's own id is skipped. Scores are clamped to the 64-bit range.
    Rows with a null id or null terms are dropped, rows are deduplicated by id, other columns are ignored, and
    empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _vectors(queries)
    candidates = _vectors(candidates)
    query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    min_blocks = math.ceil(
        candidates.sparkSession.sparkContext.defaultParallelism / query_blocks
    )
    n_blocks = {
        "query_block": query_blocks,
        "candidate_block": max(math.ceil(candidates.count() / block_rows), min_blocks),
    }

    def replicate_to_tiles(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        bucketed = df.withColumn(
            block_col, hash_bucket(n_blocks[block_col], "vec_id").cast("int")
        )
        return bucketed.withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(n_blocks[other_block_col] - 1))),
        )

    grouped_queries = replicate_to_tiles(
        queries, "query_block", "candidate_block"
    ).groupBy(*n_blocks)
    grouped_candidates = replicate_to_tiles(
        candidates, "candidate_block", "query_block"
    ).groupBy(*n_blocks)
    hits = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        lambda left, right: _search_tile(left, right, k + 1),
        "query_id long, vec_id long, score long",
    )
    order = [desc("score"), "vec_id"]
    top_hits = first_rows(hits.filter("query_id != vec_id"), ["query_id"], order, k)
    return top_hits.select(
        "query_id", row_number(["query_id"], order).alias("rank"), "vec_id", "score"
    )


def _vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long").alias("vec_id"), col("terms").alias("terms")
    )
    return documents(vectors, "vec_id", "terms").filter("terms IS NOT NULL")


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    hits = (
        list(_top_k_hits(queries, candidates.sort_by("vec_id"), k))
        if len(candidates)
        else []
    )
    return pa.table(
        list(np.hstack([np.empty((3, 0), np.int64), *hits])),
        ["query_id", "vec_id", "score"],
    )


def _top_k_hits(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield each query batch's top-k hits as an array of three rows: query ids, candidate ids and scores."""
    ids = candidates["vec_id"].to_numpy()
    score_type = _score_type(queries, candidates)
    postings = _build_inverted_index(candidates, score_type)
    for query_batch in queries.to_batches(max(SCORE_CELLS // len(ids), 1)):
        scores = np.zeros((len(query_batch), len(ids)), score_type)
        _accumulate_scores(
            scores, _build_inverted_index(query_batch, score_type), postings
        )
        if score_type is object:
            scores = scores.clip(np.iinfo(np.int64).min, np.iinfo(np.int64).max).astype(
                np.int64
            )
        rows, columns = _top_k_indices(scores, min(k, len(ids)))
        yield np.stack(
            [
                query_batch["vec_id"].to_numpy()[rows],
                ids[columns],
                scores[rows, columns],
            ]
        )


def _flatten_term_field(vectors: pa.Table | pa.RecordBatch, field: str) -> np.ndarray:
    return (
        pc.struct_field(pc.list_flatten(vectors["terms"]), field)
        .fill_null(0)
        .to_numpy()
    )


def _score_type(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest integer type in which no score can overflow."""
    max_weights = [
        np.abs(_flatten_term_field(table, "weight").astype(float)).max(initial=1)
        for table in (queries, candidates)
    ]
    upper_bound = math.prod(max_weights) * (
        pc.max(pc.list_value_length(queries["terms"])).as_py() or 1
    )
    return (
        np.int32 if upper_bound < 2**31 else np.int64 if upper_bound < 2**62 else object
    )


def _build_inverted_index(
    vectors: pa.Table | pa.RecordBatch, weight_type: type
) -> Postings:
    """Map each term to its posting list of row indices and weights."""
    terms = _flatten_term_field(vectors, "term")
    order = np.argsort(terms, kind="stable")
    rows = parent_indices(pc.list_value_length(vectors["terms"]).to_numpy())[order]
    terms, weights = terms[order], _flatten_term_field(vectors, "weight")[order].astype(
        weight_type
    )
    return {
        terms[start]: (rows[start:end], weights[start:end])
        for start, end in pairwise(run_offsets(terms))
    }


def _accumulate_scores(
    scores: np.ndarray, queries: Postings, candidates: Postings
) -> None:
    for term in queries.keys() & candidates.keys():
        (rows, query_weights), (columns, weights) = queries[term], candidates[term]
        if 8 * len(columns) < scores.shape[1]:
            scores[np.ix_(rows, columns)] += np.outer(query_weights, weights)
        else:
            # Convert a long posting list to a dense vector once, so that every query can add a whole row.
            dense_weights = np.zeros(scores.shape[1], scores.dtype)
            dense_weights[columns] = weights
            scores[rows] += np.outer(query_weights, dense_weights)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's ``k`` highest scores. Ties go to the lowest column index."""
    rows, columns = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    order = np.lexsort((~scores[rows, columns], rows))
    top_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_idx], columns[top_idx]
