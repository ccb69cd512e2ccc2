import math
import random

import pyarrow as pa
import pytest

from tests.comparison import sorted_rows
from tollhouse.llm.top_k import quantise, search_top_k


def reference_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return hits


@pytest.mark.parametrize(("terms", "largest"), [(6, 2), (400, 3), (6, 1 << 28)])
def test_blockwise_search_is_exact_with_ties_and_negative_scores(spark, terms, largest):
    rng = random.Random(terms)
    vectors = {
        vec_id: {
            term: rng.randint(-largest, largest)
            for term in rng.sample(range(terms), rng.randint(0, 6))
        }
        for vec_id in rng.sample(range(-100, 900), 400)
    }
    entries = [
        [{"term": term, "weight": weight} for term, weight in vector.items()]
        for vector in vectors.values()
    ]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": list(vectors), "terms": entries})
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 3 == 0}
    assert sorted_rows(
        search_top_k(vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, block_rows=60)
    ) == reference_top_k(queries, vectors, 5)


def test_excludes_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
        (4, [3e38]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = quantise(embeddings_df.selectExpr("*", "1 AS terms", "2 AS score"))
    assert sorted_rows(
        search_top_k(vectors_df.filter("vec_id IN (0, 5, 6)"), vectors_df)
    ) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 1, 128 * 256),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]
