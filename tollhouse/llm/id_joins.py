"""Join narrow annotation tables to documents by ID, using a Bloom filter to avoid shuffling unmatched text.

The annotation IDs are inserted into a blocked Bloom filter: a table of 64-bit words in which each ID sets a few
bits of a single word. The filter has a fixed maximum size and is broadcast. Only documents that pass it enter the
exact join, so the query plan is the same at any scale. The false positive rate is under 1 in 400 for up to two
million IDs, and 1 in 15 at ten million. A more saturated filter shuffles more text but never changes the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, struct

from tollhouse.llm.corpus import hash_bucket
from tollhouse.sources.scratch import materialize

# A filter of this size takes about 40 MB as a hash table.
MAX_FILTER_WORDS = 1_000_000
IDS_PER_WORD = 2
BITS_PER_ID = 3


def join_by_id(
    docs: DataFrame, annotations: DataFrame, keep_all: bool = False
) -> DataFrame:
    """Join documents to annotations on ``doc_id``, which must be the only column name they share.

    Performs an inner join, or a left join if ``keep_all`` is set. Null IDs never match.
    """
    annotations = materialize(annotations)
    candidates, unmatched = split_by_bloom_filter(docs, annotations)
    joined = candidates.join(
        annotations.hint("shuffle_hash"), "doc_id", "left" if keep_all else "inner"
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True) if keep_all else joined
    )


def split_by_bloom_filter(
    docs: DataFrame, annotations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``annotations`` and the rest, without shuffling them."""
    doc_id = col("doc_id").cast("long")
    word_index = hash_bucket(
        min(annotations.count() // IDS_PER_WORD + 1, MAX_FILTER_WORDS), doc_id
    ).alias("word")
    mask = lit(0)
    for seed in range(BITS_PER_ID):
        bit_index = hash_bucket(64, doc_id, lit(seed)).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    bloom_filter = annotations.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    probed = docs.select("doc_id", struct("*").alias("row"), word_index).join(
        broadcast(bloom_filter), "word", "left"
    )
    might_match = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).select("row.*"), probed.filter(
        ~might_match
    ).select("row.*")
