"""Queries that run each operator on its full input table in a data directory, replacing large outputs with digests."""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    unhex,
)

from tollhouse.llm import (
    decontamination,
    language_id,
    language_model,
    line_runs,
    near_duplicates,
    packing,
    secret_scan,
    sharding,
    substrings,
    top_k,
)
from tollhouse.llm.corpus import documents, text_or_empty
from tollhouse.sources.extract import Extract
from tollhouse.sources.scratch import materialize, scratch_folder
from tollhouse.sources.tables import Table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(Extract(spark, data_dir).location(table_name).path)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts where they fit."""
    doc_metadata = materialize(
        documents(read_table(spark, data_dir, "documents")).select(
            "doc_id",
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            unhex(sha2(text_or_empty(), 256)).alias("content"),
        )
    )
    assignments = sharding.assign_shards(
        doc_metadata, sharding.group_links(doc_metadata, "content"), shards=8
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.join(doc_metadata.drop("size"), "doc_id").select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    config = near_duplicates.SimilarityConfig(shingle_words=2, threshold=0.8)
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector by quantised inner product, excluding itself."""
    vectors = top_k.quantise(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.search_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 35 words, returning word counts and a digest of each remaining text."""
    cleaned = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains an exact or near duplicate of a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.flag_documents(docs, leaks)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from classifier training."""
    docs = documents(read_table(spark, data_dir, "documents")).withColumn(
        "held_out", _fold_id(4) == 2
    )
    predictions = language_id.identify_languages(
        docs, language_id.train_classifier(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, recording the scan in a new ledger table."""
    docs = documents(read_table(spark, data_dir, "documents"))
    scanned = secret_scan.scan_for_secrets(
        docs, Table(scratch_folder(spark) / "ledger")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out a tenth of the documents from model training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(10) == 0
    model = language_model.train_model(docs.filter(~is_held_out))
    train_tokens = lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of three or more lines, and shorter ones with a high word count or document frequency."""
    return line_runs.remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in 2048-token sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )

    @arrow_udf("long")
    def crc32(pieces: pa.Array) -> pa.Array:
        ids = pieces.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(pieces.offsets.to_numpy())
            ],
            pa.int64(),
        )

    return packing.pack_documents(docs, tokenizer_file, END_ID, capacity=2048).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(col("doc_id").cast("string")) % num_folds
