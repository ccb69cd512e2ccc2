"""End-to-end tests for every query and pipeline stage, on edge-case and empty tables."""

import hashlib
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.comparison import (
    assert_same_table,
    physical_plan,
    sorted_rows,
    run_reference_query,
)
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, Writer, collect_by_doc_id
from tests.made_up import write_parquet
from tollhouse.llm import queries
from tollhouse.llm.corpus import documents
from tollhouse.sources.scratch import materialize

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = """size count row doc score lang_pred rejected verdict held_out n_removed removed_lines kept words position
    blob path content shard length start item_id terms a.b `""".split()
(
    ORIGINAL,
    COPY,
    NEAR_COPY,
    LEAK,
    SECRET,
    FIRST_FOOTER,
    LATER_FOOTER,
    ONLY_FOOTER,
    VERY_LONG,
) = range(200, 209)

TEXT_GENERATOR = Writer(0)
QUESTION = TEXT_GENERATOR.text(20)
ESSAY = TEXT_GENERATOR.text(200)
FOOTER = "\n".join(TEXT_GENERATOR.text(20) for _ in range(3))
LABELS = dict(enumerate(list(SYLLABLES) * 20, 100))
TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    **{
        doc_id: TEXT_GENERATOR.text(40, language) for doc_id, language in LABELS.items()
    },
    ORIGINAL: ESSAY,
    COPY: ESSAY,
    NEAR_COPY: TEXT_GENERATOR.edited(ESSAY, 2),
    LEAK: f"{TEXT_GENERATOR.text(50)} {QUESTION} {TEXT_GENERATOR.text(50)}",
    # Fake credential for testing.
    SECRET: f"é token={'0f' * 12} {TEXT_GENERATOR.text(50)}",
    FIRST_FOOTER: f"{TEXT_GENERATOR.text(50)}\n{FOOTER}",
    LATER_FOOTER: f"{TEXT_GENERATOR.text(50)}\n{FOOTER}",
    ONLY_FOOTER: FOOTER,
    VERY_LONG: TEXT_GENERATOR.text(30_000),
}


def write_tables(
    directory: Path,
    docs: list[tuple],
    vectors: list[tuple],
    benchmark_items: list[tuple],
    extra_columns: list[str],
) -> str:
    def write_table(name: str, rows: list[tuple], **column_types: pa.DataType) -> None:
        schema = pa.schema(dict.fromkeys(extra_columns, pa.string()) | column_types)
        records = [
            dict.fromkeys(extra_columns, "own")
            | dict(zip(column_types, row, strict=True))
            for row in rows
        ]
        write_parquet(
            directory / f"{name}.parquet", pa.Table.from_pylist(records, schema)
        )

    write_table(
        "documents",
        docs,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        n_chars=pa.int64(),
    )
    write_table(
        "embeddings", vectors, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    write_table("benchmark", benchmark_items, item_id=pa.int64(), text=pa.string())
    return str(directory)


DOCS = [(doc_id, text, LABELS.get(doc_id), None) for doc_id, text in TEXTS.items()]
VECTORS = [(25 * i, [i % 3 - 1.0, 0.3] if i % 5 else None) for i in range(12)]


@pytest.fixture(scope="module")
def tidy(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("tidy"), DOCS, VECTORS, [(1, QUESTION)], []
    )


@pytest.fixture(scope="module")
def odd(tmp_path_factory) -> str:
    """The ``tidy`` dataset plus duplicate rows, a duplicate ID, null IDs and conflicting column names."""
    docs = [
        *DOCS,
        *DOCS[::3],
        (ORIGINAL, "zzz", "en", 3),
        (None, ESSAY, "en", 1),
        (None, None, None, None),
    ]
    benchmark_items = [(1, QUESTION), (1, QUESTION), (2, None), (None, ESSAY)]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        docs,
        [*VECTORS * 2, (None, [1.0])],
        benchmark_items,
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="module")
def nothing(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("nothing"), [], [], [], [])


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.nearest_vectors,
        queries.repeated_passages_removed,
    ],
)
def test_query_matches_reference_sql(spark, odd, tidy, sample, query):
    assert_same_table(query(spark, odd), run_reference_query(tidy, query.__name__))
    assert_same_table(query(spark, sample), run_reference_query(sample, query.__name__))


def test_documents_are_deduplicated_by_id(spark, odd):
    assert (
        collect_by_doc_id(
            documents(queries.read_table(spark, odd, "documents")), "text"
        )
        == TEXTS
    )


def test_balanced_shards(spark, odd):
    actual = collect_by_doc_id(
        queries.balanced_shards(spark, odd), "size", "text_crc32", "shard"
    )
    encoded = {doc_id: (text or "").encode() for doc_id, text in TEXTS.items()}
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    }
    assert actual[ORIGINAL] == actual[COPY] and {
        row[2] for row in actual.values()
    } == set(range(8))


def test_flags_contaminated_documents(spark, odd):
    flags = collect_by_doc_id(
        queries.contaminated_documents(spark, odd), "contaminated"
    )
    assert flags == {doc_id: doc_id == LEAK for doc_id in TEXTS}


def test_predicts_languages(spark, odd):
    actual = collect_by_doc_id(
        queries.predicted_languages(spark, odd), "held_out", "lang_pred"
    )
    assert actual.keys() == TEXTS.keys() and actual[0][1] == "und"
    assert all(
        actual[doc_id] == (zlib.crc32(b"%d" % doc_id) % 4 == 2, label)
        for doc_id, label in LABELS.items()
    )


def test_language_id_accuracy_on_held_out_sample(spark, sample):
    labelled_df = queries.predicted_languages(spark, sample).join(
        queries.read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        labelled_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_detects_secret_spans(spark, odd):
    spans = "assign:2:32,hex:8:32"
    clean_row = (0, 0, 0, hashlib.sha256().hexdigest(), "")
    secret_row = (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    actual = collect_by_doc_id(
        queries.secret_spans(spark, odd),
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    assert actual == dict.fromkeys(TEXTS, clean_row) | {SECRET: secret_row}


def test_language_model_token_counts(spark, odd):
    token_counts = {
        doc_id: len(plain.words_of(text)) + 1 for doc_id, text in TEXTS.items()
    }
    train_tokens = sum(
        count
        for doc_id, count in token_counts.items()
        if zlib.crc32(b"%d" % doc_id) % 10
    )
    actual = collect_by_doc_id(
        queries.language_model_scores(spark, odd), "n_tokens", "train_tokens"
    )
    assert actual == {
        doc_id: (count, train_tokens) for doc_id, count in token_counts.items()
    }


def test_deduplicates_lines_without_python_udfs(spark, odd):
    deduplicated_df = queries.repeated_lines_removed(spark, odd)
    assert collect_by_doc_id(deduplicated_df, "text") == plain.deduplicate_spans(
        TEXTS, 3
    ) | {COPY: ""}
    assert "Python" not in physical_plan(deduplicated_df)


def test_sequence_packing(spark, odd):
    first_pieces = collect_by_doc_id(
        queries.packed_pieces(spark, odd).filter("start = 0"), "length", "ids_crc32"
    )
    assert first_pieces.keys() == TEXTS.keys() and first_pieces[VERY_LONG][0] == 2048
    assert (
        first_pieces[0]
        == first_pieces[2]
        == (1, zlib.crc32(struct.pack("<I", queries.END_ID)))
    )


def test_each_pipeline_stage_drops_only_expected_documents(spark, odd):
    docs = queries.read_table(spark, odd, "documents")
    input_dtypes = docs.dtypes
    remaining_ids = set(TEXTS)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs.union(docs.filter("doc_id % 2 = 0")), odd))
        assert docs.dtypes == input_dtypes
        dropped_by_stage[name] = remaining_ids - collect_by_doc_id(docs, "text").keys()
        remaining_ids -= dropped_by_stage[name]

    ids_without_letters = {
        doc_id
        for doc_id, text in TEXTS.items()
        if not any(map(str.isalpha, text or ""))
    }
    assert (
        ids_without_letters
        <= dropped_by_stage.pop("language_id")
        <= set(range(len(EDGE_CASE_TEXTS)))
    )
    assert dropped_by_stage.pop("near_dedup") - set(range(len(EDGE_CASE_TEXTS))) == {
        NEAR_COPY
    }
    assert dropped_by_stage == {
        "line_dedup": {COPY, ONLY_FOOTER},
        "decontamination": {LEAK},
    }
    first_line = TEXTS[LATER_FOOTER].partition("\n")[0]
    assert collect_by_doc_id(docs, "text", "n_chars", "score", "row")[LATER_FOOTER] == (
        first_line,
        len(first_line),
        "own",
        "own",
    )
    assert (
        set(sorted_rows(corpus_pipeline.pack(spark, docs, odd), "doc_id"))
        == remaining_ids
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.balanced_shards,
        queries.near_duplicate_groups,
        queries.nearest_vectors,
        queries.repeated_passages_removed,
        queries.contaminated_documents,
        queries.predicted_languages,
        queries.secret_spans,
        queries.language_model_scores,
        queries.repeated_lines_removed,
        queries.packed_pieces,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, nothing, query):
    assert query(spark, nothing).collect() == []
