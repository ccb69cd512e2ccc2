import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up import collect_by_doc_id, make_corpus_df
from tollhouse.llm.runs import store_stages
from tollhouse.sources.files import Location
from tollhouse.sources.tables import Table


def add_documents(spark, directory, texts, table="documents"):
    make_corpus_df(spark, texts).write.mode("append").parquet(
        f"{directory}/{table}.parquet"
    )


def test_run_resumes_after_failure_and_restarts_on_new_input(spark, tmp_path):
    calls = []

    def make_drop_stage(doc_id):
        def stage(_spark, docs, _data_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise ConnectionError("made up for the test")
            return docs.filter(f"doc_id != {doc_id}")

        return f"without_{doc_id}", stage

    def run_pipeline():
        tables = store_stages(
            [make_drop_stage(1), make_drop_stage(2)],
            str(tmp_path),
            Location(spark, f"{tmp_path}/out"),
        )
        return collect_by_doc_id(tables[-1].read(), "text")

    add_documents(spark, tmp_path, {1: "one", 2: "two", 3: None})
    with pytest.raises(ConnectionError):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == {3: None} and calls == [1, 2, 2]
    add_documents(spark, tmp_path, {4: "four"})
    assert run_pipeline() == {3: None, 4: "four"} and calls == [1, 2, 2, 1, 2]


def test_stored_sequences_contain_token_ids_of_retained_documents(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    stages = [
        ("chosen", lambda _spark, docs, _data_dir: docs.filter("doc_id > 1")),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    add_documents(spark, tmp_path, {1: "dropped", 2: "a text that stays", 3: None})
    add_documents(spark, tmp_path, {1: "an item"}, "benchmark")
    tokenizer_path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")

    corpus_pipeline.prepare_corpus(
        spark, str(tmp_path), f"{tmp_path}/out", tokenizer_path, end_id=7, pad_id=9
    )
    (sequence,) = Table(Location(spark, f"{tmp_path}/out/sequences")).read().collect()
    token_ids = [
        *Tokenizer.from_file(tokenizer_path).encode("a text that stays").ids,
        7,
        7,
    ]
    assert sequence.token_ids == token_ids + [9] * (
        2048 - len(token_ids)
    ) and sequence.lengths == [len(token_ids) - 1, 1]
