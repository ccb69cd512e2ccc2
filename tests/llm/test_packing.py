import os
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, Writer, make_corpus_df, assign_random_ids
from tollhouse.llm.packing import assemble_sequences, pack_documents, plan_patterns
from tollhouse.llm.tokens import Encoder


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, file):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, file))
    fragments = [
        *"   \n\t\r\x1c\x85   　﻿«—あé😀7.'",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)],
    ]
    for batch in (texts, [None, ""], [Writer(0).text(140_000), "after a long one"]):
        encoded = Encoder(tokenizer.to_str()).encode(pa.array(batch, pa.string()))
        actual = [
            ids[start:end].tolist()
            for _, ids, offsets in encoded
            for start, end in pairwise(offsets)
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]


def test_packing_round_trips_documents_with_low_padding(spark, tokenizer_dir):
    tokenizer_file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    generator = Writer(1)
    random_texts = [generator.text(generator.randint(1, 60), "fr") for _ in range(300)]
    exact_fit_text = " a" * 127
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *random_texts, *["a copy"] * 150, exact_fit_text]
    )
    chunks = pack_documents(
        make_corpus_df(spark, texts), tokenizer_file, end_id=1, capacity=128
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks, pad_id=-1, capacity=128).collect()
    }

    reconstructed = defaultdict(list)
    token_counts = {}
    for chunk in chunks.orderBy("doc_id", "start").collect():
        assert chunk.start == len(reconstructed[chunk.doc_id])
        assert (
            chunk.token_ids
            == sequences[chunk.sequence_id].token_ids[
                chunk.offset : chunk.offset + chunk.length
            ]
        )
        reconstructed[chunk.doc_id] += chunk.token_ids
        token_counts[chunk.doc_id] = chunk.doc_tokens
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in texts.items()
    }
    assert token_counts == {doc_id: len(ids) for doc_id, ids in reconstructed.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        row.token_ids[sum(row.lengths) :] == [-1] * (128 - sum(row.lengths))
        for row in sequences.values()
    )
    assert sum(token_counts.values()) > 0.98 * 128 * len(sequences)


def test_plan_patterns_fills_shortest_pack_first():
    patterns = plan_patterns({7: 2, 6: 1, 3: 2, 1: 1}, capacity=10)
    assert {pattern.runs: pattern.sequences for pattern in patterns} == {
        ((7, 1), (3, 1)): 1,
        ((6, 1), (3, 1)): 1,
        ((7, 1), (1, 1)): 1,
    }


def test_plan_for_trillions_of_chunks_is_compact_and_assigns_each_once():
    rng = random.Random(2)
    histogram = {
        length: rng.randrange(10**12 // length) for length in range(1, 513)
    } | {9: 10**13}
    patterns = plan_patterns(histogram, capacity=512)
    assigned_counts = Counter()
    for pattern in patterns:
        assigned_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert (
        assigned_counts == histogram
        and len(patterns) <= 2 * 512
        and max(pattern.used for pattern in patterns) <= 512
    )
    assert sum(
        length * count for length, count in histogram.items()
    ) > 0.98 * 512 * sum(p.sequences for p in patterns)
