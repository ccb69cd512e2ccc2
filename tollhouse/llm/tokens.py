"""Token ids of batches of texts, from a ``tokenizers`` file.

A byte-level tokenizer never joins text across the space before a word. Its texts are therefore cut there, and
each different word of a batch is encoded once. Plain words take the same merges through ``tiktoken``, which is
quicker at them. The ids are those that the tokenizer gives for the whole text.
"""

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tollhouse.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    pack,
    concat_ranges,
    slices,
    text_sizes,
    unpack,
)

# The first UTF-8 bytes of the white space characters beyond ASCII.
MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
WORDS_PER_CALL = 1024

# How a byte-level tokenizer splits text before it merges.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A short word after a space, in Latin, Greek or Cyrillic characters, which all Unicode versions in use class alike.
PLAIN_WORD = r"^ [!-~\x{a1}-\x{52f}][!-~\x{a1}-\x{52f}\n]*$"
PLAIN_WORD_BYTES = 100

# Some rows of a batch, all their ids, and the bounds of each row's ids.
EncodedBatch = tuple[slice, np.ndarray, np.ndarray]


class Encoder:
    """Encodes whole texts, without the tokenizer's padding, truncation or added special tokens."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._added = {
            token.content: token_id
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self._merger = None
        if _splits_at_spaces(self.tokenizer) and (
            ranks := _merge_ranks(json.loads(definition)["model"])
        ):
            self._merger = tiktoken.Encoding(
                "own",
                pat_str=BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            tokens = ranks | {
                content.encode(): token_id for content, token_id in self._added.items()
            }
            self._token_bytes = np.bincount(
                list(tokens.values()), list(map(len, tokens))
            ).astype(np.int32)

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        """The ids of all texts, a few rows at a time. A null text has none."""
        return self._word_by_word(texts) if self._merger else self._text_by_text(texts)

    def _text_by_text(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        for rows in slices(text_sizes(texts), SLICE_BYTES):
            encoded = self.tokenizer.encode_batch_fast(
                texts[rows].fill_null("").to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(text.ids for text in encoded), np.uint32
            )
            yield rows, ids, sizes_to_offsets(np.array([len(text) for text in encoded]))

    def _word_by_word(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        parts = [
            (rows, *_split_before_spaces(texts[rows]))
            for rows in slices(text_sizes(texts), SLICE_BYTES)
        ]
        words = (
            pa.chunked_array([words for _, words, _ in parts], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        ids, starts, counts = self._encode_words(words.dictionary.cast(pa.string()))
        remaining = words.indices.to_numpy()
        for rows, _, word_bounds in parts:
            own, remaining = np.split(remaining, word_bounds[-1:])
            yield rows, ids[concat_ranges(starts[own], counts[own])], sizes_to_offsets(
                counts[own]
            )[word_bounds]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, and the start and count of each one's, which follow from the bytes of the tokens."""
        sizes = text_sizes(words)
        is_plain = np.array(pc.match_substring_regex(words, PLAIN_WORD)) & (
            sizes <= PLAIN_WORD_BYTES
        )
        for content in self._added:
            is_plain &= ~np.array(pc.match_substring(words, content))

        def by_tokenizer(some: list[str]) -> list[int]:
            return self.tokenizer.encode_batch_fast(
                [some], is_pretokenized=True, add_special_tokens=False
            )[0].ids

        plain_ids = _encode_in_batches(
            lambda some: self._merger.encode_ordinary("".join(some)),
            words.filter(is_plain),
        )
        ids = np.append(
            plain_ids, _encode_in_batches(by_tokenizer, words.filter(~is_plain))
        )
        order = np.argsort(~is_plain, kind="stable")
        bounds = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes[order])
        )
        starts, counts = np.empty((2, len(words)), np.int64)
        starts[order], counts[order] = bounds[:-1], np.diff(bounds)
        return ids, starts, counts


def _encode_in_batches(
    encode: Callable[[list[str]], list[int]], words: pa.Array
) -> np.ndarray:
    calls = (
        words[start : start + WORDS_PER_CALL]
        for start in range(0, len(words), WORDS_PER_CALL)
    )
    return np.fromiter(
        chain.from_iterable(encode(np.array(some).tolist()) for some in calls),
        np.uint32,
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content for token in added
        )
    )


def _merge_ranks(model: dict) -> dict[bytes, int] | None:
    """The id of each token's bytes, if the model is plain byte-pair encoding with ids in the order of its merges."""
    if model["type"] != "BPE" or any(
        map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"])
    ):
        return None
    vocabulary = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    if model.get("ignore_merges") or any(
        np.diff([vocabulary.get(token, -1) for token in merged], prepend=-1) <= 0
    ):
        return None
    # A vocabulary writes a printable byte as itself, and the other bytes as the characters from 256 on.
    alphabet = set(ByteLevel.alphabet())
    hidden_bytes = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    return {
        token.translate(hidden_bytes).encode("latin-1"): vocabulary[token]
        for token in chain(alphabet, merged)
    }


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before each space that surely has no white space after it, and the bounds of each text's parts."""
    data, text_bounds = unpack(texts)
    opens_word = np.arange(256) > ord(" ")
    opens_word[MULTIBYTE_SPACE_LEAD_BYTES] = False
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[:-2] = (data[:-1] == ord(" ")) & opens_word[data[1:]]
    is_cut[text_bounds] = True
    cuts = np.flatnonzero(is_cut)
    return pack(data, cuts), np.searchsorted(cuts, text_bounds)
