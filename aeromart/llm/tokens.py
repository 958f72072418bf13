"""Encode batches of texts to token ids using a ``tokenizers`` JSON definition."""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from aeromart.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    iter_batch_ranges,
    concat_ranges,
    release_memory,
)

SPACE = ord(" ")
SPLIT_PUNCTUATION = ".,"
# Lookup tables indexed by leading UTF-8 byte: definitely not whitespace, and ASCII letter.
IS_NON_WHITESPACE = np.array(
    [b > SPACE and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)]
)
IS_LETTER = np.array([bytes([b]).isalpha() for b in range(256)])
BYTES_PER_CALL = 1 << 16
WORDS_PER_STRING = 128
BYTES_PER_SLICE = 1 << 19

# A run of consecutive texts: (index of the first text, concatenated token ids, per-text offsets).
EncodedBatch = tuple[int, np.ndarray, np.ndarray]


def supports_word_splitting(tokenizer_json: str) -> bool:
    """Return whether splitting a text into words before encoding preserves its token ids.

    This holds for plain byte-level BPE, which always starts a new pre-token at a space followed by
    a non-whitespace character, and at a period or comma that follows a letter.
    """
    spec = json.loads(tokenizer_json)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" " + SPLIT_PUNCTUATION)
            and not (token["lstrip"] or token["rstrip"])
            for token in spec["added_tokens"]
        )
    )


class BatchEncoder:
    """Encodes whole texts without adding special tokens. Nulls are treated as empty strings."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        """Yield the token ids of all texts in small batches."""
        data, offsets = flatten_to_bytes(texts)
        for start, end in iter_batch_ranges(offsets, BYTES_PER_CALL):
            yield start, *self._encode_stretches(data, offsets[start : end + 1])

    def _encode_stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        strings = to_binary_array(data, offsets).cast(pa.string()).to_pylist()
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [*map(len, ids)]
        )


class WordEncoder(BatchEncoder):
    """Encodes each distinct word once, with identical ids if ``supports_word_splitting`` holds."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        data, offsets = flatten_to_bytes(texts)
        word_arrays, text_offsets_by_slice = [], {}
        for start, end in iter_batch_ranges(offsets, BYTES_PER_SLICE):
            slice_data = data[offsets[start] : offsets[end]]
            text_offsets = offsets[start : end + 1] - offsets[start]
            word_offsets = _word_bounds(slice_data, text_offsets)
            word_arrays.append(to_binary_array(slice_data, word_offsets))
            text_offsets_by_slice[start] = np.searchsorted(word_offsets, text_offsets)
        chunks = pa.chunked_array(word_arrays, pa.binary()).dictionary_encode().chunks
        word_arrays.clear()
        release_memory()
        ids, counts = self._encode_words(chunks[-1].dictionary if chunks else texts[:0])
        id_offsets = lengths_to_offsets(counts)
        indices = pa.chunked_array([c.indices for c in chunks], "int32")
        for start, text_offsets in text_offsets_by_slice.items():
            word_ids = indices[: text_offsets[-1]].to_numpy()
            indices = indices[text_offsets[-1] :]
            yield start, ids[
                concat_ranges(id_offsets[word_ids], counts[word_ids])
            ], lengths_to_offsets(counts[word_ids])[text_offsets]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word.

        Words with a leading space are encoded as one string, then separated by byte offset.
        """
        data, offsets = flatten_to_bytes(words)
        has_space_prefix = (data[offsets[:-1]] == SPACE) & IS_NON_WHITESPACE[
            data.take(offsets[:-1] + 1, mode="clip")
        ]
        is_string_start = ~has_space_prefix | (np.diff(offsets) == 1)
        ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for start, end in iter_batch_ranges(offsets, BYTES_PER_CALL):
            word_offsets = offsets[start : end + 1]
            is_string_start[start:end:WORDS_PER_STRING] = True
            batch_ids, _ = self._encode_stretches(
                data, word_offsets[np.append(is_string_start[start:end], True)]
            )
            token_offsets = word_offsets[0] + lengths_to_offsets(
                self.token_bytes[batch_ids]
            )
            ids.append(batch_ids)
            counts.append(np.diff(np.searchsorted(token_offsets, word_offsets)))
        return np.concatenate(ids), np.concatenate(counts)


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.append(data == SPACE, True)
    is_boundary[:-2] &= IS_NON_WHITESPACE[data[1:]]
    # A trailing space does not start a word, because the next byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    for punctuation in SPLIT_PUNCTUATION.encode():
        preceding = np.flatnonzero(data[1:] == punctuation)
        is_boundary[preceding + 1] = IS_LETTER[data[preceding]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
