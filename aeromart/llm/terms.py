"""Term counts (words and word stems) for batches of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aeromart.llm.batches import (
    lengths_to_offsets,
    flatten_to_bytes,
    iter_batch_ranges,
    concat_ranges,
    release_memory,
)

BYTES_PER_SLICE = 1 << 19
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Prefix truncation approximates stemming in any language and lets rare inflections share counts.
STEM_LENGTHS = (4, 5, 6, 7)


class SparseVectors(NamedTuple):
    """CSR vectors: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``terms`` and ``values``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def take(self, indices: np.ndarray) -> "SparseVectors":
        """Return the vectors at the given row indices."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], lengths)
        return self._make(
            [lengths_to_offsets(lengths), self.terms[entries], self.values[entries]]
        )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a batch that are small enough to tokenize in one pass."""
    yield from (
        slice(*row_range)
        for row_range in iter_batch_ranges(flatten_to_bytes(texts)[1], BYTES_PER_SLICE)
    )
    release_memory()


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[SparseVectors, pa.Array]:
    """Return the term counts of each text, along with the vocabulary.

    Terms are lowercased words and their prefixes, the latter marked with a trailing ``*``. If no
    vocabulary is given, it is built from all terms found. A null text has no terms.
    """
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    tokens = token_lists.flatten().dictionary_encode()
    # Run the expensive steps only once per distinct token.
    token_indices, terms = _extract_terms(tokens.dictionary)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(term_ids >= 0)
    in_vocab = in_vocab[np.argsort(token_indices[in_vocab], kind="stable")]
    lengths = np.bincount(token_indices[in_vocab], minlength=len(tokens.dictionary))
    terms_by_token = SparseVectors(
        lengths_to_offsets(lengths), term_ids[in_vocab], np.ones(len(in_vocab), np.int8)
    )

    token_ids = tokens.indices.to_numpy()
    match_positions = np.flatnonzero(lengths[token_ids])
    matches = terms_by_token.take(token_ids[match_positions])
    rows = (
        np.searchsorted(token_lists.offsets.to_numpy(), match_positions, side="right")[
            matches.owners()
        ]
        - 1
    )
    packed_keys, counts = np.unique(rows << 32 | matches.terms, return_counts=True)
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    return SparseVectors(offsets, packed_keys & 0xFFFFFFFF, counts), vocabulary


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract words and stems, returning each term's source token index and the terms."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), NON_WORD_PATTERN)
    words = word_lists.flatten()
    parent_indices = word_lists.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    token_indices = [parent_indices[lengths > 0]]
    terms = [words.filter(lengths > 0)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.filter(lengths >= stem_length), 0, stem_length
        )
        token_indices.append(parent_indices[lengths >= stem_length])
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
    return np.concatenate(token_indices), pa.concat_arrays(terms)
