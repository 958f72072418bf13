"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Indexed vectors are grouped into blocks by ID, and each term's postings store their maximum weight
per block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). These
maxima give an upper bound on the score of any vector in a block. A query scans blocks in descending
order of upper bound and stops at the first whose bound is below its kth best score.
"""

import numpy as np

from aeromart.llm.batches import lengths_to_offsets, iter_batch_ranges
from aeromart.llm.terms import SparseVectors

# Fixed-point scale for comparing scores, so that floating-point error doesn't break ties.
SCORE_UNITS = 1 << 32
TERMS_PER_SEARCH = 1 << 12


class BlockMaxIndex:
    """Inverted index of non-negative unit vectors. Similar vectors should have nearby IDs."""

    def __init__(
        self, vectors: SparseVectors, vocabulary_size: int, block_size: int = 128
    ):
        self.block_size = block_size
        self.blocks = max(1, -(-(len(vectors.bounds) - 1) // block_size))
        block_ids, positions = np.divmod(vectors.owners(), block_size)
        posting_keys = vectors.terms * self.blocks + block_ids
        order = np.argsort(posting_keys, kind="stable")
        lengths = np.bincount(posting_keys, minlength=vocabulary_size * self.blocks)
        # One posting list per (term, block), holding positions within the block and their weights.
        self.postings = SparseVectors(
            lengths_to_offsets(lengths), positions[order], vectors.values[order]
        )
        self.maxima = np.zeros((vocabulary_size, self.blocks))
        np.maximum.at(self.maxima, (vectors.terms, block_ids), vectors.values)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and cosine similarities of each query's ``k`` nearest vectors, best first.

        Ties go to the lower ID. If fewer than ``k`` vectors share a term with the query, the
        remaining similarities are 0.
        """
        capacity = self.blocks * self.block_size
        keys = np.zeros((len(queries.bounds) - 1, k), np.int64)
        nonempty_ids = np.flatnonzero(np.diff(queries.bounds))
        for start, end in iter_batch_ranges(
            queries.take(nonempty_ids).bounds, TERMS_PER_SEARCH
        ):
            keys[nonempty_ids[start:end]] = self._best_keys(
                queries.take(nonempty_ids[start:end]), k
            )
        scores, reversed_ids = np.divmod(np.sort(keys, axis=1)[:, ::-1], capacity)
        return capacity - 1 - reversed_ids, scores / SCORE_UNITS

    def score_blocks(self, queries: SparseVectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity with every vector in its assigned block."""
        query_ids = queries.owners()
        postings = self.postings.take(
            queries.terms * self.blocks + block_ids[query_ids]
        )
        entry_indices = postings.owners()
        flat_indices = query_ids[entry_indices] * self.block_size + postings.terms
        products = queries.values[entry_indices] * postings.values
        return np.bincount(
            flat_indices, products, len(block_ids) * self.block_size
        ).reshape(len(block_ids), -1)

    def _best_keys(self, queries: SparseVectors, k: int) -> np.ndarray:
        weighted_maxima = self.maxima[queries.terms] * queries.values[:, None]
        upper_bounds = np.add.reduceat(weighted_maxima, queries.bounds[:-1])
        block_starts = np.arange(self.blocks) * self.block_size
        bound_keys = np.where(
            upper_bounds > 0,
            self._keys(upper_bounds + 1 / SCORE_UNITS, block_starts),
            0,
        )
        top_keys = np.zeros((len(upper_bounds), k), np.int64)
        active = np.arange(len(upper_bounds))
        for next_blocks in np.argsort(-bound_keys, axis=1).T:
            active = active[
                bound_keys[active, next_blocks[active]] > top_keys[active].min(axis=1)
            ]
            if not len(active):
                break
            block_ids = next_blocks[active]
            scores = self.score_blocks(queries.take(active), block_ids)
            keys = self._keys(
                scores, block_starts[block_ids, None] + np.arange(self.block_size)
            )
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
        return top_keys

    def _keys(self, scores: np.ndarray, vector_ids: np.ndarray) -> np.ndarray:
        """Pack scores and vector IDs into integer keys that sort by score, then descending ID."""
        capacity = self.blocks * self.block_size
        return np.rint(scores * SCORE_UNITS).astype(np.int64) * capacity + (
            capacity - 1 - vector_ids
        )
