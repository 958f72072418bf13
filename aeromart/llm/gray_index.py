"""A hierarchical index over 64-bit codes in Gray order, for Hamming distance joins.

Neighbours in Gray order share many bits. Each node stores a mask of the bits common to all codes in
its subtree, and the values of those bits (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries over MapReduce", 2015). A child's mask is a
superset of its parent's, so the distance between two nodes never decreases with depth, and a pair
that exceeds the threshold is pruned along with all its descendant pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAIRS_PER_STEP = 1 << 15


class IndexLevel(NamedTuple):
    """One level of the index. Node ``i`` has children ``2i`` and ``2i + 1`` in the level below."""

    mask: np.ndarray
    pattern: np.ndarray


def build_levels(codes: np.ndarray, height: int) -> list[IndexLevel]:
    """Build the index bottom-up. ``height`` must be large enough to reach a single root node."""
    levels = [IndexLevel(~np.zeros_like(codes), codes)]
    for _ in range(height):
        mask, pattern = levels[-1]
        left = np.arange(0, len(mask), 2)
        right = np.minimum(left + 1, len(mask) - 1)
        shared_mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
        levels.append(IndexLevel(shared_mask, pattern[left] & shared_mask))
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, fixed_bits: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for codes within ``max_distance`` that match on ``fixed_bits``.

    In a self-join, where both sides are the same array, each unordered pair is yielded once.
    """
    height = max(len(left), len(right)).bit_length()
    left_levels = build_levels(left, height)
    right_levels = build_levels(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        left_nodes = left_levels[level]
        right_nodes = right_levels[level]
        diff_bits = (
            (left_nodes.pattern[a] ^ right_nodes.pattern[b])
            & left_nodes.mask[a]
            & right_nodes.mask[b]
        )
        is_close = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & fixed_bits == 0
        )
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (a < len(left_levels[level - 1].mask)) & (
            b < len(right_levels[level - 1].mask)
        )
        if left is right:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        for start in range(0, len(a), PAIRS_PER_STEP):
            batch = slice(start, start + PAIRS_PER_STEP)
            stack.append((level - 1, a[batch], b[batch]))


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int, fixed_bits: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return (code, root code) edges with the same connected components as ``find_close_pairs``.

    Each code contributes at most one edge.
    """
    codes = left if left is right else np.concatenate([left, right])
    roots = np.arange(len(codes))
    for a, b in find_close_pairs(left, right, max_distance, fixed_bits):
        _union_components(roots, a, b + len(codes) - len(right))
    has_parent = roots != np.arange(len(codes))
    return codes[has_parent], codes[roots[has_parent]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
