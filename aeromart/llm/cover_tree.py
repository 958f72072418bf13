"""Cover trees over integer vectors, and dual-tree maximum inner product search (MIPS).

All vectors in a node's subtree lie within its covering radius of its centre. For a query node and a
data node, the inner product of any pair of their vectors therefore has the upper bound

    centre_q . centre_d + radius_q * |centre_d| + radius_d * |centre_q| + radius_q * radius_d

The node pair is pruned if this bound is below the lowest kth-best score among the node's queries
(Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search", 2014).
"""

import math
from collections.abc import Iterator

import numpy as np

from aeromart.llm.batches import lengths_to_offsets, concat_ranges

NO_SCORE = np.iinfo(np.int64).min
# Radii are padded by this fraction, so that rounding never prunes a true result.
BOUND_TOLERANCE = 1e-9


class CoverTree:
    """A cover tree stored breadth-first, each node covering a slice of the reordered ``points``.

    A node's children form an epsilon-net of its points at the next smaller power of ``base``: the
    first child inherits the centre, the centres are farther apart than that scale, and every point
    is within that scale of its centre. Distances concentrate in high dimensions, so a small base
    keeps the fan-out low.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        base: float = 1.1,
        leaf_size: int = 96,
    ):
        coords = points.astype(np.float64)
        order = np.arange(len(points))
        nodes = [(0, 0, len(points))]
        radii = []
        first_children = []
        while len(radii) < len(nodes):
            centre, start, stop = nodes[len(radii)]
            members = order[start:stop].copy()
            distances = np.linalg.norm(coords[members] - coords[centre], axis=1)
            radii.append(distances.max())
            first_children.append(len(nodes))
            if len(members) > leaf_size and radii[-1] > 0:
                scale = base ** math.floor(math.log(radii[-1], base) - BOUND_TOLERANCE)
                new_centres, assignments = _build_epsilon_net(
                    coords[members], distances, scale
                )
                order[start:stop] = members[np.argsort(assignments, kind="stable")]
                offsets = start + lengths_to_offsets(np.bincount(assignments))
                nodes += zip(
                    [centre, *members[new_centres]],
                    offsets[:-1],
                    offsets[1:],
                    strict=True,
                )
        centres, self.starts, stops = np.array(nodes).T
        self.ids = ids[order]
        self.points = points[order]
        self.real = coords[order]
        self.order, self.sizes, self.centres = (
            order,
            stops - self.starts,
            coords[centres],
        )
        self.norms = np.linalg.norm(self.centres, axis=1)
        self.radii = (
            np.array(radii) * (1 + BOUND_TOLERANCE) + self.norms * BOUND_TOLERANCE
        )
        self.first_children = np.array(first_children)
        self.child_counts = np.diff(first_children, append=len(nodes))
        self.leaves = np.flatnonzero(self.child_counts == 0)
        self.leaf_size = leaf_size

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points in the given nodes' subtrees."""
        return concat_ranges(self.starts[nodes], self.sizes[nodes])


class DualTreeSearch:
    """Top-``k`` inner product search that excludes data vectors with the query's own id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self.queries, self.data, self.k = queries, data, k
        # Lower bound on each query's kth-best score.
        self.floors = np.full(len(queries.ids), NO_SCORE)
        self.pairs_scored = 0
        max_score = (queries.norms[0] + queries.radii[0]) * (
            data.norms[0] + data.radii[0]
        )
        self._exact_as_floats = max_score < 2**53

    def results(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (original query index, data id, score). Ties go to the smaller id."""
        for leaf in self.queries.leaves:
            self._seed_floors(leaf)
        stack = [(0, np.zeros(1, np.int64))]
        while stack:
            node, candidates = stack.pop()
            candidates = self._descend(node, candidates)
            if self.queries.child_counts[node]:
                children = self.queries.children(np.array([node]))
                stack += [(child, candidates) for child in children]
            else:
                yield from (
                    self._scan(node, rows, candidates) for rows in self._groups(node)
                )

    def _groups(self, leaf: int) -> list[np.ndarray]:
        """Split a leaf's queries into batches. Only a leaf of identical vectors needs several."""
        rows = self.queries.members(np.array([leaf]))
        return np.array_split(rows, -(-len(rows) // self.queries.leaf_size))

    def _seed_floors(self, leaf: int) -> None:
        """Initialise lower bounds from the best data leaves, so pruning can start at the roots."""
        best_leaves, _ = self._split_off(
            self._best_first(leaf, self.data.leaves), 2 * self.k
        )
        for rows in self._groups(leaf):
            self._raise_floors(rows, self._scores(rows, self.data.members(best_leaves)))

    def _descend(self, node: int, candidates: np.ndarray) -> np.ndarray:
        """Prune data nodes and expand those with a larger radius than the query node.

        For a query leaf, expand all remaining candidates down to their leaves.
        """
        radius = self.queries.radii[node] if self.queries.child_counts[node] else -1
        frontier = [candidates[:0]]
        while len(candidates := self._prune(node, candidates)):
            expand = (self.data.child_counts[candidates] > 0) & (
                self.data.radii[candidates] > radius
            )
            frontier.append(candidates[~expand])
            candidates = self.data.children(candidates[expand])
        return np.concatenate(frontier)

    def _prune(self, node: int, candidates: np.ndarray) -> np.ndarray:
        queries, data = self.queries, self.data
        upper_bounds = (
            data.centres[candidates] @ queries.centres[node]
            + queries.radii[node] * data.norms[candidates]
            + (queries.norms[node] + queries.radii[node]) * data.radii[candidates]
        )
        start = queries.starts[node]
        return candidates[
            upper_bounds >= self.floors[start : start + queries.sizes[node]].min()
        ]

    def _scan(
        self, leaf: int, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score data leaves in growing batches, pruning the rest as the lower bounds tighten."""
        candidates = self._best_first(leaf, candidates)
        batch_size = 16 * self.k
        top_scores = np.empty((len(rows), 0), np.int64)
        hits = [np.empty((3, 0), np.int64)]
        while len(candidates):
            batch, remaining = self._split_off(candidates, batch_size)
            columns = self.data.members(batch)
            scores = self._scores(rows, columns)
            top_scores = self._raise_floors(rows, np.hstack([top_scores, scores]))
            row, column = np.nonzero(
                scores >= np.maximum(self.floors[rows, None], NO_SCORE + 1)
            )
            hits.append(
                np.stack(
                    [rows[row], self.data.ids[columns[column]], scores[row, column]]
                )
            )
            candidates = self._prune(leaf, remaining)
            batch_size = 4 * batch_size
        query_rows, ids, scores = np.hstack(hits)
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(query_rows[order], query_rows[order])
            < self.k
        ]
        return self.queries.order[query_rows[top_k]], ids[top_k], scores[top_k]

    def _best_first(self, node: int, leaves: np.ndarray) -> np.ndarray:
        return leaves[
            np.argsort(-(self.data.centres[leaves] @ self.queries.centres[node]))
        ]

    def _split_off(self, leaves: np.ndarray, min_points: int) -> list[np.ndarray]:
        """Split ``leaves`` after the shortest prefix containing at least ``min_points`` points."""
        return np.split(
            leaves, [np.searchsorted(self.data.sizes[leaves].cumsum(), min_points) + 1]
        )

    def _scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        queries, data = self.queries, self.data
        if self._exact_as_floats:
            scores = (queries.real[rows] @ data.real[columns].T).astype(np.int64)
        else:
            scores = queries.points[rows] @ data.points[columns].T
        scores[queries.ids[rows, None] == data.ids[columns]] = NO_SCORE
        self.pairs_scored += scores.size
        return scores

    def _raise_floors(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Raise each row's lower bound to its kth-best score, and return its top ``k`` scores."""
        if scores.shape[1] < self.k:
            return scores
        top_scores = np.partition(scores, -self.k, axis=1)[:, -self.k :]
        self.floors[rows] = np.maximum(self.floors[rows], top_scores[:, 0])
        return top_scores


def _build_epsilon_net(
    points: np.ndarray, distances: np.ndarray, scale: float
) -> tuple[list[int], np.ndarray]:
    """Add centres by farthest-first traversal until every point is within ``scale`` of one.

    Return the new centres and each point's centre assignment, where 0 is the existing centre.
    """
    centres = []
    assignments = np.zeros(len(points), np.int64)
    while distances.max() > scale:
        centres.append(int(distances.argmax()))
        new_distances = np.linalg.norm(points - points[centres[-1]], axis=1)
        assignments[new_distances < distances] = len(centres)
        distances = np.minimum(distances, new_distances)
    return centres, assignments
