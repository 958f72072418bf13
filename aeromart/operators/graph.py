"""Graph algorithms built from iterative joins and aggregations on a ``src``/``dst`` edge table.

State is checkpointed to shared storage every few iterations. This truncates query plans, allows
recovery after executor loss, and provides the convergence metric without an extra pass.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from aeromart.operators.joins import find_hot_keys, lookup, union_all
from aeromart.sources.scratch import materialize, materialize_and_measure

PAGE_RANK_CHECKPOINT_INTERVAL = 7
BFS_CHECKPOINT_INTERVAL = 4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``out_weight`` and ``score``.

    Each edge must have a positive ``weight``. Dangling nodes (no outgoing edges) distribute their
    score uniformly. Scores sum to 1, and each is within a relative ``tolerance`` of the exact
    solution.
    """
    edges = materialize(edges.select("src", "dst", "weight"), "edges")
    endpoints = union_all(
        [
            edges.select(col("src").alias("node"), "weight"),
            edges.select(col("dst").alias("node"), lit(0).alias("weight")),
        ]
    )
    nodes, node_count = materialize_and_measure(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight")),
        "nodes",
        count("*"),
    )
    uniform_prob = 1 / max(node_count, 1)
    # A virtual node with a null ID aggregates the scores of all dangling nodes.
    initial_scores = _with_dangling_pool(
        nodes.select("node", lit(uniform_prob).alias("score")), nodes, "node"
    )
    scores = initial_scores.groupBy("node").agg(F.sum("score").alias("score"))
    # A self-loop on each node adds its restart probability and carries its previous score forward.
    restarts = scores.select(
        col("node").alias("src"),
        col("node").alias("dst"),
        ((1 - damping) * col("score")).alias("restart"),
    )
    transitions = _build_transitions(edges, nodes, damping, uniform_prob)
    transitions = materialize(
        transitions.unionByName(restarts, allowMissingColumns=True), "moves"
    )
    # A score's relative error is at most the maximum residual divided by the restart probability.
    converged = _iterate_until_converged(
        scores, transitions, damping, tolerance * (1 - damping) * uniform_prob
    )
    return lookup(nodes, converged, ["node"], "inner")


def _iterate_until_converged(
    scores: DataFrame, transitions: DataFrame, damping: float, threshold: float
) -> DataFrame:
    """Iterate PageRank until a step would change no score by more than ``threshold``.

    Over-relaxation (second-order Richardson iteration) roughly halves the iteration count on
    bidirectional graphs. It is disabled as soon as it converges more slowly than the rate that
    plain power iteration guarantees.
    """
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    residual = when(col("node").isNotNull(), F.abs(col("received") - col("before")))
    scores = scores.withColumn("before", col("score"))
    prev_residual = math.inf
    while True:
        for _ in range(PAGE_RANK_CHECKPOINT_INTERVAL):
            scores = _page_rank_step(scores, transitions, relaxation)
        scores, max_residual = materialize_and_measure(
            scores, "scores", F.max(residual)
        )
        if (max_residual or 0) <= threshold:
            return scores.select("node", col("received").alias("score"))
        if max_residual > prev_residual * damping**PAGE_RANK_CHECKPOINT_INTERVAL:
            relaxation = 1.0
        prev_residual = max_residual


def _page_rank_step(
    scores: DataFrame, transitions: DataFrame, relaxation: float
) -> DataFrame:
    """Compute each node's ``received`` total, new ``score`` and previous score (``before``)."""

    def self_loop_value(name: str) -> Column:
        return F.sum(when(col("restart").isNotNull(), col(name)))

    src_scores = scores.select(col("node").alias("src"), "score", "before")
    contributions = lookup(transitions, src_scores, ["src"], "inner", nulls_match=True)
    received = F.sum(coalesce("restart", col("share") * col("score")))
    return contributions.groupBy(col("dst").alias("node")).agg(
        received.alias("received"),
        (relaxation * received + (1 - relaxation) * self_loop_value("before")).alias(
            "score"
        ),
        self_loop_value("score").alias("before"),
    )


def _with_dangling_pool(df: DataFrame, nodes: DataFrame, node_col: str) -> DataFrame:
    """Append a copy of each row whose ``node_col`` is a dangling node, with that column nulled."""
    dangling_nodes = nodes.filter(col("out_weight") == 0).select(
        col("node").alias(node_col)
    )
    pooled = lookup(df, dangling_nodes, [node_col], "left_semi").withColumn(
        node_col, lit(None)
    )
    return df.unionByName(pooled)


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build damped transition probabilities for all nodes, including the dangling-node pool."""
    weighted = lookup(edges, nodes.withColumnRenamed("node", "src"), ["src"], "inner")
    edge_transitions = weighted.selectExpr("src", "dst", "weight / out_weight AS share")
    pool_transitions = nodes.select(
        lit(None).alias("src"),
        col("node").alias("dst"),
        lit(uniform_prob).alias("share"),
    )
    transitions = _with_dangling_pool(
        edge_transitions.unionByName(pool_transitions), nodes, "dst"
    )
    return transitions.groupBy("src", "dst").agg(
        (damping * F.sum("share")).alias("share")
    )


def shortest_path_lengths(
    edges: DataFrame, sources: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Run a multi-source BFS per ``by`` group, returning the minimum ``hops`` to each ``node``.

    ``source`` is the nearest source node, with ties broken by smallest ID. Both ``hops`` and
    ``source`` are null for unreachable nodes.
    """
    distinct_edges = edges.select(*by, "src", "dst").distinct()
    # A zero-cost self-loop on every node carries its best result into the next iteration.
    edge_specs = [("src", "dst", 1), ("src", "src", 0), ("dst", "dst", 0)]
    edge_structs = [
        struct(col(src).alias("node"), col(dst).alias("next"), lit(cost).alias("cost"))
        for src, dst, cost in edge_specs
    ]
    transitions = materialize(
        distinct_edges.select(*by, inline(array(*edge_structs))).distinct(), "steps"
    )
    nodes = transitions.filter(col("cost") == 0).select(*by, "node")
    visited = lookup(nodes, sources.select("node"), ["node"], "left_semi").withColumns(
        {"hops": lit(0), "source": col("node")}
    )
    iterations = max_hops = 0
    while max_hops == iterations:
        for _ in range(BFS_CHECKPOINT_INTERVAL):
            candidate = struct((col("hops") + col("cost")).alias("hops"), "source")
            visited = (
                lookup(transitions, visited, [*by, "node"], "inner")
                .groupBy(*by, col("next").alias("node"))
                .agg(F.min(candidate).alias("best"))
                .select(*by, "node", "best.*")
            )
        iterations += BFS_CHECKPOINT_INTERVAL
        visited, max_hops = materialize_and_measure(visited, "reached", F.max("hops"))
    return lookup(nodes, visited, [*by, "node"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID in its connected component.

    That root node itself is omitted from the result.
    """
    canonical_edges = materialize(_canonicalize_edges(edges, "src", "dst"), "links")
    # Most nodes are leaves that inherit a smaller neighbour's component, so skip them when iterating.
    leaves = _neighbourhood_stats(canonical_edges).filter(
        (col("least") < col("node")) & (col("degree") == 1)
    )
    hot_keys = find_hot_keys(_symmetrize_edges(canonical_edges), ["node"])
    core_labels = _contract_to_stars(
        lookup(canonical_edges, leaves, ["node"], "left_anti", hot=hot_keys)
    )
    leaf_labels = lookup(
        leaves, core_labels.withColumnRenamed("node", "least"), ["least"], hot=hot_keys
    )
    labels = core_labels.union(leaf_labels.select("node", coalesce("other", "least")))
    return materialize(labels.withColumnRenamed("other", "component"), "components")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges until each points directly to the smallest node in its component.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) converge quickly even on long chains, and never increase the edge count.
    """
    while True:
        edges = materialize(edges, "links")
        neighbourhoods = _neighbourhood_stats(edges)
        # At convergence, a node with a smaller neighbour has no other neighbour.
        not_converged = (col("least") < col("node")) & (col("degree") > 1)
        if neighbourhoods.filter(not_converged).isEmpty():
            return edges

        hot_keys = find_hot_keys(_symmetrize_edges(edges), ["node"])
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        neighbourhood_mins = neighbourhoods.select(col("node").alias("other"), "least")
        large_star_edges = lookup(
            edges, neighbourhood_mins, ["other"], "inner", hot=hot_keys
        )
        edges = _canonicalize_edges(large_star_edges, "node", "least")
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
        neighbour_edges = lookup(
            edges, min_neighbours, ["node"], "inner", hot=hot_keys
        ).select("other", "least")
        edges = _canonicalize_edges(
            min_neighbours.union(neighbour_edges), "node", "least"
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and the minimum of itself and its neighbours (``least``)."""
    min_node = least("node", F.min("other")).alias("least")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_node, count("*").alias("degree"))
    )


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges so that ``node`` > ``other``, dropping duplicates and self-loops."""
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "other"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
