import random

import pytest

from aeromart.operators.graph import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from tests.brute_force import (
    find_connected_components,
    find_nearest_sources,
    solve_page_rank,
)
from tests.support import to_multiset, collect_multiset, make_df


def random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def shuffled_chain(length):
    nodes = random.Random(5).sample(range(length), length)
    return list(zip(nodes, nodes[1:], strict=False))


@pytest.mark.parametrize(
    "edges",
    [random_edges(1, 40, 60), [(0, 1), (1, 2), (2, 3), (3, 0), (4, 0)], [(0, 1)]],
    ids=["dead ends", "one-way ring", "one edge"],
)
def test_page_rank_matches_exact_solution(spark, edges):
    weights = {edge: 1 + sum(edge) for edge in edges}
    edges_df = make_df(
        spark, "src int, dst int, weight bigint", [(*e, w) for e, w in weights.items()]
    )
    scores = {row.node: row.score for row in page_rank(edges_df).collect()}
    assert scores == pytest.approx(solve_page_rank(weights), rel=5e-5)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_shortest_path_lengths_match_brute_force(spark):
    networks = {
        "random": random_edges(2, 40, 55),
        "chain": [(i, i + 1) for i in range(2, 18)],
    }
    sources = [0, 1, 2, 77]
    rows = [(name, *edge) for name, edges in networks.items() for edge in edges]
    result = shortest_path_lengths(
        make_df(spark, "network string, src int, dst int", rows * 2),
        make_df(spark, "node int", [(source,) for source in sources]),
        by=["network"],
    )
    assert collect_multiset(result) == to_multiset(
        (name, node, *nearest)
        for name, edges in networks.items()
        for node, nearest in find_nearest_sources(edges, sources).items()
    )


@pytest.mark.parametrize(
    "edges",
    [
        random_edges(3, 120, 80),
        shuffled_chain(200),
        [(i, 500) for i in range(300)],
        [(4, 4)],
    ],
    ids=["random", "long chain", "hub with the greatest id", "only a loop"],
)
def test_connected_components_match_flood_fill(spark, edges):
    result = connected_components(make_df(spark, "src int, dst int", edges))
    expected = [
        (node, min_id)
        for node, min_id in find_connected_components(edges).items()
        if node != min_id
    ]
    assert collect_multiset(result) == to_multiset(expected)
