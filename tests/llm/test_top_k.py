import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from aeromart.llm.cover_tree import CoverTree, DualTreeSearch
from aeromart.llm.queries import embedding_neighbours
from aeromart.llm.top_k import quantize, top_k_inner_products
from tests.llm.corpus import assert_query_matches_sql
from tests.support import to_multiset, collect_multiset, make_df

COLUMNS = "vec_id long, vector array<long>"


def brute_force(queries, data, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in data if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, (
                -neg_score if -(2**63) <= -neg_score < 2**63 else None
            )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.integers(-100, 100, (20, 6))
    return centres[rng.integers(20, size=count)] + rng.integers(-4, 5, (count, 6))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(600), make_clustered_vectors(600), base=2, leaf_size=4)
    assert sorted(tree.members(tree.leaves)) == list(range(600))
    for node, centre in enumerate(tree.centres):
        subtree_points = tree.real[tree.members(np.array([node]))]
        assert np.linalg.norm(subtree_points - centre, axis=1).max() <= tree.radii[node]
        if len(children := tree.children(np.array([node]))):
            centres = tree.centres[children]
            i, j = np.triu_indices(len(centres), 1)
            distances = np.linalg.norm(centres[i] - centres[j], axis=1)
            assert (centres[0] == centre).all() and distances.min() > tree.radii[
                children
            ].max() - 1e-3


def test_search_is_exact_and_prunes_clustered_data():
    points = make_clustered_vectors(3000)
    ids = np.arange(3000)
    trees = CoverTree(ids[:200], points[:200], leaf_size=8), CoverTree(
        ids, points, leaf_size=8
    )
    search = DualTreeSearch(*trees, k=5)
    actual = np.hstack([np.stack(batch) for batch in search.results()]).T.tolist()
    rows = list(enumerate(points.tolist()))
    assert sorted(actual) == sorted(
        [q, i, s] for q, _, i, s in brute_force(rows[:200], rows, 5)
    )
    assert search.pairs_scored < 0.2 * 200 * 3000


@pytest.mark.parametrize("block_components", [100, 1 << 20])
def test_breaks_ties_by_smallest_id_at_any_block_size(spark, block_components):
    rng = random.Random(0)
    data = [
        (i, [1] * 3 if i % 3 else rng.choices([-1, 0, 1], k=3)) for i in range(1500)
    ]
    input_dfs = make_df(spark, COLUMNS, data[::10]), make_df(spark, COLUMNS, data)
    result = top_k_inner_products(*input_dfs, 7, block_components)
    assert collect_multiset(result) == to_multiset(brute_force(data[::10], data, 7))


def test_handles_edge_case_vectors(spark):
    large = 2**31 + 1
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [large, 5, 1]),
        (5, [large, -1]),
        (5, [0, 9]),
    ]
    valid_rows.append((8, [2**62, 2**62]))
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None])]
    df = make_df(spark, COLUMNS, [*valid_rows, *valid_rows[:2], *invalid_rows])
    df = df.withColumns(
        {name: lit("x") for name in ("hash", "copies", "lane", "score")}
    )
    expected = brute_force(valid_rows, [*valid_rows, *valid_rows[:2]], 20)
    assert collect_multiset(top_k_inner_products(df, df, 20)) == to_multiset(expected)


def test_large_magnitude_vector_works_as_query_and_neighbour(spark):
    df = make_df(spark, COLUMNS, [(1, [1, 2]), (2, [3, 1]), (3, [2**32, 0])])
    expected = [(1, 1, 3, 2**32), (2, 1, 3, 3 * 2**32), (3, 1, 2, 3 * 2**32)]
    assert collect_multiset(top_k_inner_products(df, df, 1)) == to_multiset(expected)


@pytest.mark.parametrize("k", [3, 200])
def test_ranks_are_exact_when_scores_overflow_int64(spark, k):
    rng = random.Random(0)
    extremes = [
        -(2**63),
        -(2**62),
        -(2**32),
        -1,
        0,
        1,
        2**32,
        2**62,
        2**62 + 1,
        2**63 - 1,
    ]
    data = [
        (i, rng.choices(extremes if i % 2 else range(-2, 3), k=3)) for i in range(160)
    ]
    df = make_df(spark, COLUMNS, data)
    assert collect_multiset(top_k_inner_products(df, df, k, 200)) == to_multiset(
        brute_force(data, data, k)
    )


def test_quantize_floors_and_returns_null_for_non_finite_or_overflowing_values(spark):
    embedding = [0.5, -0.001, float("nan"), float("inf"), None, 1e30]
    df = make_df(spark, "embedding array<float>", [(embedding,)])
    assert df.select(quantize(col("embedding"), 64)).first()[0] == [32, -1, *[None] * 4]


def test_returns_no_rows_for_empty_inputs_or_self_matches(spark):
    single_row_df = make_df(spark, COLUMNS, [(1, [1])])
    empty_df = make_df(spark, COLUMNS, [])
    for queries, data in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k_inner_products(queries, data, 3).count() == 0


def test_query_matches_reference_sql(spark, sample_data):
    assert_query_matches_sql(spark, embedding_neighbours, sample_data, "embeddings")
