"""Exact top-k inner product search, using dual cover trees over blocks of queries and data.

Both inputs are hash-partitioned into blocks of bounded size. Each task indexes one block of each,
runs a dual-tree search and emits ``k`` candidates per query, which are reduced to the global top k.

Vectors large enough to overflow a 64-bit score are excluded from the trees and scored with
arbitrary-precision integers. A pair that does overflow gets its correct rank and a null score.

Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. A query never
matches its own id, and ties are broken by the smaller id. Queries are deduplicated, while duplicate
data rows can occupy several ranks. Other columns are ignored. If either input is empty, the result
is empty regardless of the other input's contents.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from aeromart.llm.cover_tree import BOUND_TOLERANCE, CoverTree, DualTreeSearch
from aeromart.sources.scratch import materialize_and_measure

# The score of two vectors with at most this squared norm fits in 64 bits.
SAFE_SQUARED_NORM = 9e18
# A pair's inner product is carry * 2**64 + score.
RESULT_SCHEMA = (
    "query_id long, query_hash long, vec_id long, score long, carry decimal(38,0)"
)
CARRY_TYPE = pa.decimal128(38, 0)


class _Block(NamedTuple):
    """Equal-length vectors with their ids and their row indices in the task's input."""

    rows: np.ndarray
    ids: np.ndarray
    points: np.ndarray

    def by_norm(self) -> list["_Block"]:
        """Split into vectors that are safe to score in 64 bits and vectors that may overflow."""
        is_safe = (
            np.square(self.points, dtype=np.float64).sum(axis=1) <= SAFE_SQUARED_NORM
        )
        return [
            self._make(field[mask] for field in self) for mask in (is_safe, ~is_safe)
        ]


def quantize(embedding: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or null if non-finite or out of int64 range."""
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_components: int = 1 << 20
) -> DataFrame:
    """Return the top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. A block holds about
    ``block_components`` values, which bounds task memory without affecting the result.
    """
    queries, num_query_blocks = _distinct_vectors(queries, block_components)
    data, num_data_blocks = _distinct_vectors(data, block_components)
    num_data_blocks = max(
        num_data_blocks,
        data.sparkSession.sparkContext.defaultParallelism // num_query_blocks,
    )

    def search_block_pair(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        results, bigint_results = [np.empty((3, 0), np.int64)], []
        if query_table.num_rows and data_table.num_rows:
            # At most k duplicates of a row can appear in the top k.
            copies = np.minimum(data_table["copies"].to_numpy(), k)
            data_table = data_table.take(np.repeat(np.arange(len(copies)), copies))
            all_queries, all_data = _pad_blocks(query_table, data_table)
            safe_queries, large_queries = all_queries.by_norm()
            safe_data, large_data = all_data.by_norm()
            results += _tree_search(safe_queries, safe_data, k)
            bigint_results += _overflow_safe_search(safe_queries, large_data, k)
            bigint_results += _overflow_safe_search(large_queries, all_data, k)
        results.append(
            np.array([pair[:3] for pair in bigint_results], np.int64).reshape(-1, 3).T
        )
        rows, ids, scores = np.hstack(results)
        zero_carries = pa.repeat(
            pa.scalar(0, CARRY_TYPE), len(rows) - len(bigint_results)
        )
        carries = pa.concat_arrays(
            [zero_carries, pa.array([pair[3] for pair in bigint_results], CARRY_TYPE)]
        )
        query_keys = {
            "query_id": query_table["vec_id"].take(rows),
            "query_hash": query_table["hash"].take(rows),
        }
        return pa.table(
            {**query_keys, "vec_id": ids, "score": scores, "carry": carries}
        )

    query_groups = _replicate_across_blocks(
        queries, "stripe", num_query_blocks, "lane", num_data_blocks
    ).groupBy("stripe", "lane")
    data_groups = _replicate_across_blocks(
        data, "lane", num_data_blocks, "stripe", num_query_blocks
    ).groupBy("stripe", "lane")
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("carry"), desc("score"), "vec_id"
    )
    return (
        query_groups.cogroup(data_groups)
        .applyInArrow(search_block_pair, RESULT_SCHEMA)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .withColumn("score", when(col("carry") == 0, col("score")))
        .select("query_id", "rank", "vec_id", "score")
    )


def _distinct_vectors(
    vectors: DataFrame, block_components: int
) -> tuple[DataFrame, int]:
    """Return the deduplicated valid rows, with ``copies`` and ``hash``, and the block count."""
    distinct_df = (
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .groupBy("vec_id", "vector")
        .agg(count("*").alias("copies"))
        .filter(col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull()))
        .withColumn("hash", xxhash64("vec_id", "vector"))
    )
    padded_size = count("*") * greatest(F.max(size("vector")), lit(1))
    materialized_df, num_components = materialize_and_measure(
        distinct_df, "vectors", padded_size
    )
    return materialized_df, max(1, math.ceil(num_components / block_components))


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each vector to a block by hash and replicate it for every block of the other input."""
    return vectors.withColumn(
        block_col, pmod("hash", lit(num_blocks)).cast("int")
    ).withColumn(other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1))))


def _pad_blocks(*blocks: pa.Table) -> list[_Block]:
    vectors = [block["vector"].combine_chunks() for block in blocks]
    lengths = [block_vectors.value_lengths().to_numpy() for block_vectors in vectors]
    positions = np.arange(max(map(np.max, lengths)))
    padded = []
    for block, block_vectors, vector_lengths in zip(
        blocks, vectors, lengths, strict=True
    ):
        points = np.zeros((len(block_vectors), len(positions)), np.int64)
        points[positions < vector_lengths[:, None]] = block_vectors.flatten().to_numpy()
        padded.append(
            _Block(np.arange(len(block_vectors)), block["vec_id"].to_numpy(), points)
        )
    return padded


def _tree_search(queries: _Block, data: _Block, k: int) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` matches in batches of (query rows, data ids, scores)."""
    if not len(queries.ids) or not len(data.ids):
        return
    trees = [CoverTree(block.ids, block.points) for block in (queries, data)]
    for query_indices, ids, scores in DualTreeSearch(*trees, k).results():
        yield np.stack([queries.rows[query_indices], ids, scores])


def _overflow_safe_search(
    queries: _Block, data: _Block, k: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each query's top ``k`` as (query row, data id, score, carry) without overflowing."""
    if not len(queries.ids) or not len(data.ids):
        return
    float_data = data.points.astype(np.float64)
    magnitudes = np.abs(float_data)
    for row, query_id, point in zip(*queries, strict=True):
        candidates = np.flatnonzero(data.ids != query_id)
        if len(candidates) > k:
            # Prune candidates whose float estimate trails the kth score beyond rounding error.
            float_query = point.astype(np.float64)
            estimates = (float_data @ float_query)[candidates]
            errors = BOUND_TOLERANCE * (magnitudes @ np.abs(float_query))[candidates]
            candidates = candidates[
                estimates + errors >= np.partition(estimates - errors, -k)[-k]
            ]
        products = data.points[candidates].astype(object) @ point.astype(object)
        for neg_product, vec_id in sorted(
            zip(-products, data.ids[candidates], strict=True)
        )[:k]:
            carry, shifted_score = divmod(2**63 - neg_product, 2**64)
            yield row, vec_id, shifted_score - 2**63, carry
