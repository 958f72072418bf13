"""Bit permutations of 64-bit codes for prefix-based Hamming distance search.

Each code is split into blocks. Two codes that differ in ``d`` bits differ in at most ``d`` blocks.
There is one permutation, or *view*, per choice of prefix blocks, so such codes share a prefix in at
least one view (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
More blocks require more views, but give each view a longer prefix.
"""

import json
import math
from functools import reduce
from itertools import accumulate, combinations

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

# Moves ``width`` bits from ``source`` to ``target``, both offsets from the most significant bit.
BIT_MOVE_SCHEMA = "struct<source int, target int, width int>"
VIEWS_SCHEMA = (
    f"array<struct<view int, fixed_bits long, moves array<{BIT_MOVE_SCHEMA}>>>"
)


def choose_block_count(num_pages: float, max_distance: int) -> int:
    """Choose the block count that minimizes pages sharing a prefix, assuming uniform codes."""

    def estimate_candidates(num_blocks: int) -> float:
        prefix_bits = 64 * (num_blocks - max_distance) / num_blocks
        return math.comb(num_blocks, max_distance) * (1 + num_pages / 2**prefix_bits)

    return min(range(max_distance + 1, 65), key=estimate_candidates)


def build_views(num_blocks: int, max_distance: int) -> Column:
    """Build a literal array of each ``view`` ID, its prefix mask (``fixed_bits``) and ``moves``."""
    offsets = [64 * block // num_blocks for block in range(num_blocks + 1)]
    views = []
    for prefix_blocks in combinations(range(num_blocks), num_blocks - max_distance):
        order = [
            *prefix_blocks,
            *(block for block in range(num_blocks) if block not in prefix_blocks),
        ]
        widths = [offsets[block + 1] - offsets[block] for block in order]
        target_offsets = list(accumulate(widths, initial=0))
        moves = [
            {"source": offsets[block], "target": target_offsets[i], "width": widths[i]}
            for i, block in enumerate(order)
        ]
        prefix_mask = -1 << (64 - target_offsets[len(prefix_blocks)])
        views.append({"view": len(views), "fixed_bits": prefix_mask, "moves": moves})
    return from_json(lit(json.dumps(views)), VIEWS_SCHEMA)


def permute_bits(code: str, num_blocks: int, undo: bool = False) -> Column:
    """Permute the code's bits using the row's ``moves``, or apply the inverse if ``undo``."""
    from_field, to_field = ("target", "source") if undo else ("source", "target")

    def move_block(move: str) -> Column:
        block = f"shiftrightunsigned(shiftleft({code}, {move}.{from_field}), 64 - {move}.width)"
        return expr(f"shiftleft({block}, 64 - {move}.width - {move}.{to_field})")

    return reduce(
        lambda a, b: a.bitwiseOR(b),
        [move_block(f"moves[{i}]") for i in range(num_blocks)],
    )
