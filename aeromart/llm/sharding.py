"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Each document is hashed to one of thousands of slots, and the map alone assigns slots to shards.
Rebalancing updates the map, so only documents in reassigned slots move.

The hash key is the text, which co-locates duplicates in one shard. Duplicate groups too large for
that are listed in the map and salted with ``doc_id``. A document's size is its UTF-8 byte length
plus one for a separator. Null text is treated as empty, null ids are hashed like any other,
duplicate rows stay together, and an empty input produces a round-robin map. Texts are never split,
so one larger than a shard causes skew. Ties are broken by the lowest slot and the lowest shard.
"""

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from aeromart.llm.rows import text_bytes
from aeromart.sources.readers import create_local_dataframe
from aeromart.sources.schemas import to_ddl

# A duplicate group is salted once it exceeds this fraction of the mean shard size.
MAX_GROUP_SHARE = 0.9
MAP_COLUMNS = {
    "shards": "int",
    "owners": "array<int>",
    "spread_groups": "array<bigint>",
}


@dataclass(frozen=True)
class ShardMap:
    """A slot-to-shard assignment, plus the text hashes of the salted duplicate groups."""

    version: int
    shards: int
    owners: list[int]
    spread_groups: list[int]


def plan_shards(docs: DataFrame, shards: int, slots: int = 4096) -> ShardMap:
    """Build the initial map, greedily assigning slots, largest first, to the least-loaded shard."""
    weights, spread_groups = _compute_slot_weights(docs, slots, shards, [])
    return ShardMap(
        1, shards, _assign_unowned_slots([None] * slots, weights, shards), spread_groups
    )


def rebalance(
    docs: DataFrame,
    current: ShardMap,
    shards: int | None = None,
    tolerance: float = 0.01,
) -> ShardMap:
    """Build the next map version for ``docs``, optionally changing the number of shards.

    Slots move from the most-loaded shard to the least-loaded until the two differ by at most
    ``tolerance`` times the mean, or no move reduces the gap. All other slots keep their shard.
    Duplicate groups that have outgrown a single shard are salted first.
    """
    shards = current.shards if shards is None else shards
    weights, spread_groups = _compute_slot_weights(
        docs, len(current.owners), shards, current.spread_groups
    )
    retained_owners = [owner if owner < shards else None for owner in current.owners]
    owners = _assign_unowned_slots(retained_owners, weights, shards)
    loads = _shard_bytes(owners, weights, shards)
    while (gap := max(loads) - min(loads)) > tolerance * sum(loads) / shards:
        source, target = loads.index(max(loads)), loads.index(min(loads))
        candidates = [
            s
            for s, owner in enumerate(owners)
            if owner == source and 0 < weights[s] < gap
        ]
        if not candidates:
            break
        ideal_weight = min(
            loads[source] - sum(loads) / shards, sum(loads) / shards - loads[target]
        )
        slot = min(candidates, key=lambda s: abs(weights[s] - ideal_weight))
        owners[slot] = target
        loads[source] -= weights[slot]
        loads[target] += weights[slot]
    return ShardMap(current.version + 1, shards, owners, spread_groups)


def slot_bytes(
    docs: DataFrame, slots: int, spread_groups: Sequence[int] = ()
) -> list[int]:
    """Return the total bytes in each slot. Each task shuffles at most one row per slot."""
    totals = dict(
        docs.groupBy(_virtual_slot(slots, spread_groups))
        .agg(F.sum(_doc_size()))
        .collect()
    )
    return [totals.get(slot, 0) for slot in range(slots)]


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add or replace the ``size``, ``virtual_slot`` and ``shard`` columns without a shuffle."""
    slot = _virtual_slot(len(shard_map.owners), shard_map.spread_groups)
    # Parsed once into a constant; an array built from thousands of literals is slow to plan.
    owners = from_json(lit(str(shard_map.owners)), "array<int>")
    return docs.withColumns(
        {"size": _doc_size(), "virtual_slot": slot, "shard": owners[slot]}
    )


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and split into files by size."""
    assign_shards(docs, shard_map).hint(
        "rebalance", "shard", "virtual_slot"
    ).write.parquet(path, partitionBy="shard")


def save_shard_map(spark: SparkSession, shard_map: ShardMap, path: str) -> None:
    """Save the map alongside earlier versions. Fails if this version already exists."""
    df = create_local_dataframe(spark, [asdict(shard_map)], MAP_COLUMNS)
    df.write.parquet(f"{path}/version={shard_map.version}")


def load_shard_map(
    spark: SparkSession, path: str, version: int | None = None
) -> ShardMap:
    """Load the given version of the map, or the latest by default."""
    versions = spark.read.schema(to_ddl({**MAP_COLUMNS, "version": "int"})).parquet(
        path
    )
    if version is not None:
        versions = versions.filter(col("version") == version)
    row = versions.orderBy(desc("version")).first()
    if row is None:
        raise LookupError(f"{path} holds no such version of a slot map.")
    return ShardMap(**row.asDict())


def _doc_size() -> Column:
    return length(text_bytes()).cast("long") + 1


def _virtual_slot(slots: int, spread_groups: Sequence[int] = ()) -> Column:
    key = xxhash64(text_bytes())
    if spread_groups:
        key = when(key.isin(*spread_groups), xxhash64(key, "doc_id")).otherwise(key)
    return pmod(key, lit(slots)).cast("int")


def _compute_slot_weights(
    docs: DataFrame, slots: int, shards: int, spread_groups: list[int]
) -> tuple[list[int], list[int]]:
    """Return the slot weights after salting skewed groups, and the hashes of all salted groups."""
    if not 0 < shards <= slots:
        raise ValueError(f"Cannot deal {slots} slots to {shards} shards.")
    weights = slot_bytes(docs, slots, spread_groups)
    max_bytes = MAX_GROUP_SHARE * sum(weights) / shards
    if skewed_slots := [
        slot for slot, weight in enumerate(weights) if weight > max_bytes
    ]:
        skewed_groups = _find_skewed_groups(
            docs.filter(_virtual_slot(slots, spread_groups).isin(skewed_slots)),
            max_bytes,
        )
        if not skewed_groups.issubset(spread_groups):
            spread_groups = sorted(skewed_groups.union(spread_groups))
            weights = slot_bytes(docs, slots, spread_groups)
    return weights, spread_groups


def _find_skewed_groups(docs: DataFrame, max_bytes: float) -> set[int]:
    """Return text hashes of duplicate groups over ``max_bytes`` (at most about one per shard)."""
    groups = docs.groupBy(xxhash64(text_bytes()).alias("key")).agg(
        F.sum(_doc_size()).alias("size")
    )
    return {row.key for row in groups.filter(col("size") > max_bytes).collect()}


def _shard_bytes(
    owners: Sequence[int | None], weights: Sequence[int], shards: int
) -> list[int]:
    loads = [0] * shards
    for owner, weight in zip(owners, weights, strict=True):
        if owner is not None:
            loads[owner] += weight
    return loads


def _assign_unowned_slots(
    owners: Sequence[int | None], weights: Sequence[int], shards: int
) -> list[int]:
    """Assign each unowned slot to the least-loaded shard, or round-robin if the slot is empty."""
    load_heap = sorted(
        zip(_shard_bytes(owners, weights, shards), range(shards), strict=True)
    )
    new_owners = [
        slot % shards if owner is None else owner for slot, owner in enumerate(owners)
    ]
    unowned_slots = [
        slot for slot, owner in enumerate(owners) if owner is None and weights[slot]
    ]
    for slot in sorted(unowned_slots, key=lambda s: -weights[s]):
        load, new_owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], new_owners[slot]))
    return new_owners
