"""Idempotent incremental writes whose cost scales with the size of the change.

They read only the partitions that a batch can affect, and overwrite only those with changed rows,
so replaying a batch rewrites no files. Only rows that may share a key are compared; the remaining
rows of an overwritten partition are copied without a shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, lit, struct

from aeromart.functions.columns import ColumnLike
from aeromart.operators.joins import lookup
from aeromart.operators.merge import newer_rows, replace_rows
from aeromart.operators.ordering import deduplicate_latest
from aeromart.operators.sieve import (
    Sieve,
    hash_keys_with_schema,
    split_duplicate_candidates,
)
from aeromart.sources.scratch import materialize_and_measure
from aeromart.sources.warehouse import Table
from aeromart.sources.writers import Partition


class Delta(NamedTuple):
    """Pending changes to a table: the rows, their count and the affected partitions."""

    rows: DataFrame
    size: int
    partitions: set[Partition]


def materialize_delta(table: Table, df: DataFrame) -> Delta:
    """Materialize rows to avoid recomputation and give Spark size statistics for join planning."""
    # collect_set drops nulls, so wrap the value in a struct to keep the null partition.
    summary = struct(count("*"), collect_set(struct(table.partition_value())))
    materialized, (row_count, partitions) = materialize_and_measure(
        df, "delta", summary
    )
    return Delta(materialized, row_count, {partition[0] for partition in partitions})


def append_new_keys(table: Table, batch: DataFrame, keys: Sequence[str]) -> int:
    """Append rows whose key is not yet in the table, and return the number appended.

    Key comparison is null-safe. A key must always map to the same partition.
    """
    if table.spec.layout.partitions and len(table.partitions()) > 1:
        existing = table.read(table.partitions_of(batch))
    else:
        existing = table.read()
    return table.append(
        lookup(batch, existing.select(*keys), keys, "left_anti", nulls_match=True)
    )


def overwrite_load_partition(table: Table, df: DataFrame, load_no: int) -> int:
    """Write a load to its own ``load_no`` partition, overwriting any previous attempt."""
    if any(existing_load_no > load_no for existing_load_no in table.partitions()):
        raise RuntimeError(
            f"{table.spec.name} holds later loads than its checkpoint knows of."
        )
    return table.replace_partitions(df.withColumn("load_no", lit(load_no)), [load_no])


def upsert_latest(
    table: Table,
    batch: DataFrame,
    key_exprs: Sequence[ColumnLike],
    order_by: Sequence[str],
    cross_partition: bool = False,
) -> int:
    """Upsert the latest row per key by ``order_by``, and return the number inserted or updated.

    ``key_exprs`` are column names or expressions. Set ``cross_partition`` if an update can move a
    key to a different partition; all partitions are then scanned for existing keys.
    """
    keys, with_keys = _resolve_keys(table, batch, key_exprs)
    table.recover()
    if not table.partitions():
        return overwrite_with_latest(table, batch, key_exprs, order_by)
    existing = with_keys(
        table.read(None if cross_partition else table.partitions_of(batch))
    )
    key_hash = hash_keys_with_schema(existing, keys)
    hashes = existing.select(key_hash.alias("hash")).union(
        with_keys(batch).select(key_hash)
    )
    duplicate_filter = Sieve.of_repeats(hashes, col("hash"))
    existing_candidates, _ = duplicate_filter.split(existing, key_hash)
    batch_candidates, unique_inserts = duplicate_filter.split(
        with_keys(batch), key_hash
    )
    newer = newer_rows(
        existing_candidates,
        deduplicate_latest(batch_candidates, keys, order_by),
        keys,
        order_by,
    )
    upserts, upsert_count, changed_partitions = materialize_delta(
        table, newer.unionByName(unique_inserts)
    )
    if cross_partition:
        superseded = lookup(
            existing_candidates,
            upserts.select(*keys),
            keys,
            "left_semi",
            nulls_match=True,
        )
        changed_partitions |= table.partitions_of(superseded)
    if changed_partitions:
        candidates, unaffected = duplicate_filter.split(
            with_keys(table.read(changed_partitions)), key_hash
        )
        merged = replace_rows(
            candidates, duplicate_filter.split(upserts, key_hash)[0], upserts, keys
        )
        table.replace_partitions(merged, changed_partitions, unaffected)
    return upsert_count


def overwrite_with_latest(
    table: Table,
    df: DataFrame,
    key_exprs: Sequence[ColumnLike],
    order_by: Sequence[str],
    same_layout: bool = False,
) -> int:
    """Overwrite the whole table with the latest row per key by ``order_by``.

    Set ``same_layout`` if ``df`` is read from a table with the same layout as the target.
    """
    keys, with_keys = _resolve_keys(table, df, key_exprs)
    candidates, unique = split_duplicate_candidates(with_keys(df), keys)
    latest = deduplicate_latest(candidates, keys, order_by)
    return (
        table.rewrite(latest, unique)
        if same_layout
        else table.rewrite(latest.unionByName(unique))
    )


def retract_rows(
    table: Table,
    stale: DataFrame,
    fallback_rows: DataFrame,
    key_exprs: Sequence[ColumnLike],
    order_by: Sequence[str],
) -> tuple[int, int]:
    """Delete the ``stale`` rows, restoring each key's latest row from ``fallback_rows``, if any.

    Returns the number of keys permanently deleted and the number restored.
    """
    keys, with_keys = _resolve_keys(table, fallback_rows, key_exprs)
    deletes = materialize_delta(table, with_keys(stale))
    if not deletes.size:
        return 0, 0
    key_hash = hash_keys_with_schema(deletes.rows, keys)
    delete_filter = Sieve.of(deletes.rows, key_hash)
    latest = deduplicate_latest(
        delete_filter.split(with_keys(fallback_rows), key_hash)[0], keys, order_by
    )
    replacements = lookup(
        latest, deletes.rows.select(*keys), keys, "left_semi", nulls_match=True
    )
    restored = materialize_delta(table, replacements)
    candidates, unaffected = delete_filter.split(
        with_keys(table.read(deletes.partitions)), key_hash
    )
    remaining = replace_rows(candidates, deletes.rows, restored.rows, keys)
    table.replace_partitions(remaining, deletes.partitions, unaffected)
    return deletes.size - restored.size, restored.size


def _resolve_keys(
    table: Table, batch: DataFrame, key_exprs: Sequence[ColumnLike]
) -> tuple[list[str], Callable[[DataFrame], DataFrame]]:
    """Return the key column names and a function that projects rows to a common schema with them."""
    columns = [name for name in batch.columns if name in table.spec.columns]
    computed_keys = {
        f"_key_{i}": key for i, key in enumerate(key_exprs) if isinstance(key, Column)
    }
    keys = [*computed_keys, *(key for key in key_exprs if isinstance(key, str))]
    return keys, lambda df: df.select(*columns).withColumns(computed_keys)
