"""Streaming jobs that upsert each micro-batch into a table.

Stored rows are versioned, so late, duplicate or replayed batches are safe to apply.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from aeromart.operators.changes import (
    DELETE,
    LOG_POSITION_COLUMNS,
    effective_changes,
    is_operation,
)
from aeromart.operators.cleanse import resolve_columns
from aeromart.operators.incremental import upsert_latest
from aeromart.operators.merge import delete_where
from aeromart.plans.changes.lake_copy import COPIED_COLUMNS
from aeromart.plans.flights import BY_ID_RANGE
from aeromart.plans.lake.silver import LIVE_SILVER, merge_silver
from aeromart.sources import filesystem
from aeromart.sources.schemas import FLIGHT_CHANGES, select_fields
from aeromart.sources.warehouse import TableSpec, Warehouse
from aeromart.streaming.runner import for_each_batch, start

# Deletes are kept as tombstones so that an older change cannot reinsert a deleted flight.
REPLICA = TableSpec(
    "flight_replica",
    {**COPIED_COLUMNS, **select_fields(FLIGHT_CHANGES, LOG_POSITION_COLUMNS)},
    BY_ID_RANGE,
)


def seed_replica(snapshot: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the replica from a snapshot, unless its stream already has a checkpoint."""
    if not filesystem.exists(warehouse.spark, warehouse.checkpoint(REPLICA.name)):
        # Snapshot rows have no log position, so any change supersedes them.
        warehouse.table(REPLICA).overwrite(
            resolve_columns(snapshot, optional=REPLICA.columns)
        )


def read_replica(warehouse: Warehouse) -> DataFrame:
    """Return the replica's non-deleted flights, each with its last applied LSN in ``last_lsn``."""
    active_df = delete_where(warehouse.read(REPLICA), is_operation(DELETE))
    return active_df.select(*COPIED_COLUMNS, col("start_lsn").alias("last_lsn"))


def stream_apply_changes(
    changes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Apply a CDC stream to the replica, rewriting only the ID ranges affected by each batch."""

    def upsert_batch(batch: DataFrame, _batch_no: int) -> None:
        upsert_latest(
            warehouse.table(REPLICA),
            effective_changes(batch),
            ["flight_id"],
            LOG_POSITION_COLUMNS,
        )

    return start(
        for_each_batch(changes, upsert_batch),
        warehouse.checkpoint(REPLICA.name),
        interval,
    )


def stream_silver(
    bronze: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a bronze stream into the live silver table, and quarantine invalid rows."""
    writer = for_each_batch(
        bronze, lambda batch, _batch_no: merge_silver(batch, warehouse)
    )
    return start(writer, warehouse.checkpoint(LIVE_SILVER.name), interval)
