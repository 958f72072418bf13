"""The lake's raw replica of the source table, maintained by full reloads or incremental CDC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aeromart.operators.changes import apply_changes, unapplied_changes
from aeromart.operators.incremental import materialize_delta
from aeromart.operators.run_log import LoadCounts, RunLog
from aeromart.plans.changes.pull import OFFSETS, is_change_fed, register_captures
from aeromart.plans.changes.recovery import rebuild_lake
from aeromart.plans.flights import BY_ID_RANGE, LAKE_SYSTEM
from aeromart.sources.readers import DatabaseTable, input_path, read_input, read_table
from aeromart.sources.schemas import FLIGHT
from aeromart.sources.warehouse import TableSpec, Warehouse

COPIED_COLUMNS = {"flight_id": "bigint", **FLIGHT}
LAKE_COPY = TableSpec(
    "flight_copy", {**COPIED_COLUMNS, "last_lsn": "bigint"}, BY_ID_RANGE
)


def run_full_reload(source: str | DatabaseTable, warehouse: Warehouse) -> None:
    """Overwrite the replica with the full source table, for an initial load or after a CDC gap.

    If the gold layer is maintained by CDC, it is rebuilt too. Offsets are reset only after that,
    so subsequent pulls restart from the oldest retained change.
    """
    flights = read_table(warehouse.spark, source, list(COPIED_COLUMNS))
    offsets = warehouse.table(OFFSETS)
    with RunLog(warehouse).run("full_reload", LAKE_SYSTEM) as run:
        row_count = warehouse.table(LAKE_COPY).rewrite(
            flights.withColumn("last_lsn", lit(None))
        )
        if is_change_fed(warehouse):
            rebuild_lake(read_table(warehouse.spark, source), warehouse, run)
        offsets.rewrite(offsets.read().withColumn("last_lsn", lit(None)))
        run.counts = LoadCounts(row_count, row_count, 0)


def advance_copy(snapshot: DataFrame, changes: DataFrame, warehouse: Warehouse) -> int:
    """Apply pending changes to the replica and return the number of rows written.

    Only affected partitions are overwritten. A missing replica is initialized from the snapshot.
    """
    replica = warehouse.table(LAKE_COPY)
    replica.recover()
    if not replica.partitions():
        return replica.rewrite(
            apply_changes(snapshot.select(*COPIED_COLUMNS), changes, ["flight_id"])
        )
    existing = replica.read(replica.partitions_of(changes))
    pending = materialize_delta(
        replica, unapplied_changes(existing, changes, ["flight_id"])
    )
    if not pending.size:
        return 0
    updated = apply_changes(
        replica.read(pending.partitions), pending.rows, ["flight_id"]
    )
    return replica.replace_partitions(updated, pending.partitions)


def full_reload_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full reload and return the lake's replica of staging."""
    warehouse = Warehouse.scratch(spark, "lake-copy")
    register_captures(read_input(spark, data_dir, "cdc_watermarks"), warehouse)
    run_full_reload(input_path(data_dir, "staging_flights"), warehouse)
    return warehouse.read(LAKE_COPY).select(*COPIED_COLUMNS)


def change_feed_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's replica of staging with CDC inserts, updates and deletes applied."""
    warehouse = Warehouse.scratch(spark, "lake-copy")
    staging = read_input(spark, data_dir, "staging_flights")
    advance_copy(staging, read_input(spark, data_dir, "flight_changes"), warehouse)
    return warehouse.read(LAKE_COPY)
