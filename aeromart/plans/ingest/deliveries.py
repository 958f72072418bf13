"""Delivery-level loads. A delivery is all rows with the same ``source_file`` and ``loaded_at``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, substring

from aeromart.functions.dates import timestamp_literal
from aeromart.functions.hashing import row_hash
from aeromart.operators.checks import split_quarantine
from aeromart.operators.cleanse import resolve_columns
from aeromart.operators.joins import lookup
from aeromart.operators.merge import missing_rows, reload_source_files
from aeromart.operators.run_log import (
    FAILED,
    RUNNING,
    SUCCESS,
    LoadCounts,
    Run,
    RunLog,
    format_error,
    utc_now,
)
from aeromart.plans.flights import LOADER_SYSTEM, passes_hard_rules
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import RAW_FLIGHTS, RUN_LOG, STAGING_FLIGHTS
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import Layout, TableSpec, Warehouse

DELIVERY_KEY = ("source_file", "loaded_at")

# One partition per file, keyed by a hash because a file name may not be a valid directory name.
LATEST_DELIVERIES = TableSpec(
    "latest_deliveries", RAW_FLIGHTS, Layout({"file_key": "xxhash64(source_file)"})
)
AUDITED_FLIGHTS = TableSpec("audited_flights", {**STAGING_FLIGHTS, "run_id": "string"})
AUDITED_QUARANTINE = TableSpec("audited_quarantine", AUDITED_FLIGHTS.columns)


def load_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite each file's partition with its latest delivery, leaving other files unchanged."""
    table = warehouse.table(LATEST_DELIVERIES)
    with RunLog(warehouse).run("delivery_load", LOADER_SYSTEM) as run:
        partitions = table.partitions_of(deliveries) if table.partitions() else set()
        latest = reload_source_files(table.read(partitions), deliveries, *DELIVERY_KEY)
        run.counts = LoadCounts(rows_out=table.replace_partitions(latest))
    return run.counts.rows_out


def redelivered_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's first delivery, then the redeliveries, and return the raw table."""
    raw = read_input(spark, data_dir, "raw_flights")
    warehouse = Warehouse.scratch(spark, "deliveries")
    first_deliveries = raw.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    first_deliveries = materialize(first_deliveries, "first-deliveries")
    load_deliveries(lookup(raw, first_deliveries, DELIVERY_KEY, "left_semi"), warehouse)
    load_deliveries(lookup(raw, first_deliveries, DELIVERY_KEY, "left_anti"), warehouse)
    return warehouse.read(LATEST_DELIVERIES).select(
        "source_file",
        "line_no",
        "loaded_at",
        "fl_date",
        "op_unique_carrier",
        "origin",
        "dest",
        "dep_time",
        "arr_time",
        "arr_delay",
        "cancelled",
    )


def load_with_audit(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the deliveries, log a separate run for each, and return each delivery's ``run_id``.

    Deliveries are written in one batch, so the number of Spark jobs doesn't grow with them.
    Rejected rows are quarantined and don't fail a run. If a write fails, all runs are logged as
    FAILED. Previously loaded rows are skipped, so reruns are idempotent.
    """
    batch, run_log = Run(), RunLog(warehouse)
    existing = warehouse.read(AUDITED_FLIGHTS).union(warehouse.read(AUDITED_QUARANTINE))
    staging = missing_rows(existing, staging, ["flight_id"])
    # Derive each row's run id from a hash to avoid joining to the list of deliveries.
    run_id = substring(row_hash([lit(batch.run_id), *DELIVERY_KEY]), 1, 32)
    counts = staging.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("rows_in"),
        count_if(passes_hard_rules()).alias("rows_out"),
        count_if(~passes_hard_rules()).alias("rows_rejected"),
    )
    loads = materialize(counts.withColumn("run_id", run_id), "loads")

    def log_status(
        entries: DataFrame, status: str, error: Exception | None = None
    ) -> None:
        audit_cols = {
            "job_name": lit("audited_load"),
            "system_name": lit(LOADER_SYSTEM),
            "started_at": timestamp_literal(batch.started_at),
            "ended_at": (
                lit(None) if status == RUNNING else timestamp_literal(utc_now())
            ),
            "run_status": lit(status),
            "error_message": lit(error and format_error(error)),
        }
        run_log.record(
            resolve_columns(entries.withColumns(audit_cols), optional=RUN_LOG)
        )

    pending_loads = loads.drop("rows_out", "rows_rejected")
    log_status(pending_loads, RUNNING)
    accepted, rejected = split_quarantine(
        staging.withColumn("run_id", run_id), passes_hard_rules()
    )
    try:
        # Write accepted rows last, so a load logged as failed has published none of them.
        warehouse.table(AUDITED_QUARANTINE).append(rejected)
        warehouse.table(AUDITED_FLIGHTS).append(accepted)
    except Exception as error:
        log_status(pending_loads, FAILED, error)
        raise
    log_status(loads, SUCCESS)
    return loads.select(*DELIVERY_KEY, "run_id")


def audited_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged deliveries and return the final run log entry for each."""
    warehouse = Warehouse.scratch(spark, "audited-load")
    loads = load_with_audit(read_input(spark, data_dir, "staging_flights"), warehouse)
    log_entries = loads.drop("source_file").join(RunLog(warehouse).read(), "run_id")
    return log_entries.select(
        *DELIVERY_KEY,
        "rows_in",
        "rows_out",
        "rows_rejected",
        "run_status",
        "error_message"
    )
