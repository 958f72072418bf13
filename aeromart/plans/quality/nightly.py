"""Run the nightly jobs and build the on-call report from the warehouse's logs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from aeromart.concurrency import run_concurrently
from aeromart.operators.cleanse import resolve_columns
from aeromart.operators.incremental import append_new_keys
from aeromart.operators.joins import lookup
from aeromart.operators.merge import evolve_schema
from aeromart.operators.run_log import RUN_LOG_TABLE, Run, RunLog, utc_now
from aeromart.plans.changes.pull import pull_and_land, register_captures
from aeromart.plans.quality.expectations import (
    RULE_RESULTS,
    find_failure_streaks,
    record_expectations,
)
from aeromart.plans.quality.operations import get_recent_runs
from aeromart.plans.quality.repairs import import_legacy_fact, backfill
from aeromart.sources.readers import read_input
from aeromart.sources.warehouse import Warehouse


def import_legacy_history(data_dir: str, warehouse: Warehouse) -> None:
    """Import the legacy logs, fact table and CDC offsets, skipping anything already present."""
    names = ("run_log", "dq_results", "legacy_flights", "cdc_watermarks")
    runs, results, fact, offsets = (
        read_input(warehouse.spark, data_dir, name) for name in names
    )
    results = resolve_columns(results, optional=RULE_RESULTS.columns)
    run_concurrently(
        warehouse.spark,
        lambda: append_new_keys(warehouse.table(RUN_LOG_TABLE), runs, ["run_id"]),
        lambda: append_new_keys(
            warehouse.table(RULE_RESULTS), results, ["result_id", "run_id"]
        ),
        lambda: import_legacy_fact(fact, warehouse),
        lambda: register_captures(offsets, warehouse),
    )


def run_nightly_jobs(data_dir: str, warehouse: Warehouse) -> None:
    """Pull changes, backfill the fact table and validate staging, stopping if a job fails."""
    names = ("staging_flights", "flight_changes", "carriers", "dq_rules")
    staging, changes, carriers, rules_df = (
        read_input(warehouse.spark, data_dir, name) for name in names
    )
    logged_times = warehouse.read(RUN_LOG_TABLE).select("started_at")
    logged_times = logged_times.union(
        warehouse.read(RULE_RESULTS).select("evaluated_at")
    )

    pull_run = _create_run_after(
        logged_times.agg(F.max("started_at")).first()[0] or datetime.min
    )
    pull_and_land(changes, warehouse, pull_run)
    backfill_run = _create_run_after(pull_run.started_at)
    backfill(staging, warehouse, backfill_run)
    tables = {"staging_flights": staging, "carriers": carriers}
    staging_rules = rules_df.filter(col("target_table") == "staging_flights")
    record_expectations(
        tables, staging_rules, warehouse, _create_run_after(backfill_run.started_at)
    )


def build_on_call_report(warehouse: Warehouse, runs: int = 5) -> DataFrame:
    """Report recent runs and the rules that failed the latest check, with their streak lengths."""
    recent_runs = get_recent_runs(RunLog(warehouse).read(), runs).select(
        lit("run").alias("section"),
        col("recency").cast("bigint").alias("item_no"),
        "job_name",
        "run_status",
        "rows_out",
    )
    results = warehouse.read(RULE_RESULTS)
    latest_run_id = results.agg(
        max_by("run_id", struct("evaluated_at", "result_id"))
    ).scalar()
    latest_failures = results.filter((col("run_id") == latest_run_id) & ~col("passed"))
    streaks = find_failure_streaks(results, shortest=1).filter("still_failing")
    failing_rules = lookup(latest_failures, streaks, ["rule_id"]).select(
        lit("rule").alias("section"),
        col("rule_id").alias("item_no"),
        "failing_rows",
        "failures",
    )
    return evolve_schema(recent_runs, failing_rules)


def _create_run_after(timestamp: datetime) -> Run:
    """Create a run that starts after ``timestamp``, even if clock skew puts it in the future."""
    return Run(started_at=max(utc_now(), timestamp + timedelta(microseconds=1)))


def nightly_operations_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy history, run the nightly jobs once and return the on-call report."""
    warehouse = Warehouse.scratch(spark, "operations")
    import_legacy_history(data_dir, warehouse)
    run_nightly_jobs(data_dir, warehouse)
    return build_on_call_report(warehouse)
