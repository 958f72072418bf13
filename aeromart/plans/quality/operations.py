"""Operational reports for on-call: row counts, recent runs, lineage and load health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    month,
    when,
    year,
)
from pyspark.sql.types import StructType

from aeromart.functions.dates import date_key
from aeromart.functions.text import clean_code
from aeromart.operators.checks import count_table_rows
from aeromart.operators.joins import find_hot_keys, lookup, outer_join_totals
from aeromart.operators.ordering import top_k_rows
from aeromart.operators.reconcile import with_drift
from aeromart.operators.run_log import FAILED, SUCCESS
from aeromart.plans.flights import passes_hard_rules
from aeromart.plans.quality.reconciliation import PERIOD_COLUMNS, count_curated_rows
from aeromart.plans.quality.repairs import RELOAD_WINDOW, cancelled_without_arrival
from aeromart.sources import filesystem
from aeromart.sources.readers import input_path, read_input
from aeromart.sources.schemas import RUN_LOG

LAYERS = (
    "raw_flights",
    "staging_flights",
    "legacy_flights",
    "carriers",
    "airports",
    "gold_archive",
)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row count (0 if missing) and two sanity counts on the fact table."""

    def read_layer(name: str) -> DataFrame:
        path = input_path(data_dir, name)
        if not filesystem.exists(spark, path):
            return spark.range(0)
        # Counting needs no columns, so an empty schema is enough and skips schema inference.
        return spark.read.schema(StructType()).parquet(path)

    fact = read_input(spark, data_dir, "legacy_flights")
    start_key, end_key = (date_key(lit(day)) for day in RELOAD_WINDOW)
    sanity_checks = {
        "cancelled_no_arrival": fact.filter(cancelled_without_arrival()),
        "in_window": fact.filter(col("date_key").between(start_key, end_key)),
    }
    return count_table_rows(
        {name: read_layer(name) for name in LAYERS} | sanity_checks, "item", "row_count"
    )


def get_recent_runs(run_log: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recently started runs, ranked by ``recency`` (1 is the latest)."""
    runs = top_k_rows(run_log, [desc("started_at"), "run_id"], n, "recency")
    return runs.select(
        "run_id", "recency", *[name for name in RUN_LOG if name != "run_id"]
    )


def latest_runs(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently started runs. Check these first after a nightly failure."""
    return get_recent_runs(read_input(spark, data_dir, "run_log"), n)


def lineage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fact row to its source file through its staging row and run log entry."""
    fact = read_input(spark, data_dir, "legacy_flights")
    staging = read_input(spark, data_dir, "staging_flights").select(
        "flight_id",
        col("loaded_at").alias("staged_at"),
        col("source_file").alias("staged_file"),
    )
    runs = read_input(spark, data_dir, "run_log").select(
        "run_id", "job_name", col("started_at").alias("run_started_at"), "source_file"
    )
    has_staging_row = col("staged_at").isNotNull()
    has_run = col("run_started_at").isNotNull()
    status = (
        when(has_staging_row & has_run, "COMPLETE")
        .when(has_staging_row, "NO_RUN")
        .when(has_run, "NO_STAGING")
        .otherwise("UNTRACED")
    )
    joined = lookup(
        fact, staging, ["flight_id"], hot=find_hot_keys(fact, ["flight_id"])
    )
    return lookup(joined, runs, ["run_id"], hot=find_hot_keys(fact, ["run_id"])).select(
        "fact_flight_id",
        "flight_id",
        "run_id",
        "staged_at",
        "job_name",
        "run_started_at",
        coalesce("staged_file", "source_file").alias("source_file"),
        status.alias("trace_status"),
    )


def load_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the layers, quarantined row counts and run statuses by month."""
    staging = read_input(spark, data_dir, "staging_flights")
    staging_counts = staging.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("staging_rows"),
        count_if(~passes_hard_rules()).alias("quarantined_rows"),
    )
    curated_counts = count_curated_rows(read_input(spark, data_dir, "legacy_flights"))
    run_log = read_input(spark, data_dir, "run_log").withColumns(
        {"flight_year": year("started_at"), "flight_month": month("started_at")}
    )
    run_counts = run_log.groupBy(*PERIOD_COLUMNS).agg(
        count("*").alias("runs"),
        count_if(clean_code("run_status") == SUCCESS).alias("succeeded_runs"),
        count_if(clean_code("run_status") == FAILED).alias("failed_runs"),
        count_if(col("ended_at").isNull()).alias("unfinished_runs"),
    )
    monthly_totals = outer_join_totals(
        [staging_counts, curated_counts, run_counts], PERIOD_COLUMNS
    )
    return with_drift(monthly_totals, "staging_rows", "curated_rows").select(
        col("flight_year").alias("year_no"),
        col("flight_month").alias("month_no"),
        "staging_rows",
        "curated_rows",
        "drift_status",
        "quarantined_rows",
        "runs",
        "succeeded_runs",
        "failed_runs",
        "unfinished_runs",
    )
