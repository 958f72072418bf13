"""Queries and audits over the change data capture (CDC) feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from aeromart.functions.dates import timestamp_literal
from aeromart.operators import changes as cdc
from aeromart.operators.cleanse import drop_rows_with_nulls
from aeromart.operators.ordering import deduplicate_latest
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import FLIGHT, LEGACY_VALUES


def snapshot_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive change records by diffing legacy flights (before) against staging (after)."""
    columns = ["flight_id", *LEGACY_VALUES]
    legacy = drop_rows_with_nulls(
        read_input(spark, data_dir, "legacy_flights"), ["flight_id"]
    )
    legacy = legacy.select("fact_flight_id", *columns)
    before = deduplicate_latest(legacy, ["flight_id"], ["fact_flight_id"])
    after = read_input(spark, data_dir, "staging_flights").select(*columns)
    return cdc.capture_changes(before, after, ["flight_id"])


def change_window(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 1, 27),
    until: datetime = datetime(2025, 2, 3),
) -> DataFrame:
    """Return the changes in the LSN range committed from ``since`` to ``until`` (exclusive)."""
    changes = read_input(spark, data_dir, "flight_changes")
    committed_at = col("committed_at")
    min_lsn = changes.filter(committed_at >= timestamp_literal(since)).agg(
        F.min("start_lsn")
    )
    max_lsn = changes.filter(committed_at < timestamp_literal(until)).agg(
        F.max("start_lsn")
    )
    filtered = cdc.filter_lsn_range(changes, min_lsn.scalar(), max_lsn.scalar())
    return filtered.select("start_lsn", "seq_val", "op_name", "flight_id", *FLIGHT)


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the feed to at most one insert, update or delete per flight."""
    changes = read_input(spark, data_dir, "flight_changes").drop(
        "committed_at", "source_table"
    )
    return cdc.net_changes(changes, ["flight_id"]).drop("op_code")


def change_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each capture's offset against the feed and flag those that need a full reload."""
    changes = read_input(spark, data_dir, "flight_changes")
    return cdc.detect_change_gaps(
        changes, read_input(spark, data_dir, "cdc_watermarks")
    )


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each flight since the staging snapshot."""
    staging = read_input(spark, data_dir, "staging_flights")
    snapshot = staging.select("flight_id", "flight_date", *LEGACY_VALUES)
    changes = read_input(spark, data_dir, "flight_changes")
    return cdc.version_history(snapshot, changes, ["flight_id"])


def corrected_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections to flight records by source table and column."""
    changes = read_input(spark, data_dir, "flight_changes")
    corrections = cdc.column_changes(
        changes, ["source_table", "flight_id"], list(FLIGHT)
    )
    return corrections.groupBy("source_table", "column_name").agg(
        count("*").alias("changed"),
        count_if("filled").alias("filled"),
        count_if("cleared").alias("cleared"),
        count_distinct("flight_id").alias("flights"),
    )
