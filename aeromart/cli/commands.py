"""CLI commands. Function parameters map to CLI arguments; returning False means a check failed."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeromart.catalog import all_queries
from aeromart.operators.rules import ERROR, WARN
from aeromart.operators.run_log import LoadCounts, Run, RunLog
from aeromart.plans.changes import gold_feed, lake_copy, pull, recovery
from aeromart.plans.flights import LAKE_SYSTEM, STAR_SYSTEM
from aeromart.plans.ingest import deliveries, layout_drift, staging
from aeromart.plans.lake import file_feed, gold, medallion, natural_key_star
from aeromart.plans.migration import cutover, handover
from aeromart.plans.quality import expectations, invariants, nightly, repairs
from aeromart.plans.reporting import model, refresh, stored
from aeromart.plans.star import (
    carrier_history,
    carrier_refresh,
    dimensions,
    gated_load,
    rebuild,
)
from aeromart.sources.readers import input_path, read_input, read_table
from aeromart.sources.schemas import FLIGHT_CHANGES, STAGING_FLIGHTS
from aeromart.sources.warehouse import Warehouse
from aeromart.streaming import ingest, rule_monitor, totals, upserts
from aeromart.streaming.runner import read_parquet_stream

MAX_DISPLAY_ROWS = 50

QueryName = Literal[*sorted(all_queries())]


def _report_gate_result(gate_report: invariants.QualityGateReport) -> bool:
    gate_report.verdicts.show(truncate=False)
    if "month_counts" in gate_report.failed_checks:
        gate_report.drifting_months.orderBy("flight_year", "flight_month").show(
            MAX_DISPLAY_ROWS
        )
    return gate_report.passed


def _read_staging(spark: SparkSession, data: str, source: str | None) -> DataFrame:
    return (
        read_table(spark, source)
        if source
        else read_input(spark, data, "staging_flights")
    )


def _read_inputs(warehouse: Warehouse, data: str, *names: str) -> list[DataFrame]:
    return [read_input(warehouse.spark, data, name) for name in names]


def _await_stream_with_run_log(
    stream: StreamingQuery, target: str, warehouse: Warehouse
) -> None:
    """Await the stream, logging it as a single run that stays RUNNING until it stops or fails."""
    with RunLog(warehouse).run(f"{target}_stream", LAKE_SYSTEM):
        stream.awaitTermination()


def query(
    spark: SparkSession, name: QueryName, data: str, output: str | None = None
) -> None:
    """Show the first rows of a query, or write the full result to a new Parquet directory."""
    result_df = all_queries()[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def stage(warehouse: Warehouse, landing: str, encoding: str = "cp1252") -> None:
    """Append new CSV files from the landing directory to staging."""
    staging.load_staging(landing, warehouse, encoding)


def load_by_header(warehouse: Warehouse, landing: str, encoding: str = "UTF-8") -> None:
    """Append CSV files to a table of string columns, with schema evolution."""
    layout_drift.append_with_schema_evolution(landing, warehouse, encoding)


def load_deliveries(warehouse: Warehouse, data: str) -> None:
    """Load the latest raw delivery of each file."""
    deliveries.load_deliveries(
        read_input(warehouse.spark, data, "raw_flights"), warehouse
    )


def star(
    warehouse: Warehouse, step: rebuild.Command, data: str, source: str | None = None
) -> bool:
    """Set up, load or verify the star schema, run all three steps, or rebuild it from scratch."""
    spark = warehouse.spark
    reference_dfs = [read_input(spark, data, name) for name in ("carriers", "airports")]
    result = rebuild.Star(
        _read_staging(spark, data, source), *reference_dfs, warehouse
    ).run(step)
    return (
        _report_gate_result(result)
        if isinstance(result, invariants.QualityGateReport)
        else True
    )


def enrich_airports(warehouse: Warehouse, data: str) -> None:
    """Enrich the airport dimension with names, locations and coordinates from reference data."""
    with RunLog(warehouse).run("airport_enrichment", STAR_SYSTEM) as run:
        dimensions.enrich_airports(
            read_input(warehouse.spark, data, "airports"), warehouse, run
        )


def gated_star(warehouse: Warehouse, data: str, source: str | None = None) -> None:
    """Validate against stored rules, load the star schema and release flights corrected by CDC."""
    carriers_df, changes_df = _read_inputs(
        warehouse, data, "carriers", "flight_changes"
    )
    rule_set = expectations.read_staging_rules(warehouse.spark, data, [ERROR, WARN])
    flights_df = _read_staging(warehouse.spark, data, source)
    gated_load.validate_and_load(flights_df, carriers_df, rule_set, warehouse)
    gated_load.release_corrected(changes_df, rule_set, warehouse)


def update_carriers(warehouse: Warehouse, data: str) -> None:
    """Apply carrier updates to the carrier history, and to the star schema if it exists."""
    carrier_dfs = _read_inputs(warehouse, data, "carriers", "carrier_updates")
    if warehouse.table(dimensions.DIM_CARRIER).exists():
        carrier_refresh.refresh_carriers(*carrier_dfs, warehouse)
    else:
        with RunLog(warehouse).run("carrier_history", STAR_SYSTEM):
            carrier_history.update_carrier_history(*carrier_dfs, warehouse)


def lake(
    warehouse: Warehouse, landing: str, data: str, encoding: str = "UTF-8"
) -> None:
    """Load CSV files through the lake's bronze, silver and gold layers."""
    carriers_df = read_input(warehouse.spark, data, "carriers")
    medallion.load_medallion(landing, carriers_df, warehouse, encoding)


def new_files(
    warehouse: Warehouse, landing: str, data: str, encoding: str = "UTF-8"
) -> None:
    """Merge CSV files not yet loaded to gold into the lake."""
    file_feed.load_new_files(
        landing, *_read_inputs(warehouse, data, "carriers"), warehouse, encoding
    )


def describe_gold(warehouse: Warehouse, data: str) -> None:
    """Enrich the gold dimensions with calendar attributes, carrier history and airport details."""
    reference_dfs = _read_inputs(
        warehouse, data, "carriers", "carrier_updates", "airports"
    )
    gold.describe_gold(*reference_dfs, warehouse)


def light_star(
    warehouse: Warehouse, data: str, start: date | None = None, end: date | None = None
) -> None:
    """Load the natural-key star schema from the raw deliveries."""
    raw_df = read_input(warehouse.spark, data, "raw_flights")
    natural_key_star.load_window(raw_df, warehouse, start, end)


def pull_changes(warehouse: Warehouse, data: str) -> None:
    """Ingest each CDC capture's changes since its stored offset."""
    pull.register_captures(
        read_input(warehouse.spark, data, "cdc_watermarks"), warehouse
    )
    changes_df = read_input(warehouse.spark, data, "flight_changes")
    pull.pull_and_land(changes_df, warehouse).show(MAX_DISPLAY_ROWS)


def follow_feed(warehouse: Warehouse, data: str, windows: int = 1) -> None:
    """Merge unprocessed CDC changes into gold, seeding it from staging first if needed."""
    snapshot_df, changes_df, carriers_df = recovery.read_source(warehouse.spark, data)
    gold_feed.seed_lake(snapshot_df, carriers_df, warehouse)
    gold_feed.follow_feed(changes_df, warehouse, windows)


def catch_up(warehouse: Warehouse, data: str) -> None:
    """Sync CDC-fed gold with the source: pull and purge, or reload if changes were lost."""
    snapshot_df, changes_df, carriers_df = recovery.read_source(warehouse.spark, data)
    gold_feed.seed_lake(snapshot_df, carriers_df, warehouse)
    recovery.catch_up(snapshot_df, changes_df, carriers_df, warehouse)


def full_reload(warehouse: Warehouse, source: str) -> None:
    """Copy a full source table to the lake, rebuild CDC-fed gold and clear the offsets."""
    lake_copy.run_full_reload(source, warehouse)


def advance_copy(warehouse: Warehouse, data: str) -> None:
    """Apply the CDC feed to the lake's copy of the source, initializing the copy if needed."""
    source_dfs = _read_inputs(warehouse, data, "staging_flights", "flight_changes")
    with RunLog(warehouse).run("copy_advance", LAKE_SYSTEM) as run:
        run.counts = LoadCounts(rows_out=lake_copy.advance_copy(*source_dfs, warehouse))


def watch(
    warehouse: Warehouse,
    landing: str,
    encoding: str = "UTF-8",
    interval: str | None = None,
) -> None:
    """Stream CSV files into bronze as they arrive."""
    stream = ingest.stream_ingest(landing, warehouse, encoding, interval=interval)
    _await_stream_with_run_log(stream, "bronze", warehouse)


def stream_flights(
    warehouse: Warehouse,
    target: Literal["silver", "punctuality", "rules"],
    arrivals: str,
    data: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> None:
    """Update silver, daily punctuality or rule failure counts from a stream of flight records."""
    spark = warehouse.spark
    flights_df = read_parquet_stream(spark, arrivals, STAGING_FLIGHTS)
    carriers_df = read_input(spark, data, "carriers")
    if target == "silver":
        stream = upserts.stream_silver(flights_df, warehouse, interval)
    elif target == "punctuality":
        stream = totals.stream_punctuality(
            flights_df, carriers_df, warehouse, interval, partitions
        )
    else:
        rules_df = read_input(spark, data, "dq_rules")
        lookups = {"carriers": carriers_df}
        stream = rule_monitor.stream_rules(
            flights_df, rules_df, lookups, warehouse, interval
        )
    _await_stream_with_run_log(stream, target, warehouse)


def stream_changes(
    warehouse: Warehouse,
    target: Literal["replica", "deltas"],
    arrivals: str,
    data: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> None:
    """Update the staging replica or the monthly deltas from a CDC stream."""
    changes_df = read_parquet_stream(warehouse.spark, arrivals, FLIGHT_CHANGES)
    if target == "replica":
        upserts.seed_replica(
            read_input(warehouse.spark, data, "staging_flights"), warehouse
        )
        stream = upserts.stream_apply_changes(changes_df, warehouse, interval)
    else:
        stream = totals.stream_deltas(changes_df, warehouse, interval, partitions)
    _await_stream_with_run_log(stream, target, warehouse)


def seed_rules(spark: SparkSession, data: str) -> None:
    """Write the default data quality rules to an input directory that has no rules table yet."""
    expectations.build_default_rules(spark).coalesce(1).write.parquet(
        input_path(data, "dq_rules")
    )


def check_rules(warehouse: Warehouse, data: str) -> None:
    """Record rule results, route staging rows by severity and populate the triage queue."""
    spark, run = warehouse.spark, Run()
    tables = {
        name: read_input(spark, data, name) for name in expectations.VALIDATED_TABLES
    }
    rules_df = read_input(spark, data, "dq_rules")
    flights_df = tables["staging_flights"]
    expectations.record_expectations(tables, rules_df, warehouse, run).show(
        MAX_DISPLAY_ROWS
    )
    error_rules = expectations.read_staging_rules(spark, data, [ERROR])
    expectations.fill_triage_queue(flights_df, error_rules, warehouse, run)
    all_rules = expectations.read_staging_rules(spark, data, [ERROR, WARN])
    expectations.route_flights(flights_df, all_rules, warehouse)


def gate(spark: SparkSession, data: str) -> bool:
    """Validate the legacy fact table against all invariants."""
    return _report_gate_result(invariants.validate_legacy_fact(spark, data))


def repair(
    warehouse: Warehouse,
    remedy: Literal[
        "backfill", "corrections", "drifted-months", "double-loads", "window"
    ],
    data: str,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Repair the warehouse's copy of the legacy fact table, importing it first if needed."""
    spark, run = warehouse.spark, Run()
    repairs.import_legacy_fact(read_input(spark, data, "legacy_flights"), warehouse)
    flights_df = read_input(
        spark, data, "raw_flights" if remedy == "window" else "staging_flights"
    )
    if remedy == "backfill":
        repairs.backfill(flights_df, warehouse, run)
    elif remedy == "corrections":
        repairs.merge_corrections(flights_df, warehouse, run)
    elif remedy == "drifted-months":
        repairs.reload_drifted_months(flights_df, warehouse, run)
    elif remedy == "double-loads":
        repairs.deduplicate_fact(warehouse)
    else:
        repairs.reload_date_window(flights_df, warehouse, run, start, end)


def night(warehouse: Warehouse, data: str) -> None:
    """Pull changes, backfill the legacy fact table and check the rules, each as a logged run."""
    nightly.import_legacy_history(data, warehouse)
    nightly.run_nightly_jobs(data, warehouse)


def on_call(
    warehouse: Warehouse, view: Literal["page", "failures", "streaks"], data: str
) -> None:
    """Show the on-call report, all failed rule results or failure streaks from the stored logs."""
    results_df = warehouse.read(expectations.RULE_RESULTS)
    if view == "page":
        report_df = nightly.build_on_call_report(warehouse).orderBy(
            "section", "item_no"
        )
    elif view == "failures":
        rules_df = read_input(warehouse.spark, data, "dq_rules")
        report_df = expectations.get_failed_results(results_df, rules_df).orderBy(
            "recency"
        )
    else:
        report_df = expectations.find_failure_streaks(results_df).orderBy(
            "last_failed_at", ascending=False
        )
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def report(
    warehouse: Warehouse, layer: Literal["gold", "star"], month: date | None = None
) -> None:
    """Show the monthly carrier report from the stored gold or star schema tables."""
    tables = stored.GOLD if layer == "gold" else stored.STAR
    report_df = stored.monthly_carrier_report(
        stored.warehouse_model(warehouse, tables), month
    )
    report_df.orderBy("month_start", "flights", ascending=False).show(MAX_DISPLAY_ROWS)


def refresh_model(warehouse: Warehouse, data: str, month: date | None = None) -> None:
    """Refresh the reporting model's tables, in full or for one month."""
    refresh.refresh_model(
        model.FlightModel.from_inputs(warehouse.spark, data), warehouse, month
    )


def parallel_run(
    warehouse: Warehouse,
    landing: str,
    data: str,
    start: date,
    end: date,
    encoding: str = "UTF-8",
) -> bool:
    """Load the star schema and both lakes; fail unless the last parallel-run day allows cutover."""
    daily_status_df = cutover.run_parallel_loads(
        data, landing, warehouse, start, end, encoding
    )
    parallel_days_df = daily_status_df.filter("in_parallel_run").orderBy(
        "flight_date", ascending=False
    )
    parallel_days_df.show(cutover.CUTOVER_DAYS)
    latest_day = parallel_days_df.first()
    return latest_day is not None and latest_day.cutover_allowed


def hand_over(
    warehouse: Warehouse, landing: str, data: str, encoding: str = "UTF-8"
) -> None:
    """Drain the CDC feed once, then continue loading the same gold tables from CSV files."""
    handover.finish_change_feed(*recovery.read_source(warehouse.spark, data), warehouse)
    new_files(warehouse, landing, data, encoding)


COMMANDS = (
    query,
    stage,
    load_by_header,
    load_deliveries,
    star,
    gated_star,
    enrich_airports,
    update_carriers,
    lake,
    new_files,
    describe_gold,
    light_star,
    pull_changes,
    follow_feed,
    catch_up,
    full_reload,
    advance_copy,
    watch,
    stream_flights,
    stream_changes,
    seed_rules,
    check_rules,
    gate,
    repair,
    night,
    on_call,
    report,
    refresh_model,
    parallel_run,
    hand_over,
)
