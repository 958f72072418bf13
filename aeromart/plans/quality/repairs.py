"""Repair jobs for the fact table migrated from the legacy warehouse. Each job logs its run."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from aeromart.functions.dates import in_months, timestamp_literal
from aeromart.operators.cleanse import drop_rows_with_nulls, resolve_columns
from aeromart.operators.derive import with_date_key
from aeromart.operators.incremental import materialize_delta
from aeromart.operators.joins import find_hot_keys, lookup
from aeromart.operators.merge import (
    MERGE_ACTION,
    delete_where,
    merge_upsert,
    missing_rows,
    update_where,
)
from aeromart.operators.ordering import deduplicate_latest
from aeromart.operators.reconcile import reconcile_counts
from aeromart.operators.run_log import LoadCounts, Run, RunLog
from aeromart.plans.flights import BY_DATE_KEY, STAR_SYSTEM
from aeromart.plans.lake.natural_key_star import DELIVERY_ORDER, get_flights_in_window
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import LEGACY_FLIGHTS, LEGACY_VALUES
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import TableSpec, Warehouse

logger = logging.getLogger(__name__)

CORRECTED_MEASURES = ("dep_delay", "arr_delay", "distance_miles")
RELOAD_WINDOW = (date(2024, 7, 1), date(2024, 7, 31))

LEGACY_FACT = TableSpec("legacy_flights", LEGACY_FLIGHTS, BY_DATE_KEY)
# The same table with the columns added by repairs. Older files read these columns as null, so the
# schema change needs no rewrite.
REPAIRED_FACT = TableSpec(
    LEGACY_FACT.name,
    {**LEGACY_FLIGHTS, "lineage_id": "string", "updated_at": "timestamp_ntz"},
    BY_DATE_KEY,
)
FACT_IDS = ("fact_flight_id", "flight_id")


def _build_fact_rows(flights: DataFrame, run: Run) -> DataFrame:
    with_run_id = flights.withColumn("run_id", lit(run.run_id))
    return resolve_columns(with_run_id, optional=REPAIRED_FACT.columns).select(
        *REPAIRED_FACT.columns
    )


def _build_staged_fact_rows(staging: DataFrame, run: Run) -> DataFrame:
    dated_rows = drop_rows_with_nulls(staging, ["flight_date"])
    return _build_fact_rows(with_date_key(dated_rows, "flight_date"), run)


def import_legacy_fact(legacy: DataFrame, warehouse: Warehouse) -> None:
    """Import the legacy fact table, partitioned by month, unless it is already loaded."""
    fact = warehouse.table(LEGACY_FACT)
    if not fact.partitions():
        fact.overwrite(legacy)


def backfill(staging: DataFrame, warehouse: Warehouse, run: Run) -> int:
    """Append staging rows with a non-null date and a new id. Existing rows are never updated."""
    fact = warehouse.table(REPAIRED_FACT)
    staged = _build_staged_fact_rows(staging, run)
    with RunLog(warehouse).run("fact_backfill", STAR_SYSTEM, run):
        rows_inserted = fact.append(missing_rows(fact.read(), staged, ["flight_id"]))
        rows_read, rows_rejected = staging.agg(
            count("*"), count_if(isnull("flight_date"))
        ).first()
        run.counts = LoadCounts(rows_read, rows_inserted, rows_rejected)
    return rows_inserted


def merge_corrections(staging: DataFrame, warehouse: Warehouse, run: Run) -> DataFrame:
    """Upsert staging into the fact table, updating delays and distances and inserting new flights.

    Changes are first detected on those columns alone, and only affected partitions are rewritten.
    Returns the ``merge_action`` of every row that isn't UNCHANGED. Duplicate staging ids are
    rejected.
    """
    fact = warehouse.table(REPAIRED_FACT)
    source = _build_staged_fact_rows(staging, run)
    diff_columns = [*FACT_IDS, "date_key", *CORRECTED_MEASURES]
    action = col(MERGE_ACTION)
    with RunLog(warehouse).run("fact_corrections", STAR_SYSTEM, run):
        fact.recover()
        diff_inputs = [df.select(*diff_columns) for df in (fact.read(), source)]
        diff = merge_upsert(*diff_inputs, ["flight_id"], CORRECTED_MEASURES)
        report = materialize(diff.filter(action != "UNCHANGED"), "merge-report")
        delta = materialize_delta(fact, report.filter(action != "KEPT"))
        if delta.size:
            ids = delta.rows.select("flight_id").distinct()
            target = fact.read(delta.partitions)
            upserts = materialize(
                lookup(source, ids, ["flight_id"], "left_semi"), "corrections"
            )
            merged = merge_upsert(target, upserts, ["flight_id"], CORRECTED_MEASURES)
            audit_values = {"updated_at": timestamp_literal(run.started_at)}
            fact.replace_partitions(
                update_where(merged, action == "UPDATED", audit_values)
            )
        run.counts = LoadCounts(rows_out=delta.size)
    return report.select(*FACT_IDS, MERGE_ACTION)


def reload_drifted_months(
    staging: DataFrame, warehouse: Warehouse, run: Run
) -> list[int]:
    """Reload the months whose row count differs from staging's, and return them as ``yyyymm``.

    Drift is recomputed from the stored rows on every run, so a restart fixes remaining mismatches.
    """
    fact = warehouse.table(REPAIRED_FACT)
    staged = _build_staged_fact_rows(staging, run)
    month = expr(BY_DATE_KEY.partitions["month_key"]).alias("month_key")
    with RunLog(warehouse).run("drifted_month_reload", STAR_SYSTEM, run):
        fact.recover()
        counts = reconcile_counts(
            staged.select(month), fact.read().select(month), ["month_key"]
        )
        drifted = sorted(
            row[0] for row in counts.filter(col("row_variance") != 0).collect()
        )
        reloaded = _build_staged_fact_rows(
            staging.filter(in_months("flight_date", drifted)), run
        )
        run.counts = LoadCounts(rows_out=fact.replace_partitions(reloaded, drifted))
    logger.info("Reloaded %d months.", len(drifted))
    return drifted


def deduplicate_fact(warehouse: Warehouse) -> None:
    """Keep the latest fact row per ``flight_id``, rewriting only partitions with rows to delete."""
    fact = warehouse.table(REPAIRED_FACT)
    key = ["flight_id"]
    is_superseded = col("fact_flight_id") < col("last_id")
    with RunLog(warehouse).run("double_load_removal", STAR_SYSTEM) as run:
        existing = fact.read()
        duplicates = (
            existing.groupBy(*key)
            .agg(count("*").alias("copies"), F.max("fact_flight_id").alias("last_id"))
            .filter(col("copies") > 1)
        )
        duplicates, hot_keys = materialize(duplicates, "double-loads"), find_hot_keys(
            existing, key
        )
        months = fact.partitions_of(
            lookup(existing, duplicates, key, hot=hot_keys).filter(is_superseded)
        )
        deduped = delete_where(
            lookup(fact.read(months), duplicates, key, hot=hot_keys), is_superseded
        )
        run.counts = LoadCounts(rows_out=fact.replace_partitions(deduped, months))


def date_key_bounds(start: date, end: date) -> tuple[int, int]:
    """Return the inclusive ``date_key`` bounds of a date window.

    A bound on a month boundary is widened to include that month's invalid days, such as day 00.
    """
    first_day = 0 if start.day == 1 else start.day
    last_day = 99 if (end + timedelta(days=1)).day == 1 else end.day
    return (
        start.year * 10_000 + start.month * 100 + first_day,
        end.year * 10_000 + end.month * 100 + last_day,
    )


def cancelled_without_arrival() -> Column:
    """Return a predicate for cancelled flights with no arrival time, which loads must retain."""
    return (col("cancelled") == 1) & col("arr_time").isNull()


def reload_date_window(
    raw: DataFrame, warehouse: Warehouse, run: Run, start: date | None, end: date | None
) -> dict[str, int]:
    """Replace the fact rows in a date window with that window's flights from the raw deliveries.

    Unless both bounds are set, nothing is deleted and all deliveries are merged by ``lineage_id``.
    Returns the ``in_window`` and ``cancelled_no_arrival`` row counts.
    """
    fact = warehouse.table(REPAIRED_FACT)
    flights = get_flights_in_window(raw, start, end)
    flights = flights.select("lineage_id", "date_key", *LEGACY_VALUES, *DELIVERY_ORDER)
    latest = deduplicate_latest(flights, ["lineage_id"], list(DELIVERY_ORDER))
    with RunLog(warehouse).run("date_window_reload", STAR_SYSTEM, run):
        source, source_count, months = materialize_delta(
            fact, _build_fact_rows(latest, run)
        )
        in_window, delete_condition = lit(True), lit(False)
        if start and end:
            lower, upper = date_key_bounds(start, end)
            months |= {
                month
                for month in fact.partitions()
                if lower // 100 <= month <= upper // 100
            }
            in_window = delete_condition = col("date_key").between(lower, upper)
        target = delete_where(fact.read(months), delete_condition)
        merged = merge_upsert(target, source, ["lineage_id"], list(LEGACY_VALUES))
        run.counts = LoadCounts(source_count, fact.replace_partitions(merged, months))

    counts = fact.read().agg(
        count_if(in_window).alias("in_window"),
        count_if(cancelled_without_arrival()).alias("cancelled_no_arrival"),
    )
    report = counts.first().asDict()
    logger.info("Fact rows after the reload: %s", report)
    return report


def _prepare_repair_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "repair")
    import_legacy_fact(read_input(spark, data_dir, "legacy_flights"), warehouse)
    return warehouse


def fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the incomplete legacy fact table and return the inserted rows."""
    warehouse = _prepare_repair_warehouse(spark, data_dir)
    run = Run()
    backfill(read_input(spark, data_dir, "staging_flights"), warehouse, run)
    inserted = warehouse.read(REPAIRED_FACT).filter(col("run_id") == run.run_id)
    return inserted.select("flight_id", "date_key", *LEGACY_VALUES)


def fact_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the legacy fact table and return each row with its merge action."""
    warehouse = _prepare_repair_warehouse(spark, data_dir)
    report = merge_corrections(
        read_input(spark, data_dir, "staging_flights"), warehouse, Run()
    )
    fact = lookup(warehouse.read(REPAIRED_FACT), report, FACT_IDS, nulls_match=True)
    fact = fact.fillna("UNCHANGED", [MERGE_ACTION])
    return fact.select(*FACT_IDS, "date_key", *LEGACY_VALUES, MERGE_ACTION)


def drifted_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy fact table after reloading its drifted months from staging."""
    warehouse = _prepare_repair_warehouse(spark, data_dir)
    run = Run()
    reload_drifted_months(
        read_input(spark, data_dir, "staging_flights"), warehouse, run
    )
    reloaded = col("run_id").eqNullSafe(run.run_id).alias("reloaded")
    return warehouse.read(REPAIRED_FACT).select(
        "flight_id", "date_key", *LEGACY_VALUES, reloaded
    )


def fact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy fact table after removing duplicates caused by repeated loads."""
    warehouse = _prepare_repair_warehouse(spark, data_dir)
    deduplicate_fact(warehouse)
    return warehouse.read(LEGACY_FACT)


def date_window_reload(
    spark: SparkSession,
    data_dir: str,
    start: date | None = RELOAD_WINDOW[0],
    end: date | None = RELOAD_WINDOW[1],
) -> DataFrame:
    """Return the legacy fact table after reloading one date window from the raw deliveries."""
    warehouse = _prepare_repair_warehouse(spark, data_dir)
    reload_date_window(
        read_input(spark, data_dir, "raw_flights"), warehouse, Run(), start, end
    )
    return warehouse.read(REPAIRED_FACT).select(
        "lineage_id", "date_key", *LEGACY_VALUES
    )
