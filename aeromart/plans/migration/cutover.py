"""Cutover checks: the star schema can be decommissioned after 30 consecutive drift-free days."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, isnotnull, lit, when

from aeromart.concurrency import run_concurrently
from aeromart.functions.columns import all_of
from aeromart.operators.changes import apply_changes
from aeromart.operators.derive import with_clock_time, with_date_key
from aeromart.operators.dimensions import current_rows
from aeromart.operators.joins import lookup, outer_join_totals, union_all
from aeromart.operators.reconcile import (
    summarize_clean_streaks,
    reconcile_counts,
    with_clean_streak_length,
)
from aeromart.plans.changes.gold_feed import seed_lake
from aeromart.plans.changes.lake_copy import COPIED_COLUMNS
from aeromart.plans.changes.pull import register_captures
from aeromart.plans.changes.recovery import catch_up, read_source
from aeromart.plans.flights import (
    CLOCKS,
    CODES,
    DIMENSION_KEYS,
    calendar,
    with_clean_codes,
)
from aeromart.plans.lake.file_feed import load_new_files
from aeromart.plans.reporting.stored import GOLD, STAR
from aeromart.plans.star.fact import FACT_QUARANTINE, delete_flights, with_star_flags
from aeromart.plans.star.rebuild import Star
from aeromart.sources.readers import read_input
from aeromart.sources.scratch import materialize
from aeromart.sources.warehouse import TableSpec, Warehouse

CUTOVER_DAYS = 30
# The flight date range for which the source is also delivered as files.
PARALLEL_RUN = (date(2024, 11, 1), date(2025, 1, 19))
LAKES = ("change_lake", "file_lake")
SYSTEMS = ("star", *LAKES)

MATCH_KEY = ("date_key", *CODES, "dep_clock")
# ``described`` is true when all of a flight's dimension lookups match.
OUTCOME_COLUMNS = (
    "dep_delay",
    "arr_clock",
    "arr_delay",
    "cancelled",
    "diverted",
    "distance_miles",
    "described",
)
DRIFT = [
    f"{lake}_{drift_type}"
    for lake in LAKES
    for drift_type in ("missing", "surplus", "differing")
]

DAILY_RECONCILIATION = TableSpec(
    "daily_reconciliation",
    {
        "flight_date": "date",
        **dict.fromkeys([f"{system}_flights" for system in SYSTEMS], "bigint"),
        **dict.fromkeys([*DRIFT, "star_rejects", "lake_rejects"], "bigint"),
        "in_parallel_run": "boolean",
        "is_clean": "boolean",
        "clean_days": "int",
        "cutover_allowed": "boolean",
    },
)


def _fill_missing_dates(daily_counts: DataFrame) -> DataFrame:
    """Expand counts by ``date_key`` to every calendar day in their range, filling gaps with 0."""
    count_cols = [name for name in daily_counts.columns if name != "date_key"]
    date_spine = calendar(daily_counts.sparkSession).select("date_key", "date_value")
    joined = lookup(date_spine, daily_counts, ["date_key"])
    observed_date = when(isnotnull(count_cols[0]), col("date_value"))
    window = Window.partitionBy()
    min_date = F.min(observed_date).over(window)
    max_date = F.max(observed_date).over(window)
    flagged = joined.withColumn(
        "in_span", col("date_value").between(min_date, max_date)
    )
    return flagged.filter("in_span").select("date_value", *count_cols).fillna(0)


def cutover_clean_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive days on which staging and legacy fact row counts match."""
    staging = with_date_key(
        read_input(spark, data_dir, "staging_flights"), "flight_date"
    )
    legacy = read_input(spark, data_dir, "legacy_flights")
    counts = reconcile_counts(
        staging, legacy, ["date_key"], ("flights", "curated_rows")
    )
    days = _fill_missing_dates(counts.select("date_key", "flights", "row_variance"))
    flagged = days.withColumn("is_clean", col("row_variance") == 0)
    return summarize_clean_streaks(
        flagged, "date_value", "is_clean", CUTOVER_DAYS, totals=["flights"]
    )


def _load_star(data_dir: str, warehouse: Warehouse) -> None:
    """Load the current source state. The load is insert-only, so delete changed flights first."""
    snapshot, changes, carriers = read_source(warehouse.spark, data_dir)
    source = apply_changes(snapshot.select(*COPIED_COLUMNS), changes, ["flight_id"])
    staging = materialize(
        source.unionByName(snapshot.limit(0), allowMissingColumns=True), "source"
    )
    delete_flights(changes, warehouse)
    Star(
        staging, carriers, read_input(warehouse.spark, data_dir, "airports"), warehouse
    ).load()


def _load_change_fed_lake(data_dir: str, warehouse: Warehouse) -> None:
    """Seed gold once from the snapshot, which predates every change, then apply pending changes."""
    snapshot, changes, carriers = read_source(warehouse.spark, data_dir)
    captures = read_input(warehouse.spark, data_dir, "cdc_watermarks").select(
        "source_table"
    )
    seed_lake(snapshot, carriers, warehouse)
    register_captures(captures, warehouse)
    catch_up(snapshot, changes, carriers, warehouse, retention=None)


def _read_stored_flights(
    warehouse: Warehouse, tables: tuple[TableSpec, ...]
) -> DataFrame:
    """Read all fact rows with normalized codes. Orphans are kept with ``described`` false."""
    flights, _, carriers, airports = map(warehouse.read, tables)
    dimensions = [current_rows(carriers).select("carrier_hk", "carrier_code")]
    dimensions += [airports.select("airport_hk", "airport_code")] * 2
    for (key, code), dimension in zip(DIMENSION_KEYS.items(), dimensions, strict=True):
        joined = lookup(flights, dimension.toDF(key, f"member_{code}"), [key])
        fallback_col = code if code in flights.columns else key
        flights = joined.withColumn(code, coalesce(f"member_{code}", fallback_col))
    has_all_dimensions = all_of(isnotnull(f"member_{code}") for code in CODES)
    return with_clean_codes(flights.withColumn("described", has_all_dimensions)).select(
        *MATCH_KEY, *OUTCOME_COLUMNS
    )


def _read_star_flights(warehouse: Warehouse) -> DataFrame:
    """Read the star schema's fact rows plus the flights quarantined for an unknown carrier."""
    quarantined = warehouse.read(FACT_QUARANTINE).dropna(
        subset=["origin_code", "dest_code"]
    )
    quarantined = with_clean_codes(
        with_star_flags(quarantined.filter(col("broken_key") == "carrier"))
    )
    quarantined = with_clock_time(with_date_key(quarantined, "flight_date"), CLOCKS)
    quarantined = quarantined.withColumn("described", lit(False)).select(
        *MATCH_KEY, *OUTCOME_COLUMNS
    )
    return _read_stored_flights(warehouse, STAR).union(quarantined)


def reconcile_systems(
    star: DataFrame,
    change_lake: DataFrame,
    file_lake: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Reconcile each lake's flights and outcomes independently against the star schema, by day.

    Each input needs the ``MATCH_KEY`` and ``OUTCOME_COLUMNS`` columns. The star keeps duplicate
    flights, and a lake row may match any of them. Rows rejected by a system's own rules are counted
    separately from drift. Only clean days from ``start`` to ``end`` count toward the cutover.
    """
    is_valid_for_lake = col("cancelled").isin(0, 1)
    reject_counts = star.groupBy("date_key").agg(
        count_if(~col("described")).alias("star_rejects"),
        count_if(~is_valid_for_lake).alias("lake_rejects"),
    )
    system_dfs = zip(
        SYSTEMS, (star.filter(is_valid_for_lake), change_lake, file_lake), strict=True
    )
    tagged = union_all([df.withColumn("side", lit(name)) for name, df in system_dfs])
    outcomes = tagged.groupBy(*MATCH_KEY, *OUTCOME_COLUMNS).agg(
        *[bool_or(col("side") == name).alias(name) for name in SYSTEMS]
    )
    flights = outcomes.groupBy(*MATCH_KEY).agg(
        *[bool_or(name).alias(name) for name in SYSTEMS],
        *[bool_or(col(lake) & ~col("star")).alias(f"{lake}_alone") for lake in LAKES],
    )
    count_conditions = {f"{name}_flights": col(name) for name in SYSTEMS}
    for lake in LAKES:
        count_conditions |= _drift_conditions(lake)
    daily_counts = flights.groupBy("date_key").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    days = _fill_missing_dates(
        outer_join_totals([daily_counts, reject_counts], ["date_key"])
    ).withColumns(
        {
            "in_parallel_run": col("date_value").between(start, end),
            "is_clean": all_of(col(name) == 0 for name in DRIFT),
        }
    )
    days = days.withColumn("counts", col("in_parallel_run") & col("is_clean"))
    return (
        with_clean_streak_length(days, "date_value", "counts")
        .withColumn("cutover_allowed", col("clean_days") >= CUTOVER_DAYS)
        .withColumnRenamed("date_value", "flight_date")
        .drop("counts")
    )


def _drift_conditions(lake: str) -> dict[str, Column]:
    in_star, in_lake = col("star"), col(lake)
    return {
        f"{lake}_missing": in_star & ~in_lake,
        f"{lake}_surplus": in_lake & ~in_star,
        f"{lake}_differing": in_star & col(f"{lake}_alone"),
    }


def system_warehouses(warehouse: Warehouse) -> list[Warehouse]:
    """Return the star, CDC-fed lake and file-fed lake warehouses, each in its own subdirectory."""
    return [replace(warehouse, root=warehouse.path(name)) for name in SYSTEMS]


def run_parallel_loads(
    data_dir: str,
    landing_dir: str,
    warehouse: Warehouse,
    start: date = PARALLEL_RUN[0],
    end: date = PARALLEL_RUN[1],
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load the star schema and both lakes from the same source, then reconcile them by day.

    ``landing_dir`` holds the source's flights from ``start`` to ``end`` as CSV files. Subsequent
    runs pull only new changes and parse only new files.
    """
    star, change_lake, file_lake = system_warehouses(warehouse)
    carriers = read_input(warehouse.spark, data_dir, "carriers")
    run_concurrently(
        warehouse.spark,
        lambda: _load_star(data_dir, star),
        lambda: _load_change_fed_lake(data_dir, change_lake),
        lambda: load_new_files(landing_dir, carriers, file_lake, encoding),
    )
    lake_flights = [
        _read_stored_flights(lake, GOLD) for lake in (change_lake, file_lake)
    ]
    reconciliation = reconcile_systems(
        _read_star_flights(star), *lake_flights, start, end
    )
    warehouse.table(DAILY_RECONCILIATION).overwrite(reconciliation)
    return warehouse.read(DAILY_RECONCILIATION)
