"""Refresh jobs for the reporting model's tables and the monthly carrier summary."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from aeromart.concurrency import run_concurrently
from aeromart.functions.dates import in_months, month_start
from aeromart.operators.changes import apply_changes
from aeromart.operators.joins import lookup
from aeromart.operators.measures import summarize
from aeromart.operators.run_log import LoadCounts, Run, RunLog
from aeromart.operators.star import join_dimension
from aeromart.plans.flights import (
    BY_FLIGHT_DATE,
    CALENDAR_COLUMNS,
    CODES,
    STAR_SYSTEM,
    with_clean_codes,
)
from aeromart.plans.reporting.measures import (
    FLIGHT_MEASURES,
    MEASURED_COLUMNS,
    flight_measures,
    with_on_time_kpi,
)
from aeromart.plans.reporting.model import (
    AIRPORT_FIELDS,
    CARRIER_FIELDS,
    FlightModel,
    airport_link,
    carrier_link,
)
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import AIRPORTS, CARRIERS, FLIGHT, select_fields
from aeromart.sources.warehouse import Layout, TableSpec, Warehouse

MODEL_FLIGHTS = TableSpec(
    "model_flights",
    select_fields(FLIGHT, ["flight_date", *CODES, *MEASURED_COLUMNS]),
    BY_FLIGHT_DATE,
)
MODEL_DATES = TableSpec("model_dates", CALENDAR_COLUMNS)
MODEL_CARRIERS = TableSpec(
    "model_carriers",
    select_fields(CARRIERS, ["carrier_code", *CARRIER_FIELDS.values()]),
)
MODEL_AIRPORTS = TableSpec(
    "model_airports",
    select_fields(AIRPORTS, ["airport_code", *AIRPORT_FIELDS.values()]),
)

SUMMARY_MEASURES = flight_measures(
    "flights", "cancelled_flights", "on_time_flights", "total_distance"
)
CARRIER_SUMMARY = TableSpec(
    "monthly_carrier_summary",
    {
        "month_start": "date",
        "carrier_code": "string",
        **dict.fromkeys(SUMMARY_MEASURES, "bigint"),
        "run_id": "string",
    },
    Layout({"month_key": "year(month_start) * 100 + month(month_start)"}),
)


def refresh_model(
    source: FlightModel, warehouse: Warehouse, month: date | None = None
) -> None:
    """Import the model's tables, with only the columns that reports use.

    If ``month`` is set (to any date in that month), only its flights are read and replaced.
    """
    table = warehouse.table(MODEL_FLIGHTS)
    flights, months = source.flights, table.partitions()
    if month is not None:
        first_day = month.replace(day=1)
        last_day = F.last_day(lit(month))
        flights = flights.filter(col("flight_date").between(first_day, last_day))
        months = {month.year * 100 + month.month}
    with RunLog(warehouse).run("model_refresh", STAR_SYSTEM) as run:
        rows_imported, *_ = run_concurrently(
            warehouse.spark,
            lambda: table.replace_partitions(flights, months),
            lambda: warehouse.table(MODEL_DATES).overwrite(source.dates),
            lambda: warehouse.table(MODEL_CARRIERS).overwrite(source.carriers),
            lambda: warehouse.table(MODEL_AIRPORTS).overwrite(source.airports),
        )
        run.counts = LoadCounts(rows_imported, rows_imported, 0)


def read_stored_model(warehouse: Warehouse) -> FlightModel:
    """Return a model backed by the tables imported into the warehouse."""
    specs = (MODEL_FLIGHTS, MODEL_DATES, MODEL_CARRIERS, MODEL_AIRPORTS)
    read_days = partial(warehouse.table(MODEL_FLIGHTS).read_days, "flight_date")
    return FlightModel(*[warehouse.read(spec) for spec in specs], read_days)


def semantic_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the model; return all measures and the on-time KPI by month, carrier and origin."""
    warehouse = Warehouse.scratch(spark, "model")
    refresh_model(FlightModel.from_inputs(spark, data_dir), warehouse)
    model = read_stored_model(warehouse)
    grain = ["month_start", "carrier_code", "origin_code"]
    flights = model.flights.withColumn("month_start", month_start("flight_date"))
    summary = with_on_time_kpi(summarize(flights, grain, FLIGHT_MEASURES))
    enriched = join_dimension(summary, carrier_link(model.carriers))
    enriched = join_dimension(enriched, airport_link(model.airports))
    return enriched.select(
        *grain, "carrier_name", "state_code", *FLIGHT_MEASURES, "kpi_status"
    )


def _build_carrier_summary(flights: DataFrame, run: Run) -> DataFrame:
    grain = [month_start("flight_date").alias("month_start"), "carrier_code"]
    summary = summarize(with_clean_codes(flights), grain, SUMMARY_MEASURES)
    return summary.withColumn("run_id", lit(run.run_id))


def rebuild_summary(flights: DataFrame, warehouse: Warehouse, run: Run) -> int:
    """Fully rebuild the monthly carrier summary."""
    summary = warehouse.table(CARRIER_SUMMARY)
    with RunLog(warehouse).run("summary_rebuild", STAR_SYSTEM, run):
        run.counts = LoadCounts(
            rows_out=summary.rewrite(_build_carrier_summary(flights, run))
        )
    return run.counts.rows_out


def refresh_changed_months(
    flights: DataFrame, changes: DataFrame, warehouse: Warehouse, run: Run
) -> int:
    """Incrementally apply ``changes`` to the summary of ``flights``, matching a full rebuild.

    Only months in the change feed and the original months of changed flights are recomputed.
    """
    flights = flights.select("flight_id", *MODEL_FLIGHTS.columns)
    changed_ids = changes.select("flight_id").distinct()
    previous_rows = lookup(flights, changed_ids, ["flight_id"], "left_semi")
    dates = changes.select("flight_date").union(previous_rows.select("flight_date"))
    months = dates.select(month_start("flight_date").alias("month_start"))
    summary = warehouse.table(CARRIER_SUMMARY)

    with RunLog(warehouse).run("summary_refresh", STAR_SYSTEM, run):
        changed_partitions = summary.partitions_of(months)
        affected = flights.filter(in_months("flight_date", changed_partitions))
        refreshed = _build_carrier_summary(
            apply_changes(affected, changes, ["flight_id"]), run
        )
        run.counts = LoadCounts(
            rows_out=summary.replace_partitions(refreshed, changed_partitions)
        )
    return run.counts.rows_out


def changed_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the carrier summary with refreshed months flagged."""
    staging = read_input(spark, data_dir, "staging_flights")
    changes = read_input(spark, data_dir, "flight_changes")
    warehouse = Warehouse.scratch(spark, "summary")
    refresh_run = Run()
    rebuild_summary(staging, warehouse, Run())
    refresh_changed_months(staging, changes, warehouse, refresh_run)
    summary = warehouse.read(CARRIER_SUMMARY)
    return summary.withColumn("refreshed", col("run_id") == refresh_run.run_id).drop(
        "run_id"
    )
