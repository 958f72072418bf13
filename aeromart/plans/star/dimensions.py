"""Date, carrier and airport dimensions of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from aeromart.concurrency import run_concurrently
from aeromart.functions.dates import timestamp_literal
from aeromart.functions.hashing import UTF16
from aeromart.operators.cleanse import fill_defaults
from aeromart.operators.derive import AUDIT_COLUMNS, with_hash_key, with_record_hash
from aeromart.operators.dimensions import extend_dimension, scd1_apply, scd2_initial
from aeromart.operators.incremental import append_new_keys
from aeromart.operators.joins import lookup, with_membership
from aeromart.operators.merge import evolve_schema, update_where
from aeromart.operators.run_log import Run
from aeromart.plans.flights import (
    AIRPORT_ROLE_COLUMNS,
    CALENDAR_COLUMNS,
    CARRIER_LIST_DATE,
    calendar,
    in_calendar,
)
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import AIRPORTS, CARRIERS, select_fields
from aeromart.sources.warehouse import SINGLE_PARTITION, TableSpec, Warehouse

AIRPORT_ATTRIBUTES = [
    name for name in AIRPORTS if name not in ("airport_code", "hub_listed")
]
VALIDITY_COLUMNS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}

DIM_DATE = TableSpec("dim_date", {**CALENDAR_COLUMNS, **AUDIT_COLUMNS})
DIM_CARRIER = TableSpec(
    "dim_carrier",
    {
        "carrier_hk": "string",
        **CARRIERS,
        **VALIDITY_COLUMNS,
        "record_hash": "string",
        **AUDIT_COLUMNS,
    },
    SINGLE_PARTITION,
)
DIM_AIRPORT = TableSpec(
    "dim_airport",
    {
        "airport_hk": "string",
        **select_fields(AIRPORTS, ["airport_code", *AIRPORT_ATTRIBUTES]),
        "is_hub": "boolean",
        **AUDIT_COLUMNS,
    },
    SINGLE_PARTITION,
)


def build_initial_carrier_versions(carriers: DataFrame, encoding: str) -> DataFrame:
    """Build the initial SCD Type 2 carrier rows with ``carrier_hk`` and ``record_hash``."""
    keyed_df = with_hash_key(carriers, "carrier_code", "carrier_hk", encoding)
    return scd2_initial(
        with_record_hash(keyed_df, list(CARRIERS), encoding), CARRIER_LIST_DATE
    )


def load_dates(warehouse: Warehouse, run: Run, spec: TableSpec = DIM_DATE) -> None:
    """Populate the date dimension if it is empty."""
    table = warehouse.table(spec)
    if table.read().isEmpty():
        table.overwrite(run.stamp(calendar(warehouse.spark), "calendar"))


def load_carriers(carriers: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Insert carriers that are not yet in the dimension."""
    dim_df = run.stamp(build_initial_carrier_versions(carriers, UTF16), "carriers")
    append_new_keys(warehouse.table(DIM_CARRIER), dim_df, ["carrier_hk"])


def load_airports(
    staging: DataFrame, airports: DataFrame | None, warehouse: Warehouse, run: Run
) -> None:
    """Insert new airports found in staging, and update hub flags if ``airports`` is provided."""
    table = warehouse.table(DIM_AIRPORT)

    def build_dimension_rows(new_airports: DataFrame) -> DataFrame:
        keyed_df = with_hash_key(new_airports, "airport_code", "airport_hk", UTF16)
        return run.stamp(fill_defaults(keyed_df, {"is_hub": False}), "staging_flights")

    dim_df = extend_dimension(
        table.read(),
        staging,
        AIRPORT_ROLE_COLUMNS,
        "airport_code",
        build_dimension_rows,
    )
    if airports is not None:
        hubs = airports.filter("hub_listed")
        dim_df = with_membership(
            dim_df, "airport_code", hubs, "airport_code", "hub_listed"
        )
        updates = {
            "is_hub": col("hub_listed"),
            "updated_at": timestamp_literal(run.started_at),
        }
        dim_df = update_where(dim_df, col("is_hub") != col("hub_listed"), updates)
    table.rewrite(dim_df)


def enrich_airports(
    airports: DataFrame, warehouse: Warehouse, run: Run, spec: TableSpec = DIM_AIRPORT
) -> None:
    """Overwrite airport attributes and hub flags from the reference table (SCD Type 1)."""
    table = warehouse.table(spec)
    reference_df = airports.withColumnRenamed("hub_listed", "is_hub")
    attributes = [*AIRPORT_ATTRIBUTES, "is_hub"]
    table.rewrite(
        scd1_apply(
            table.read(), reference_df, "airport_code", attributes, run.started_at
        )
    )


def load_dimensions(
    staging: DataFrame,
    carriers: DataFrame,
    airports: DataFrame | None,
    warehouse: Warehouse,
    run: Run,
) -> None:
    """Load all three dimensions concurrently. The load is idempotent."""
    run_concurrently(
        warehouse.spark,
        lambda: load_airports(staging, airports, warehouse, run),
        lambda: load_carriers(carriers, warehouse, run),
        lambda: load_dates(warehouse, run),
    )


def read_star_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the staging table and the carrier and airport reference tables."""
    table_names = ("staging_flights", "carriers", "airports")
    return [read_input(spark, data_dir, name) for name in table_names]


def star_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier and airport dimension members after an initial load."""
    warehouse = Warehouse.scratch(spark, "star")
    load_dimensions(*read_star_inputs(spark, data_dir), warehouse, Run())
    carriers = warehouse.read(DIM_CARRIER).select(
        lit("carrier").alias("dimension_name"),
        col("carrier_code").alias("member_code"),
        col("carrier_hk").alias("member_hk"),
        col("carrier_name").alias("member_label"),
        "record_hash",
    )
    airports = warehouse.read(DIM_AIRPORT).select(
        lit("airport").alias("dimension_name"),
        col("airport_code").alias("member_code"),
        col("airport_hk").alias("member_hk"),
        col("city_name").alias("member_label"),
        "is_hub",
    )
    return evolve_schema(carriers, airports)


def airport_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched airport dimension; ``enriched`` flags matches in the reference table."""
    airports = read_input(spark, data_dir, "airports")
    warehouse = Warehouse.scratch(spark, "star")
    load_airports(
        read_input(spark, data_dir, "staging_flights"), airports, warehouse, Run()
    )
    enrich_airports(airports, warehouse, Run())
    dim_df = warehouse.read(DIM_AIRPORT).select(
        "airport_code", *AIRPORT_ATTRIBUTES, "is_hub"
    )
    return with_membership(dim_df, "airport_code", airports, "airport_code", "enriched")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full calendar with the number of staged flights per day."""
    daily_counts = (
        read_input(spark, data_dir, "staging_flights")
        .filter(in_calendar())
        .groupBy(col("flight_date").alias("date_value"))
        .agg(count("*").alias("flights"))
    )
    return lookup(calendar(spark), daily_counts, ["date_value"]).fillna(0, ["flights"])
