"""A lightweight natural-key star schema, loaded from raw deliveries one date window at a time.

Only rows missing a date or carrier are dropped, so cancelled and diverted flights are retained.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aeromart.concurrency import run_concurrently
from aeromart.operators import dimensions
from aeromart.operators.checks import count_table_rows
from aeromart.operators.cleanse import (
    Conversion,
    convert_types,
    fill_defaults,
    filter_load_window,
    drop_rows_with_nulls,
    resolve_columns,
)
from aeromart.operators.derive import with_clock_time, with_date_key, with_lineage_id
from aeromart.operators.incremental import append_new_keys, upsert_latest
from aeromart.operators.run_log import LoadCounts, RunLog
from aeromart.plans.flights import (
    AIRPORT_ROLE_COLUMNS,
    BY_DATE_KEY,
    CLOCKS,
    CODES,
    FLAG_DEFAULTS,
    LAKE_SYSTEM,
    NATURAL_KEY,
    with_clean_codes,
)
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import FLIGHT, RAW_FLIGHTS, RAW_NAMES, select_fields
from aeromart.sources.warehouse import TableSpec, Warehouse

logger = logging.getLogger(__name__)

LINEAGE_KEY_COLUMNS = (
    *NATURAL_KEY,
    "arr_time",
    "distance_miles",
    "cancelled",
    "diverted",
)
DELIVERY_ORDER = select_fields(RAW_FLIGHTS, ["loaded_at", "source_file", "line_no"])
MEASURE_COLUMNS = ("dep_delay", "arr_delay", "cancelled", "diverted", "distance_miles")

TYPED_FLIGHTS = TableSpec(
    "light_silver_flights",
    {"lineage_id": "string", "date_key": "int", **FLIGHT, **DELIVERY_ORDER},
    BY_DATE_KEY,
)
LIGHT_DIM_DATE = TableSpec(
    "light_dim_date",
    {
        "date_key": "int",
        "flight_date": "date",
        **dict.fromkeys(["year_no", "quarter_no", "month_no", "day_no"], "int"),
        "month_name": "string",
    },
)
LIGHT_DIM_CARRIER = TableSpec(
    "light_dim_carrier", {"carrier_code": "string", "carrier_name": "string"}
)
LIGHT_DIM_AIRPORT = TableSpec(
    "light_dim_airport",
    {"airport_id": "bigint", "airport_code": "string", "city_name": "string"},
)
LIGHT_FACT = TableSpec(
    "light_fact_flight",
    {
        "lineage_id": "string",
        "date_key": "int",
        **dict.fromkeys([*CODES, *CLOCKS], "string"),
        **select_fields(FLIGHT, MEASURE_COLUMNS),
        **DELIVERY_ORDER,
    },
    BY_DATE_KEY,
)
LIGHT_TABLES = (
    TYPED_FLIGHTS,
    LIGHT_DIM_DATE,
    LIGHT_DIM_CARRIER,
    LIGHT_DIM_AIRPORT,
    LIGHT_FACT,
)


def cast_raw_flights(raw: DataFrame) -> DataFrame:
    """Rename and cast raw string columns to the flight schema; unparseable values become null."""
    raw = resolve_columns(
        raw, {"op_unique_carrier": ["carrier"]}, {"cancellation_code": "string"}
    )
    conversions = [
        Conversion(RAW_NAMES[name], name, dtype) for name, dtype in FLIGHT.items()
    ]
    typed = convert_types(raw, conversions, on_error="null")
    return fill_defaults(with_clean_codes(typed), FLAG_DEFAULTS)


def get_flights_in_window(
    raw: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return a window's typed flights with ``lineage_id`` and ``date_key``, keeping duplicates."""
    flights = filter_load_window(cast_raw_flights(raw), "flight_date", start, end)
    flights = drop_rows_with_nulls(flights, ["flight_date", "carrier_code"])
    return with_date_key(with_lineage_id(flights, LINEAGE_KEY_COLUMNS), "flight_date")


def add_observed_dates(flights: DataFrame, warehouse: Warehouse) -> int:
    """Append new flight dates to the date dimension."""
    dates = dimensions.derive_date_dimension(flights, "flight_date")
    return append_new_keys(warehouse.table(LIGHT_DIM_DATE), dates, ["date_key"])


def add_observed_carriers(flights: DataFrame, warehouse: Warehouse) -> int:
    """Append new carrier codes to the dimension; deliveries don't include carrier names."""
    carriers = dimensions.derive_dimension(
        flights, "carrier_code", {"carrier_name": "string"}
    )
    return append_new_keys(
        warehouse.table(LIGHT_DIM_CARRIER), carriers, ["carrier_code"]
    )


def load_window(
    raw: DataFrame,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
) -> dict[str, int]:
    """Load deliveries into the silver, dimension and fact tables and return their row counts.

    Only flights from ``start`` to ``end`` are loaded if both are set. Reruns are idempotent.
    """
    with RunLog(warehouse).run("light_star_load", LAKE_SYSTEM) as run:
        run.counts = _merge_window(raw, warehouse, start, end)
    tables = {spec.name: warehouse.read(spec) for spec in LIGHT_TABLES}
    row_counts = dict(count_table_rows(tables, "table_name", "row_count").collect())
    logger.info("Table rows: %s", row_counts)
    return row_counts


def _merge_window(
    raw: DataFrame, warehouse: Warehouse, start: date | None, end: date | None
) -> LoadCounts:
    """Merge a date window, counting silver upserts as rows in and fact upserts as rows out."""
    silver = warehouse.table(TYPED_FLIGHTS)
    order_cols = list(DELIVERY_ORDER)
    silver_count = upsert_latest(
        silver, get_flights_in_window(raw, start, end), ["lineage_id"], order_cols
    )
    silver_df = (
        silver.read_days("flight_date", start, end) if start and end else silver.read()
    )
    flights = filter_load_window(silver_df, "flight_date", start, end)

    roles = {
        role: {**columns, "airport_id": f"{role}_airport_id"}
        for role, columns in AIRPORT_ROLE_COLUMNS.items()
    }
    airports = dimensions.union_roles(flights, roles, "airport_code")
    fact_rows = with_clock_time(flights, CLOCKS)
    fact_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: upsert_latest(
            warehouse.table(LIGHT_FACT), fact_rows, ["lineage_id"], order_cols
        ),
        lambda: add_observed_dates(flights, warehouse),
        lambda: add_observed_carriers(flights, warehouse),
        lambda: append_new_keys(
            warehouse.table(LIGHT_DIM_AIRPORT), airports, ["airport_code"]
        ),
    )
    return LoadCounts(silver_count, fact_count)


def natural_key_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw deliveries into the lightweight star schema and return its fact table."""
    warehouse = Warehouse.scratch(spark, "light-star")
    load_window(read_input(spark, data_dir, "raw_flights"), warehouse)
    return warehouse.read(LIGHT_FACT).drop(*DELIVERY_ORDER)


def observed_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from the dates present in the raw deliveries."""
    warehouse = Warehouse.scratch(spark, "light-star")
    add_observed_dates(
        cast_raw_flights(read_input(spark, data_dir, "raw_flights")), warehouse
    )
    return warehouse.read(LIGHT_DIM_DATE)


def observed_carrier_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a carrier dimension from the codes present in the raw deliveries, with null names."""
    warehouse = Warehouse.scratch(spark, "light-star")
    add_observed_carriers(
        cast_raw_flights(read_input(spark, data_dir, "raw_flights")), warehouse
    )
    return warehouse.read(LIGHT_DIM_CARRIER)
