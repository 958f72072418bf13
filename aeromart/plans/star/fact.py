"""The star schema's flight fact table and its denormalized view."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from aeromart.concurrency import run_concurrently
from aeromart.functions.columns import all_of, is_true
from aeromart.functions.dates import date_from_key
from aeromart.functions.hashing import UTF16
from aeromart.functions.text import clean_code
from aeromart.operators.checks import split_quarantine
from aeromart.operators.cleanse import fill_defaults
from aeromart.operators.derive import AUDIT_COLUMNS, flag_on_time, with_clock_time
from aeromart.operators.incremental import append_new_keys
from aeromart.operators.joins import lookup, with_membership
from aeromart.operators.run_log import LoadCounts, Run
from aeromart.operators.star import Relationship, build_fact, flatten_star
from aeromart.plans.flights import (
    BY_FLIGHT_DATE,
    CLOCKS,
    CODES,
    DIMENSION_KEYS,
    FLAG_DEFAULTS,
    HASHED_FACT_COLUMNS,
    LATE_MINUTES,
    in_calendar,
    with_clean_codes,
)
from aeromart.plans.star.dimensions import read_star_inputs
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import STAGING_FLIGHTS
from aeromart.sources.warehouse import SINGLE_PARTITION, TableSpec, Warehouse

# The staging id is part of the key, so a flight that was staged twice is loaded twice.
STAR_KEY_COLUMNS = ("flight_id", "date_key", *CODES, "dep_time")


def with_star_flags(flights: DataFrame) -> DataFrame:
    """Add the on-time flag, treating a null delay as zero, and fill flag defaults."""
    flagged_df = flag_on_time(
        flights, "arr_delay", "cancelled", LATE_MINUTES, null_as_zero=True
    )
    return fill_defaults(flagged_df, FLAG_DEFAULTS)


def with_star_keys(flights: DataFrame) -> DataFrame:
    """Add the star schema's hash keys, date key and clock times."""
    return build_fact(
        flights,
        "flight_hk",
        STAR_KEY_COLUMNS,
        "flight_date",
        DIMENSION_KEYS,
        CLOCKS,
        UTF16,
    )


FACT_FLIGHT = TableSpec(
    "fact_flight",
    {
        "flight_hk": "string",
        "flight_id": "bigint",
        **HASHED_FACT_COLUMNS,
        **AUDIT_COLUMNS,
    },
    BY_FLIGHT_DATE,
    generate=with_star_keys,
)
FACT_QUARANTINE = TableSpec(
    "fact_quarantine",
    {**STAGING_FLIGHTS, "broken_key": "string", "run_id": "string"},
    SINGLE_PARTITION,
)


def split_loadable(
    staging: DataFrame, carriers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split staged flights into valid rows, which match every dimension, and orphan rows.

    For orphan rows, ``broken_key`` names the first unmatched dimension.
    """
    flagged_df = with_membership(
        staging, clean_code("carrier_code"), carriers, "carrier_code", "_listed"
    )
    key_checks = {
        "date": in_calendar(),
        "carrier": col("_listed"),
        "origin": col("origin_code").isNotNull(),
        "dest": col("dest_code").isNotNull(),
    }
    valid_df, orphan_df = split_quarantine(flagged_df, all_of(key_checks.values()))
    broken_key = coalesce(
        *[when(~is_true(check), role) for role, check in key_checks.items()]
    )
    return valid_df.drop("_listed"), orphan_df.withColumn(
        "broken_key", broken_key
    ).drop("_listed")


def insert_flights(
    flights: DataFrame, warehouse: Warehouse, run: Run, spec: TableSpec = FACT_FLIGHT
) -> int:
    """Append flights that are not yet in the fact table and return the inserted row count."""
    fact_df = with_star_keys(run.stamp(with_star_flags(flights), "staging_flights"))
    return append_new_keys(warehouse.table(spec), fact_df, ["flight_hk"])


def load_fact(
    staging: DataFrame, carriers: DataFrame, warehouse: Warehouse, run: Run
) -> LoadCounts:
    """Insert new staged flights into the fact table and quarantine orphan rows.

    Both writes skip existing keys, so a restart completes the load without duplicates. The
    written and rejected counts include only rows added by this run.
    """
    valid_df, orphan_df = split_loadable(staging, carriers)
    quarantine_df = orphan_df.withColumn("run_id", lit(run.run_id))
    counts = run_concurrently(
        warehouse.spark,
        staging.count,
        lambda: insert_flights(valid_df, warehouse, run),
        lambda: append_new_keys(
            warehouse.table(FACT_QUARANTINE), quarantine_df, ["flight_id"]
        ),
    )
    return LoadCounts(*counts)


def load_quarantined(carriers: DataFrame, warehouse: Warehouse, run: Run) -> LoadCounts:
    """Move quarantined flights that now match a carrier into the fact table."""
    quarantine_table = warehouse.table(FACT_QUARANTINE)
    quarantine_df = quarantine_table.read()
    valid_df, orphan_df = split_loadable(quarantine_df, carriers)
    return LoadCounts(
        quarantine_df.count(),
        insert_flights(valid_df, warehouse, run),
        quarantine_table.rewrite(orphan_df),
    )


def delete_flights(flights: DataFrame, warehouse: Warehouse) -> None:
    """Delete fact and quarantine rows by ``flight_id`` so the flights can be reloaded."""
    flight_ids = flights.select("flight_id").distinct()
    for spec in (replace(FACT_FLIGHT, generate=None), FACT_QUARANTINE):
        table = warehouse.table(spec)
        date_columns = (
            {}
            if "flight_date" in spec.columns
            else {"flight_date": date_from_key("date_key")}
        )
        matched_df = lookup(
            table.read().withColumns(date_columns),
            flight_ids,
            ["flight_id"],
            "left_semi",
        )
        if partitions := table.partitions_of(matched_df):
            remaining_df = lookup(
                table.read(partitions).withColumns(date_columns),
                flight_ids,
                ["flight_id"],
                "left_anti",
            )
            table.replace_partitions(remaining_df, partitions)


def star_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a full load from staging."""
    warehouse = Warehouse.scratch(spark, "star")
    staging = read_input(spark, data_dir, "staging_flights")
    load_fact(staging, read_input(spark, data_dir, "carriers"), warehouse, Run())
    return warehouse.read(FACT_FLIGHT).drop(*AUDIT_COLUMNS)


def flat_flight_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to its carrier and both airports, dropping flights missing any match."""
    staging, carriers, airports = read_star_inputs(spark, data_dir)

    def build_airport_relationship(role: str) -> Relationship:
        columns = {"name": "airport_name", "city": "city_name", "state": "state_code"}
        attributes = {f"{role}_{suffix}": column for suffix, column in columns.items()}
        return Relationship(f"{role}_code", airports, "airport_code", attributes)

    relationships = [
        Relationship(
            "carrier_code", carriers, "carrier_code", {"carrier_name": "carrier_name"}
        ),
        build_airport_relationship("origin"),
        build_airport_relationship("dest"),
    ]
    flights = with_clean_codes(staging.filter(in_calendar())).drop(
        "origin_city", "dest_city"
    )
    denormalized_df = with_clock_time(
        with_star_flags(flatten_star(flights, relationships)), CLOCKS
    )
    return denormalized_df.select(
        "flight_id",
        "flight_date",
        *[name for rel in relationships for name in (rel.foreign_key, *rel.attributes)],
        *[
            name
            for name in HASHED_FACT_COLUMNS
            if name not in ("date_key", *DIMENSION_KEYS)
        ],
    )
