"""Fact load gated by stored data quality rules, and release of corrected flights from quarantine."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, count_if, isnull, lit, when

from aeromart.concurrency import run_concurrently
from aeromart.functions.columns import any_of
from aeromart.operators.changes import (
    DELETE,
    is_operation,
    latest_changes,
    after_images,
)
from aeromart.operators.checks import split_quarantine
from aeromart.operators.joins import lookup, union_all
from aeromart.operators.merge import missing_rows
from aeromart.operators.rules import (
    ERROR,
    WARN,
    RuleSet,
    failed_rule_ids,
    fails_any,
    raw_payload,
)
from aeromart.operators.run_log import LoadCounts, Run, RunLog
from aeromart.plans.flights import CODES, STAR_SYSTEM
from aeromart.plans.quality.expectations import read_staging_rules
from aeromart.plans.star.dimensions import load_airports, load_dimensions
from aeromart.plans.star.fact import FACT_FLIGHT, insert_flights
from aeromart.sources.readers import read_input
from aeromart.sources.schemas import STAGING_FLIGHTS, select_fields
from aeromart.sources.scratch import materialize_and_measure
from aeromart.sources.warehouse import TableSpec, Warehouse

# Required to build a flight's keys, so they must be non-null regardless of the configured rules.
KEY_COLUMNS = ("flight_date", *CODES)
LINEAGE_COLUMNS = select_fields(
    STAGING_FLIGHTS, ["flight_id", "loaded_at", "source_file"]
)

GATED_FACT = replace(
    FACT_FLIGHT,
    columns={**FACT_FLIGHT.columns, "warn_rules": "string", "released": "boolean"},
)
# Both tables are append-only. A flight stays quarantined until resolved as RELEASED or DELETED.
RULE_QUARANTINE = TableSpec(
    "held_flights",
    LINEAGE_COLUMNS
    | dict.fromkeys(["error_rules", "null_columns", "raw_payload", "run_id"], "string"),
)
QUARANTINE_RESOLUTIONS = TableSpec(
    "held_closures", {"flight_id": "bigint", "outcome": "string", "run_id": "string"}
)


def read_unresolved_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return quarantined flights not yet released or deleted, with failure reasons and payload."""
    return missing_rows(
        warehouse.read(QUARANTINE_RESOLUTIONS),
        warehouse.read(RULE_QUARANTINE),
        ["flight_id"],
    )


def validate_and_load(
    staging: DataFrame, carriers: DataFrame, rule_set: RuleSet, warehouse: Warehouse
) -> LoadCounts:
    """Validate and load flights that have not already been loaded or quarantined.

    A failed ERROR rule or a null key column quarantines the flight. Failed WARN rules are
    recorded on its fact row.
    """
    processed_ids = [
        warehouse.read(spec).select("flight_id")
        for spec in (GATED_FACT, RULE_QUARANTINE)
    ]
    new_flights = missing_rows(union_all(processed_ids), staging, ["flight_id"])

    def write_fact_and_quarantine(evaluated_df: DataFrame) -> LoadCounts:
        invalid_df, valid_df = split_quarantine(evaluated_df, _should_quarantine())
        null_columns = concat_ws(
            ",", *[when(isnull(name), name) for name in KEY_COLUMNS]
        )
        reasons = {"error_rules": failed_rule_ids(ERROR), "null_columns": null_columns}
        audit_columns = {
            "raw_payload": raw_payload(evaluated_df),
            "run_id": lit(run.run_id),
        }
        loaded_count, quarantined_count = run_concurrently(
            warehouse.spark,
            lambda: _insert_validated_flights(valid_df, warehouse, run, released=False),
            lambda: warehouse.table(RULE_QUARANTINE).append(
                invalid_df.withColumns(reasons | audit_columns)
            ),
        )
        return LoadCounts(
            loaded_count + quarantined_count, loaded_count, quarantined_count
        )

    with RunLog(warehouse).run("gated_fact_load", STAR_SYSTEM) as run:
        # Appends can't be rolled back, so first exclude rules that raise an error on any row.
        rule_set.count_failures(new_flights)
        load_dimensions(new_flights, carriers, None, warehouse, run)
        run.counts = rule_set.judge(new_flights, write_fact_and_quarantine)
    return run.counts


def release_corrected(
    changes: DataFrame, rule_set: RuleSet, warehouse: Warehouse
) -> LoadCounts:
    """Revalidate the latest change to each unresolved flight and load the flights that now pass.

    Returns the counts of initially unresolved, released and still unresolved flights.
    """
    with RunLog(warehouse).run("quarantine_release", STAR_SYSTEM) as run:
        unresolved_df = read_unresolved_quarantine(warehouse).select(*LINEAGE_COLUMNS)
        latest_df = lookup(
            unresolved_df, latest_changes(changes, ["flight_id"]), ["flight_id"]
        )
        latest_df, unresolved_count = materialize_and_measure(
            latest_df, "retests", count("*")
        )
        revalidated_df, released_count = rule_set.judge(
            after_images(latest_df).select(*STAGING_FLIGHTS),
            lambda df: materialize_and_measure(
                df, "retested", count_if(~_should_quarantine())
            ),
        )
        released_df = revalidated_df.filter(~_should_quarantine())
        load_airports(released_df, None, warehouse, run)
        _insert_validated_flights(released_df, warehouse, run, released=True)
        flights_by_outcome = {
            "RELEASED": released_df,
            "DELETED": latest_df.filter(is_operation(DELETE)),
        }
        resolutions = union_all(
            [
                df.select("flight_id", lit(outcome).alias("outcome"))
                for outcome, df in flights_by_outcome.items()
            ]
        )
        resolved_count = warehouse.table(QUARANTINE_RESOLUTIONS).append(
            resolutions.withColumn("run_id", lit(run.run_id))
        )
        run.counts = LoadCounts(
            unresolved_count, released_count, unresolved_count - resolved_count
        )
    return run.counts


def _should_quarantine() -> Column:
    return fails_any(ERROR) | any_of(isnull(name) for name in KEY_COLUMNS)


def _insert_validated_flights(
    valid_df: DataFrame, warehouse: Warehouse, run: Run, released: bool
) -> int:
    quality_columns = {"warn_rules": failed_rule_ids(WARN), "released": lit(released)}
    return insert_flights(
        valid_df.withColumns(quality_columns), warehouse, run, GATED_FACT
    )


def rule_gated_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a validated load and the release of flights corrected by CDC."""
    warehouse = Warehouse.scratch(spark, "star")
    rule_set = read_staging_rules(spark, data_dir, (ERROR, WARN))
    staging = read_input(spark, data_dir, "staging_flights")
    validate_and_load(
        staging, read_input(spark, data_dir, "carriers"), rule_set, warehouse
    )
    release_corrected(
        read_input(spark, data_dir, "flight_changes"), rule_set, warehouse
    )
    return warehouse.read(GATED_FACT).select(
        "flight_id",
        "flight_hk",
        "date_key",
        "dep_delay",
        "arr_delay",
        "distance_miles",
        "warn_rules",
        "released",
    )
