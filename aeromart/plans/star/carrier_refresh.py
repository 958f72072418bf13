"""Refresh the star schema's carrier dimension from the carrier registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from aeromart.functions.hashing import UTF16
from aeromart.functions.text import clean_code
from aeromart.operators.checks import (
    evaluate_checks,
    find_duplicate_keys,
    find_missing_members,
)
from aeromart.operators.dimensions import current_rows
from aeromart.operators.joins import lookup, outer_join_totals, with_membership
from aeromart.operators.run_log import LoadCounts, RunLog
from aeromart.operators.star import Relationship
from aeromart.plans.flights import CARRIER_ATTRIBUTES, STAR_SYSTEM
from aeromart.plans.quality.invariants import QualityGateError
from aeromart.plans.star.carrier_history import publish_history, update_carrier_history
from aeromart.plans.star.dimensions import DIM_CARRIER
from aeromart.plans.star.fact import FACT_FLIGHT, load_quarantined
from aeromart.plans.star.rebuild import Star
from aeromart.sources.readers import create_local_dataframe, read_input
from aeromart.sources.schemas import AIRPORTS
from aeromart.sources.warehouse import Warehouse


def refresh_carriers(
    carriers: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> LoadCounts:
    """Publish the carrier history to the dimension and load quarantined flights of new carriers.

    Existing fact rows are unchanged, because all versions of a carrier share its hash key. The
    run fails unless each key has one current version and each fact row has a matching carrier.
    """
    with RunLog(warehouse).run("carrier_refresh", STAR_SYSTEM) as run:
        update_carrier_history(carriers, updates, warehouse)
        publish_history(DIM_CARRIER, UTF16, warehouse, run)
        current = current_rows(warehouse.read(DIM_CARRIER))
        run.counts = load_quarantined(current, warehouse, run)
        relationship = Relationship("carrier_hk", current, "carrier_hk")
        violations = {
            "carrier_keys": find_duplicate_keys(current, ["carrier_hk"]),
            "orphan_rows": find_missing_members(
                warehouse.read(FACT_FLIGHT), relationship
            ),
        }
        if failed := evaluate_checks(violations).filter("NOT passed").collect():
            raise QualityGateError(
                f"Failed checks: {', '.join(row.check_name for row in failed)}"
            )
    return run.counts


def star_carrier_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the star schema; return each carrier's current version and flight counts."""
    warehouse = Warehouse.scratch(spark, "star")
    staging = read_input(spark, data_dir, "staging_flights")
    carriers = read_input(spark, data_dir, "carriers")
    Star(
        staging, carriers, create_local_dataframe(spark, [], AIRPORTS), warehouse
    ).load()
    refresh_carriers(
        carriers, read_input(spark, data_dir, "carrier_updates"), warehouse
    )

    dimension = warehouse.read(DIM_CARRIER)
    fact = warehouse.read(FACT_FLIGHT)
    version_counts = dimension.groupBy("carrier_hk").agg(count("*").alias("versions"))
    flight_counts = fact.groupBy("carrier_hk").agg(
        count("*").alias("flights"), F.sum("is_on_time").alias("on_time_flights")
    )
    counts = outer_join_totals([version_counts, flight_counts], ["carrier_hk"])
    current = lookup(current_rows(dimension), counts, ["carrier_hk"])
    reference_code = clean_code("carrier_code")
    return with_membership(
        current, "carrier_code", carriers, reference_code, "listed"
    ).select(
        "carrier_code",
        "carrier_hk",
        *CARRIER_ATTRIBUTES,
        "valid_from",
        "versions",
        (~col("listed")).alias("is_new"),
        "flights",
        "on_time_flights",
    )
