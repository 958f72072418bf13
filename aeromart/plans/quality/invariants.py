"""Post-load invariant checks and reports on the rows that violate them."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    size,
    struct,
    when,
)

from aeromart.functions.text import clean_code
from aeromart.operators.checks import (
    evaluate_checks,
    find_duplicate_keys,
    find_orphans,
    implication_violations,
    find_missing_members,
)
from aeromart.operators.cleanse import normalize_text
from aeromart.operators.joins import (
    find_hot_keys,
    lookup,
    find_lookup_violations,
    with_membership,
)
from aeromart.operators.star import Relationship
from aeromart.plans.flights import NATURAL_KEY, calendar, with_clean_codes
from aeromart.plans.quality.reconciliation import reconcile_months
from aeromart.sources.readers import read_input
from aeromart.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Non-key columns that describe a flight's outcome.
OUTCOME_COLUMNS = (
    "dep_delay",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "distance_miles",
)


class QualityGateError(RuntimeError):
    """Raised when at least one invariant check fails."""


@dataclass(frozen=True)
class QualityGateReport:
    """Per-invariant results, the months with row count drift and the names of failed checks."""

    verdicts: DataFrame
    drifting_months: DataFrame
    failed_checks: list[str]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed_checks

    def raise_if_failed(self) -> None:
        """Raise ``QualityGateError`` if any check failed."""
        if not self.passed:
            raise QualityGateError(f"Failed checks: {', '.join(self.failed_checks)}")


def _find_cancelled_with_arrival(fact: DataFrame, arrival: str) -> DataFrame:
    return implication_violations(fact, col("cancelled") == 1, col(arrival).isNull())


def check_invariants(
    staging: DataFrame,
    fact: DataFrame,
    relationships: Mapping[str, Relationship],
    arrival: str,
) -> QualityGateReport:
    """Run all invariant checks without stopping at the first failure.

    ``relationships`` must contain the roles date, carrier, origin and dest. ``arrival`` is the name
    of the fact table's arrival time column.
    """
    drifting_months = reconcile_months(staging, fact).filter(
        col("drift_status") == "DRIFT"
    )
    drifting_months = materialize(drifting_months, "drifting-months")
    carrier_rel = relationships["carrier"]
    airport_rel = relationships["origin"]
    violations = {
        "month_counts": drifting_months,
        "orphan_rows": find_orphans(fact, relationships),
        "carrier_keys": find_duplicate_keys(carrier_rel.dimension, [carrier_rel.key]),
        "airport_keys": find_duplicate_keys(airport_rel.dimension, [airport_rel.key]),
        "date_coverage": find_missing_members(fact, relationships["date"]),
        "cancelled_arrival": _find_cancelled_with_arrival(fact, arrival),
    }
    results = materialize(evaluate_checks(violations), "verdicts")
    result_rows = sorted(results.collect())
    for name, count, passed in result_rows:
        logger.info(
            "%s: %s", name, "passed" if passed else f"FAILED with {count} violations"
        )
    return QualityGateReport(
        results,
        drifting_months,
        [row.check_name for row in result_rows if not row.passed],
    )


def build_code_relationships(
    carriers: DataFrame, airports: DataFrame
) -> dict[str, Relationship]:
    """Build the dimension relationships for a fact table that uses plain codes as foreign keys."""
    return {
        "date": Relationship("date_key", calendar(carriers.sparkSession), "date_key"),
        "carrier": Relationship("carrier_code", carriers, "carrier_code"),
        "origin": Relationship("origin_code", airports, "airport_code"),
        "dest": Relationship("dest_code", airports, "airport_code"),
    }


def validate_legacy_fact(spark: SparkSession, data_dir: str) -> QualityGateReport:
    """Validate the legacy fact table against staging and the carrier and airport lookup tables."""
    carriers = normalize_text(
        read_input(spark, data_dir, "carriers"), code_cols=["carrier_code"]
    )
    airports = normalize_text(
        read_input(spark, data_dir, "airports"), code_cols=["airport_code"]
    )
    return check_invariants(
        read_input(spark, data_dir, "staging_flights"),
        with_clean_codes(read_input(spark, data_dir, "legacy_flights")),
        build_code_relationships(carriers, airports),
        arrival="arr_time",
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one check result per invariant for the legacy warehouse."""
    return validate_legacy_fact(spark, data_dir).verdicts


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned date, carrier and airport foreign keys with their fact row counts."""
    fact = with_clean_codes(read_input(spark, data_dir, "legacy_flights"))
    relationships = build_code_relationships(
        read_input(spark, data_dir, "carriers"), read_input(spark, data_dir, "airports")
    )
    orphans = find_orphans(fact, relationships).withColumn(
        "key_role", explode("orphan_roles")
    )
    key_value = coalesce(
        *[
            when(col("key_role") == role, col(relationship.foreign_key).cast("string"))
            for role, relationship in relationships.items()
        ]
    )
    return orphans.groupBy("key_role", key_value.alias("key_value")).agg(
        F.count("*").alias("fact_rows"),
        count_if(size("orphan_roles") == 1).alias("sole_fault_rows"),
        F.min("fact_flight_id").alias("first_fact_id"),
    )


def uncovered_fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact date keys that are missing from the calendar and so drop out of reports."""
    fact = read_input(spark, data_dir, "legacy_flights")
    return find_missing_members(
        fact, Relationship("date_key", calendar(spark), "date_key")
    )


def cancelled_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows that are marked as cancelled but have an arrival time."""
    return _find_cancelled_with_arrival(
        read_input(spark, data_dir, "legacy_flights"), "arr_time"
    )


def double_loaded_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging flight IDs that are duplicated in the fact table."""
    return find_duplicate_keys(
        read_input(spark, data_dir, "legacy_flights"), ["flight_id"]
    )


def unknown_carrier_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown staging carrier codes, distinguishing misspellings from missing carriers."""
    carriers = read_input(spark, data_dir, "carriers")
    carrier_updates = read_input(spark, data_dir, "carrier_updates")
    staging = read_input(spark, data_dir, "staging_flights")
    code_stats = staging.groupBy("carrier_code").agg(
        F.count("*").alias("flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    codes = find_lookup_violations(code_stats, "carrier_code", carriers, "carrier_code")
    codes = codes.withColumn("clean_code", clean_code("carrier_code"))
    codes = with_membership(codes, "clean_code", carriers, "carrier_code", "listed")
    codes = with_membership(
        codes, "clean_code", carrier_updates, clean_code("carrier_code"), "registered"
    )
    finding = (
        when(col("clean_code") == "", "BLANK")
        .when(col("listed"), "SPELLING")
        .when(col("registered"), "IN_REGISTER")
        .otherwise("UNKNOWN")
    )
    return codes.select(
        "carrier_code",
        "clean_code",
        finding.alias("finding"),
        "flights",
        "first_date",
        "last_date",
    )


def natural_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate natural keys in staging, classified by what deduplication would drop.

    The dropped row is a plain duplicate (REPEAT), a superseded version (CORRECTION), or possibly a
    different flight when there is no departure time to distinguish them (NO_DEP_TIME).
    """
    staging = read_input(spark, data_dir, "staging_flights")
    # Few keys collide, so filter to their rows before the expensive distinct counts.
    duplicate_keys = staging.groupBy(*NATURAL_KEY).count().filter(col("count") > 1)
    hot_keys = find_hot_keys(staging, NATURAL_KEY)
    collisions = (
        lookup(
            staging,
            duplicate_keys,
            NATURAL_KEY,
            "left_semi",
            nulls_match=True,
            hot=hot_keys,
        )
        .groupBy(*NATURAL_KEY, *OUTCOME_COLUMNS, "loaded_at")
        .agg(F.count("*").alias("rows"), F.max("flight_id").alias("flight_id"))
        .groupBy(*NATURAL_KEY)
        .agg(
            F.sum("rows").alias("copies"),
            count_distinct(struct(*OUTCOME_COLUMNS)).alias("variants"),
            count_distinct("loaded_at").alias("loads"),
            F.max(struct("loaded_at", "flight_id"))["flight_id"].alias(
                "kept_flight_id"
            ),
        )
    )
    collision_kind = (
        when(col("dep_time").isNull(), "NO_DEP_TIME")
        .when(col("variants") == 1, "REPEAT")
        .otherwise("CORRECTION")
    )
    return collisions.withColumn("collision_kind", collision_kind)
