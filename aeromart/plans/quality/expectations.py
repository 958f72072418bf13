"""Evaluate data quality rules, quarantine failing rows and track failures over time."""

from collections.abc import Collection, Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from aeromart.concurrency import run_concurrently
from aeromart.functions.dates import timestamp_literal
from aeromart.operators import rules
from aeromart.operators.changes import (
    DELETE,
    LOG_POSITION_COLUMNS,
    is_operation,
    latest_changes,
)
from aeromart.operators.incremental import append_new_keys
from aeromart.operators.joins import lookup, union_all
from aeromart.operators.ordering import with_window_columns
from aeromart.operators.rules import INVALID_RULE_COUNT, ERROR, WARN, Rule, RuleSet
from aeromart.operators.run_log import LoadCounts, Run, RunLog
from aeromart.plans.flights import STAR_SYSTEM, hard_rule_failures, passes_hard_rules
from aeromart.sources.readers import create_local_dataframe, read_input
from aeromart.sources.schemas import DQ_RESULTS, DQ_RULES, STAGING_FLIGHTS
from aeromart.sources.warehouse import TableSpec, Warehouse

VALIDATED_TABLES = ("staging_flights", "legacy_flights", "run_log", "carriers")
ROUTING_COLUMNS = dict.fromkeys(["routed_to", "error_rules", "warn_rules"], "string")

# Default staging rules for a new warehouse: (column, type, condition, severity).
DEFAULT_RULES = (
    ("dep_delay", "range", "dep_delay BETWEEN -120 AND 1440", WARN),
    ("arr_delay", "range", "arr_delay BETWEEN -120 AND 1440", WARN),
    ("origin_code", "not_null", "origin_code IS NOT NULL", ERROR),
    ("dest_code", "not_null", "dest_code IS NOT NULL", ERROR),
    ("cancelled", "enum", "cancelled IN (0, 1)", ERROR),
    (
        "flight_date",
        "range",
        "flight_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'",
        ERROR,
    ),
    ("distance_miles", "range", "distance_miles BETWEEN 0 AND 5000", WARN),
    (
        "carrier_code",
        "lookup",
        "carrier_code IN (SELECT carrier_code FROM carriers)",
        ERROR,
    ),
)

RULE_RESULTS = TableSpec("rule_results", {**DQ_RESULTS, **rules.RESULT_COLUMNS})
ACCEPTED_FLIGHTS = TableSpec("accepted_flights", {**STAGING_FLIGHTS, **ROUTING_COLUMNS})
QUARANTINED_FLIGHTS = TableSpec("quarantined_flights", ACCEPTED_FLIGHTS.columns)
TRIAGE_QUEUE = TableSpec(
    "quarantine_records",
    {
        "flight_id": "bigint",
        "rule_id": "bigint",
        "rule_type": "string",
        "target_column": "string",
        "raw_payload": "string",
        "failed_at": "timestamp_ntz",
    },
)


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build the default rule table for an input directory that doesn't have one."""
    defaults = [
        Rule(rule_id, "staging_flights", condition, severity, rule_type, column)
        for rule_id, (column, rule_type, condition, severity) in enumerate(
            DEFAULT_RULES, 1
        )
    ]
    return create_local_dataframe(
        spark, [asdict(rule) | {"is_active": True} for rule in defaults], DQ_RULES
    )


def record_expectations(
    tables: Mapping[str, DataFrame], rules_df: DataFrame, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Evaluate the active rules as a logged run, append the results and return them."""
    results_table = warehouse.table(RULE_RESULTS)
    with RunLog(warehouse).run("rule_check", STAR_SYSTEM, run):
        results = rules.run_expectations(tables, rules_df)
        next_id = 1 + (results_table.read().agg(F.max("result_id")).first()[0] or 0)
        run_metadata = {"run_id": run.run_id, "evaluated_at": run.started_at}
        records = [
            row | run_metadata | {"result_id": i}
            for i, row in enumerate(results, next_id)
        ]
        results_table.append(
            create_local_dataframe(
                warehouse.spark, records, RULE_RESULTS.columns
            ).coalesce(1)
        )
        run.counts = LoadCounts(len(results), len(results), 0)
    return create_local_dataframe(warehouse.spark, results, rules.RESULT_COLUMNS)


def route_flights(
    staging: DataFrame, rule_set: RuleSet, warehouse: Warehouse
) -> LoadCounts:
    """Overwrite the accepted and quarantined flight tables and log their row counts."""

    def write_routed_flights(evaluated: DataFrame) -> LoadCounts:
        accepted, quarantined = rules.route_by_severity(evaluated)
        loaded_count, rejected_count = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(ACCEPTED_FLIGHTS).overwrite(accepted),
            lambda: warehouse.table(QUARANTINED_FLIGHTS).overwrite(quarantined),
        )
        return LoadCounts(loaded_count + rejected_count, loaded_count, rejected_count)

    with RunLog(warehouse).run("severity_routing", STAR_SYSTEM) as run:
        run.counts = rule_set.judge(staging, write_routed_flights)
    return run.counts


def fill_triage_queue(
    staging: DataFrame, rule_set: RuleSet, warehouse: Warehouse, run: Run
) -> int:
    """Append a record for each (flight, failed rule) pair that isn't already in the queue."""

    def append_failures(evaluated: DataFrame) -> int:
        records = rules.quarantine_records(evaluated, rule_set.rules, "flight_id")
        records = records.withColumn("failed_at", timestamp_literal(run.started_at))
        return append_new_keys(
            warehouse.table(TRIAGE_QUEUE), records, ["flight_id", "rule_id"]
        )

    return rule_set.judge(staging, append_failures)


def read_staging_rules(
    spark: SparkSession, data_dir: str, severities: Collection[str]
) -> RuleSet:
    """Read the active staging rules for the given severities, with carriers as a lookup table."""
    active_rules = rules.get_active_rules(
        read_input(spark, data_dir, "dq_rules"), "staging_flights"
    )
    return RuleSet(
        [rule for rule in active_rules if rule.severity in severities],
        {"carriers": read_input(spark, data_dir, "carriers")},
    )


def expectation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each active rule, reporting -1 if a rule can't be evaluated."""
    tables = {name: read_input(spark, data_dir, name) for name in VALIDATED_TABLES}
    rules_df = read_input(spark, data_dir, "dq_rules")
    return record_expectations(
        tables, rules_df, Warehouse.scratch(spark, "quality"), Run()
    )


def severity_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged flight's routing decision and the ERROR and WARN rules it fails."""
    warehouse = Warehouse.scratch(spark, "quality")
    staging = read_input(spark, data_dir, "staging_flights")
    route_flights(
        staging, read_staging_rules(spark, data_dir, (ERROR, WARN)), warehouse
    )
    routed = [warehouse.read(spec) for spec in (ACCEPTED_FLIGHTS, QUARANTINED_FLIGHTS)]
    return union_all(routed).select("flight_id", *ROUTING_COLUMNS)


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one triage record per staged flight and failed ERROR rule, with the raw payload."""
    warehouse = Warehouse.scratch(spark, "quality")
    staging = read_input(spark, data_dir, "staging_flights")
    fill_triage_queue(
        staging, read_staging_rules(spark, data_dir, (ERROR,)), warehouse, Run()
    )
    return warehouse.read(TRIAGE_QUEUE).drop("failed_at")


def _failing_columns() -> Column:
    return concat_ws(
        ",", *[when(fails, name) for name, fails in hard_rule_failures().items()]
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate each quarantined flight's latest change and report whether it can be released."""
    staging = read_input(spark, data_dir, "staging_flights")
    invalid = staging.filter(~passes_hard_rules())
    quarantined = invalid.select("flight_id", _failing_columns().alias("failed_before"))
    changes = read_input(spark, data_dir, "flight_changes")
    revalidated = changes.select(
        "flight_id", *LOG_POSITION_COLUMNS, _failing_columns().alias("failed_after")
    )
    latest = latest_changes(revalidated, ["flight_id"])

    is_unchanged = col("op_code").isNull()
    is_deleted = is_operation(DELETE)
    outcome = (
        when(is_unchanged, "UNTOUCHED")
        .when(is_deleted, "DELETED")
        .when(col("failed_after") == "", "RELEASED")
        .otherwise("STILL_FAILING")
    )
    failed_now = when(is_unchanged, col("failed_before")).when(
        ~is_deleted, col("failed_after")
    )
    return quarantined.join(latest, "flight_id", "left").select(
        "flight_id",
        "failed_before",
        outcome.alias("outcome"),
        failed_now.alias("failed_now"),
        col("start_lsn").alias("last_lsn"),
    )


def get_failed_results(results: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return failed results ranked by recency and joined to their rule definitions."""
    failures = results.select(*DQ_RESULTS).filter(~col("passed"))
    newest_first = [desc("evaluated_at"), desc("result_id")]
    ranked = with_window_columns(
        failures, [], newest_first, running={"recency": lit(1)}
    )
    return lookup(ranked, rules_df, ["rule_id"]).select(
        "result_id",
        "recency",
        "run_id",
        "rule_id",
        "evaluated_at",
        "failing_rows",
        "target_table",
        "rule_definition",
        "severity",
    )


def find_failure_streaks(results: DataFrame, shortest: int = 2) -> DataFrame:
    """Find each rule's streaks of ``shortest`` or more failures, with a ``still_failing`` flag."""
    # Gaps and islands: failures share a streak if and only if their later pass counts are equal.
    with_pass_counts = with_window_columns(
        results.select(*DQ_RESULTS).drop("run_id"),
        ["rule_id"],
        [desc("evaluated_at"), desc("result_id")],
        running={"later_passes": col("passed").cast("int")},
    )
    streaks = (
        with_pass_counts.filter(~col("passed"))
        .groupBy("rule_id", "later_passes")
        .agg(
            F.min(struct("evaluated_at", "result_id"))["result_id"].alias(
                "first_result_id"
            ),
            F.min("evaluated_at").alias("first_failed_at"),
            F.max("evaluated_at").alias("last_failed_at"),
            count("*").alias("failures"),
            count_if(col("failing_rows") == INVALID_RULE_COUNT).alias("broken"),
            F.max("failing_rows").alias("worst_failing_rows"),
        )
    )
    qualifying = streaks.filter(col("failures") >= shortest)
    return qualifying.withColumn("still_failing", col("later_passes") == 0).drop(
        "later_passes"
    )


def failed_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failures in ``dq_results``, ranked by recency, with their rule definitions."""
    results = read_input(spark, data_dir, "dq_results")
    return get_failed_results(results, read_input(spark, data_dir, "dq_rules"))


def repeated_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's streaks of two or more consecutive failures, flagging ongoing ones."""
    return find_failure_streaks(read_input(spark, data_dir, "dq_results"))
