"""Evaluate data quality rules on streaming flight data."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from aeromart.operators.joins import union_all
from aeromart.operators.rules import (
    INVALID_RULE_COUNT,
    Rule,
    RuleSet,
    get_active_rules,
    failure_counts,
)
from aeromart.sources.scratch import materialize, temporary_scratch
from aeromart.sources.warehouse import Layout, TableSpec, Warehouse
from aeromart.streaming.runner import start

# Holds the running totals as of each of the last two batches. A batch adds its counts to the
# previous batch's totals and overwrites the other partition, which makes replays idempotent.
RULE_MONITOR = TableSpec(
    "rule_monitor",
    {
        "load_day": "date",
        "rule_id": "bigint",
        "rows_checked": "bigint",
        "failing_rows": "bigint",
        "passed": "boolean",
        "batch_no": "bigint",
    },
    Layout({"slot": "batch_no % 2"}, gather=False),
)


def _count_daily_failures(
    flagged: DataFrame, sound: Sequence[Rule], rules: Sequence[Rule]
) -> DataFrame:
    daily_df = failure_counts(
        flagged, sound, [col("loaded_at").cast("date").alias("load_day")]
    )
    rule_structs = [
        struct(
            lit(rule.rule_id).cast("bigint").alias("rule_id"),
            (col(rule.flag) if rule in sound else lit(INVALID_RULE_COUNT)).alias(
                "failing_rows"
            ),
        )
        for rule in rules
    ]
    counts_df = daily_df.select(
        "load_day", "rows_checked", inline(array(*rule_structs))
    )
    return materialize(counts_df, "rule-counts")


def _aggregate_rule_counts(counts_df: DataFrame) -> DataFrame:
    """Sum counts per day and rule. A rule that errored in any batch is invalid for all days."""
    daily_df = counts_df.groupBy("load_day", "rule_id").agg(
        F.sum("rows_checked").alias("rows_checked"),
        F.sum("failing_rows").alias("failing_rows"),
        bool_or(col("failing_rows") == INVALID_RULE_COUNT).alias("broke"),
    )
    is_invalid_rule = bool_or("broke").over(Window.partitionBy("rule_id"))
    failure_count = when(is_invalid_rule, INVALID_RULE_COUNT).otherwise(
        col("failing_rows")
    )
    return daily_df.withColumns(
        {"failing_rows": failure_count, "passed": failure_count == 0}
    )


def monitor_batch(
    rule_set: RuleSet, warehouse: Warehouse, batch: DataFrame, batch_no: int
) -> None:
    """Count a micro-batch's failures per load day and rule, and write the updated totals."""
    table = warehouse.table(RULE_MONITOR)
    previous_df = table.read([(batch_no - 1) % 2]).filter(
        col("batch_no") == batch_no - 1
    )
    with temporary_scratch(warehouse.spark):
        count_dfs = [
            page.evaluate(batch, partial(_count_daily_failures, rules=page.rules))
            for page in rule_set.pages
        ]
        totals_df = _aggregate_rule_counts(
            union_all([previous_df.drop("passed", "batch_no"), *count_dfs])
        )
        table.replace_partitions(totals_df.withColumn("batch_no", lit(batch_no)))


def read_rule_totals(warehouse: Warehouse) -> DataFrame:
    """Return the current failure counts per load day and rule."""
    totals_df = warehouse.read(RULE_MONITOR)
    latest_batch_no = totals_df.agg(F.max("batch_no")).scalar()
    return totals_df.filter(col("batch_no") == latest_batch_no).drop("batch_no")


def stream_rules(
    flights: DataFrame,
    rules_df: DataFrame,
    lookups: Mapping[str, DataFrame],
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain failure counts per load day for the staging rules that are active at startup.

    An invalid rule reports a count of -1 and does not stop the stream.
    """
    rule_set = RuleSet(get_active_rules(rules_df, "staging_flights"), lookups)
    writer = flights.writeStream.foreachBatch(
        partial(monitor_batch, rule_set, warehouse)
    )
    return start(writer, warehouse.checkpoint(RULE_MONITOR.name), interval)
