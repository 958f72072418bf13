"""Data quality rules stored as SQL predicates in a table and evaluated in batches, one scan each.

A rule is a condition that valid rows satisfy. A row fails only when it is false; null passes. A
rule that can't be evaluated is *invalid* and is skipped without affecting the other rules.
"""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    count_if,
    explode,
    size,
    struct,
    to_json,
    when,
)

from aeromart.functions.columns import ColumnLike, matching_labels
from aeromart.operators.checks import split_quarantine
from aeromart.operators.lookups import SubqueryLookup, find_lookups
from aeromart.sources.readers import create_local_dataframe
from aeromart.sources.scratch import materialize

logger = logging.getLogger(__name__)

INVALID_RULE_COUNT = -1
ERROR, WARN = "ERROR", "WARN"
# Rules become part of the query plan, so limit the batch size to keep compilation fast.
RULES_PER_PAGE = 200
# Maps each severity to the array column holding the IDs of the rules that a row failed.
FAILED_ID_COLUMNS = {ERROR: "_failed_errors", WARN: "_failed_warnings"}

# Matches errors caused by a rule rather than the cluster or storage: the SQLSTATE classes for
# unsupported features, multi-row subqueries, invalid values, invalid arguments and raised errors,
# plus the Java regex and format exceptions that Spark propagates unwrapped.
RULE_ERROR_PATTERN = re.compile(
    r"SQLSTATE: (0A|21|22|42|P0)|java\.util\.[\w.]*(PatternSyntax|Format)\w+"
)

RESULT_COLUMNS = {
    "rule_id": "bigint",
    "target_table": "string",
    "severity": "string",
    "failing_rows": "bigint",
    "passed": "boolean",
}


@dataclass(frozen=True)
class Rule:
    """A data quality rule, corresponding to one row of the rule table."""

    rule_id: int
    target_table: str
    rule_definition: str
    severity: str = ERROR
    rule_type: str = "row"
    target_column: str | None = None

    @property
    def flag(self) -> str:
        """Name of the boolean column that indicates whether a row fails this rule."""
        return f"_fails_{self.rule_id}".replace("-", "_")


def get_active_rules(
    rules_df: DataFrame, target_table: str | None = None
) -> list[Rule]:
    """Return the active rules sorted by ID, optionally filtered to one target table."""
    active_df = rules_df.filter("is_active")
    if target_table is not None:
        active_df = active_df.filter(F.col("target_table") == target_table)
    rows = active_df.select(*[field.name for field in fields(Rule)]).toLocalIterator()
    return sorted((Rule(*row) for row in rows), key=lambda rule: rule.rule_id)


class RuleBatch:
    """Rules evaluated in a single scan of one table, with the lookup tables they reference."""

    def __init__(self, rules: Sequence[Rule], lookups: Mapping[str, DataFrame]):
        self.rules = list(rules)
        rule_sql = " ".join(rule.rule_definition for rule in rules).lower()
        self._lookups = {
            name: table for name, table in lookups.items() if name.lower() in rule_sql
        }
        self._sound: list[Rule] | None = None

    def evaluate[T](
        self, rows: DataFrame, action: Callable[[DataFrame, Sequence[Rule]], T]
    ) -> T:
        """Add a ``flag`` column per valid rule and call ``action`` with the result and those rules.

        Some rules raise an error only on specific rows. If that fails the action, each rule is run
        separately and the action is retried without the invalid ones, so it must be idempotent.
        Rules found to be invalid are also skipped in later calls.
        """
        if self._sound is None:
            self._sound = [
                rule
                for rule in self.rules
                if _can_evaluate_rule(self._analyze, rows, rule)
            ]
        try:
            return action(self._flagged(rows, self._sound), self._sound)
        except (PySparkException, Py4JJavaError) as error:
            if not _is_rule_error(error):
                raise
        self._sound = [
            rule for rule in self._sound if _can_evaluate_rule(self._count, rows, rule)
        ]
        return action(self._flagged(rows, self._sound), self._sound)

    def _analyze(self, rows: DataFrame, rule: Rule) -> None:
        # The bare form rejects unbalanced parentheses; the parenthesized form rejects extra clauses.
        condition = rule.rule_definition
        table = rule.target_table
        self._sql(
            rows, f"SELECT ({condition}\n) FROM _rows `{table}` WHERE {condition}"
        )

    def _count(self, rows: DataFrame, rule: Rule) -> None:
        failure_counts(self._flagged(rows, [rule]), [rule]).first()

    def _flagged(self, rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        if not rules:
            return rows
        table = f"`{rules[0].target_table}`"
        columns, joins = [f"{table}.*"], []
        for rule in rules:
            condition = rule.rule_definition
            for lookup in reversed(list(find_lookups(condition))):
                alias = f"_member_{len(joins)}"
                if self._can_join(rows, table, lookup):
                    joins.append(lookup.join(alias))
                    prefix = condition[: lookup.start]
                    suffix = condition[lookup.end :]
                    condition = prefix + lookup.outcome(alias) + suffix
            columns.append(f"coalesce(NOT ({condition}\n), false) AS {rule.flag}")
        return self._sql(
            rows, f"SELECT {', '.join(columns)} FROM _rows {table} {' '.join(joins)}"
        )

    def _can_join(self, rows: DataFrame, table: str, lookup: SubqueryLookup) -> bool:
        """Check whether a subquery can run as an equi-join (uncorrelated and single-column).

        Without this rewrite, Spark runs the negated subquery as a broadcast nested loop join,
        regardless of its size.
        """
        try:
            self._sql(rows, f"SELECT 1 FROM _rows {table} {lookup.join('_member')}")
        except AnalysisException:
            return False
        return True

    def _sql(self, rows: DataFrame, query: str) -> DataFrame:
        """Run SQL against ``_rows`` and the named lookup tables without leaking temp views."""
        spark = rows.sparkSession
        # Streaming uses a separate session, so an empty union rebinds lookups to the input's session.
        empty_df = spark.range(0).select().limit(0)
        tables = {
            name: empty_df.unionByName(table, allowMissingColumns=True)
            for name, table in self._lookups.items()
            if name.lower() in query.lower()
        }
        # The no-op filter prevents Spark from uncaching the input when it drops the temp view.
        tables["_rows"] = rows.filter("true")
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        return spark.sql(
            f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}"), **tables
        )


class RuleSet:
    """Any number of rules for one table, split into batches stored in ``pages``."""

    def __init__(self, rules: Sequence[Rule], lookups: Mapping[str, DataFrame]):
        self.rules = list(rules)
        self.pages = [
            RuleBatch(batch, lookups) for batch in batched(rules, RULES_PER_PAGE)
        ]

    def count_failures(self, rows: DataFrame) -> dict[int, int]:
        """Return the number of failing rows by rule ID, with -1 for invalid rules."""
        counts: dict[str, int] = {}
        for batch in self.pages:
            counts |= batch.evaluate(
                rows,
                lambda flagged, valid_rules: failure_counts(flagged, valid_rules)
                .first()
                .asDict(),
            )
        return {
            rule.rule_id: counts.get(rule.flag, INVALID_RULE_COUNT)
            for rule in self.rules
        }

    def judge[T](self, rows: DataFrame, action: Callable[[DataFrame], T]) -> T:
        """Evaluate all rules and call ``action`` on the rows with ``FAILED_ID_COLUMNS`` added.

        ``action`` must be idempotent. Intermediate results are materialized between batches.
        """
        empty_ids = array().cast("array<bigint>")
        evaluated_df = rows.withColumns(
            dict.fromkeys(FAILED_ID_COLUMNS.values(), empty_ids)
        )
        if not self.pages:
            return action(evaluated_df)
        checkpoint = partial(materialize, label="judged")
        for batch in self.pages[:-1]:
            evaluated_df = batch.evaluate(
                evaluated_df, partial(_apply_with_failed_ids, checkpoint)
            )
        return self.pages[-1].evaluate(
            evaluated_df, partial(_apply_with_failed_ids, action)
        )


def _apply_with_failed_ids[T](
    action: Callable[[DataFrame], T], flagged: DataFrame, rules: Sequence[Rule]
) -> T:
    def get_failed_ids(severity: str) -> Column:
        flags = {
            rule.rule_id: F.col(rule.flag)
            for rule in rules
            if rule.severity == severity
        }
        return matching_labels(flags, "bigint")

    updates = {
        col: concat(col, get_failed_ids(severity))
        for severity, col in FAILED_ID_COLUMNS.items()
    }
    return action(flagged.withColumns(updates).drop(*[rule.flag for rule in rules]))


def _is_rule_error(error: Exception) -> bool:
    return (
        isinstance(error, AnalysisException)
        or RULE_ERROR_PATTERN.search(str(error)) is not None
    )


def _can_evaluate_rule(
    check: Callable[[DataFrame, Rule], None], rows: DataFrame, rule: Rule
) -> bool:
    try:
        check(rows, rule)
    except (PySparkException, Py4JJavaError) as error:
        if not _is_rule_error(error):
            raise
        logger.warning(
            "Rule %s is broken: %s", rule.rule_id, str(error).strip().splitlines()[0]
        )
        return False
    return True


def failure_counts(
    flagged: DataFrame, rules: Sequence[Rule], by: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Return ``rows_checked`` and each rule's failure count (in its ``flag`` column) per group."""
    counts = [count_if(rule.flag).alias(rule.flag) for rule in rules]
    return flagged.groupBy(*by).agg(F.count("*").alias("rows_checked"), *counts)


def run_expectations(
    tables: Mapping[str, DataFrame], rules_df: DataFrame
) -> list[dict]:
    """Return ``RESULT_COLUMNS`` for each active rule, scanning each table once per rule batch.

    Invalid rules and rules on unknown tables fail with ``failing_rows`` set to -1.
    """
    rules = get_active_rules(rules_df)
    counts: dict[int, int] = {}
    for name, rows in tables.items():
        table_rules = [rule for rule in rules if rule.target_table == name]
        counts |= RuleSet(table_rules, tables).count_failures(rows)
    results = [(rule, counts.get(rule.rule_id, INVALID_RULE_COUNT)) for rule in rules]
    return [
        asdict(rule) | {"failing_rows": count, "passed": count == 0}
        for rule, count in results
    ]


def fails_any(severity: str) -> Column:
    """Return a predicate that is true when an evaluated row failed any rule of this severity."""
    return size(FAILED_ID_COLUMNS[severity]) > 0


def failed_rule_ids(severity: str) -> Column:
    """Return an evaluated row's failed rule IDs for this severity as a comma-separated string."""
    return array_join(F.col(FAILED_ID_COLUMNS[severity]).cast("array<string>"), ",")


def raw_payload(evaluated_df: DataFrame) -> Column:
    """Serialize an evaluated row's original columns to JSON."""
    return to_json(struct(*evaluated_df.drop(*FAILED_ID_COLUMNS.values()).columns))


def route_by_severity(evaluated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split evaluated rows into accepted and quarantined DataFrames.

    ``routed_to`` is QUARANTINE for rows that fail an ERROR rule, FLAGGED for rows that fail only
    WARN rules, and otherwise CLEAN. ``error_rules`` and ``warn_rules`` list the failed rule IDs.
    """
    route = when(fails_any(ERROR), "QUARANTINE").when(fails_any(WARN), "FLAGGED")
    routed_df = evaluated_df.withColumns(
        {
            "routed_to": route.otherwise("CLEAN"),
            "error_rules": failed_rule_ids(ERROR),
            "warn_rules": failed_rule_ids(WARN),
        }
    )
    accepted_df, quarantined_df = split_quarantine(routed_df, ~fails_any(ERROR))
    return accepted_df.drop(*FAILED_ID_COLUMNS.values()), quarantined_df.drop(
        *FAILED_ID_COLUMNS.values()
    )


def quarantine_records(
    evaluated_df: DataFrame, rules: Sequence[Rule], id_col: str
) -> DataFrame:
    """Return one record per row and failed ERROR rule, with the original row in ``raw_payload``."""
    failures_df = evaluated_df.filter(fails_any(ERROR)).select(
        id_col,
        explode(FAILED_ID_COLUMNS[ERROR]).alias("rule_id"),
        raw_payload(evaluated_df).alias("raw_payload"),
    )
    rule_schema = {
        "rule_id": "bigint",
        "rule_type": "string",
        "target_column": "string",
    }
    rules_df = create_local_dataframe(
        evaluated_df.sparkSession, map(asdict, rules), rule_schema
    )
    return failures_df.join(rules_df, "rule_id").select(
        id_col, *rule_schema, "raw_payload"
    )
