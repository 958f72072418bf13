import duckdb
import pytest

from aeromart.operators import rules
from aeromart.operators.rules import INVALID_RULE_COUNT, Rule, RuleSet
from aeromart.session import session_settings
from tests.support import (
    to_multiset,
    collect_multiset,
    make_df,
    make_input_df,
    physical_plan,
)

EXPECTED_FAILURES = {
    "n BETWEEN 1 AND 5": 1,
    "n IS NOT NULL -- a trailing comment": 1,
    "things.code RLIKE '^[A-Z]{2}$'": 1,
    "true": 0,
    "code IN (SELECT code FROM listed)": 2,
    "code in ( select distinct code from listed )": 2,
    "code IN (SELECT code FROM with_null)": 0,
    "code IN (SELECT code FROM nothing)": 4,
    "upper(code) IN (SELECT code FROM listed)": 1,
    "things.code IN (SELECT code FROM with_null WHERE code IS NOT NULL)": 2,
    "code IN (SELECT code FROM listed WHERE things.n = 1)": 3,
    "code IN (SELECT code FROM listed) OR n IN (SELECT 2)": 1,
    "code NOT IN (SELECT code FROM listed)": 1,
    "n = 0 OR code IN (SELECT code FROM listed WHERE code <> '')": 1,
    "EXISTS (SELECT 1 FROM listed WHERE listed.code = things.code)": 3,
    "missing > 0": INVALID_RULE_COUNT,
    "n >": INVALID_RULE_COUNT,
    "n + 1": INVALID_RULE_COUNT,
    "": INVALID_RULE_COUNT,
    "n > 0) OR (true": INVALID_RULE_COUNT,
    "n > 0 LIMIT 1": INVALID_RULE_COUNT,
    "sum(n) > 0": INVALID_RULE_COUNT,
    "code IN (SELECT code FROM missing)": INVALID_RULE_COUNT,
    "code RLIKE '('": INVALID_RULE_COUNT,
    "10 / n > 1": INVALID_RULE_COUNT,
    "CAST(code AS INT) > 0": INVALID_RULE_COUNT,
    "to_date(code, 'yyyy') IS NULL": INVALID_RULE_COUNT,
    "code = (SELECT code FROM with_null)": INVALID_RULE_COUNT,
    "assert_true(n > 0) IS NULL": INVALID_RULE_COUNT,
}
# Each rule template is tested against every lookup table.
NESTED_LOOKUPS = [
    "(code IN (SELECT code FROM {}))",
    "code IS NULL OR code IN (SELECT code FROM {})",
    "n > 0 AND NOT upper(code) IN (SELECT code FROM {} WHERE code IS DISTINCT FROM ') OR ')",
    "n BETWEEN 0 AND 1 AND code || '' NOT IN /* IN (SELECT */ (SELECT code FROM {})",
    "(code IN (SELECT code FROM {})) IS NOT NULL",
    "coalesce(NULL, code IN (SELECT code FROM {}), n IN (SELECT 2))",
    "CASE WHEN n > 1 OR n < 1 THEN 'AA' ELSE code END IN (SELECT code FROM {})",
    "CASE WHEN code IN (SELECT code FROM {0}) THEN n = 2 ELSE 'x' IN (SELECT code FROM {0}) END",
]


@pytest.fixture
def tables(spark, tmp_path):
    rows = [("AA", 1), ("aa", 2), ("ZZ", 0), (None, None)]
    make_df(spark, "code string, n int", rows).write.parquet(str(tmp_path / "things"))
    return {
        "things": spark.read.parquet(str(tmp_path / "things")),
        "listed": make_df(spark, "code string", [("AA",), ("AA",)]),
        "with_null": make_df(spark, "code string", [("AA",), (None,)]),
        "nothing": make_df(spark, "code string", []),
    }


def make_rules_df(spark, definitions):
    defaults = {
        "target_table": "things",
        "severity": "ERROR",
        "rule_type": "row",
        "is_active": True,
    }
    rows = [
        {"rule_id": i, "rule_definition": expr, **defaults}
        for i, expr in enumerate(definitions)
    ]
    return make_input_df(spark, "dq_rules", rows)


def test_invalid_rules_do_not_affect_valid_rules(spark, tables):
    results = rules.run_expectations(tables, make_rules_df(spark, EXPECTED_FAILURES))
    definitions = list(EXPECTED_FAILURES)
    actual = {definitions[row["rule_id"]]: row["failing_rows"] for row in results}
    assert actual == EXPECTED_FAILURES
    assert all(row["passed"] == (row["failing_rows"] == 0) for row in results)


def test_corrupt_table_raises_instead_of_marking_rule_invalid(spark, tables, tmp_path):
    for path in (tmp_path / "things").glob("*.parquet"):
        path.write_bytes(b"deliberately corrupted for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        rules.run_expectations(tables, make_rules_df(spark, ["n > 0"]))


def test_rules_share_one_scan_and_use_equi_joins_for_lookups(tables):
    definitions = [
        "n > 0",
        "code IN (SELECT code FROM listed)",
        "upper(trim(code)) IN (SELECT code FROM with_null WHERE code <> '')",
    ]
    rule_set = RuleSet(
        [Rule(i, "things", expr) for i, expr in enumerate(definitions)], tables
    )
    counts = rule_set.pages[0].evaluate(tables["things"], rules.failure_counts)
    plan = physical_plan(counts)
    assert plan.count("FileScan") == 1
    assert "NestedLoop" not in plan


def test_run_expectations_leaves_temp_views_and_cache_unchanged(spark, tables):
    views = spark.catalog.listTables()
    cached_df = tables["things"].cache()
    rules.run_expectations(
        tables, make_rules_df(spark, ["code IN (SELECT code FROM listed)"])
    )
    assert spark.catalog.listTables() == views
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_nested_lookups_use_equi_joins_and_preserve_sql_semantics(spark, tables):
    definitions = [
        template.format(name)
        for template in NESTED_LOOKUPS
        for name in list(tables)[1:]
    ]
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    expected = [
        len(connection.sql(f"FROM things WHERE NOT ({expr})").fetchall())
        for expr in definitions
    ]
    (batch,) = RuleSet(
        [Rule(i, "things", expr) for i, expr in enumerate(definitions)], tables
    ).pages
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = batch.evaluate(tables["things"], rules.failure_counts)
        assert list(counts.collect()[0][1:]) == expected
        assert "NestedLoop" not in physical_plan(counts)


def test_evaluates_rules_across_multiple_batches(tables, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PAGE", 2)
    definitions = {
        1: "n > 1",
        2: "10 / n > 1",
        3: "n > 0",
        4: "code = 'ZZ'",
        5: "n > 5",
    }
    table_rules = [
        Rule(i, "things", expr, "WARN" if i == 4 else "ERROR")
        for i, expr in definitions.items()
    ]

    def collect_quarantined(evaluated_df):
        return collect_multiset(
            rules.route_by_severity(evaluated_df)[1], "n", "error_rules", "warn_rules"
        )

    quarantined_rows = RuleSet(table_rules, {}).judge(
        tables["things"], collect_quarantined
    )
    assert quarantined_rows == to_multiset(
        [(0, "1,3,5", ""), (1, "1,5", "4"), (2, "5", "4")]
    )
    assert RuleSet(table_rules, {}).count_failures(tables["things"]) == {
        1: 2,
        2: INVALID_RULE_COUNT,
        3: 1,
        4: 2,
        5: 3,
    }
