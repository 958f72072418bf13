import json
from datetime import date

import pytest

from aeromart.operators.merge import DuplicateKeyError
from aeromart.operators.rules import Rule, RuleSet
from aeromart.operators.run_log import Run, RunLog
from aeromart.plans.quality import expectations, repairs
from aeromart.plans.quality.repairs import LEGACY_FACT, REPAIRED_FACT
from aeromart.sources.readers import read_input
from tests.brute_force import evaluate_active_rules
from tests.support import (
    to_multiset,
    collect_multiset,
    crash_at,
    list_data_files,
    connect_duckdb,
    flight,
    make_input_df,
    raw_row,
    find_untouched_partitions,
    values,
)


def failed_rules(data_dir, severity):
    """Return (flight_id, rule_id) for each failure of an evaluable staging rule at `severity`."""
    return [
        (row[0], rule["rule_id"])
        for rule, rows in evaluate_active_rules(data_dir)
        if rule["target_table"] == "staging_flights" and rule["severity"] == severity
        for row in rows or []
    ]


def test_expectations_match_per_rule_queries(spark, any_data):
    expected = [
        (rule["rule_id"], rule["target_table"], rule["severity"], count, count == 0)
        for rule, rows in evaluate_active_rules(any_data)
        for count in [-1 if rows is None else len(rows)]
    ]
    assert collect_multiset(
        expectations.expectation_run(spark, any_data)
    ) == to_multiset(expected)


def test_severity_routing_matches_per_rule_queries(spark, any_data):
    ids = (
        connect_duckdb(any_data).sql("SELECT flight_id FROM staging_flights").fetchall()
    )
    failures = {flight_id: {"ERROR": [], "WARN": []} for (flight_id,) in ids}
    for severity in ("ERROR", "WARN"):
        for flight_id, rule_id in failed_rules(any_data, severity):
            failures[flight_id][severity].append(str(rule_id))
    expected = []
    for flight_id, failed in failures.items():
        route = (
            "QUARANTINE"
            if failed["ERROR"]
            else "FLAGGED" if failed["WARN"] else "CLEAN"
        )
        expected.append(
            (flight_id, route, ",".join(failed["ERROR"]), ",".join(failed["WARN"]))
        )
    assert collect_multiset(
        expectations.severity_routing(spark, any_data)
    ) == to_multiset(expected)


def test_quarantine_payload_contains_full_source_row(spark, any_data):
    records = expectations.quarantine_records(spark, any_data)
    assert collect_multiset(records, "flight_id", "rule_id") == to_multiset(
        failed_rules(any_data, "ERROR")
    )
    staged = (
        connect_duckdb(any_data).table("staging_flights").to_arrow_table().to_pylist()
    )
    rows_by_id = {row["flight_id"]: row for row in staged}
    for record in records.collect():
        payload = json.loads(record.raw_payload)
        row = {
            name: value
            for name, value in rows_by_id[record.flight_id].items()
            if value is not None
        }
        for name in {"flight_date", "loaded_at"} & set(row):
            payload[name] = type(row[name]).fromisoformat(payload[name])
        assert payload == row


def test_missing_rules_table_does_not_fall_back_to_defaults(
    spark, small_data, tmp_path
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        expectations.read_staging_rules(spark, str(tmp_path), ["ERROR"])
    configured_rules = read_input(spark, small_data, "dq_rules").filter("rule_id <= 8")
    assert collect_multiset(
        expectations.build_default_rules(spark)
    ) == collect_multiset(configured_rules)


def test_rule_jobs_persist_results(spark, warehouse):
    staging = make_input_df(
        spark, "staging_flights", [flight(1), flight(2, dep_delay=99)]
    )
    rule = Rule(7, "staging_flights", "dep_delay < 60")
    rules_df = make_input_df(spark, "dq_rules", [vars(rule) | {"is_active": True}])
    runs = [Run(), Run()]
    for run in runs:
        expectations.record_expectations(
            {"staging_flights": staging}, rules_df, warehouse, run
        )
        expectations.fill_triage_queue(staging, RuleSet([rule], {}), warehouse, run)
        expectations.route_flights(staging, RuleSet([rule], {}), warehouse)
    results = collect_multiset(
        warehouse.read(expectations.RULE_RESULTS), "run_id", "evaluated_at"
    )
    assert results == to_multiset((run.run_id, run.started_at) for run in runs)
    queue = collect_multiset(
        warehouse.read(expectations.TRIAGE_QUEUE), "flight_id", "failed_at"
    )
    assert queue == to_multiset([(2, runs[0].started_at)])
    assert values(warehouse.read(expectations.QUARANTINED_FLIGHTS), "flight_id") == [2]
    logged = collect_multiset(RunLog(warehouse).read(), "job_name", "rows_rejected")
    assert logged == to_multiset([("rule_check", 0), ("severity_routing", 1)] * 2)


def fact_row(fact_id, flight_id, date_key, **overrides):
    return flight(flight_id, **overrides) | {
        "fact_flight_id": fact_id,
        "date_key": date_key,
    }


@pytest.fixture
def fact(spark, warehouse):
    rows = [
        fact_row(1, 1, 20240105, arr_delay=99),
        fact_row(2, 2, 20240305),
        fact_row(3, 2, 20240300),
        fact_row(4, None, 20240505),
    ]
    warehouse.table(LEGACY_FACT).overwrite(make_input_df(spark, "legacy_flights", rows))
    return warehouse.table(REPAIRED_FACT)


@pytest.fixture
def staging(spark):
    dates_by_id = {
        1: date(2024, 1, 5),
        2: date(2024, 3, 5),
        3: date(2024, 6, 5),
        4: None,
    }
    rows = [
        flight(flight_id, flight_date=day) for flight_id, day in dates_by_id.items()
    ]
    return make_input_df(spark, "staging_flights", rows)


def test_backfill_is_idempotent(warehouse, fact, staging):
    files_before = list_data_files(fact)
    assert [repairs.backfill(staging, warehouse, Run()) for _ in range(2)] == [1, 0]
    assert files_before < list_data_files(fact)


def test_corrections_set_updated_at_only_on_updated_rows(warehouse, fact, staging):
    run, files_before = Run(), list_data_files(fact)
    report = repairs.merge_corrections(staging, warehouse, run)
    assert collect_multiset(report) == to_multiset(
        [(1, 1, "UPDATED"), (4, None, "KEPT"), (None, 3, "INSERTED")]
    )
    files_after = list_data_files(fact)
    assert find_untouched_partitions(files_before, files_after) == {
        "month_key=202403",
        "month_key=202405",
    }
    repairs.merge_corrections(staging, warehouse, Run())
    assert list_data_files(fact) == files_after
    assert values(fact.read(), "updated_at") == [None] * 4 + [run.started_at]
    with pytest.raises(DuplicateKeyError):
        repairs.merge_corrections(staging.union(staging), warehouse, Run())
    logged = collect_multiset(RunLog(warehouse).read(), "run_status", "rows_out")
    assert logged == to_multiset([("SUCCESS", 2), ("SUCCESS", 0), ("FAILED", None)])


@pytest.mark.parametrize("after", [False, True])
def test_only_drifted_months_are_replaced(warehouse, fact, staging, after):
    files_before = list_data_files(fact)
    with crash_at(REPAIRED_FACT, after=after):
        repairs.reload_drifted_months(staging, warehouse, Run())
    reloaded_months = repairs.reload_drifted_months(staging, warehouse, Run())
    assert reloaded_months == ([] if after else [202403, 202405, 202406])
    assert values(fact.read(), "date_key") == [20240105, 20240305, 20240605]
    assert find_untouched_partitions(files_before, list_data_files(fact)) == {
        "month_key=202401"
    }


def test_deduplication_rewrites_only_affected_partitions(warehouse, fact):
    files_before = list_data_files(fact)
    repairs.deduplicate_fact(warehouse)
    assert values(fact.read(), "fact_flight_id") == [1, 3, 4]
    assert len(find_untouched_partitions(files_before, list_data_files(fact))) == 2


def test_date_key_bounds_include_invalid_days_only_at_month_boundaries():
    assert repairs.date_key_bounds(date(2024, 2, 1), date(2024, 2, 29)) == (
        20240200,
        20240299,
    )
    assert repairs.date_key_bounds(date(2024, 2, 2), date(2024, 2, 28)) == (
        20240202,
        20240228,
    )


@pytest.fixture
def raw(spark):
    rows = [
        raw_row(1, cancelled=1, arr_time=None),
        raw_row(2, flight_date=date(2024, 1, 9)),
    ]
    return make_input_df(spark, "raw_flights", rows)


def test_window_reload_is_idempotent_and_preserves_other_months(warehouse, fact, raw):
    files_before = list_data_files(fact)
    march = (date(2024, 3, 1), date(2024, 3, 31))
    for _ in range(2):
        report = repairs.reload_date_window(raw, warehouse, Run(), *march)
        assert report == {"in_window": 1, "cancelled_no_arrival": 1}
        assert values(fact.read().filter("lineage_id IS NULL"), "fact_flight_id") == [
            1,
            4,
        ]
    assert len(find_untouched_partitions(files_before, list_data_files(fact))) == 2


def test_open_ended_window_merges_all_rows_without_deleting(warehouse, fact, raw):
    for _ in range(2):
        repairs.reload_date_window(raw, warehouse, Run(), date(2024, 3, 1), None)
        assert values(fact.read(), "fact_flight_id") == [None, None, 1, 2, 3, 4]
