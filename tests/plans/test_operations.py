"""Check jobs that evaluate stored data quality rules against one DuckDB query per rule."""

import json
from datetime import datetime

from aeromart.operators.rules import Rule, RuleSet
from aeromart.operators.run_log import LoadCounts
from aeromart.plans.quality import nightly
from aeromart.plans.quality.expectations import RULE_RESULTS
from aeromart.plans.quality.repairs import REPAIRED_FACT
from aeromart.plans.star import gated_load
from aeromart.plans.star.dimensions import DIM_AIRPORT
from tests.brute_force import expected_validated_fact, expected_on_call_page
from tests.support import (
    CARRIERS,
    to_multiset,
    cdc_row,
    collect_multiset,
    crash_at,
    flight,
    make_input_df,
    values,
    write_inputs,
)


def test_gated_fact_matches_reference(spark, any_data):
    assert collect_multiset(
        gated_load.rule_gated_fact_load(spark, any_data)
    ) == to_multiset(expected_validated_fact(any_data))


def test_on_call_report_matches_reference(spark, any_data):
    assert collect_multiset(
        nightly.nightly_operations_run(spark, any_data)
    ) == to_multiset(expected_on_call_page(any_data))


def test_quarantined_flights_are_released_or_closed_idempotently(spark, warehouse):
    rows = [
        flight(1),
        flight(2, dep_delay=99),
        flight(3, dest_code=None),
        flight(4, dep_delay=77),
    ]
    staging = make_input_df(spark, "staging_flights", rows)
    changes = [cdc_row(10, 4, 3, dest_code="NEW"), cdc_row(11, 1, 4), cdc_row(12, 1, 1)]
    changes = make_input_df(spark, "flight_changes", changes)
    carriers = make_input_df(spark, "carriers", CARRIERS)
    rule_set = RuleSet([Rule(7, "staging_flights", "dep_delay < 60")], {})
    for expected_load, expected_release in (
        ((4, 1, 3), (3, 1, 1)),
        ((0, 0, 0), (1, 0, 1)),
    ):
        counts = gated_load.validate_and_load(staging, carriers, rule_set, warehouse)
        assert counts == LoadCounts(*expected_load)
        assert gated_load.release_corrected(changes, rule_set, warehouse) == LoadCounts(
            *expected_release
        )

    fact = warehouse.read(gated_load.GATED_FACT)
    assert collect_multiset(fact, "flight_id", "released") == to_multiset(
        [(1, False), (3, True)]
    )
    (quarantined,) = gated_load.read_unresolved_quarantine(warehouse).collect()
    assert (
        quarantined.error_rules,
        json.loads(quarantined.raw_payload)["dep_delay"],
    ) == ("7", 99)
    assert "NEW" in values(warehouse.read(DIM_AIRPORT), "airport_code")


def test_failed_job_aborts_nightly_run_and_is_listed_first_in_report(
    warehouse, tmp_path
):
    rule = vars(Rule(1, "staging_flights", "false")) | {"is_active": True}
    future_run = {
        "run_id": "old",
        "job_name": "old",
        "started_at": datetime(2999, 1, 1),
    }
    tables = {
        "staging_flights": [flight(1)],
        "dq_rules": [rule],
        "run_log": [future_run],
    }
    data_dir = write_inputs(tmp_path / "inputs", **tables)
    nightly.import_legacy_history(data_dir, warehouse)
    for _ in range(2):
        nightly.run_nightly_jobs(data_dir, warehouse)
    with crash_at(REPAIRED_FACT):
        nightly.run_nightly_jobs(data_dir, warehouse)

    report = nightly.build_on_call_report(warehouse, runs=2).drop(
        "section", "rows_out", "failing_rows"
    )
    expected_runs = [
        (1, "fact_backfill", "FAILED", None),
        (2, "change_pull", "SUCCESS", None),
    ]
    assert collect_multiset(report) == to_multiset([*expected_runs, (1, None, None, 2)])
    assert values(warehouse.read(RULE_RESULTS), "result_id") == [1, 2]
