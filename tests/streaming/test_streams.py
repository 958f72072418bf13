import os
from datetime import date, datetime

import pytest
from aeromart.sources.schemas import INPUT_TABLES
from aeromart.streaming import rule_monitor, totals, upserts
from aeromart.streaming.runner import STATE_STORE_SETTING, read_parquet_stream
from tests.support import (
    CARRIERS,
    to_multiset,
    cdc_row,
    collect_multiset,
    crash_at,
    flight,
    make_input_df,
    values,
    write_parquet,
)

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
CRASH_POINTS = pytest.mark.parametrize(
    "after", [False, True], ids=["unwritten", "replayed"]
)


@pytest.fixture
def stream_of(spark, tmp_path):
    """Return a factory that streams an input table as the given micro-batches, in order."""

    def build_stream(table_name, *batches):
        for batch_id, rows in enumerate(batches):
            path = tmp_path / "arrivals" / f"{batch_id}.parquet"
            write_parquet(path, table_name, rows)
            os.utime(path, (1000 + batch_id, 1000 + batch_id))
        return read_parquet_stream(
            spark, str(tmp_path / "arrivals"), INPUT_TABLES[table_name], 1
        )

    return build_stream


def run_with_crash_and_restart(start_query, spec, after):
    """Crash at the second micro-batch's write, then restart and process the remaining input."""
    with crash_at(spec, write_no=2, after=after):
        start_query().awaitTermination()
    start_query().awaitTermination()


@CRASH_POINTS
def test_late_changes_do_not_revert_updates_or_deletes(
    spark, warehouse, stream_of, after
):
    upserts.seed_replica(
        make_input_df(spark, "staging_flights", map(flight, (1, 2, 3))), warehouse
    )
    changes = stream_of(
        "flight_changes",
        [cdc_row(30, 1, 1), cdc_row(31, 4, 2, arr_delay=31)],
        [
            cdc_row(40, 4, 2, arr_delay=40, flight_date=APRIL),
            cdc_row(41, 2, 4, flight_date=None),
        ],
        [
            cdc_row(10, 4, 1),
            cdc_row(31, 4, 2, arr_delay=31),
            cdc_row(50, 3, 3, arr_delay=50),
        ],
    )
    spec = upserts.REPLICA
    run_with_crash_and_restart(
        lambda: upserts.stream_apply_changes(changes, warehouse), spec, after
    )
    replica = collect_multiset(
        upserts.read_replica(warehouse), "flight_id", "arr_delay", "last_lsn"
    )
    assert replica == to_multiset([(2, 40, 40), (3, -3, None), (4, -3, 41)])


@CRASH_POINTS
def test_late_flights_are_counted_once_by_flight_date(
    spark, warehouse, stream_of, after
):
    flights = stream_of(
        "staging_flights",
        [flight(1)],
        [flight(2, flight_date=date(2025, 1, 1), carrier_code="ZZ")],
        [flight(3, carrier_code=" aa", arr_delay=33)],
    )
    carriers = make_input_df(spark, "carriers", CARRIERS)
    spec = totals.DAILY_PUNCTUALITY
    run_with_crash_and_restart(
        lambda: totals.stream_punctuality(flights, carriers, warehouse), spec, after
    )
    assert collect_multiset(warehouse.read(spec)) == to_multiset(
        [
            (date(2024, 3, 5), "Major", 2, 0, 1, 0.5, 15.0, -1),
            (date(2025, 1, 1), None, 1, 0, 1, 1.0, -3.0, 1),
        ]
    )


@CRASH_POINTS
def test_duplicate_change_updates_totals_once(spark, warehouse, stream_of, after):
    update_rows = [
        cdc_row(10, 3, 1),
        cdc_row(10, 4, 1, flight_date=APRIL, distance_miles=None),
    ]
    changes = stream_of(
        "flight_changes", update_rows, [cdc_row(20, 2, 2, cancelled=1)], update_rows
    )
    run_with_crash_and_restart(
        lambda: totals.stream_deltas(changes, warehouse), totals.MONTHLY_DELTAS, after
    )
    deltas = collect_multiset(warehouse.read(totals.MONTHLY_DELTAS))
    assert deltas == to_multiset(
        [(MARCH, "AA", 0, 1, -1, 0), (APRIL, "AA", 1, 0, 1, 0)]
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


@CRASH_POINTS
def test_midstream_rule_error_invalidates_rule_for_all_days(
    spark, warehouse, stream_of, after
):
    definitions = [
        "carrier_code IN (SELECT carrier_code FROM carriers)",
        "9 / dep_delay > 0",
        "?",
    ]
    common = {"target_table": "staging_flights", "severity": "WARN", "is_active": True}
    rules = [
        {"rule_id": i, "rule_definition": sql, **common}
        for i, sql in enumerate(definitions)
    ]
    rules_df = make_input_df(spark, "dq_rules", rules)
    lookups = {"carriers": make_input_df(spark, "carriers", CARRIERS)}
    flights = stream_of(
        "staging_flights",
        [flight(1, carrier_code="aa")],
        [flight(2, dep_delay=0, loaded_at=datetime(2024, 3, 1, 23, 59))],
        [flight(3, carrier_code=None)],
    )

    def start_query():
        return rule_monitor.stream_rules(flights, rules_df, lookups, warehouse)

    run_with_crash_and_restart(start_query, rule_monitor.RULE_MONITOR, after)
    row_counts = {MARCH: 1, APRIL: 2}
    error_rows = [
        (day, rule_id, count, -1, False)
        for day, count in row_counts.items()
        for rule_id in (1, 2)
    ]
    assert collect_multiset(rule_monitor.read_rule_totals(warehouse)) == to_multiset(
        [(MARCH, 0, 1, 0, True), (APRIL, 0, 2, 1, False), *error_rows]
    )
