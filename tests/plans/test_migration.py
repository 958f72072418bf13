from datetime import date, timedelta

import pytest

from aeromart.operators.run_log import RunLog
from aeromart.plans.migration.cutover import (
    DRIFT,
    LAKES,
    reconcile_systems,
    run_parallel_loads,
    system_warehouses,
)
from aeromart.plans.migration.handover import finish_change_feed, get_flights_by_feed
from tests.support import (
    AIRPORTS,
    CARRIERS,
    cdc_row,
    csv_line,
    flight,
    make_input_df,
    values,
    write_csv,
    write_inputs,
)

DAYS = [date(2024, 3, 1) + timedelta(offset) for offset in range(40)]
FLIGHTS = [flight(i, flight_date=day) for i, day in enumerate(DAYS)]
# Fault name -> (lake rows that replace FLIGHTS, expected drift types).
FAULTS = {
    "empty": ([], {"missing"}),
    "lost day": (FLIGHTS[:20] + FLIGHTS[21:], {"missing"}),
    "delay": (
        [*FLIGHTS[:20], FLIGHTS[20] | {"arr_delay": 9}, *FLIGHTS[21:]],
        {"differing"},
    ),
    "swap": (
        [*FLIGHTS[:20], FLIGHTS[20] | {"dep_time": 9}, *FLIGHTS[21:]],
        {"missing", "surplus"},
    ),
}


def run_reconciliation(spark, **rows_by_system):
    def make_system_df(name):
        return make_input_df(
            spark, "staging_flights", rows_by_system.get(name, FLIGHTS)
        ).selectExpr(
            "*",
            "int(date_format(flight_date, 'yyyyMMdd')) AS date_key",
            "dep_time AS dep_clock",
            "arr_time AS arr_clock",
            "true AS described",
        )

    system_dfs = map(make_system_df, ("star", *LAKES))
    return sorted(reconcile_systems(*system_dfs, DAYS[0], DAYS[-1]).collect())


def test_cutover_is_allowed_after_all_systems_match_for_thirty_days(spark):
    assert [
        day.flight_date for day in run_reconciliation(spark) if day.cutover_allowed
    ] == DAYS[29:]


@pytest.mark.parametrize("fault", FAULTS)
@pytest.mark.parametrize("lake", LAKES)
def test_drift_in_either_lake_blocks_cutover(spark, lake, fault):
    flights, drift_types = FAULTS[fault]
    days = run_reconciliation(spark, **{lake: flights})
    assert not any(day.cutover_allowed for day in days)
    assert {name for name in DRIFT if days[20][name]} == {
        f"{lake}_{drift_type}" for drift_type in drift_types
    }


def test_parallel_run_separates_rejects_from_drift_and_pulls_incrementally(
    warehouse, tmp_path
):
    edge_cases = [
        {"carrier_code": "ZZ"},
        {"cancelled": 2, "dep_time": 1},
        {"arr_delay": 8},
    ]
    source = {
        "staging_flights": [
            *FLIGHTS,
            *[flight(50 + i, **overrides) for i, overrides in enumerate(edge_cases)],
        ],
        "flight_changes": [
            cdc_row(10, 1, 20),
            cdc_row(11, 4, 21, flight_date=DAYS[22], dep_time=7),
        ],
        "cdc_watermarks": [{"source_table": "flights_2024", "last_lsn": 999}],
        "carriers": CARRIERS,
        "airports": AIRPORTS,
    }
    lines = [csv_line(flight_date=day) for day in (*DAYS[:2], *DAYS[3:20], *DAYS[22:])]
    lines += [
        csv_line(flight_date=DAYS[22], dep_time=7),
        *[csv_line(**overrides) for overrides in edge_cases],
    ]
    landing_dir = write_csv(tmp_path / "landing/a.csv", lines)

    def load_and_reconcile():
        data_dir = write_inputs(tmp_path / "inputs", **source)
        return sorted(
            run_parallel_loads(
                data_dir, landing_dir, warehouse, DAYS[1], DAYS[-1]
            ).collect()
        )

    days = load_and_reconcile()
    assert [day.clean_days for day in days] == [0, 1, 0, *range(1, 38)]
    assert [day.flight_date for day in days if day.cutover_allowed] == DAYS[32:]
    assert (days[2].file_lake_missing, days[4].star_rejects, days[4].lake_rejects) == (
        1,
        1,
        1,
    )
    assert days[22][1:4] == (2, 2, 2)

    source["flight_changes"].append(
        cdc_row(12, 4, 25, flight_date=DAYS[25], arr_delay=60)
    )
    days = load_and_reconcile()
    assert {name: days[25][name] for name in DRIFT if days[25][name]} == {
        "file_lake_differing": 1
    }
    assert not any(day.cutover_allowed for day in days)
    pulls = (
        RunLog(system_warehouses(warehouse)[1]).read().filter("job_name = 'gold_feed'")
    )
    assert [pull.rows_in for pull in pulls.orderBy("started_at").collect()] == [2, 1]
