from datetime import date, datetime

import pytest

from aeromart.operators.run_log import LoadCounts, Run, RunLog
from aeromart.plans.quality.invariants import QualityGateError
from aeromart.plans.star.carrier_refresh import refresh_carriers
from aeromart.plans.star.dimensions import (
    DIM_AIRPORT,
    DIM_CARRIER,
    DIM_DATE,
    enrich_airports,
)
from aeromart.plans.star.fact import FACT_FLIGHT, FACT_QUARANTINE
from aeromart.plans.star.rebuild import STAR_TABLES, Star
from tests.support import (
    AIRPORTS,
    CARRIERS,
    to_multiset,
    collect_multiset,
    crash_at,
    flight,
    make_input_df,
    values,
)

VALID_FLIGHTS = [
    flight(1),
    flight(2),
    flight(3, flight_date=date(2024, 4, 1), carrier_code=" na"),
]


@pytest.fixture
def star_of(spark, warehouse):
    def build_star(flights, airports=AIRPORTS):
        inputs = {
            "staging_flights": flights,
            "carriers": CARRIERS,
            "airports": airports,
        }
        return Star(
            *[make_input_df(spark, *table) for table in inputs.items()], warehouse
        )

    return build_star


def snapshot(star):
    return {name: collect_multiset(table) for name, table in star.tables().items()}


def test_valid_input_passes_quality_gate_and_load_is_idempotent(star_of, warehouse):
    star = star_of(VALID_FLIGHTS)
    report = star.run("all")
    report.raise_if_failed()
    assert values(report.verdicts, "violations") == [0] * 6
    assert warehouse.read(DIM_DATE).count() == 4018
    snapshot_before = snapshot(star)
    star.setup()
    assert star.load() == LoadCounts(3, 0, 0)
    assert snapshot(star) == snapshot_before
    logged = collect_multiset(
        RunLog(warehouse).read(), "run_status", "rows_in", "rows_out"
    )
    assert logged == to_multiset([("SUCCESS", 3, 3), ("SUCCESS", 3, 0)])


def test_setup_creates_empty_tables(star_of, warehouse):
    star_of(VALID_FLIGHTS).run("setup")
    assert all(warehouse.table(spec).exists() for spec in STAR_TABLES.values())
    assert not any(snapshot(star_of(VALID_FLIGHTS)).values())


def test_unknown_command_is_rejected(star_of):
    with pytest.raises(ValueError, match="Unknown command 'tables'"):
        star_of(VALID_FLIGHTS).run("tables")


def test_orphan_rows_are_quarantined_and_reported_as_drift(star_of, warehouse):
    orphans_by_key = {
        "date": flight(4, flight_date=date(2031, 1, 1)),
        "carrier": flight(5, carrier_code="ZZ"),
        "origin": flight(6, origin_code=None),
        "dest": flight(7, dest_code=None),
    }
    report = star_of([*VALID_FLIGHTS, *orphans_by_key.values()]).all()
    quarantined = collect_multiset(
        warehouse.read(FACT_QUARANTINE), "broken_key", "flight_id"
    )
    assert quarantined == to_multiset(
        (key, row["flight_id"]) for key, row in orphans_by_key.items()
    )
    drift = collect_multiset(
        report.drifting_months, "flight_year", "flight_month", "row_variance"
    )
    assert drift == to_multiset([(2024, 3, 3), (2031, 1, 1)])
    with pytest.raises(QualityGateError, match="checks: month_counts$"):
        report.raise_if_failed()


def test_verify_detects_corrupted_dimensions(star_of, warehouse):
    star = star_of(VALID_FLIGHTS)
    star.load()
    warehouse.table(DIM_DATE).truncate()
    warehouse.table(DIM_CARRIER).append(warehouse.read(DIM_CARRIER))
    assert star.verify().failed_checks == [
        "carrier_keys",
        "date_coverage",
        "orphan_rows",
    ]
    assert star_of(VALID_FLIGHTS[:1]).rebuild().passed
    assert values(warehouse.read(FACT_FLIGHT), "flight_id") == [1]


def test_dimension_failure_aborts_before_fact_load(star_of, warehouse):
    with crash_at(DIM_AIRPORT):
        star_of(VALID_FLIGHTS).all()
    assert warehouse.read(FACT_FLIGHT).isEmpty()
    assert values(RunLog(warehouse).read(), "run_status") == ["FAILED"]


@pytest.mark.parametrize("spec", [FACT_FLIGHT, FACT_QUARANTINE])
def test_restart_completes_load_without_duplicates(star_of, warehouse, spec):
    star_of(VALID_FLIGHTS[:1]).load()
    star = star_of([*VALID_FLIGHTS, flight(4, carrier_code="ZZ")])
    with crash_at(spec):
        star.load()
    star.load()
    assert values(warehouse.read(FACT_FLIGHT), "flight_id") == [1, 2, 3]
    assert values(warehouse.read(FACT_QUARANTINE), "flight_id") == [4]


def test_existing_airports_keep_attributes_and_hubs_get_updated_at(star_of, warehouse):
    star_of(VALID_FLIGHTS).load()
    star_of(
        [flight(4, origin_city="Another name", dest_code="new", dest_city="Newton")]
    ).load()
    airports = warehouse.read(DIM_AIRPORT)
    assert collect_multiset(
        airports, "city_name", "is_hub", airports.updated_at.isNotNull()
    ) == to_multiset(
        [
            ("Northam, NY", True, True),
            ("Calder, CA", False, False),
            ("Newton", False, False),
        ]
    )


def test_airport_enrichment_is_idempotent(star_of, warehouse):
    star, first_run = star_of(VALID_FLIGHTS), Run()
    star.load()
    for attempt in (first_run, Run()):
        enrich_airports(star.airports, warehouse, attempt)
        airports = collect_multiset(
            warehouse.read(DIM_AIRPORT), "state_code", "updated_at"
        )
        assert airports == to_multiset(
            [("NY", first_run.started_at), ("CA", first_run.started_at)]
        )


def test_refresh_renames_carriers_and_loads_flights_for_new_carriers(
    spark, star_of, warehouse
):
    star = star_of([*VALID_FLIGHTS, flight(4, carrier_code="zz")])
    star.load()
    facts_before = collect_multiset(warehouse.read(FACT_FLIGHT))
    common_fields = {"effective_at": datetime(2023, 1, 1)}
    update_rows = [
        {"update_id": i, "carrier_code": code, "carrier_name": name, **common_fields}
        for i, (code, name) in enumerate([("aa", "Aspen Air"), ("ZZ", "Zephyr")])
    ]
    updates = make_input_df(spark, "carrier_updates", update_rows)
    assert refresh_carriers(star.carriers, updates, warehouse) == LoadCounts(1, 1, 0)
    assert collect_multiset(
        warehouse.read(DIM_CARRIER), "carrier_name", "is_current"
    ) == to_multiset(
        [
            ("Alder Air", False),
            ("Aspen Air", True),
            ("North Air", True),
            ("Zephyr", True),
        ]
    )
    assert (
        facts_before < collect_multiset(warehouse.read(FACT_FLIGHT))
        and star.verify().passed
    )

    refreshed_snapshot = snapshot(star)
    refresh_carriers(star.carriers, updates, warehouse)
    star.load()
    assert snapshot(star) == refreshed_snapshot
