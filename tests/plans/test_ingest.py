"""Ingestion tests. All CSV lines, both valid and malformed, are synthetic."""

import shutil
from datetime import datetime

import pytest

from aeromart.operators.run_log import RunLog
from aeromart.plans.ingest import deliveries
from aeromart.plans.ingest.layout_drift import (
    LOADED_FILES,
    append_with_schema_evolution,
    read_evolving_table,
)
from aeromart.plans.ingest.staging import REJECTED_LINES, STAGING, load_staging
from aeromart.plans.lake.medallion import load_medallion
from aeromart.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    collect_multiset,
    crash_at,
    csv_line,
    list_data_files,
    flight,
    make_input_df,
    raw_row,
    find_untouched_partitions,
    values,
    write_csv,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def test_staging_cleanses_fields_and_rejects_malformed_lines(warehouse, landing):
    accepted = [
        csv_line(
            origin_city=" Peña’s ", arr_time="09:45", dep_delay="1-2", diverted="2.0"
        ),
        csv_line(origin_city="", cancelled="1.00", arr_time="junk", arr_delay="junk"),
        csv_line(
            origin_city="x", cancelled="", arr_delay="na", dep_delay="-7.9", diverted=""
        ),
    ]
    rejected = {
        csv_line(dep_time=" 1e3", dest_city="Peña’s, CA"): "BAD_NUMBER in dep_time",
        csv_line(distance_miles="99999999999"): "OVERFLOW in distance_miles",
        csv_line(flight_date="2024-02-30"): "BAD_DATE in flight_date",
        csv_line(origin_code="X" * 11): "TOO_LONG in origin_code",
        csv_line() + ",surplus": "FIELD_COUNT",
        "2024,3": "FIELD_COUNT",
    }
    load_staging(
        write_csv(landing / "a.csv", [*accepted, *rejected], encoding="cp1252"),
        warehouse,
    )
    columns = [
        "origin_city",
        "dep_delay",
        "arr_time",
        "arr_delay",
        "cancelled",
        "diverted",
    ]
    assert collect_multiset(warehouse.read(STAGING), *columns) == to_multiset(
        [
            ("Peña’s", None, 945, -3, 0, 1),
            ("", 5, None, None, 1, 0),
            ("x", -7, 1300, None, 0, None),
        ]
    )
    stored_rejects = collect_multiset(
        warehouse.read(REJECTED_LINES), "source_file", "line_text", "reject_reason"
    )
    assert stored_rejects == to_multiset(("a.csv", *line) for line in rejected.items())


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("spec", [STAGING, REJECTED_LINES])
def test_restarted_staging_load_ingests_each_file_exactly_once(
    warehouse, landing, spec, after
):
    lines = [csv_line(), csv_line(), "short"]
    load_staging(write_csv(landing / "a.csv", lines), warehouse)
    landing_dir = write_csv(landing / "b.csv", lines)
    with crash_at(spec, after=after):
        load_staging(landing_dir, warehouse)
    write_csv(landing / "c.csv", lines)
    load_staging(landing_dir, warehouse)
    load_staging(landing_dir, warehouse)
    staged = warehouse.read(STAGING)
    assert values(staged, "source_file") == sorted(["a.csv", "b.csv", "c.csv"] * 2)
    assert len(set(values(staged, "flight_id"))) == 6
    assert None not in values(staged, "loaded_at")
    assert values(warehouse.read(REJECTED_LINES), "source_file") == [
        "a.csv",
        "b.csv",
        "c.csv",
    ]


def test_schema_evolution_load_reads_only_new_files_on_restart(warehouse, landing):
    append_with_schema_evolution(write_csv(landing / "old.csv", ["1"], "N"), warehouse)
    landing_dir = write_csv(landing / "new.csv", ["2"], "N")
    with crash_at(LOADED_FILES):
        append_with_schema_evolution(landing_dir, warehouse)
    write_csv(landing / "old.csv", ["3"], "UNSEEN")
    append_with_schema_evolution(landing_dir, warehouse)
    assert collect_multiset(read_evolving_table(warehouse)) == to_multiset(
        [("old.csv", "1"), ("new.csv", "2")]
    )


def test_staging_load_fails_if_checkpoint_is_missing(warehouse, landing):
    for name in ("a.csv", "b.csv"):
        load_staging(write_csv(landing / name, [csv_line()]), warehouse)
    restored = Warehouse(warehouse.spark, f"{warehouse.root}-restored")
    shutil.copytree(warehouse.path(STAGING.name), restored.path(STAGING.name))
    with pytest.raises(Exception, match="later loads than its checkpoint"):
        load_staging(str(landing), restored)
    assert values(restored.read(STAGING), "source_file") == ["a.csv", "b.csv"]


def test_schema_evolves_with_new_header_columns(warehouse, landing):
    append_with_schema_evolution(
        write_csv(landing / "1/a.csv", ["AA,7"], "Carrier,DISTANCE"), warehouse
    )
    assert read_evolving_table(warehouse).columns[1:] == [
        "carrier_code",
        "distance_miles",
    ]
    header = "TAIL_NUM,CARRIER,OP_UNIQUE_CARRIER,tail_num"
    landing_dir = write_csv(landing / "2/b.csv", ["N1,x,NA,y", "N2"], header)
    assert [append_with_schema_evolution(landing_dir, warehouse) for _ in range(2)] == [
        2,
        0,
    ]
    table = read_evolving_table(warehouse)
    assert collect_multiset(
        table, "carrier_code", "distance_miles", "tail_num"
    ) == to_multiset([("AA", "7", None), ("NA", None, "N1"), (None, None, "N2")])


def test_redelivery_replaces_only_rows_from_same_source_file(spark, warehouse):
    initial_rows = [raw_row(1), raw_row(2), raw_row(1, "b.csv")]
    redelivered_rows = [raw_row(1, loaded_at=datetime(2024, 5, 1), dep_time=1000)]
    table = warehouse.table(deliveries.LATEST_DELIVERIES)
    deliveries.load_deliveries(
        make_input_df(spark, "raw_flights", initial_rows), warehouse
    )
    files_before = list_data_files(table)
    for rows in (redelivered_rows, redelivered_rows, initial_rows[:2]):
        deliveries.load_deliveries(make_input_df(spark, "raw_flights", rows), warehouse)
        stored = collect_multiset(table.read(), "source_file", "dep_time")
        assert stored == to_multiset([("a.csv", "1000"), ("b.csv", "945")])
    assert len(find_untouched_partitions(files_before, list_data_files(table))) == 1


@pytest.fixture
def two_deliveries(spark):
    rows = [flight(1), flight(2, origin_code=None), flight(3, source_file="b.csv")]
    return make_input_df(spark, "staging_flights", rows)


def test_rows_are_tagged_with_delivery_run_id(warehouse, two_deliveries):
    deliveries.load_with_audit(two_deliveries, warehouse)
    log = RunLog(warehouse).read()
    assert log.filter("run_status = 'SUCCESS' AND ended_at >= started_at").count() == 2
    run_id_by_file = {row.source_file: row.run_id for row in log.collect()}
    loaded = collect_multiset(
        warehouse.read(deliveries.AUDITED_FLIGHTS), "flight_id", "run_id"
    )
    assert loaded == to_multiset(
        [(1, run_id_by_file[None]), (3, run_id_by_file["b.csv"])]
    )
    quarantined = collect_multiset(
        warehouse.read(deliveries.AUDITED_QUARANTINE), "flight_id", "run_id"
    )
    assert quarantined == to_multiset([(2, run_id_by_file[None])])


def test_audited_load_is_idempotent_after_crash(warehouse, two_deliveries):
    with crash_at(deliveries.AUDITED_FLIGHTS):
        deliveries.load_with_audit(two_deliveries, warehouse)
    assert [
        deliveries.load_with_audit(two_deliveries, warehouse).count() for _ in range(2)
    ] == [2, 0]
    assert values(warehouse.read(deliveries.AUDITED_FLIGHTS), "flight_id") == [1, 3]
    assert values(warehouse.read(deliveries.AUDITED_QUARANTINE), "flight_id") == [2]


def test_failed_load_logs_error_message(warehouse, two_deliveries):
    with crash_at(deliveries.AUDITED_FLIGHTS):
        deliveries.load_with_audit(two_deliveries, warehouse)
    logged = collect_multiset(
        RunLog(warehouse).read(), "run_status", "error_message", "rows_out"
    )
    assert logged == to_multiset(
        [("FAILED", "RuntimeError: simulated crash", None)] * 2
    )
