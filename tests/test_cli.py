import threading
from pathlib import Path

import pytest

from aeromart.catalog import all_queries
from aeromart.cli.main import main
from aeromart.concurrency import run_concurrently
from aeromart.operators.run_log import SUCCESS, RunLog
from aeromart.sources import filesystem
from aeromart.sources.scratch import shared_folder
from tests.support import (
    AIRPORTS,
    CARRIERS,
    cdc_row,
    csv_line,
    flight,
    raw_row,
    values,
    write_csv,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands uppercase placeholders into path options."""
    rule = {"rule_id": 1, "target_table": "staging_flights", "rule_definition": "false"}
    data_dir = write_inputs(
        tmp_path / "inputs",
        staging_flights=[flight(1)],
        raw_flights=[raw_row(1)],
        flight_changes=[cdc_row(10, 4, 1)],
        cdc_watermarks=[{"source_table": "flights_2024"}],
        carriers=CARRIERS[:1],
        airports=AIRPORTS,
        dq_rules=[rule | {"severity": "ERROR", "is_active": True}],
    )
    options = {
        "DATA": ["--data", data_dir],
        "LANDING": ["--landing", write_csv(tmp_path / "landing/a.csv", [csv_line()])],
        "WAREHOUSE": ["--warehouse", str(tmp_path / "warehouse")],
        "FLIGHTS": ["--arrivals", f"{data_dir}/staging_flights*"],
        "CHANGES": ["--arrivals", f"{data_dir}/flight_changes*"],
        "SOURCE": ["--source", f"{data_dir}/staging_flights.parquet"],
    }
    return lambda line: main(
        [arg for token in line.split() for arg in options.get(token, [token])]
    )


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("stage LANDING", "staging_flights"),
        ("load-by-header LANDING", "delivered_flights"),
        ("load-deliveries DATA", "latest_deliveries"),
        ("watch LANDING", "live_bronze_flights"),
        ("star all DATA", "fact_flight"),
        ("lake LANDING DATA", "gold_fact_flight"),
        ("light-star DATA --start 2024-03-01 --end 2024-03-31", "light_fact_flight"),
        ("pull-changes DATA", "bronze_changes"),
        ("follow-feed DATA --windows 2", "gold_fact_flight"),
        ("catch-up DATA", "gold_fact_flight"),
        ("hand-over LANDING DATA", "gold_fact_flight"),
        ("gated-star DATA", "held_flights"),
        ("advance-copy DATA", "flight_copy"),
        ("full-reload SOURCE", "flight_copy"),
        ("check-rules DATA", "quarantine_records"),
        ("repair backfill DATA", "legacy_flights"),
        ("repair corrections DATA", "legacy_flights"),
        ("repair drifted-months DATA", "legacy_flights"),
        ("repair window DATA --start 2024-03-05 --end 2024-03-05", "legacy_flights"),
        ("stream-flights silver FLIGHTS DATA", "live_silver_flights"),
        ("stream-flights punctuality FLIGHTS DATA", "daily_punctuality"),
        ("stream-flights rules FLIGHTS DATA", "rule_monitor"),
        ("stream-changes replica CHANGES DATA", "flight_replica"),
        ("stream-changes deltas CHANGES DATA --partitions 2", "monthly_change_deltas"),
        ("refresh-model DATA --month 2024-03-01", "model_flights"),
    ],
)
def test_job_populates_table_logs_success_and_cleans_up_scratch(
    spark, run, warehouse, line, table
):
    scratch_glob = f"{shared_folder(spark)}/aeromart/*"
    paths_before = filesystem.glob_paths(spark, scratch_glob)
    assert run(f"{line} WAREHOUSE") == 0
    assert spark.read.parquet(warehouse.path(table)).count() == 1
    assert set(values(RunLog(warehouse).read(), "run_status")) == {SUCCESS}
    assert filesystem.glob_paths(spark, scratch_glob) == paths_before


def test_builds_verified_and_enriched_star_schema_from_files(spark, run, warehouse):
    assert run("stage LANDING WAREHOUSE") == 0
    staging_path = warehouse.path("staging_flights")
    assert run(f"star rebuild DATA WAREHOUSE --source {staging_path}") == 0
    assert run("enrich-airports DATA WAREHOUSE") == 0
    assert values(spark.read.parquet(warehouse.path("fact_flight")), "day_key") == [
        20240305
    ]
    assert values(spark.read.parquet(warehouse.path("dim_airport")), "state_code") == [
        "CA",
        "NY",
    ]


def test_builds_gold_report_from_files(spark, run, warehouse, capsys):
    for line in (
        "new-files LANDING DATA",
        "describe-gold DATA",
        "report gold --month 2024-03-01",
    ):
        assert run(f"--monthly-partitions {line} WAREHOUSE") == 0
    assert "Alder Air" in capsys.readouterr().out
    assert values(
        spark.read.parquet(warehouse.path("gold_fact_flight")), "month_key"
    ) == [202403]


def test_on_call_views_show_latest_nightly_run(run, capsys):
    assert run("night DATA WAREHOUSE") == 0
    expected_by_view = {
        "page": "fact_backfill",
        "failures": "ERROR",
        "streaks": "failures",
    }
    for view, expected_text in expected_by_view.items():
        assert run(f"on-call {view} DATA WAREHOUSE") == 0
        assert expected_text in capsys.readouterr().out


def test_seed_rules_does_not_overwrite_existing_table(spark, run, tmp_path):
    assert run(f"seed-rules --data {tmp_path}/new") == 0
    assert spark.read.parquet(f"{tmp_path}/new/dq_rules.parquet").count() == 8
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("seed-rules DATA")


@pytest.mark.parametrize(
    "line",
    [
        "gate DATA",
        "star verify DATA WAREHOUSE",
        "parallel-run DATA LANDING WAREHOUSE --start 2024-03-01 --end 2024-04-30",
    ],
)
def test_failed_check_returns_exit_code_one(run, line):
    assert run(line) == 1


@pytest.mark.parametrize(
    "line", ["", "polish", "star polish DATA WAREHOUSE", "query nothing DATA"]
)
def test_unknown_command_is_rejected(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_query_result_is_printed_or_written(spark, run, tmp_path, capsys):
    run("query carrier_leaderboard DATA")
    assert "Alder Air" in capsys.readouterr().out
    run(f"query top_routes DATA --output {tmp_path}/routes")
    assert values(spark.read.parquet(f"{tmp_path}/routes"), "origin_code") == ["NYX"]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise RuntimeError("simulated failure")

    with pytest.raises(RuntimeError, match="simulated failure"):
        run_concurrently(spark, fail, lambda: finished.append(failed.wait(10)))
    assert finished == [True]
