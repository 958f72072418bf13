"""Check column pruning, predicate pushdown and scan counts, which drive cost on large tables."""

import re

import pytest

from aeromart.catalog import all_queries
from aeromart.session import session_settings
from tests.support import physical_plan

QUERIES = all_queries()


@pytest.fixture
def staging_scans(spark, small_data):
    def get_scans(name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            lines = physical_plan(QUERIES[name](spark, small_data)).splitlines()
        return [
            line for line in lines if "FileScan" in line and "staging_flights" in line
        ]

    return get_scans


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "carrier_leaderboard",
            {"carrier_code", "dep_delay", "arr_delay", "cancelled"},
        ),
        ("delays_by_state", {"origin_code", "dep_delay", "arr_delay"}),
        ("flights_month_over_month", {"origin_code", "flight_date"}),
        ("monthly_reconciliation", {"flight_year", "flight_month"}),
        ("lineage_trace", {"flight_id", "loaded_at", "source_file"}),
    ],
)
def test_unused_columns_are_pruned(staging_scans, name, columns):
    schemas = [scan.partition("ReadSchema")[2] for scan in staging_scans(name)]
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("sliced_measures", "GreaterThanOrEqual(flight_date,2024-01-01)"),
        ("calendar_rollup", "LessThanOrEqual(flight_date,2030-12-31)"),
    ],
)
def test_filters_are_pushed_down_to_single_scan(staging_scans, name, pushed):
    (scan,) = staging_scans(name)
    assert pushed in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "name", ["flights_year_over_year", "flights_month_over_month", "executive_summary"]
)
def test_period_comparisons_scan_flights_once(spark, small_data, name):
    result = QUERIES[name](spark, small_data)
    result.collect()
    assert physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
