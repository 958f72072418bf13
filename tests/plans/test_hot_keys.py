"""Queries that use salting or slicing, on skewed input where one key dominates each table."""

from datetime import datetime, timedelta

import pytest

from aeromart.catalog import all_queries, load_reference_sql
from aeromart.operators.joins import find_hot_keys
from aeromart.plans.flights import NATURAL_KEY
from aeromart.session import session_settings
from aeromart.sources.readers import read_input
from tests.awkward_inputs import generate_edge_case_tables
from tests.support import CARRIERS, assert_matches_sql, cdc_row, flight, write_inputs

COPIES = 16_000
QUERIES = all_queries()
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def hot_data(tmp_path_factory):
    tables = generate_edge_case_tables(seed=2)
    start = datetime(2021, 1, 1)
    for i in range(1000, 1000 + COPIES):
        update = {"update_id": i, "effective_at": start + timedelta(minutes=i)}
        result = {
            "result_id": i,
            "run_id": "run-1",
            "rule_id": 1,
            "evaluated_at": start,
        }
        fact = {"fact_flight_id": i, "date_key": 20240305, "run_id": "run-1"}
        tables["staging_flights"].append(flight(i, arr_delay=i % 7))
        tables["legacy_flights"].append(flight(1000) | fact)
        tables["flight_changes"].append(
            cdc_row(i, 1 if i % 5 == 0 else 4, 1000, arr_delay=i)
        )
        tables["carrier_updates"].append(
            CARRIERS[0] | update | {"country": str(i // 3 % 2)}
        )
        tables["dq_results"].append(
            result | {"failing_rows": i % 999, "passed": i % 999 == 0}
        )
    return write_inputs(tmp_path_factory.mktemp("hot"), **tables)


def test_detects_hot_key(spark, hot_data):
    assert (
        len(find_hot_keys(read_input(spark, hot_data, "staging_flights"), NATURAL_KEY))
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "fact_correction_upsert",
        "fact_duplicate_removal",
        "failed_expectations",
        "flight_version_history",
        "hash_key_crosswalk",
        "lineage_trace",
        "natural_key_collisions",
        "repeated_rule_failures",
    ],
)
def test_query_matches_reference_sql_on_skewed_data(spark, hot_data, name):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        assert_matches_sql(
            QUERIES[name](spark, hot_data), load_reference_sql(QUERIES[name]), hot_data
        )


def test_hot_key_duplicates_form_one_identity_group(spark, hot_data):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        groups = QUERIES["flight_identity_groups"](spark, hot_data)
        sizes = groups.filter("group_id = 1000").groupBy("group_size").count()
        assert sizes.collect() == [(COPIES, COPIES)]
