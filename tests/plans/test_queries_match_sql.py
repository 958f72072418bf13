"""Compare each exact-result query with its reference SQL on realistic, edge-case and empty input."""

import re
from functools import partial

import pytest

from aeromart.catalog import all_queries, load_reference_sql
from aeromart.concurrency import run_concurrently
from tests.support import assert_matches_sql, physical_plan, written_plans

EXACT_QUERIES = {
    name: query for name, query in all_queries().items() if load_reference_sql(query)
}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(
    spark, sample_data, awkward_data, empty_data, name
):
    query = EXACT_QUERIES[name]

    def run_and_compare(data_dir):
        result = query(spark, data_dir)
        assert_matches_sql(result, load_reference_sql(query), data_dir)
        return result

    checks = [
        partial(run_and_compare, input_dir)
        for input_dir in (sample_data, awkward_data, empty_data)
    ]
    with written_plans() as plans:
        plans += map(physical_plan, run_concurrently(spark, *checks))
    assert not [
        plan for plan in plans if re.search("Cartesian|NestedLoop|Python", plan)
    ]
