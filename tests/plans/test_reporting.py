import json
import re
from datetime import date

import pytest

from aeromart.operators.run_log import Run
from aeromart.plans.reporting import refresh
from aeromart.plans.reporting.request_table import requested_measures
from aeromart.plans.reporting.requests import EXPLORATION_PAGE, adhoc_measure_requests
from aeromart.plans.star.dimensions import enrich_airports
from aeromart.plans.star.rebuild import Star
from tests.support import (
    to_multiset,
    cdc_row,
    list_data_files,
    connect_duckdb,
    flight,
    make_input_df,
    find_untouched_partitions,
    values,
)

EASTBOUND_ROUTE = {"origin_code": "CAX", "dest_code": "NYX"}


def flights_on(year, month, day, count=1, **overrides):
    return [flight(0, flight_date=date(year, month, day), **overrides)] * count


def test_exploration_page_matches_reference_sql(spark, any_data):
    measures = adhoc_measure_requests(spark, any_data)
    assert set(values(measures, "request_name")) <= set(EXPLORATION_PAGE)
    yoy_changes = measures.filter(
        "request_name = 'monthly_trend_2024' AND measure_name = 'yoy_change'"
    )
    actual = [
        (*json.loads(row.group_key).values(), row.measure_value)
        for row in yoy_changes.collect()
    ]
    expected = connect_duckdb(any_data).sql("""
        WITH months AS (
          SELECT year(flight_date) AS y, month(flight_date) AS m, carrier_type AS t, count(*) AS n
          FROM staging_flights f
          LEFT JOIN carriers c ON c.carrier_code = upper(trim(f.carrier_code, ' '))
          GROUP BY ALL
        )
        SELECT a.m, a.t, (a.n - b.n) / b.n FROM months a
        LEFT JOIN months b ON b.y = 2023 AND b.m = a.m AND b.t IS NOT DISTINCT FROM a.t
        WHERE a.y = 2024
        """)
    assert to_multiset(actual) == to_multiset(expected.fetchall())


def test_summary_refresh_updates_both_months_when_flight_date_changes(spark, warehouse):
    rows = [flight(1), flight(2, flight_date=date(2024, 1, 1))]
    flights = make_input_df(spark, "staging_flights", rows)
    changes = make_input_df(
        spark, "flight_changes", [cdc_row(9, 4, 1, flight_date=date(2024, 4, 1))]
    )
    summary = warehouse.table(refresh.CARRIER_SUMMARY)
    refresh.rebuild_summary(flights, warehouse, Run())
    files_before = list_data_files(summary)
    refresh.refresh_changed_months(flights, changes, warehouse, Run())
    assert values(summary.read(), "month_start") == [date(2024, 1, 1), date(2024, 4, 1)]
    assert find_untouched_partitions(files_before, list_data_files(summary)) == {
        "month_key=202401"
    }
