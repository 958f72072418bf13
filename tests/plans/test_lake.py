from dataclasses import replace
from datetime import date, datetime

import pytest
from aeromart.plans.lake.medallion import load_medallion
from aeromart.plans.lake.natural_key_star import LIGHT_FACT, LIGHT_TABLES, load_window
from tests.support import (
    to_multiset,
    collect_multiset,
    make_input_df,
    raw_row,
    values,
)

LATER = datetime(2024, 9, 1)


def test_natural_key_star_load_handles_schema_drift_and_is_idempotent(spark, warehouse):
    rows = [
        raw_row(1, cancelled=1, arr_time=None, dep_time=None),
        raw_row(2, diverted=1, carrier_code=" aa"),
        raw_row(3, flight_date=date(2024, 4, 1), carrier_code="NA", dest_code="FAR"),
        raw_row(4, flight_date="2024-02-30"),
    ]
    raw = make_input_df(spark, "raw_flights", rows).drop("cancellation_code")
    raw = raw.withColumnRenamed("op_unique_carrier", "carrier")
    march_counts = load_window(raw, warehouse, date(2024, 3, 1), date(2024, 3, 31))
    assert [march_counts[spec.name] for spec in LIGHT_TABLES] == [2, 1, 1, 2, 2]
    for _ in range(2):
        row_counts = load_window(raw, warehouse, start=date(2024, 4, 1))
        assert [row_counts[spec.name] for spec in LIGHT_TABLES] == [3, 2, 2, 3, 3]
    flags = collect_multiset(warehouse.read(LIGHT_FACT), "cancelled", "diverted")
    assert flags == to_multiset([(1, 0), (0, 1), (0, 0)])
