from datetime import date

import pytest
from aeromart.plans.changes.lake_copy import LAKE_COPY, advance_copy, run_full_reload
from tests.support import (
    CARRIERS,
    to_multiset,
    cdc_row,
    collect_multiset,
    list_data_files,
    flight,
    make_input_df,
    partitions_read,
    find_untouched_partitions,
    values,
)

FEED = [
    cdc_row(10, 3, 1),
    cdc_row(10, 4, 1, arr_delay=20),
    cdc_row(20, 2, 2, flight_date=date(2025, 1, 2), dest_code="NEW", arr_delay=1),
    cdc_row(30, 2, 3, origin_code=None),
    cdc_row(40, 4, 1, arr_delay=30),
    cdc_row(40, 4, 1, arr_delay=30),
]


@pytest.fixture
def feed(spark):
    return make_input_df(spark, "flight_changes", FEED)


@pytest.fixture
def carriers(spark):
    return make_input_df(spark, "carriers", CARRIERS)


def test_incremental_load_reads_and_rewrites_only_affected_partition(spark, warehouse):
    lake_table = warehouse.table(LAKE_COPY)
    high_id = 2**24
    staging = make_input_df(
        spark, "staging_flights", map(flight, (1, high_id, high_id + 1))
    )
    changes = make_input_df(
        spark, "flight_changes", [cdc_row(5, 4, high_id), cdc_row(6, 1, high_id + 1)]
    )
    assert advance_copy(staging, changes.limit(0), warehouse) == 3
    files_before = list_data_files(lake_table)
    with partitions_read(LAKE_COPY) as scanned_partitions:
        assert advance_copy(staging, changes, warehouse) == 1
    files_after = list_data_files(lake_table)
    assert (
        scanned_partitions,
        find_untouched_partitions(files_before, files_after),
    ) == ({1}, {"id_range=0"})
    assert (advance_copy(staging, changes, warehouse), list_data_files(lake_table)) == (
        0,
        files_after,
    )
    assert collect_multiset(lake_table.read(), "flight_id", "last_lsn") == to_multiset(
        [(1, None), (high_id, 5)]
    )
