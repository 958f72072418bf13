"""Check the shuffle volume of loads relative to the size of the flights table."""

import pytest
from pyspark.sql.functions import col, concat, sha2

from aeromart.operators.changes import apply_changes
from aeromart.plans.migration import handover
from aeromart.sources.scratch import materialize
from tests.support import CARRIERS, cdc_row, flight, make_input_df, shuffled

FLIGHTS = 2000
# A synthetic file name of pseudorandom hex digits accounts for nearly all of each row's size.
NAME_PARTS = 16
TABLE_BYTES = FLIGHTS * NAME_PARTS * 128


@pytest.fixture(scope="module")
def staging(spark):
    row_id = col("id")
    file_name = concat(
        *[sha2((row_id * 100 + i).cast("string"), 512) for i in range(NAME_PARTS)]
    )
    df = spark.range(FLIGHTS).crossJoin(
        make_input_df(spark, "staging_flights", [flight(0)])
    )
    overrides = {
        "flight_id": row_id,
        "dep_time": row_id.cast("int"),
        "source_file": file_name,
    }
    return materialize(df.withColumns(overrides).drop("id").coalesce(2), "staging")


@pytest.fixture
def source(spark, staging):
    """Return the staging snapshot, a CDC feed that deletes one flight, and the carriers."""
    changes = make_input_df(spark, "flight_changes", [cdc_row(10, 1, 7)])
    return staging, changes, make_input_df(spark, "carriers", CARRIERS)


def test_feed_lookup_does_not_shuffle_cdc_only_flights(spark, source, warehouse):
    handover.finish_change_feed(*source, warehouse)
    with shuffled(spark) as shuffle_metrics:
        feeds = [
            row.fed_by for row in handover.get_flights_by_feed(warehouse).collect()
        ]
    assert feeds == ["CHANGES"] * FLIGHTS
    assert shuffle_metrics["bytes"] < FLIGHTS


def test_apply_changes_does_not_shuffle_unchanged_flights(spark, source):
    staging, changes, _ = source
    target = staging.select("flight_id", col("source_file").alias("origin_city"))
    with shuffled(spark) as shuffle_metrics:
        result = materialize(apply_changes(target, changes, ["flight_id"]), "applied")
    assert result.count() == FLIGHTS - 1
    assert shuffle_metrics["bytes"] < 0.1 * TABLE_BYTES
