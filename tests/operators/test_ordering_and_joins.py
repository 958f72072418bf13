import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from aeromart.operators.joins import (
    as_of_join,
    find_hot_keys,
    lookup,
    find_lookup_violations,
    outer_join_totals,
)
from aeromart.operators.ordering import deduplicate_latest, with_window_columns
from aeromart.session import session_settings
from tests.support import to_multiset, collect_multiset, make_df, values

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}
# Lower the size thresholds so Spark treats small test tables like large ones.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df):
    partition_ids = [
        row[0] for row in df.select(spark_partition_id(), *df.columns).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture
def hot_rows(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    return spark.range(60_000, numPartitions=8).select(key, xxhash64("id").alias("n"))


def test_deduplicate_latest_is_independent_of_row_order(spark):
    rows = [
        (None, 1, 1, "x"),
        (None, 1, 2, "a"),
        (None, 1, 2, "b"),
        ("k", 1, None, "z"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        df = make_df(spark, "a string, b int, version int, v string", ordered_rows)
        assert values(deduplicate_latest(df, ["a", "b"], ["version"]), "v") == [
            "b",
            "z",
        ]


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("descending", [False, True])
def test_window_columns_match_native_window_functions(spark, keys, descending):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([0, 0, 0, None, rng.randrange(60)]),
            position,
            rng.choice([1, 5, None]),
        )
        for position in [None, *range(400)]
    ]
    df = make_df(spark, "key int, position int, v int", rows)
    order_by = [desc("position") if descending else col("position")]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected = df.select(
        "*",
        zeroifnull(F.sum("v").over(window)),
        lag("v").over(window),
        lead("v").over(window),
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        result = with_window_columns(
            df, keys, order_by, {"sum": col("v")}, {"lag": "v"}, {"lead": "v"}
        )
        assert collect_multiset(result) == collect_multiset(expected)


def test_window_columns_distribute_hot_key_across_partitions(spark, hot_rows):
    with session_settings(spark, NO_BROADCAST_CONF):
        numbered_df = with_window_columns(
            hot_rows, ["key"], ["n"], running={"number": lit(1)}
        )
        assert largest_task_share(numbered_df) < 0.15
        assert values(numbered_df.filter("key = -1"), "number") == list(
            range(1, 20_001)
        )


def test_lookup_of_group_totals_distributes_hot_key_across_partitions(spark, hot_rows):
    with session_settings(spark, NO_BROADCAST_CONF):
        totals = hot_rows.groupBy("key").count()
        assert largest_task_share(lookup(hot_rows, totals, ["key"])) < 0.15


def test_salting_reduces_skew_without_adaptive_execution(spark, hot_rows):
    with session_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        totals = hot_rows.groupBy("key").count()
        hot_keys = find_hot_keys(hot_rows, ["key"])
        assert largest_task_share(lookup(hot_rows, totals, ["key"])) > 0.33
        assert (
            largest_task_share(lookup(hot_rows, totals, ["key"], hot=hot_keys)) < 0.15
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    keys = [1] * 60 + [2] * 60 + [None] * 60 + list(range(10))
    left = make_df(spark, "key int", [(key,) for key in keys])
    right = make_df(
        spark, "key bigint, v int", [(1, 1), (1, 2), (None, 3), (7, 4), (2**40, 5)]
    )
    hot_keys = find_hot_keys(left, ["key"], min_rows=50)
    assert len(hot_keys) == 3
    salted_df = lookup(left, right, ["key"], how, nulls_match, hot_keys)
    assert collect_multiset(salted_df) == collect_multiset(
        lookup(left, right, ["key"], how, nulls_match)
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    left = make_df(spark, "key int", [(None,), (0,), (1,)])
    right = make_df(spark, "key int, v string", [(None, "null"), (1, "one")])
    assert values(lookup(left, right, ["key"], "inner"), "v") == ["one"]
    assert values(lookup(left, right, ["key"], "inner", nulls_match=True), "v") == [
        "null",
        "one",
    ]
    assert values(lookup(left, right, ["key"], "left_anti"), "key") == [None, 0]
    assert values(find_lookup_violations(left, "key", right, "key"), "key") == [0]


def test_outer_join_totals_fills_missing_totals_with_zero(spark):
    left = make_df(spark, "key int, a bigint", [(None, 1), (1, 2)])
    right = make_df(spark, "key int, b bigint", [(None, 3), (2, 4)])
    expected = [(None, 1, 3), (1, 2, 0), (2, 0, 4)]
    assert collect_multiset(outer_join_totals([left, right], ["key"])) == to_multiset(
        expected
    )


def test_as_of_join_selects_latest_row_even_with_null_values(spark):
    days = [date(2024, 1, day) for day in range(1, 6)]
    left = make_df(
        spark,
        "key int, day date",
        [(1, None), (None, days[4]), *[(1, d) for d in days]],
    )
    history_rows = [
        (1, days[1], "a"),
        (1, days[3], None),
        (None, days[0], "x"),
        (1, None, "x"),
    ]
    right = make_df(spark, "key int, day date, v string", history_rows)
    joined_df = as_of_join(left, right, "key", "day", "out")
    actual = [row.out for row in joined_df.orderBy("key", "day").collect()]
    assert actual == [None, None, None, ("a",), ("a",), (None,), (None,)]
