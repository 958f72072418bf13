from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from aeromart.operators import checks, dimensions, measures, reconcile
from tests.support import to_multiset, collect_multiset, make_df, values


def test_quarantine_split_preserves_all_rows(spark):
    df = make_df(spark, "v int", [(1,), (0,), (0,), (None,)])
    valid_df, quarantined_df = checks.split_quarantine(df, col("v") > 0)
    assert (values(valid_df, "v"), values(quarantined_df, "v")) == ([1], [None, 0, 0])


@pytest.mark.parametrize(
    ("variances", "remedies"),
    [
        ([5, 5, 5], ["RELOAD_ALL"] * 3),
        ([5, 5, 0], ["RERUN_MONTH"] * 2),
        ([5], ["RERUN_MONTH"]),
        ([-5, -5], ["REMOVE_DUPLICATES"] * 2),
        ([0, 0], []),
    ],
)
def test_diagnoses_truncation_only_when_every_period_is_missing_rows(
    spark, variances, remedies
):
    periods = make_df(
        spark, "row_variance bigint", [(variance,) for variance in variances]
    )
    assert values(reconcile.diagnose_drift(periods), "remedy") == remedies


def test_clean_streak_is_ready_after_30_consecutive_days(spark):
    days = [date(2024, 1, 1) + timedelta(i) for i in range(62)]
    daily_df = make_df(
        spark, "day date, ok boolean", [(day, day != days[29]) for day in days]
    )
    assert collect_multiset(
        reconcile.summarize_clean_streaks(daily_df, "day", "ok", 30)
    ) == to_multiset(
        [(days[0], days[28], 29, False, None), (days[30], days[61], 32, True, days[59])]
    )


def test_kpi_thresholds_are_inclusive(spark):
    rates = [lit(4) / 5, lit(7) / 10, lit(0.699), lit(None)]
    statuses = spark.range(1).select(
        *[measures.kpi_status(rate, 0.8, 0.7) for rate in rates]
    )
    assert tuple(statuses.first()) == (1, 0, -1, -1)


def test_empty_input_returns_zero_for_counts_and_null_for_other_measures(spark):
    aggregations = {
        "rows": measures.total_count(),
        "high": measures.filtered_count("v > 1"),
        "share": measures.rate("v > 1"),
        "sum": measures.total("v"),
        "mean": measures.average("v"),
    }
    df = make_df(spark, "v int", [(1,), (2,), (6,), (None,)])
    assert measures.summarize(df, [], aggregations).collect() == [(4, 2, 0.5, 9, 3.0)]
    assert measures.summarize(df.limit(0), [], aggregations).collect() == [
        (0, 0, None, None, None)
    ]


def test_month_over_month_is_null_when_previous_month_is_missing(spark):
    months = [(date(2023, 12, 1), 4), (date(2024, 1, 1), 5), (date(2024, 3, 1), 9)]
    totals = make_df(spark, "month date, n int", months)
    result = measures.month_over_month(totals, [], "month", "n")
    assert collect_multiset(result, "n", "mom_change") == to_multiset(
        [(4, None), (5, 0.25), (9, None)]
    )


def test_scd1_updates_timestamp_only_for_changed_rows(spark):
    initial_ts = datetime(2024, 1, 1)
    update_ts = datetime(2024, 2, 1)
    dim_rows = [(key, "old", initial_ts) for key in (1, 2, 3, 4)]
    dim = make_df(spark, "key int, name string, updated_at timestamp_ntz", dim_rows)
    updates = make_df(
        spark, "key int, name string", [(1, "new"), (2, "old"), (3, None), (9, "x")]
    )
    result = dimensions.scd1_apply(dim, updates, "key", ["name"], update_ts)
    assert collect_multiset(result) == to_multiset(
        [(1, "new", update_ts), *dim_rows[1:]]
    )
