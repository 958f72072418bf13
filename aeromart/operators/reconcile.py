"""Reconciliation between two layers or systems. Each side is aggregated before the join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_add,
    date_sub,
    datediff,
    lit,
    when,
)

from aeromart.operators.joins import outer_join_totals
from aeromart.operators.measures import Measures, summarize

REMEDIES = {
    "DUPLICATE_INSERT": "REMOVE_DUPLICATES",
    "TRUNCATED": "RELOAD_ALL",
    "PARTIAL_LOAD": "RERUN_MONTH",
}


def with_drift(
    counts_df: DataFrame, source_count_col: str, target_count_col: str
) -> DataFrame:
    """Add ``row_variance`` (source minus target) and ``drift_status`` (OK or DRIFT)."""
    variance = col(source_count_col) - col(target_count_col)
    status = when(variance == 0, "OK").otherwise("DRIFT")
    return counts_df.withColumns({"row_variance": variance, "drift_status": status})


def reconcile_counts(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    count_cols: tuple[str, str] = ("source_rows", "target_rows"),
) -> DataFrame:
    """Return both row counts and their drift per key. Null keys match, and missing counts are 0."""
    count_dfs = [
        df.groupBy(*keys).agg(count("*").alias(name))
        for df, name in zip((source, target), count_cols, strict=True)
    ]
    return with_drift(outer_join_totals(count_dfs, keys), *count_cols)


def diagnose_drift(reconciliation: DataFrame) -> DataFrame:
    """Return the periods with row count drift, along with a likely ``cause`` and ``remedy``.

    Extra target rows indicate a duplicate insert. Missing rows indicate a partial load, unless
    there are two or more periods and all are short by the same amount, which indicates truncation.
    """
    variance = col("row_variance")
    is_uniform_df = reconciliation.agg(
        (count("*") > 1) & (F.min(variance) == F.max(variance))
    )
    cause = (
        when(variance < 0, "DUPLICATE_INSERT")
        .when(is_uniform_df.scalar(), "TRUNCATED")
        .otherwise("PARTIAL_LOAD")
    )
    remedy_map = create_map(*[lit(text) for pair in REMEDIES.items() for text in pair])
    drift_df = reconciliation.filter(variance != 0).withColumn("cause", cause)
    return drift_df.withColumn("remedy", remedy_map[col("cause")])


def compare_measures(
    datasets: Mapping[str, DataFrame], by: Sequence[str], measures: Measures
) -> DataFrame:
    """Compare measures across two named datasets, returning one row per group and measure.

    The result has ``<name>_value`` for each dataset (0 where it has no data), ``difference``
    (first minus second) and ``agrees``.
    """
    totals = [
        summarize(df, by, measures).unpivot(
            by, list(measures), "measure_name", f"{name}_value"
        )
        for name, df in datasets.items()
    ]
    first, second = (col(f"{name}_value") for name in datasets)
    joined_df = outer_join_totals(totals, [*by, "measure_name"])
    return joined_df.withColumns(
        {"difference": first - second, "agrees": first == second}
    )


def with_clean_streak_length(
    daily_df: DataFrame, date_col: str, clean_col: str
) -> DataFrame:
    """Add ``clean_days``, the number of consecutive clean days ending on each row's date.

    ``daily_df`` must have one row for every day of a period, which also bounds the size of the
    unpartitioned window.
    """
    running_window = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    last_dirty = F.max(when(~col(clean_col), col(date_col))).over(running_window)
    day_before_start = date_sub(F.min(date_col).over(running_window), 1)
    return daily_df.withColumn(
        "clean_days", datediff(date_col, coalesce(last_dirty, day_before_start))
    )


def summarize_clean_streaks(
    daily_df: DataFrame,
    date_col: str,
    clean_col: str,
    required_days: int,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return one row per streak of consecutive clean days, summing the ``totals`` columns.

    A streak of at least ``required_days`` is ``cutover_ready``, and ``ready_on`` is the date on
    which it reached that length.
    """
    clean_df = with_clean_streak_length(daily_df, date_col, clean_col).filter(clean_col)
    streaks_df = clean_df.groupBy(
        date_sub(date_col, col("clean_days") - 1).alias("first_day")
    ).agg(
        F.max(date_col).alias("last_day"),
        F.max("clean_days").alias("clean_days"),
        *[F.sum(name).alias(name) for name in totals],
    )
    is_ready = col("clean_days") >= required_days
    ready_on = when(is_ready, date_add("first_day", required_days - 1))
    return streaks_df.withColumns({"cutover_ready": is_ready, "ready_on": ready_on})
