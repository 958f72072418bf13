"""Order-dependent operators that handle skew without shuffling all of a key's rows to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from aeromart.functions.columns import ColumnLike, as_column
from aeromart.sources.scratch import materialize


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key. Null keys match, and nulls sort lowest.

    Ties are broken by the greatest values in the remaining columns, so the result is deterministic.
    Partial aggregation means each task shuffles only one row per key.
    """
    columns = df.columns
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *columns]) if name not in keys
    ]
    # Spark uses sort-based aggregation for structs, and a leading hash resolves most comparisons.
    sort_prefix = [xxhash64(*keys)] if len(keys) > 1 else []
    latest_df = df.groupBy(*sort_prefix, *keys).agg(
        F.max(struct(*sort_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*columns)


def top_k_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows in order, ranked from 1. Each task emits at most ``k`` rows."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    running: Mapping[str, Column] | None = None,
    previous: Mapping[str, ColumnLike] | None = None,
    following: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Add running sum, lag and lead columns over each key's ordered rows.

    ``running`` maps new columns to integer expressions summed up to and including the current row.
    ``previous`` and ``following`` map new columns to expressions to lag and lead by one row.
    ``order_by`` must be unique within a key. Without keys, the whole table is one sequence.

    A regular window would put all rows of a key in one task. Instead, the table is range
    partitioned evenly, so a hot key can span partitions, and windows run within each partition.
    Values carried across partitions are computed from at most two summary rows per partition.
    """
    running, previous, following = running or {}, previous or {}, following or {}
    input_cols = {name: f"_input_{name}" for name in (*running, *previous, *following)}
    input_exprs = {**running, **previous, **following}
    # Materialize so that both passes below see the same partition boundaries.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        ),
        "slices",
    ).withColumns(
        {
            "_key": struct(lit(0).alias("_all"), *keys),
            **{input_cols[name]: as_column(expr) for name, expr in input_exprs.items()},
        }
    )

    bounds_df = partitioned_df.groupBy("_slice").agg(
        array(F.min("_key"), F.max("_key")).alias("_ends")
    )
    boundary_keys_df = bounds_df.select("_slice", explode("_ends").alias("_key"))
    partials_df = (
        partitioned_df.join(
            broadcast(boundary_keys_df), ["_slice", "_key"], "left_semi"
        )
        .groupBy("_key", "_slice")
        .agg(
            *[F.sum(input_cols[name]).alias(name) for name in running],
            *[max_by(input_cols[name], "_row").alias(name) for name in previous],
            *[min_by(input_cols[name], "_row").alias(name) for name in following],
        )
    )
    cross_partition_window = Window.partitionBy("_key").orderBy("_slice")
    preceding_window = cross_partition_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in running],
        *[lag(name).over(cross_partition_window).alias(name) for name in previous],
        *[lead(name).over(cross_partition_window).alias(name) for name in following],
    )
    carryover_df = partials_df.select("_slice", "_key", carryover.alias("_carried"))

    local_window = Window.partitionBy(*keys, "_slice").orderBy("_row")
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    output_exprs = {
        name: coalesce(F.sum(input_cols[name]).over(running_window), lit(0))
        + coalesce(f"_carried.{name}", lit(0))
        for name in running
    }
    for names, offset_fn in ((previous, lag), (following, lead)):
        at_boundary = offset_fn("_row").over(local_window).isNull()
        for name in names:
            adjacent = offset_fn(input_cols[name]).over(local_window)
            output_exprs[name] = when(at_boundary, col(f"_carried.{name}")).otherwise(
                adjacent
            )
    joined_df = partitioned_df.join(broadcast(carryover_df), ["_slice", "_key"], "left")
    return joined_df.select(
        *df.columns, *[expr.alias(name) for name, expr in output_exprs.items()]
    )
