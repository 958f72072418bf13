"""Insert, update, delete and merge operations that return the resulting table as a DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, struct, when

from aeromart.functions.columns import is_true
from aeromart.operators.checks import find_duplicate_keys
from aeromart.operators.joins import find_hot_keys, lookup
from aeromart.operators.ordering import deduplicate_latest
from aeromart.sources.scratch import materialize

MERGE_ACTION = "merge_action"


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, making the result nondeterministic."""


def missing_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, preserving source duplicates."""
    return lookup(source, target.select(*keys).distinct(), keys, "left_anti")


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append source rows with new keys to the target, leaving existing rows unchanged."""
    return target.unionByName(
        missing_rows(target, source, keys), allowMissingColumns=True
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply the column assignments to the rows that match the condition."""
    updates = {name: when(condition, value) for name, value in assignments.items()}
    return df.withColumns(
        {name: expr.otherwise(col(name)) for name, expr in updates.items()}
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that match the condition, keeping those where it evaluates to null."""
    return df.filter(~is_true(condition))


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Update matched rows, insert unmatched source rows and keep unmatched target rows.

    Matched rows take the source's ``update_cols`` (by default all its non-key columns), including
    nulls. Null keys never match. ``merge_action`` is UPDATED, UNCHANGED, KEPT or INSERTED for each
    row. The source is validated eagerly, and duplicate keys raise ``DuplicateKeyError``.
    """
    duplicate = find_duplicate_keys(source, keys).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"The merge source repeats a key: {duplicate.asDict()}")
    update_cols = update_cols or [name for name in source.columns if name not in keys]
    updates_df = source.select(*keys, struct(*update_cols).alias("_new"))
    is_matched = col("_new").isNotNull()
    action = (
        when(~is_matched, "KEPT")
        .when(col("_new") == struct(*update_cols), "UNCHANGED")
        .otherwise("UPDATED")
    )
    existing_df = update_where(
        lookup(target, updates_df, keys, hot=find_hot_keys(target, keys)).withColumn(
            MERGE_ACTION, action
        ),
        is_matched,
        {name: col(f"_new.{name}") for name in update_cols},
    )
    inserts_df = missing_rows(target, source, keys).withColumn(
        MERGE_ACTION, lit("INSERTED")
    )
    return evolve_schema(existing_df.drop("_new"), inserts_df)


def _union_with_origin_flag(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Union both DataFrames, adding a ``_held`` flag that is true for rows from ``existing_df``."""
    flagged_df = existing_df.withColumn("_held", lit(True))
    return flagged_df.unionByName(incoming_df.withColumn("_held", lit(False)))


def newer_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is new or whose ``order_by`` exceeds the target row's.

    Ties keep the target row, so replayed and stale rows are ignored. Null keys match, and keys
    must be unique on each side. Only the key and version columns are read from the target.
    """
    version = struct(*order_by)
    target_versions_df = target.select(*keys, version.alias("_held"))
    joined_df = lookup(batch, target_versions_df, keys, nulls_match=True)
    return joined_df.filter(col("_held").isNull() | (version > col("_held"))).drop(
        "_held"
    )


def replace_rows(
    target: DataFrame, deletes_df: DataFrame, inserts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete target rows with a key in ``deletes_df`` and append ``inserts_df``. Null keys match."""
    retained_df = lookup(
        target, deletes_df.select(*keys), keys, "left_anti", nulls_match=True
    )
    return retained_df.unionByName(inserts_df)


def reload_source_files(
    target: DataFrame, batch: DataFrame, file_col: str, delivered_col: str
) -> DataFrame:
    """Replace all rows from each source file with those from its latest delivery.

    A delivery that is no newer than the one in the target is ignored, so reruns are idempotent.
    """
    union_df = _union_with_origin_flag(target, batch)
    join_keys = [file_col, delivered_col, "_held"]
    latest_df = deduplicate_latest(
        union_df.select(*join_keys).distinct(), [file_col], [delivered_col, "_held"]
    )
    # There is only one row per file. Materialize it so Spark knows its size when planning the join
    # and can broadcast it instead of shuffling the data rows.
    latest_df = materialize(latest_df, "newest-deliveries")
    return lookup(union_df, latest_df, join_keys, "left_semi", nulls_match=True).drop(
        "_held"
    )


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch with a different schema, filling columns missing on either side with null."""
    return target.unionByName(batch, allowMissingColumns=True)


def except_rows(left: DataFrame, right: DataFrame, distinct: bool = True) -> DataFrame:
    """Return the rows in ``left`` but not ``right``, using a null-safe comparison by column name.

    With ``distinct`` the result is deduplicated. Otherwise each right row removes one matching
    left row, as in EXCEPT ALL.
    """
    right = right.select(*left.columns)
    if not distinct:
        return left.exceptAll(right)
    # Spark's built-in EXCEPT joins the raw rows, while an aggregate deduplicates before the shuffle.
    distinct_df = (
        _union_with_origin_flag(right, left)
        .groupBy(*left.columns)
        .agg(bool_or("_held").alias("_held"))
    )
    return distinct_df.filter(~col("_held")).drop("_held")
