"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from aeromart.functions.columns import ColumnLike, all_of, as_column

MAX_HOT_KEYS = 1000
# Minimum number of occurrences in the sample for a key to count as hot.
MIN_HOT_KEY_SAMPLES = 50


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int = 10_000,
    weight: str | None = None,
) -> list[int]:
    """Return hashes of the most frequent keys with about ``min_rows`` rows or more, for ``lookup``.

    Counts are estimated from a sample, unless ``df`` has one row per key with its count in
    ``weight``. The list affects only how a join is partitioned. Any key beyond the ``MAX_HOT_KEYS``
    limit holds less than 0.1% of the rows, and is left to adaptive query execution.
    """
    key_hash = xxhash64(*keys).alias("key")
    if weight:
        hot_keys = df.select(key_hash, F.col(weight).alias("count")).filter(
            F.col("count") >= min_rows
        )
    else:
        sample = df.select(*keys).sample(
            min(1.0, MIN_HOT_KEY_SAMPLES / min_rows), seed=0
        )
        hot_keys = (
            sample.groupBy(key_hash)
            .count()
            .filter(F.col("count") >= MIN_HOT_KEY_SAMPLES)
        )
    return [row.key for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    hot: Sequence[int] = (),
) -> DataFrame:
    """Perform an inner, left, semi or anti join to a ``right`` side that has few rows per key.

    Spark broadcasts the right side if it is small enough. If it may be large, pass the left side's
    ``find_hot_keys`` result as ``hot`` to salt those keys: their left rows are spread across the
    shuffle partitions, and their right rows are replicated for each salt value.
    """
    if not nulls_match:
        right = right.filter(all_of(F.col(key).isNotNull() for key in keys))
    if hot:
        left, right = _salt_hot_keys(left, right, keys, hot)
        return lookup(left, right, [*keys, "_salt"], how, nulls_match=True).drop(
            "_salt"
        )
    aliases = {key: f"_right_{key}" for key in keys}
    # Null-safe equality also forces a separate shuffle of a right side that was just aggregated.
    # Without it, adaptive query execution can't split the remaining skewed partitions.
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    is_hot = xxhash64(
        *[F.col(key).try_cast(left.schema[key].dataType) for key in keys]
    ).isin(hot)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = when(is_hot, num_partitions).otherwise(1)
    # Hash the row values, plus the input partition ID to spread duplicate rows. Unlike a random
    # salt, both are deterministic across task retries.
    hash_cols = [
        left[i] for i, field in enumerate(left.schema) if _is_hashable(field.dataType)
    ]
    return (
        left.withColumn(
            "_salt", pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
        ),
        right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )


def _is_hashable(data_type: DataType) -> bool:
    return not any(
        type_name in data_type.simpleString() for type_name in ("map<", "variant")
    )


def with_membership(
    df: DataFrame,
    value: ColumnLike,
    members: DataFrame,
    member_col: ColumnLike,
    output_col: str,
) -> DataFrame:
    """Flag whether ``value`` exists in ``members``, without join fan-out. Nulls never match."""
    distinct_members = members.select(
        as_column(member_col).alias("_member"), lit(True).alias(output_col)
    ).distinct()
    flagged = lookup(
        df.withColumn("_member", as_column(value)), distinct_members, ["_member"]
    )
    return flagged.withColumn(output_col, F.col(output_col).isNotNull()).drop("_member")


def find_lookup_violations(
    df: DataFrame, col: str, dim: DataFrame, dim_col: str
) -> DataFrame:
    """Return rows whose ``col`` value is missing from the dimension. Nulls are not violations."""
    members = dim.select(F.col(dim_col).alias(col))
    return lookup(df.filter(F.col(col).isNotNull()), members, [col], "left_anti")


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def outer_join_totals(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine tables of totals into one row per key, filling missing totals with 0.

    Equivalent to a null-safe full outer join of any number of tables, in a single shuffle.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    measure_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in measure_cols]
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, date_col: str, output_col: str
) -> DataFrame:
    """Add the latest right row with the same key, dated on or before ``date_col``, as a struct.

    Both sides must first be reduced to one row per key and date. This bounds the rows per key by
    the number of days, so one sorted pass replaces a range join. Null keys and dates never match.
    """
    values = struct(*[name for name in right.columns if name not in (key, date_col)])
    valid_right = right.filter(F.col(key).isNotNull() & F.col(date_col).isNotNull())
    timeline = left.withColumn("_asks", lit(True)).unionByName(
        valid_right.select(
            key, date_col, values.alias(output_col), lit(False).alias("_asks")
        ),
        allowMissingColumns=True,
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        output_col, last(output_col, ignorenulls=True).over(window)
    )
    return forward_filled.filter("_asks").drop("_asks")
