"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    trim,
    when,
    xxhash64,
)

from aeromart.functions.columns import ColumnLike
from aeromart.functions.hashing import fingerprint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The quantile rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000


def distinct_sketch(cols: Sequence[ColumnLike]) -> Column:
    """Aggregate distinct value combinations, including those with nulls, into an HLL sketch."""
    return hll_sketch_agg(fingerprint(cols), HLL_PRECISION)


def quantiles(
    df: DataFrame,
    by: Sequence[ColumnLike],
    col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute approximate quantiles and the exact non-null count, minimum and maximum per group.

    The exact statistics are named ``values``, ``least`` and ``greatest``. ``probabilities`` maps
    each quantile's column name to its probability. Quantiles are observed values, not interpolated.
    """
    summary_df = (
        df.filter(F.col(col).isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("values"),
            F.min(col).alias("least"),
            F.max(col).alias("greatest"),
            percentile_approx(
                col, list(probabilities.values()), QUANTILE_ACCURACY
            ).alias("_quantiles"),
        )
    )
    quantile_cols = {
        name: F.col("_quantiles")[i] for i, name in enumerate(probabilities)
    }
    return summary_df.withColumns(quantile_cols).drop("_quantiles")


def profile_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one row per string column with null and blank counts, max length and cardinality.

    The cardinality is a HyperLogLog estimate.
    """

    def profile_column(name: str) -> Column:
        column = F.col(name)
        # Hash first because the sketch would otherwise ignore empty strings.
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), HLL_PRECISION
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(column.isNull()).alias("null_rows"),
            count_if(trim(column) == "").alias("blank_rows"),
            F.max(length(column)).alias("max_length"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    return df.agg(array(*map(profile_column, cols)).alias("profiles")).select(
        inline("profiles")
    )
