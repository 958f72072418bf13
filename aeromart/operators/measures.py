"""Measure definitions and operators for aggregation, rollups, filtering and period comparison.

Every measure is a sum or a ratio of two sums. Sums computed at a fine grain can be re-aggregated at
any coarser grain, so joins and rollups can run on partial aggregates instead of raw fact rows.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    col,
    explode,
    expr,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from aeromart.functions.columns import ColumnLike, all_of, as_column
from aeromart.operators.star import Relationship, join_dimension

# Maps each column name to its allowed values. Include None to allow nulls.
Slicers = Mapping[str, Collection[Any]]


@dataclass(frozen=True)
class Measure:
    """The sum of one SQL expression, optionally divided by the sum of another."""

    summed: str
    divided_by: str | None = None
    is_count: bool = False


Measures = Mapping[str, Measure]


def total_count() -> Measure:
    """Return a measure that counts all rows."""
    return Measure("1", is_count=True)


def filtered_count(condition: str) -> Measure:
    """Return a measure that counts the rows matching a SQL condition."""
    return Measure(f"IF({condition}, 1, 0)", is_count=True)


def rate(condition: str) -> Measure:
    """Return a measure for the fraction of rows matching a SQL condition (null on empty input)."""
    return Measure(filtered_count(condition).summed, total_count().summed)


def total(column: str) -> Measure:
    """Return a measure that sums a column's non-null values (null if there are none)."""
    return Measure(column)


def average(column: str) -> Measure:
    """Return a measure that averages a column's non-null values (null if there are none)."""
    return Measure(column, filtered_count(f"{column} IS NOT NULL").summed)


def _sum_aliases(measures: Measures) -> dict[str, str]:
    terms = [
        term for m in measures.values() for term in (m.summed, m.divided_by) if term
    ]
    return {term: f"_sum_{i}" for i, term in enumerate(dict.fromkeys(terms))}


def _build_aggregates(measures: Measures, terms: Mapping[str, str]) -> list[Column]:
    def to_sql(measure: Measure) -> str:
        sum_expr = f"sum({terms[measure.summed]})"
        if measure.divided_by:
            return f"try_divide({sum_expr}, sum({terms[measure.divided_by]}))"
        return f"coalesce({sum_expr}, 0)" if measure.is_count else sum_expr

    return [
        expr(f"{to_sql(measure)} AS `{name}`") for name, measure in measures.items()
    ]


def summarize(df: DataFrame, by: Sequence[ColumnLike], measures: Measures) -> DataFrame:
    """Compute the measures per group, or the grand total if ``by`` is empty."""
    terms = {term: term for term in _sum_aliases(measures)}
    return df.groupBy(*by).agg(*_build_aggregates(measures, terms))


def partial_sums(
    df: DataFrame, by: Sequence[ColumnLike], measures: Measures
) -> DataFrame:
    """Pre-aggregate the measures' sums per group for ``combine_partials`` or ``combine_rollup``."""
    sums = [
        expr(f"sum({term}) AS {name}") for term, name in _sum_aliases(measures).items()
    ]
    return df.groupBy(*by).agg(*sums)


def combine_partials(
    partials: DataFrame, by: Sequence[ColumnLike], measures: Measures
) -> DataFrame:
    """Compute the measures per group from the ``partial_sums`` of the same measures."""
    return partials.groupBy(*by).agg(
        *_build_aggregates(measures, _sum_aliases(measures))
    )


def combine_rollup(
    partials: DataFrame, levels: Mapping[str, str], measures: Measures
) -> DataFrame:
    """Compute the measures at every hierarchy level from the ``partial_sums`` of the same measures.

    ``levels`` maps level names to columns, from the top down. ``level_name`` distinguishes a
    subtotal from a null dimension value. The root level is ``total``.
    """
    depth = len(levels) - bit_count(grouping_id())
    level_name = get(lit(["total", *levels]), depth).alias("level_name")
    rollup_df = partials.rollup(*levels.values()).agg(
        level_name, *_build_aggregates(measures, _sum_aliases(measures))
    )
    return rollup_df.select("level_name", *levels.values(), *measures)


def matches_slicers(slicers: Slicers) -> Column:
    """Return a predicate that is true when every slicer column has one of its allowed values."""

    def is_allowed(name: str, values: Collection[Any]) -> Column:
        in_values = col(name).isin([value for value in values if value is not None])
        return in_values | col(name).isNull() if None in values else in_values

    return all_of(is_allowed(name, values) for name, values in slicers.items())


def slice_star(
    fact: DataFrame,
    relationships: Sequence[Relationship],
    by: Sequence[str],
    slicers: Slicers,
) -> DataFrame:
    """Filter the fact table, joining only the dimensions referenced by ``by`` or ``slicers``."""
    for relationship in relationships:
        if not relationship.attributes.keys().isdisjoint([*by, *slicers]):
            fact = join_dimension(fact, relationship)
    return fact.filter(matches_slicers(slicers))


def kpi_status(value: ColumnLike, green: float, yellow: float) -> Column:
    """Return 1 at or above ``green``, 0 at or above ``yellow``, and -1 for lower or null values."""
    value = as_column(value)
    return when(value >= green, 1).when(value >= yellow, 0).otherwise(-1)


def relative_change(current: ColumnLike, prior: ColumnLike) -> Column:
    """Return the change as a fraction of ``prior``, or null if ``prior`` is null or 0."""
    return try_divide(as_column(current) - as_column(prior), prior)


def with_prior_period(
    totals: DataFrame,
    by: Sequence[str],
    period: str,
    value: str,
    months: int,
    change_col: str,
) -> DataFrame:
    """Add ``prior_<value>`` from the period starting ``months`` earlier, and the relative change.

    ``totals`` must have one row per group and period start. Periods are matched by date rather
    than row position, so a missing period yields null instead of an older period's value.
    """
    prior_col = f"prior_{value}"
    # Explode each row into two: one looks up its prior period and the other supplies its own value.
    # This avoids a self-join, which would compute the totals twice.
    exploded_df = totals.withColumn("_asks", explode(array(lit(True), lit(False))))
    period_key = when(col("_asks"), add_months(period, -months)).otherwise(col(period))
    prior = F.max(when(~col("_asks"), col(value))).over(
        Window.partitionBy(period_key, *by)
    )
    comparison_df = (
        exploded_df.withColumn(prior_col, prior).filter("_asks").drop("_asks")
    )
    return comparison_df.withColumn(change_col, relative_change(value, prior_col))


def year_over_year(
    totals: DataFrame, by: Sequence[str], period: str, value: str
) -> DataFrame:
    """Add the prior year's value and ``yoy_change``. 29 February is compared with 28 February."""
    return with_prior_period(totals, by, period, value, 12, "yoy_change")


def month_over_month(
    totals: DataFrame, by: Sequence[str], period: str, value: str
) -> DataFrame:
    """Add the prior month's value and ``mom_change``."""
    return with_prior_period(totals, by, period, value, 1, "mom_change")
