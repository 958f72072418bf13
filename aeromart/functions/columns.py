"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, col, lit, when

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    terms = list(conditions) or [lit(False)]
    # Combine pairwise so the expression tree stays shallow even with many conditions.
    while len(terms) > 1:
        terms = [reduce(or_, terms[i : i + 2]) for i in range(0, len(terms), 2)]
    return terms[0]


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def matching_labels(
    conditions: Mapping[str | int, Column], label_type: str = "string"
) -> Column:
    """Return an array of the labels whose condition is true, in mapping order."""
    labels = [when(condition, lit(label)) for label, condition in conditions.items()]
    array_type = f"array<{label_type}>"
    # Unlike array_compact, array_except supports whole-stage code generation.
    return array_except(
        array(*labels).cast(array_type), array(lit(None)).cast(array_type)
    )
