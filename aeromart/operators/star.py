"""Star schema operators for building fact tables and joining them to dimensions.

These joins use no broadcast hints. Spark broadcasts a dimension when its measured size allows,
and otherwise uses a shuffle join and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.functions.columns import ColumnLike
from aeromart.functions.hashing import UTF8
from aeromart.operators.derive import (
    with_clock_time,
    with_date_key,
    with_hash_key,
    with_row_key,
)
from aeromart.operators.joins import lookup


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from a fact table's ``foreign_key`` to a dimension's ``key``.

    ``attributes`` maps output aliases to dimension column names, which supports role-playing
    dimensions.
    """

    foreign_key: str
    dimension: DataFrame
    key: str
    attributes: Mapping[str, str] = field(default_factory=dict)

    def members(self) -> DataFrame:
        """Select the dimension's key and attributes, aliased to their names in the fact table."""
        column_map = {self.foreign_key: self.key, **self.attributes}
        return self.dimension.select(
            *[F.col(col).alias(name) for name, col in column_map.items()]
        )


def build_fact(
    df: DataFrame,
    key: str,
    key_parts: Sequence[ColumnLike],
    date_col: str,
    dim_keys: Mapping[str, str],
    time_cols: Mapping[str, str],
    encoding: str = UTF8,
) -> DataFrame:
    """Add a fact table's surrogate key, ``date_key``, foreign keys and time-of-day columns.

    ``dim_keys`` and ``time_cols`` map new columns to source columns. Foreign keys are hashed from
    the natural keys, so no dimension join or shuffle is needed.
    """
    fact = with_row_key(with_date_key(df, date_col), key_parts, key, encoding)
    for foreign_key, natural_key in dim_keys.items():
        fact = with_hash_key(fact, natural_key, foreign_key, encoding)
    return with_clock_time(fact, time_cols)


def join_dimension(
    fact: DataFrame, relationship: Relationship, how: str = "left"
) -> DataFrame:
    """Join a dimension's attributes to the fact table using the given relationship."""
    return lookup(fact, relationship.members(), [relationship.foreign_key], how)


def flatten_star(fact: DataFrame, relationships: Sequence[Relationship]) -> DataFrame:
    """Denormalize a star schema, keeping only the fact rows that match every dimension."""
    for relationship in relationships:
        fact = join_dimension(fact, relationship, "inner")
    return fact


def apply_row_level_security(
    fact: DataFrame, relationship: Relationship, predicate: Column | None
) -> DataFrame:
    """Keep only the fact rows whose dimension row satisfies ``predicate``.

    Rows with no matching dimension row are excluded. If ``predicate`` is None, all rows are kept.
    """
    if predicate is None:
        return fact
    allowed_df = relationship.dimension.filter(predicate)
    filtered_relationship = Relationship(
        relationship.foreign_key, allowed_df, relationship.key
    )
    return join_dimension(fact, filtered_relationship, "left_semi")
