"""Data integrity checks that validate database-style constraints on stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from aeromart.functions.columns import any_of, is_true, matching_labels
from aeromart.operators.cleanse import drop_rows_with_nulls
from aeromart.operators.joins import lookup, union_all, with_membership
from aeromart.operators.star import Relationship


def split_quarantine(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined). A false or null condition quarantines the row."""
    return df.filter(condition), df.filter(~is_true(condition))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated non-null keys, with their row count in ``copies``."""
    counts = (
        drop_rows_with_nulls(df, keys).groupBy(*keys).agg(count("*").alias("copies"))
    )
    return counts.filter(col("copies") > 1)


def find_orphans(
    fact: DataFrame, relationships: Mapping[str, Relationship]
) -> DataFrame:
    """Return fact rows with unmatched foreign keys, listing the affected roles in ``orphan_roles``.

    A null foreign key counts as unmatched.
    """
    flagged = fact
    for role, relationship in relationships.items():
        flagged = with_membership(
            flagged,
            relationship.foreign_key,
            relationship.dimension,
            relationship.key,
            f"_has_{role}",
        )
    is_orphan = {role: ~col(f"_has_{role}") for role in relationships}
    orphans = flagged.filter(any_of(is_orphan.values()))
    return orphans.select(
        *fact.columns, matching_labels(is_orphan).alias("orphan_roles")
    )


def find_missing_members(fact: DataFrame, relationship: Relationship) -> DataFrame:
    """Return the distinct foreign keys that are missing from the dimension."""
    key = relationship.foreign_key
    return lookup(
        fact.select(key).distinct(), relationship.members(), [key], "left_anti"
    )


def implication_violations(
    df: DataFrame, condition: Column, consequence: Column
) -> DataFrame:
    """Return rows where ``condition`` is true and ``consequence`` is false."""
    return df.filter(condition & ~consequence)


def count_table_rows(
    tables: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return one row per table, with its label in ``label_col`` and row count in ``count_col``.

    The counts share one query plan, so Spark runs them in parallel.
    """
    return union_all(
        [
            table.agg(count("*").alias(count_col)).select(
                lit(label).alias(label_col), count_col
            )
            for label, table in tables.items()
        ]
    )


def evaluate_checks(violations: Mapping[str, DataFrame]) -> DataFrame:
    """Return each check's violation count and pass/fail status, given its violating rows."""
    counts = count_table_rows(violations, "check_name", "violations")
    return counts.withColumn("passed", col("violations") == 0)
