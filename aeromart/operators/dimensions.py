"""Building and maintaining dimensions."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, lit, struct, when

from aeromart.functions.dates import timestamp_literal
from aeromart.functions.text import clean_code
from aeromart.operators.derive import with_calendar, with_date_key, with_fiscal_period
from aeromart.operators.joins import find_hot_keys, lookup, union_all
from aeromart.operators.merge import insert_missing, update_where
from aeromart.operators.ordering import deduplicate_latest, with_window_columns

# Maps each role name to {dimension column: fact column}. Roles are listed in priority order.
Roles = Mapping[str, Mapping[str, str]]


def date_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build one row per day in [start, end] with its date key, calendar and fiscal attributes."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(start), F.col("id").cast("int")).alias("date_value")
    )
    keyed = with_date_key(days, "date_value").select("date_key", "date_value")
    calendar = with_calendar(keyed, "date_value").withColumn("is_holiday", lit(False))
    return with_fiscal_period(calendar, "date_value")


def derive_dimension(
    df: DataFrame, key: str, placeholders: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the distinct non-null values of ``key``, with null ``placeholders`` (name to type)."""
    members = df.select(key).filter(F.col(key).isNotNull()).distinct()
    null_cols = [
        lit(None).cast(dtype).alias(name)
        for name, dtype in (placeholders or {}).items()
    ]
    return members.select(key, *null_cols)


def derive_date_dimension(df: DataFrame, col: str) -> DataFrame:
    """Return the distinct dates in ``col``, with their date key and calendar attributes."""
    return with_calendar(with_date_key(derive_dimension(df, col), col), col)


def union_roles(df: DataFrame, roles: Roles, key: str) -> DataFrame:
    """Return one dimension member per normalized, non-null key across all roles.

    Each attribute takes its minimum value from the first role that has a non-null one.
    """
    attributes = [name for name in next(iter(roles.values())) if name != key]
    role_rows = union_all(
        [
            df.select(
                lit(role).alias("_role"),
                *[F.col(c).alias(n) for n, c in columns.items()],
            )
            for role, columns in roles.items()
        ]
    )
    # min() on strings uses a sort aggregate, so shrink its input with a hash-based distinct first.
    deduplicated = role_rows.filter(F.col(key).isNotNull()).distinct()
    members = deduplicated.withColumn(key, clean_code(key))
    if not attributes:
        return members.select(key).distinct()

    def resolve_attribute(name: str) -> Column:
        role_minimums = [
            F.min(when(F.col("_role") == role, F.col(name))) for role in roles
        ]
        return coalesce(*role_minimums).alias(name)

    return members.groupBy(key).agg(*map(resolve_attribute, attributes))


def extend_dimension(
    dim: DataFrame,
    df: DataFrame,
    roles: Roles,
    key: str,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the dimension extended with any missing members referenced in ``df``.

    ``enrich`` adds further columns, such as keys and audit columns, to the new members.
    """
    members = union_roles(df, roles, key)
    return insert_missing(dim, enrich(members) if enrich else members, [key])


def scd1_apply(
    dim: DataFrame,
    updates: DataFrame,
    key: str,
    attrs: Sequence[str],
    updated_at: datetime,
) -> DataFrame:
    """Apply SCD Type 1 updates (one per key), overwriting attributes without keeping history.

    A null in an update keeps the existing value, and updates for unknown keys are ignored. Only
    rows whose attributes change get the new ``updated_at``.
    """
    joined = lookup(dim, updates.select(key, struct(*attrs).alias("_new")), [key])
    values = {name: coalesce(f"_new.{name}", name) for name in attrs}
    changed = struct(*[value.alias(name) for name, value in values.items()]) != struct(
        *attrs
    )
    audit_values = {"updated_at": timestamp_literal(updated_at)}
    return update_where(joined, changed, values | audit_values).drop("_new")


def scd2_initial(seed: DataFrame, valid_from: datetime) -> DataFrame:
    """Create the initial, open-ended SCD Type 2 version of each seed row."""
    return seed.withColumns(
        {
            "valid_from": timestamp_literal(valid_from),
            "valid_to": lit(None).cast("timestamp_ntz"),
            "is_current": lit(True),
        }
    )


def scd2_versions(
    change_log: DataFrame,
    key: str,
    attrs: Sequence[str],
    effective_at: str,
    precedence: str,
) -> DataFrame:
    """Build SCD Type 2 versions, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    Records with the same key and effective time are deduplicated by highest ``precedence``. A
    record starts a new version unless its attributes equal the previous record's (null-safe).
    """
    deduplicated = deduplicate_latest(change_log, [key, effective_at], [precedence])
    timeline = deduplicated.select(key, *attrs, F.col(effective_at).alias("valid_from"))
    lagged = with_window_columns(
        timeline, [key], ["valid_from"], previous={"_before": struct(*attrs)}
    )
    changes = lagged.filter(~struct(*attrs).eqNullSafe(F.col("_before"))).drop(
        "_before"
    )
    versions = with_window_columns(
        changes, [key], ["valid_from"], following={"valid_to": "valid_from"}
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def scd2_apply(
    dim: DataFrame,
    change_log: DataFrame,
    affected_keys: DataFrame,
    key: str,
    attrs: Sequence[str],
    effective_at: str,
    precedence: str,
) -> DataFrame:
    """Return the dimension with the versions of ``affected_keys`` rebuilt from ``change_log``.

    A late-arriving record can split a closed version, or turn an earlier no-op into a change, so
    ``change_log`` must contain the full history of those keys, not just the new records.
    """
    keys = affected_keys.select(key).distinct()
    hot_keys = find_hot_keys(change_log, [key])
    affected_history = lookup(change_log, keys, [key], "left_semi", hot=hot_keys)
    versions = scd2_versions(affected_history, key, attrs, effective_at, precedence)
    unaffected = lookup(
        dim.select(*versions.columns), keys, [key], "left_anti", hot=hot_keys
    )
    return unaffected.unionByName(versions)


def current_rows(dim: DataFrame) -> DataFrame:
    """Return the current version of each member of an SCD Type 2 dimension."""
    return dim.filter("is_current")
