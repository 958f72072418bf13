"""Derived columns: hash keys, date attributes, clock times, flags and audit metadata."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, unhex

from aeromart.functions.columns import ColumnLike, is_true
from aeromart.functions.dates import (
    calendar_attributes,
    clock_time,
    date_key,
    fiscal_attributes,
    timestamp_literal,
)
from aeromart.functions.hashing import UTF8, hash_key, positional_hash, row_hash

AUDIT_COLUMNS = {
    "loaded_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "record_source": "string",
    "run_id": "string",
}


def with_hash_key(
    df: DataFrame, col: str, output_col: str, encoding: str = UTF8, binary: bool = False
) -> DataFrame:
    """Add the hash of a business key, as 64 hex digits or as 32 bytes if ``binary`` is set."""
    key = hash_key(col, encoding)
    return df.withColumn(output_col, unhex(key) if binary else key)


def with_row_key(
    df: DataFrame, cols: Sequence[ColumnLike], output_col: str, encoding: str = UTF8
) -> DataFrame:
    """Add a composite hash key over ``cols``, without normalizing values. Nulls are skipped."""
    return df.withColumn(output_col, row_hash(cols, encoding))


def with_lineage_id(
    df: DataFrame, cols: Sequence[str], output_col: str = "lineage_id"
) -> DataFrame:
    """Add a composite hash key over ``cols`` that preserves the position of nulls."""
    return df.withColumn(output_col, positional_hash(cols))


def with_record_hash(
    df: DataFrame, cols: Sequence[str], encoding: str = UTF8
) -> DataFrame:
    """Add ``record_hash`` for downstream change detection."""
    return with_row_key(df, cols, "record_hash", encoding)


def with_clock_time(
    df: DataFrame, cols: Mapping[str, str], as_timestamp: bool = False
) -> DataFrame:
    """Add time-of-day columns from HHMM integers; ``cols`` maps each new column to its source.

    The result is an ``HH:mm:00`` string, or a timestamp on 1970-01-01 if ``as_timestamp`` is set.
    """
    times = {name: clock_time(source) for name, source in cols.items()}
    if as_timestamp:
        epoch = lit("1970-01-01 ")
        times = {
            name: concat(epoch, time).cast("timestamp_ntz")
            for name, time in times.items()
        }
    return df.withColumns(times)


def with_date_key(df: DataFrame, col: str, output_col: str = "date_key") -> DataFrame:
    """Add an integer date key in ``yyyymmdd`` format."""
    return df.withColumn(output_col, date_key(col))


def with_calendar(df: DataFrame, col: str) -> DataFrame:
    """Add a date's year, quarter, month, day, weekday, their names and a weekend flag."""
    return df.withColumns(calendar_attributes(col))


def with_fiscal_period(df: DataFrame, col: str, start_month: int = 7) -> DataFrame:
    """Add ``fiscal_year`` and ``fiscal_quarter`` for a year that starts in ``start_month``."""
    return df.withColumns(fiscal_attributes(col, start_month))


def flag_on_time(
    df: DataFrame,
    delay_col: str,
    cancelled_col: str,
    threshold: int,
    null_as_zero: bool = False,
) -> DataFrame:
    """Add ``is_on_time``: 1 if the delay is below the threshold and the cancelled flag is 0.

    A null delay or flag counts as not on time, unless ``null_as_zero`` is set to treat it as 0.
    """
    delay = F.col(delay_col)
    cancelled = F.col(cancelled_col)
    if null_as_zero:
        delay = coalesce(delay, lit(0))
        cancelled = coalesce(cancelled, lit(0))
    return df.withColumn(
        "is_on_time", is_true((delay < threshold) & (cancelled == 0)).cast("int")
    )


def with_audit_columns(
    df: DataFrame, source: str, run_id: str, loaded_at: datetime
) -> DataFrame:
    """Add ``AUDIT_COLUMNS`` to new rows: load time, source, run ID and a null ``updated_at``."""
    return df.withColumns(
        {
            "loaded_at": timestamp_literal(loaded_at),
            "updated_at": lit(None).cast("timestamp_ntz"),
            "record_source": lit(source),
            "run_id": lit(run_id),
        }
    )
