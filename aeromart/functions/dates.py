"""Date keys, calendar attributes and HHMM clock times."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    floor,
    last_day,
    lit,
    lpad,
    make_date,
    overlay,
    quarter,
    trunc,
    when,
    year,
)

from aeromart.functions.columns import ColumnLike, any_of, as_column

SUNDAY, SATURDAY = 1, 7


def date_key(date_col: ColumnLike) -> Column:
    """Convert a date to an integer ``yyyymmdd`` key."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def month_key(date_col: ColumnLike) -> Column:
    """Convert a date to an integer ``yyyymm`` key."""
    return year(date_col) * 100 + F.month(date_col)


def date_from_key(key: ColumnLike) -> Column:
    """Convert a valid ``yyyymmdd`` key to a date."""
    key = as_column(key)
    return make_date(floor(key / 10_000), floor(key / 100) % 100, key % 100)


def _month_start(months_since_epoch: int) -> Column:
    return add_months(date_from_unix_date(lit(0)), months_since_epoch)


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def in_months(date_col: ColumnLike, months: Collection[int | None]) -> Column:
    """Check whether the date falls in one of the ``yyyymm`` months; None matches a null date."""
    date_col, month_keys = as_column(date_col), [
        month for month in months if month is not None
    ]
    epoch_months = {(key // 100 - 1970) * 12 + key % 100 - 1 for key in month_keys}
    range_starts = sorted(
        month for month in epoch_months if month - 1 not in epoch_months
    )
    range_ends = sorted(
        month for month in epoch_months if month + 1 not in epoch_months
    )
    # Range predicates on consecutive months are logically redundant, but enable file skipping.
    predicate = month_key(date_col).isin(month_keys) & any_of(
        date_col.between(_month_start(start), last_day(_month_start(end)))
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    return predicate | date_col.isNull() if None in months else predicate


def calendar_attributes(date_col: ColumnLike) -> dict[str, Column]:
    """Return calendar columns by name. Month and day names are English; Sunday is weekday 1."""
    return {
        "year_no": year(date_col),
        "quarter_no": quarter(date_col),
        "month_no": F.month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "day_no": dayofmonth(date_col),
        "day_of_week": dayofweek(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "is_weekend": dayofweek(date_col).isin(SUNDAY, SATURDAY),
    }


def fiscal_attributes(date_col: ColumnLike, start_month: int) -> dict[str, Column]:
    """Return fiscal year and quarter columns by name. A fiscal year is labelled by its end year."""
    shifted_date = add_months(date_col, (13 - start_month) % 12)
    return {"fiscal_year": year(shifted_date), "fiscal_quarter": quarter(shifted_date)}


def is_valid_hhmm(hhmm: ColumnLike) -> Column:
    """Check whether an HHMM integer is a valid time from 00:00 to 23:59."""
    hhmm = as_column(hhmm)
    return hhmm.between(0, 2359) & (hhmm % 100 < 60)


def hour_from_hhmm(hhmm: ColumnLike) -> Column:
    """Extract the hour from an HHMM integer."""
    return (as_column(hhmm) / 100).cast("int")


def clock_time(hhmm: ColumnLike) -> Column:
    """Format an HHMM integer as ``HH:mm:00``; return null for 2400 and invalid times."""
    padded = lpad(as_column(hhmm).cast("string"), 4, "0")
    return when(
        is_valid_hhmm(hhmm), concat(overlay(padded, lit(":"), 3, 0), lit(":00"))
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal, ignoring session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
