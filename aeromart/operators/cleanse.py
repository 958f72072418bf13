"""Cleansing and type conversion of raw rows, using only projections and filters (no shuffles)."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    length,
    lit,
    replace,
    size,
    struct,
    to_json,
    trim,
    when,
)

from aeromart.functions.columns import all_of, is_true
from aeromart.functions.text import clean_code, is_number, parse_date, parse_number

CONVERSION_ERRORS = "conversion_errors"


def normalize_text(
    df: DataFrame, trim_cols: Iterable[str] = (), code_cols: Iterable[str] = ()
) -> DataFrame:
    """Trim spaces from ``trim_cols``; trim and uppercase ``code_cols``."""
    trimmed = {name: trim(name) for name in trim_cols}
    return df.withColumns(trimmed | {name: clean_code(name) for name in code_cols})


def blank_to_null(
    df: DataFrame, cols: Iterable[str], tokens: Collection[str] = ()
) -> DataFrame:
    """Replace blank strings and placeholder ``tokens`` (case-insensitive) with null."""
    null_tokens = ["", *(token.upper() for token in tokens)]
    return df.withColumns(
        {name: when(~clean_code(name).isin(null_tokens), F.col(name)) for name in cols}
    )


def clean_numeric(
    df: DataFrame, cols: Iterable[str], data_type: str = "int"
) -> DataFrame:
    """Parse strings as numbers, truncating toward zero. Unparseable values become null."""
    return df.withColumns({name: parse_number(trim(name), data_type) for name in cols})


def clean_flags(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse 0/1 flags: 1 if the trimmed string starts with ``1``, otherwise 0 (including null)."""
    return df.withColumns(
        {name: is_true(trim(name).startswith("1")).cast("int") for name in cols}
    )


def null_when(df: DataFrame, condition: Column, cols: Iterable[str]) -> DataFrame:
    """Set ``cols`` to null on rows where ``condition`` is true."""
    return df.withColumns(
        {name: when(~is_true(condition), F.col(name)) for name in cols}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with each column's default, and add missing columns with their default."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: coalesce(name, lit(value)) if name in existing_cols else lit(value)
            for name, value in defaults.items()
        }
    )


def resolve_columns(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]] | None = None,
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Handle schema drift by resolving column aliases and adding optional columns.

    A missing column is renamed from the first of its ``aliases`` that is present. If none is, an
    ``optional`` column (name to type) is added as null, and any other raises ``ValueError``.
    """
    aliases, optional = aliases or {}, optional or {}
    existing_cols = {name.lower() for name in df.columns}
    for name in [*aliases, *(name for name in optional if name not in aliases)]:
        if name.lower() in existing_cols:
            continue
        matches = [
            alias for alias in aliases.get(name, ()) if alias.lower() in existing_cols
        ]
        if matches:
            df = df.withColumnRenamed(matches[0], name)
        elif name in optional:
            df = df.withColumn(name, lit(None).cast(optional[name]))
        else:
            raise ValueError(
                f"The input has none of the columns {[name, *aliases[name]]}."
            )
    return df


def filter_load_window(
    df: DataFrame, col: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter to an inclusive date range. No filter is applied unless both bounds are set."""
    if start is None or end is None:
        return df
    if start > end:
        raise ValueError(f"The window starts on {start}, after its end on {end}.")
    return df.filter(F.col(col).between(start, end))


def drop_rows_with_nulls(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.filter(all_of(F.col(name).isNotNull() for name in cols))


@dataclass(frozen=True)
class Conversion:
    """Type conversion for a string column, after trimming and removing ``ignored`` characters."""

    source: str
    target: str
    data_type: Literal["string", "date", "int", "bigint"]
    max_length: int | None = None
    ignored: str = ""

    def value(self) -> Column:
        """Return the converted value. Empty or unparseable numbers and dates become null."""
        if self.data_type == "string":
            return self._text()
        if self.data_type == "date":
            return parse_date(self._text())
        return parse_number(self._text(), self.data_type)

    def error(self, value: Column) -> Column:
        """Return the conversion error code, or null if ``value`` is valid or the input is empty."""
        if self.data_type == "string":
            return when(length(value) > lit(self.max_length), "TOO_LONG")
        parse_failed = value.isNull() & (trim(self.source) != "")
        if self.data_type == "date":
            return when(parse_failed, "BAD_DATE")
        error_kind = when(is_number(self._text()), "OVERFLOW").otherwise("BAD_NUMBER")
        return when(parse_failed, error_kind)

    def _text(self) -> Column:
        text = trim(self.source)
        for character in self.ignored:
            text = replace(text, lit(character))
        return text


def convert_types(
    df: DataFrame,
    conversions: Sequence[Conversion],
    on_error: Literal["record", "null", "fail"] = "record",
) -> DataFrame:
    """Rename string columns and convert them to their target types.

    ``on_error`` controls how invalid values are handled. ``record`` adds ``conversion_errors``, an
    array of (field_name, raw_value, error_kind) that is empty for valid rows. ``null`` only leaves
    unparseable numbers and dates as null. ``fail`` fails the job on the first invalid value.
    """
    replaced_cols = {
        name for rule in conversions for name in (rule.source, rule.target)
    }
    passthrough_cols = [name for name in df.columns if name not in replaced_cols]
    rules = {f"_typed_{rule.target}": rule for rule in conversions}
    typed = df.withColumns({name: rule.value() for name, rule in rules.items()})
    columns = [
        *passthrough_cols,
        *(F.col(name).alias(rule.target) for name, rule in rules.items()),
    ]
    if on_error == "null":
        return typed.select(*columns)

    error_kinds = [rule.error(F.col(name)) for name, rule in rules.items()]
    field_results = [
        struct(
            lit(rule.source).alias("field_name"),
            F.col(rule.source).alias("raw_value"),
            error_kind.alias("error_kind"),
        )
        for rule, error_kind in zip(conversions, error_kinds, strict=True)
    ]
    # The filter is evaluated only for invalid rows. It also makes Spark's codegen split this wide
    # projection into small methods, instead of one that is too large for the JVM to JIT-compile.
    failures = F.filter(
        array(*field_results), lambda result: result["error_kind"].isNotNull()
    )
    errors = when(coalesce(*error_kinds).isNotNull(), failures).otherwise(array())
    with_errors = typed.select(*columns, errors.alias(CONVERSION_ERRORS))
    if on_error == "record":
        return with_errors
    assertion = assert_true(size(CONVERSION_ERRORS) == 0, to_json(CONVERSION_ERRORS))
    return with_errors.filter(assertion.isNull()).drop(CONVERSION_ERRORS)
