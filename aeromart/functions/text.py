"""Expressions for normalizing codes and parsing numbers and dates from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    octet_length,
    substring_index,
    translate,
    trim,
    upper,
    when,
)

from aeromart.functions.columns import ColumnLike, as_column

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Code page 1252 differs from Latin-1 only in the bytes 0x80 to 0x9F.
CP1252_EXTRAS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
CP1252_EXTRAS_AS_LATIN1 = CP1252_EXTRAS.encode("cp1252").decode("latin-1")


def clean_code(code: ColumnLike) -> Column:
    """Normalize a business code by trimming spaces and converting it to uppercase."""
    return upper(trim(code))


def is_number(text: ColumnLike) -> Column:
    """Check whether the text consists of an optional sign, digits and an optional fraction."""
    return as_column(text).rlike(NUMBER_PATTERN)


def parse_number(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse a number, truncating toward zero; return null on malformed input or overflow."""
    # Truncating the string is exact at any length, whereas casting via double can lose precision.
    return when(is_number(text), substring_index(text, ".", 1).try_cast(data_type))


def parse_integer(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse an optional sign and digits as an integer; return null on other input or overflow."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: ColumnLike) -> Column:
    """Parse a ``yyyy-MM-dd`` date; return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def latin1_as_cp1252(text: ColumnLike) -> Column:
    """Repair code page 1252 text that was decoded as Latin-1."""
    is_ascii = length(text) == octet_length(text)
    repaired = translate(text, CP1252_EXTRAS_AS_LATIN1, CP1252_EXTRAS)
    return when(is_ascii, as_column(text)).otherwise(repaired)
