"""Deterministic hash keys that any system can reproduce from the same bytes, without a lookup."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, encode, lit, sha2, xxhash64

from aeromart.functions.columns import ColumnLike, as_column
from aeromart.functions.text import clean_code

UTF8 = "UTF-8"
UTF16 = "UTF-16LE"


def sha256_hex(text: ColumnLike, encoding: str = UTF8) -> Column:
    """Return the lowercase hex SHA-256 of the text in the given encoding, preserving nulls."""
    return sha2(text if encoding == UTF8 else encode(text, encoding), 256)


def hash_key(code: ColumnLike, encoding: str = UTF8) -> Column:
    """Hash a business code into a dimension key, ignoring case and surrounding spaces."""
    return sha256_hex(clean_code(code), encoding)


def concat_key_parts(parts: Sequence[ColumnLike]) -> Column:
    """Concatenate the parts with ``|``, skipping null parts and their separators."""
    return concat_ws("|", *[as_column(part).cast("string") for part in parts])


def row_hash(parts: Sequence[ColumnLike], encoding: str = UTF8) -> Column:
    """Return the SHA-256 of the parts as joined by ``concat_key_parts``."""
    return sha256_hex(concat_key_parts(parts), encoding)


def positional_hash(parts: Sequence[ColumnLike]) -> Column:
    """Return the SHA-256 of the ``||``-joined parts. Nulls keep their position as empty strings."""
    string_parts = [coalesce(as_column(part).cast("string"), lit("")) for part in parts]
    return sha256_hex(concat_ws("||", *string_parts))


def fingerprint(parts: Sequence[ColumnLike]) -> Column:
    """Return a fast 64-bit hash for sketches, treating null as a distinct value."""
    columns = [as_column(part) for part in parts]
    return xxhash64(*columns, *[column.isNull() for column in columns])
