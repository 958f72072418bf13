"""Bloom filter pre-filtering to reduce shuffle size.

``Sieve`` is a Bloom filter over 64-bit key hashes, stored as a table of bounded size. It can give
false positives but no false negatives. Candidate rows go through the exact join or aggregation and
the rest bypass it, so a saturated filter increases the shuffle size but never changes the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from aeromart.functions.columns import is_true
from aeromart.sources.scratch import materialize

# Number of 64-bit words (4 MB). The false positive rate is about 5% with five million keys.
WORDS = 1 << 19
# Offsets of the hash segments that select a key's three bit positions within its word.
BIT_OFFSETS = (40, 46, 52)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as its non-zero words. Build and probe key types must match."""

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key_hash: Column) -> "Sieve":
        """Build a Bloom filter from the keys in ``rows``."""
        by_word = rows.select(key_hash.alias("hash")).groupBy(
            _word(col("hash")).alias("_word")
        )
        return cls(
            materialize(by_word.agg(bit_or(_bits(col("hash"))).alias("_bits")), "sieve")
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, key_hash: Column) -> "Sieve":
        """Build a Bloom filter from the duplicate keys in ``rows``. Only hashes are shuffled."""
        counts_df = rows.groupBy(key_hash.alias("hash")).count()
        return cls.of(counts_df.filter(col("count") > 1), col("hash"))

    def split(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, keeping equal keys together."""
        hash_col = col("_sieved")
        probed_df = rows.withColumn("_sieved", key_hash).join(
            broadcast(self.words), _word(hash_col) == col("_word"), "left"
        )
        may_match = is_true(col("_bits").bitwiseOR(_bits(hash_col)) == col("_bits"))
        temp_cols = ("_sieved", "_word", "_bits")
        return probed_df.filter(may_match).drop(*temp_cols), probed_df.filter(
            ~may_match
        ).drop(*temp_cols)


def hash_keys_with_schema(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their data types in ``rows``."""
    return xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows with a definitely unique key. Null keys match."""
    key_hash = xxhash64(*keys)
    return Sieve.of_repeats(rows, key_hash).split(rows, key_hash)


def split_match_candidates(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``other_df`` and those whose key definitely isn't."""
    key_hash = hash_keys_with_schema(rows, keys)
    return Sieve.of(other_df, key_hash).split(rows, key_hash)


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(WORDS - 1)


def _bits(key_hash: Column) -> Column:
    def get_bit_mask(offset: int) -> Column:
        position = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    first, second, third = map(get_bit_mask, BIT_OFFSETS)
    return first.bitwiseOR(second).bitwiseOR(third)
