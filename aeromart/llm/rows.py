"""Helpers for numbering, grouping and filtering rows whose ids may be null or duplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    input_file_block_start,
    input_file_name,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sha2,
    shiftrightunsigned,
    struct,
    substring_index,
    to_json,
    unhex,
    xxhash64,
)

from aeromart.functions.columns import ColumnLike
from aeromart.operators.joins import find_hot_keys, lookup
from aeromart.operators.ordering import with_window_columns
from aeromart.operators.sieve import Sieve
from aeromart.sources.scratch import materialize


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def random_fraction(seed: int, key: str) -> Column:
    """Hash the seed and key to a value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add a gapless, zero-based row number per key, splitting large keys across tasks.

    Tied rows get consecutive numbers.
    """
    staged = materialize(
        df.withColumn("_tie", monotonically_increasing_id()), "unnumbered"
    )
    numbered = with_window_columns(
        staged, keys, [*order_by, "_tie"], running={output_col: lit(1)}
    )
    return numbered.withColumn(output_col, col(output_col) - 1).drop("_tie")


def with_group_totals(
    df: DataFrame, key: str, aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this splits large groups across tasks.

    The input is scanned three times, so it should be materialized.
    """
    totals = df.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return lookup(df, totals, [key], "inner", hot=find_hot_keys(df, [key]))


def tag_rows_by_hash(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the full ``row``, keyed by a ``doc_id`` only identical rows share.

    The new id is a struct of the original id and a row digest, which preserves the sort order. An
    operator can work on just the columns it needs, then restore the rest with ``fetch_rows``.
    """
    other_cols = [
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    metadata = to_json(
        struct(struct(*other_cols).alias("row"), isnull("text").alias("null"))
    )
    digest = unhex(sha2(concat(metadata.cast("binary"), text_bytes()), 256))
    tag = struct("doc_id", digest.alias("digest"))
    return docs.select(tag.alias("doc_id"), *columns, struct("*").alias("row"))


def tag_rows_by_position(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` of a Spark-written table, with a ``doc_id`` that sorts in storage order.

    A scan assigns files to tasks by size, so the order is parsed from the file names instead. The
    original id is the last field of the new one.
    """
    file_name = substring_index(input_file_name(), "/", -1)
    position = struct(
        regexp_extract(file_name, r"^part-(\d+)", 1).try_cast("int").alias("part"),
        regexp_extract(file_name, r"[-.]c(\d+)\.", 1).try_cast("int").alias("file"),
        input_file_block_start().alias("split"),
        monotonically_increasing_id().alias("row"),
        "doc_id",
    )
    return docs.select(position.alias("doc_id"), *columns)


def fetch_rows(
    tagged: DataFrame, selected: DataFrame, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the original row for each row of ``selected``, optionally sorted by its columns."""
    originals = tagged.select("doc_id.digest", "row").dropDuplicates(["digest"])
    joined = originals.join(selected.select("doc_id.digest", *order_by), "digest")
    return (joined.orderBy(*order_by) if order_by else joined).select("row.*")


def filter_kept_rows(tagged: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one original row per tag flagged as ``kept``. Every tagged row must have a flag.

    Only dropped and duplicate rows need to be joined to their flags; the rest avoid the shuffle.
    """
    keep_flags = materialize(keep_flags.select("doc_id", "kept"), "verdicts")
    tag_hash = xxhash64("doc_id.digest")
    is_unique_and_kept = (count("*") == 1) & bool_and("kept")
    tags = keep_flags.groupBy(tag_hash.alias("tag")).agg(
        is_unique_and_kept.alias("is_plain")
    )
    join_filter = Sieve.of(tags.filter(~col("is_plain")), col("tag"))
    candidates, passthrough = join_filter.split(tagged, tag_hash)
    kept_ids = (
        join_filter.split(keep_flags.filter("kept"), tag_hash)[0]
        .select("doc_id")
        .distinct()
    )
    return passthrough.select("row.*").union(fetch_rows(candidates, kept_ids))
