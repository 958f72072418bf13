"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by its recipe, the ordered list of
its chunk ids, at about 1% of the original size. Chunks with a repeated id are shuffled once and
compared byte for byte to rule out hash collisions, so equal recipes imply equal texts.

Null text is treated as empty, and texts are compared in full without normalisation. Null ids sort
first. Of rows with the same id and text, exactly one is kept. Other columns, whatever their names,
are ignored or passed through by ``drop_exact_duplicates``. Empty input gives an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    explode_outer,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from aeromart.llm.batches import (
    HASH_CHUNK_BYTES,
    to_binary_array,
    flatten_to_bytes,
    ngram_hashes,
    to_list_array,
    subdivide_offsets,
)
from aeromart.llm.rows import (
    filter_kept_rows,
    tag_rows_by_hash,
    text_bytes,
    with_group_totals,
)
from aeromart.operators.sieve import Sieve
from aeromart.sources.scratch import materialize

# Number of preceding bytes hashed to decide whether a position is a chunk boundary.
CHUNK_HASH_WINDOW = 8
DIGEST_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, id_bytes: int = 12
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    In each duplicate group, the row with the largest id is kept. ``chunk_bytes`` is the approximate
    mean chunk size and ``id_bytes`` is the minimum chunk id length; neither affects the result.
    """
    chunks_col = content_defined_chunks(text_bytes(), chunk_bytes)
    recipes = _build_chunk_recipes(docs, chunks_col, id_bytes)
    safe_id_bytes = find_collision_free_id_bytes(
        _find_duplicate_chunks(docs, chunks_col, recipes, id_bytes), id_bytes
    )
    if safe_id_bytes > id_bytes:
        recipes = _build_chunk_recipes(docs, chunks_col, safe_id_bytes)
    aggregations = {"keeper": F.max("member"), "group_size": count("*")}
    return with_group_totals(recipes, "recipe", aggregations).select(
        "member.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("member.row") == col("keeper.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all its columns."""
    tagged = tag_rows_by_hash(docs, "text")
    return filter_kept_rows(tagged, find_exact_duplicates(tagged))


def content_defined_chunks(data: Column, chunk_bytes: int) -> Column:
    """Split a binary column into an array of chunks. An edit changes only the chunks around it."""

    @arrow_udf("array<binary>")
    def chunks(texts: pa.Array) -> pa.Array:
        buffer, offsets = flatten_to_bytes(texts)
        chunk_offsets = _find_chunk_boundaries(buffer, offsets, chunk_bytes)
        return to_list_array(
            to_binary_array(buffer, chunk_offsets),
            np.searchsorted(chunk_offsets, offsets),
        )

    return chunks(data)


def find_collision_free_id_bytes(chunks: DataFrame, min_id_bytes: int) -> int:
    """Return an id length in bytes at which no two distinct ``chunk`` values collide."""
    distinct_chunks = chunks.distinct()
    for id_bytes in (*range(min_id_bytes, DIGEST_BYTES, 4), DIGEST_BYTES):
        id_counts = distinct_chunks.groupBy(_chunk_id(col("chunk"), id_bytes)).count()
        if id_counts.filter(col("count") > 1).isEmpty():
            return id_bytes
    raise ValueError("Two different chunks have the same SHA-256 digest.")


def _build_chunk_recipes(
    docs: DataFrame, chunks_col: Column, id_bytes: int
) -> DataFrame:
    recipes = docs.select("doc_id", "text", chunks_col.alias("parts")).select(
        struct("doc_id", monotonically_increasing_id().alias("row")).alias("member"),
        transform("parts", lambda chunk: _chunk_id(chunk, id_bytes)).alias("recipe"),
        sha2(text_bytes(), 256).alias("text_sha256"),
        xxhash64("text").alias("text_hash"),
    )
    return materialize(recipes, "recipes")


def _find_duplicate_chunks(
    docs: DataFrame, chunks_col: Column, recipes: DataFrame, id_bytes: int
) -> DataFrame:
    """Return a superset of the ``chunk`` values with a repeated id; no others can collide.

    Only texts that contain such a chunk are chunked again.
    """
    chunk_ids = recipes.select("text_hash", explode("recipe").alias("id"))
    duplicate_id_filter = Sieve.of_repeats(chunk_ids, xxhash64("id"))
    text_filter = Sieve.of(
        duplicate_id_filter.split(chunk_ids, xxhash64("id"))[0], col("text_hash")
    )
    candidate_texts, _ = text_filter.split(docs.select("text"), xxhash64("text"))
    # With a plain explode, Spark would chunk each text again just to filter out empty arrays.
    chunks = candidate_texts.select(explode_outer(chunks_col).alias("chunk"))
    return duplicate_id_filter.split(
        chunks, xxhash64(_chunk_id(col("chunk"), id_bytes))
    )[0]


def _chunk_id(chunk: Column, id_bytes: int) -> Column:
    return substring(unhex(sha2(chunk, 256)), 1, id_bytes)


def _find_chunk_boundaries(
    buffer: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the offsets of all chunks. Boundaries within a text depend only on that text."""
    hash_threshold = np.uint64((2**64 - 1) // chunk_bytes)
    candidate_batches = [np.empty(0, np.int64)]
    for start in range(0, len(buffer), HASH_CHUNK_BYTES):
        hashes = ngram_hashes(
            buffer[start : start + HASH_CHUNK_BYTES + CHUNK_HASH_WINDOW - 1],
            CHUNK_HASH_WINDOW,
        )
        candidate_batches.append(
            start + CHUNK_HASH_WINDOW + np.flatnonzero(hashes <= hash_threshold)
        )
    candidates = np.concatenate(candidate_batches)
    text_starts = offsets[np.searchsorted(offsets, candidates, side="right") - 1]
    candidates = np.union1d(
        candidates[candidates - text_starts >= CHUNK_HASH_WINDOW], offsets
    )
    boundaries = candidates[np.diff(candidates, prepend=0) >= chunk_bytes // 8]
    return subdivide_offsets(np.union1d(boundaries, offsets), 8 * chunk_bytes)
