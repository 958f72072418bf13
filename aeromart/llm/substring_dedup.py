"""Exact substring deduplication with suffix arrays, removing all occurrences of long repeats.

Suffixes are bucketed by the anchor (minimizer) of their first ``min_bytes`` bytes, so suffixes that
share a prefix of that length are always co-located. Tasks sort each bucket's suffixes with the
difference-cover algorithm and compare adjacent prefixes.

Three lossless optimizations keep buckets small. Identical texts are deduplicated before sorting.
Suffixes with a unique anchor can't repeat, so their bytes aren't shuffled. Buckets that are still
too large for a task, e.g. because of shared boilerplate, are repartitioned by longer anchors.

Matches never cross document boundaries, may overlap, and are computed on the original input. Null
text is treated as empty. Long texts are not truncated, and other columns are ignored. Each row is a
separate document regardless of its id, so duplicate rows match each other. An empty input produces
an empty result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from aeromart.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    iter_batch_ranges,
)
from aeromart.llm.minimizers import SEGMENTS_SCHEMA, split_into_segments
from aeromart.llm.rows import text_bytes
from aeromart.llm.suffix_array import find_repeat_starts
from aeromart.operators.joins import find_hot_keys, lookup
from aeromart.session import session_settings
from aeromart.sources.scratch import materialize, materialize_and_measure

SPANS_SCHEMA = "array<struct<start long, end long>>"
# Factor by which the minimizer window shrinks each time an oversized bucket is repartitioned.
REACH_DIVISOR = 12
# Each step is materialized, so its shuffle files can be deleted as soon as it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 1 << 19
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere.
    Span boundaries may split a multi-byte character. ``bucket_bytes`` limits task memory and
    doesn't affect the result.
    """
    window_sizes = [max(1, 3 * min_bytes // 4)]
    while window_sizes[-1] > 1:
        window_sizes.append(max(1, window_sizes[-1] // REACH_DIVISOR))
    texts = _with_content_hash(docs.select("doc_id", text_bytes().alias("data")))
    with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        # At window size 1 a bucket holds only copies of one substring, which a final pass counts.
        annotated = _with_duplicate_spans(
            texts, min_bytes, [*window_sizes, 1], bucket_bytes
        )

    @arrow_udf(f"n_bytes long, spans {SPANS_SCHEMA}, kept binary")
    def remove_spans_udf(data: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(data, spans)

    return annotated.select(
        "doc_id", remove_spans_udf("data", "spans").alias("cut")
    ).select("doc_id", "cut.*")


def _with_content_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("key", unhex(sha2("data", 256)))


def _with_duplicate_spans(
    texts: DataFrame, min_bytes: int, window_sizes: Sequence[int], bucket_bytes: int
) -> DataFrame:
    """Add the duplicate ``spans`` of ``data``, which may overlap, or null if there are none."""
    window_size, *remaining_sizes = window_sizes
    distinct_texts = materialize(
        _distinct_texts(texts, min_bytes, window_size), "segmented"
    )
    max_segments = (
        bucket_bytes // (min_bytes + window_size) if remaining_sizes else None
    )
    segments = _extract_segment_bytes(
        texts, materialize(_shared_segments(distinct_texts, max_segments), "shared")
    )
    results, num_deferred = materialize_and_measure(
        _find_spans_by_bucket(segments, min_bytes), "repeats", count("data")
    )
    resolved = results.filter(col("data").isNull())
    if num_deferred:
        deferred = _with_content_hash(
            results.filter(col("data").isNotNull()).drop("spans")
        )
        resolved = resolved.unionByName(
            _with_duplicate_spans(
                deferred, min_bytes, remaining_sizes, bucket_bytes
            ).drop("key")
        )
    absolute_span = _span(col("offset") + col("start"), col("offset") + col("end"))
    partial_spans = (
        resolved.select("text_no", "offset", inline("spans"))
        .groupBy("text_no")
        .agg(collect_list(absolute_span).alias("spans"))
    )
    full_text_span = when(col("copies") > 1, array(_span(lit(0), col("size"))))
    spans = (
        distinct_texts.join(partial_spans, "text_no", "left")
        .select("key", "copies", coalesce(full_text_span, "spans").alias("spans"))
        .filter(col("spans").isNotNull())
    )
    spans = materialize(spans, "spans")
    hot_keys = find_hot_keys(spans, ["key"], weight="copies")
    return lookup(texts, spans.drop("copies"), ["key"], hot=hot_keys)


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _distinct_texts(texts: DataFrame, min_bytes: int, window_size: int) -> DataFrame:
    """Deduplicate and segment the texts that are at least ``min_bytes`` long.

    Returns ``key``, ``size``, ``copies``, ``segments`` and ``text_no`` for each distinct text.
    """

    @arrow_udf(SEGMENTS_SCHEMA)
    def segment_udf(data: pa.Array) -> pa.Array:
        return split_into_segments(data, min_bytes, window_size)

    return (
        texts.filter(length("data") >= min_bytes)
        .select(
            "key", length("data").alias("size"), segment_udf("data").alias("segments")
        )
        .groupBy("key", "size")
        .agg(count("*").alias("copies"), F.first("segments").alias("segments"))
        .withColumn("text_no", monotonically_increasing_id())
    )


def _shared_segments(distinct_texts: DataFrame, max_segments: int | None) -> DataFrame:
    """Collect each text's segments whose anchor occurs more than once.

    A segment is flagged as ``crowded`` if its anchor count exceeds ``max_segments``.
    """
    segments = distinct_texts.select("text_no", inline("segments"))
    anchor_counts = (
        segments.groupBy("anchor")
        .agg((count("*") + count_if("echoes")).alias("tally"))
        .filter(col("tally") > 1)
    )
    hot_keys = find_hot_keys(segments, ["anchor"])
    is_skewed = lit(False) if max_segments is None else col("tally") > max_segments
    segment = struct("anchor", "start", "size", is_skewed.alias("crowded"))
    return (
        lookup(segments, anchor_counts, ["anchor"], "inner", hot=hot_keys)
        .groupBy("text_no")
        .agg(collect_list(segment).alias("segments"))
        .join(distinct_texts.select("text_no", "key"), "text_no")
    )


def _extract_segment_bytes(texts: DataFrame, shared_segments: DataFrame) -> DataFrame:
    def attach_bytes(segment: Column) -> Column:
        data = substring("data", segment["start"] + 1, segment["size"])
        return segment.withField("data", data)

    return (
        texts.select("key", "data")
        .dropDuplicates(["key"])
        .join(shared_segments, "key")
        .select("text_no", inline(transform("segments", attach_bytes)))
        .select("anchor", "crowded", "text_no", col("start").alias("offset"), "data")
    )


def _find_spans_by_bucket(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Find duplicate ``spans`` per segment. ``crowded`` segments pass through with ``data``."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            is_skewed = batch["crowded"].to_numpy(zero_copy_only=False)
            deferred = batch.filter(is_skewed)
            ready = batch.filter(~is_skewed)
            spans = _repeats_in_buckets(
                ready["bucket"].to_numpy(), ready["data"], min_bytes
            )
            for rows, row_spans, data in (
                (ready, spans, pa.nulls(len(ready), pa.binary())),
                (deferred, pa.nulls(len(deferred), spans.type), deferred["data"]),
            ):
                location = {"text_no": rows["text_no"], "offset": rows["offset"]}
                yield pa.record_batch({**location, "spans": row_spans, "data": data})

    bucket = when(col("crowded"), xxhash64("text_no", "offset")).otherwise(
        col("anchor")
    )
    return (
        segments.withColumn("bucket", bucket)
        .drop("anchor")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            find_spans, f"text_no long, offset int, spans {SPANS_SCHEMA}, data binary"
        )
        .filter(col("data").isNotNull() | (size("spans") > 0))
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``bucket`` so that no bucket is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield rows[:last_bucket_start]
        pending = [rows[last_bucket_start:]]
    yield from pending


def _repeats_in_buckets(
    buckets: np.ndarray, segments: pa.Array, min_bytes: int
) -> pa.Array:
    """Return a list of duplicate spans per segment. Small buckets share a suffix array."""
    encoded = segments.dictionary_encode()
    indices = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(indices, return_index=True, return_counts=True)
    data, offsets = flatten_to_bytes(encoded.dictionary)
    bucket_bounds = np.append(
        np.unique(buckets[first_indices], return_index=True)[1], len(first_indices)
    )
    is_repeat = np.zeros(len(data), bool)
    for first, last in iter_batch_ranges(offsets[bucket_bounds], 1 << 16):
        batch_offsets = offsets[bucket_bounds[first] : bucket_bounds[last] + 1]
        byte_range = slice(batch_offsets[0], batch_offsets[-1])
        is_repeat[byte_range] = find_repeat_starts(
            data[byte_range], batch_offsets - batch_offsets[0], min_bytes
        )
    run_bounds = np.union1d(np.flatnonzero(np.diff(is_repeat, prepend=False)), offsets)
    is_repeat_run = is_repeat[run_bounds[:-1]]
    is_duplicate = counts > 1
    starts = np.append(run_bounds[:-1][is_repeat_run], offsets[:-1][is_duplicate])
    ends = np.append(
        run_bounds[1:][is_repeat_run] + min_bytes - 1, offsets[1:][is_duplicate]
    )
    return _span_lists(*_merge_spans(starts, ends, offsets), offsets).take(indices)


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort and merge overlapping or adjacent spans within each text of a concatenated buffer."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_indices = np.searchsorted(offsets, starts, side="right")
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (text_indices[1:] > text_indices[:-1])
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _span_lists(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    data, offsets = flatten_to_bytes(texts)
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = _merge_spans(
        *[text_starts + field.to_numpy() for field in spans.flatten().flatten()],
        offsets,
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    kept_offsets = (
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            _span_lists(starts, ends, offsets),
            to_binary_array(kept_bytes, kept_offsets),
        ],
        ["n_bytes", "spans", "kept"],
    )
