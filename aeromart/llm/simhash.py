"""SimHash near-duplicate clustering using a hierarchical index in Gray code order.

Distinct fingerprints are sorted by Gray rank and split into pages. Each page is the root of an
index over its fingerprints: Spark prunes page pairs by their common bit patterns, and tasks search
the remaining candidate pairs. The search has no false negatives.

A single sort order would have to explore every combination of allowed differences in its leading
bits. Instead there is one order per *view*, a permutation that puts different bit blocks first, and
matching fingerprints share a prefix in at least one view. Larger corpora use longer prefixes to
keep the number of candidate pairs per page small. This affects the cost, but never the result.

Texts with no words, including nulls, have fingerprint zero and are clustered like any other. Each
input row produces one output row, even if its id is null or duplicated. A cluster's id is null only
if all its ids are null. Long texts are not truncated. Other columns, regardless of name, are
ignored, or preserved by ``drop_near_duplicates``. An empty input produces an empty result.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    max_by,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
)

from aeromart.llm.bit_views import build_views, choose_block_count, permute_bits
from aeromart.llm.gray_index import find_spanning_edges
from aeromart.llm.rows import (
    filter_kept_rows,
    tag_rows_by_hash,
    text_bytes,
    with_group_totals,
)
from aeromart.operators.graph import connected_components
from aeromart.operators.joins import find_hot_keys, lookup
from aeromart.sources.scratch import materialize

HASH_SEED = 42
# Long texts are tokenized in chunks of about this many bytes.
SECTION_BYTES = 1 << 18
WHITE_SPACE = re.compile(rb"[ \t-\r]")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1 << 17,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. ``page_size`` limits how many fingerprints a task
    holds in memory and doesn't affect the result.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, page_size)
    return with_group_totals(
        clustered, "group", {"component_id": F.min("doc_id")}
    ).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each cluster, preserving all columns."""
    tagged = tag_rows_by_hash(docs, "text")
    clusters = find_near_duplicates(tagged, shingle_words, max_distance)
    is_canonical = col("doc_id.digest") == col("component_id.digest")
    return filter_kept_rows(tagged, clusters.withColumn("kept", is_canonical))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingle hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int,
    num_blocks: int | None = None,
) -> DataFrame:
    """Build ``src``/``dst`` edges with the same connectivity as all pairs within ``max_distance``.

    ``num_blocks`` is the number of bit blocks per view; by default it is chosen from the row count.
    """
    if not 0 <= max_distance < (num_blocks or 64) <= 64:
        raise ValueError(
            "The distance must be from 0 to 63 bits, and below the number of blocks."
        )
    num_blocks = num_blocks or choose_block_count(
        fingerprints.count() / page_size, max_distance
    )
    views = build_views(num_blocks, max_distance)
    pages = materialize(
        _build_pages(fingerprints, views, num_blocks, page_size), "gray-pages"
    )
    pairs = _candidate_page_pairs(pages, max_distance)
    for side in ("left", "right"):
        page_ranks = pages.select(
            col("page").alias(side), col("ranks").alias(f"{side}_ranks")
        )
        pairs = pairs.join(page_ranks, side)

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                left = _ranks_to_gray_codes(pair["left_ranks"])
                right = (
                    left
                    if pair["left"] == pair["right"]
                    else _ranks_to_gray_codes(pair["right_ranks"])
                )
                fixed_bits = np.int64(pair["fixed_bits"].as_py()).view(np.uint64)
                src, dst = find_spanning_edges(left, right, max_distance, fixed_bits)
                view = pa.repeat(pair["left"]["view"], len(src))
                edges = {"src": src.view(np.int64), "dst": dst.view(np.int64)}
                yield pa.record_batch({"view": view, **edges})

    return (
        pairs.mapInArrow(search_page_pairs, "view int, src long, dst long")
        .withColumn("moves", views[col("view")]["moves"])
        .select(
            *[
                permute_bits(name, num_blocks, undo=True).alias(name)
                for name in ("src", "dst")
            ]
        )
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = docs.select(
        "doc_id", fingerprint_udf(text_bytes()).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance, page_size)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    clustered = lookup(
        fingerprints,
        components,
        ["fingerprint"],
        hot=find_hot_keys(fingerprints, ["fingerprint"]),
    )
    cluster_key = coalesce("component", "fingerprint").alias("group")
    return materialize(
        clustered.select("doc_id", "fingerprint", cluster_key), "near-copies"
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles chunk by chunk. A text with too few words forms one short shingle."""
    start, words, word_count = 0, [], 0
    while start < len(text):
        separator = WHITE_SPACE.search(text, start + SECTION_BYTES)
        end = separator.end() if separator else len(text)
        chunk_words = text[start:end].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        yield map(
            b" ".join, zip(*[words[i:] for i in range(shingle_words)], strict=False)
        )
        start = end
        word_count = word_count + len(chunk_words)
    if 0 < word_count < shingle_words:
        yield iter([b" ".join(words)])


def _gray_rank(code: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code


def _ranks_to_gray_codes(gray_ranks: pa.ListScalar) -> np.ndarray:
    ranks = gray_ranks.values.to_numpy().view(np.uint64)
    return ranks ^ (ranks >> np.uint64(1))


def _build_pages(
    fingerprints: DataFrame, views: Column, num_blocks: int, page_size: int
) -> DataFrame:
    """Split each view into Gray-ordered pages, with their common bits and first/last prefixes."""
    prefix = col("code").bitwiseAND(col("fixed_bits"))
    page_number = expr(f"monotonically_increasing_id() DIV {page_size}").alias("run")
    return (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", inline(views))
        .select(
            "view", "fixed_bits", permute_bits("fingerprint", num_blocks).alias("code")
        )
        .withColumn("rank", _gray_rank(col("code")))
        .orderBy("view", "rank")
        .withColumn("page", struct("view", page_number))
        .groupBy("page", "fixed_bits")
        .agg(
            bitwise_not(bit_and("code").bitwiseXOR(bit_or("code"))).alias("mask"),
            bit_and("code").alias("pattern"),
            array(min_by(prefix, "rank"), max_by(prefix, "rank")).alias("end_leads"),
            sort_array(collect_list("rank")).alias("ranks"),
        )
    )


def _candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Pair each page with itself and with pages that share a boundary prefix and could match."""
    boundaries = pages.select(
        "*", "page.view", explode("end_leads").alias("lead")
    ).drop("ranks")
    min_distance = expr("bit_count((a.pattern ^ b.pattern) & a.mask & b.mask)")
    return (
        boundaries.alias("a")
        .join(boundaries.alias("b"), ["view", "lead"])
        .filter((col("a.page") <= col("b.page")) & (min_distance <= max_distance))
        .select(
            col("a.page").alias("left"), col("b.page").alias("right"), "a.fixed_bits"
        )
        .distinct()
    )
