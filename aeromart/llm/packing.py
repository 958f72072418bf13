"""Shortest-pack-first packing of tokenised documents into training sequences.

The plan is computed from the length histogram alone (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021), so its cost doesn't depend on the number of documents. Each
piece is then joined to the plan by its rank among pieces of the same length. Sequences are numbered
in the order of their first piece's id, so a model isn't fed all long documents first.

Null text is treated as empty and yields only the end-of-document token. Long documents are split.
Every row is packed, even if its id is null or duplicated, and empty input gives no sequences.
Pieces of the same length are placed in id order. Other columns are ignored.
"""

import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    struct,
)

from aeromart.llm.batches import (
    to_binary_array,
    coalesce_batches,
    release_memory,
    subdivide_offsets,
)
from aeromart.llm.tokens import BatchEncoder, WordEncoder, supports_word_splitting
from aeromart.operators.ordering import with_window_columns
from aeromart.sources.readers import create_local_dataframe
from aeromart.sources.scratch import materialize

ID_TYPE = np.dtype("<u4")
# Larger batches have a higher proportion of repeated words, but use more memory.
ENCODE_BATCH_BYTES = 3 << 20
MAX_BROADCAST_PLACEMENTS = 500_000
PIECE_ORDER = ("doc_id", "start", "piece_no")


class Placement(NamedTuple):
    """Assignment of equal-length pieces, starting at ``first_rank``, to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split into full pieces and a remainder.

    Columns: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, and
    ``token_ids`` as little-endian unsigned 32-bit integers. Only the driver reads the tokenizer file.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_class = (
        WordEncoder if supports_word_splitting(tokenizer_json) else BatchEncoder
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_class(tokenizer_json)
        for batch in coalesce_batches(batches, ENCODE_BATCH_BYTES):
            for first_row, token_ids, offsets in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_id).astype(
                    ID_TYPE, copy=False
                )
                offsets = offsets + np.arange(len(offsets))
                yield _build_piece_batch(
                    batch["doc_id"][first_row:], ids_with_eos, offsets, capacity
                )
        del encoder
        release_memory()

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    schema = texts.select("doc_id").schema.toDDL()
    return texts.mapInArrow(
        tokenize_partition,
        f"{schema}, start long, length long, doc_tokens long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns, both zero-based with no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``, which alone determine placement. Other
    columns, such as the token ids, are materialised once and shuffled once.
    """
    piece_no = monotonically_increasing_id().alias("piece_no")
    materialized = materialize(
        pieces.select(piece_no, struct("*").alias("piece")), "pieces"
    )
    piece_metadata = materialized.select(
        "piece_no", "piece.doc_id", "piece.start", "piece.length"
    )
    assignments = _renumber_packs(_assign_placements(piece_metadata, capacity))
    packed_piece = col("piece").withField("sequence_id", col("sequence_id"))
    return (
        materialized.join(assignments, "piece_no")
        .select(packed_piece.withField("offset", col("offset")).alias("piece"))
        .select("piece.*")
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign pieces in descending length order to the shortest packs with enough capacity.

    A pattern is a run of consecutive sequences with the same piece lengths, stored as (tokens used,
    first sequence, count). Each step extends a whole pattern, or splits it if too few pieces remain.
    New packs take as many pieces as fit, so one very common length doesn't leave them half empty.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    patterns: list[tuple[int, int, int]] = []
    plan, num_sequences = [], 0
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_sequence, available = heapq.heappop(patterns)
                count = min(available, num_pieces - rank)
                per_sequence = 1
                if count < available:
                    heapq.heappush(
                        patterns,
                        (used_tokens, first_sequence + count, available - count),
                    )
            else:
                per_sequence = min(capacity // length, num_pieces - rank)
                used_tokens = 0
                first_sequence = num_sequences
                count = (num_pieces - rank) // per_sequence
                num_sequences += count
            plan.append(
                Placement(
                    length,
                    rank,
                    count * per_sequence,
                    first_sequence,
                    used_tokens,
                    per_sequence,
                )
            )
            heapq.heappush(
                patterns, (used_tokens + per_sequence * length, first_sequence, count)
            )
            rank += count * per_sequence
    return plan


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return the padded ``token_ids`` and ordered piece ``lengths`` for each ``sequence_id``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("token_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _assign_placements(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``pack`` and ``offset`` by joining to the plan on length and rank."""
    plan = plan_packs(
        dict(pieces.groupBy("length").count().take(capacity + 1)), capacity
    )
    placements = create_local_dataframe(
        pieces.sparkSession,
        map(Placement._asdict, plan),
        dict.fromkeys(Placement._fields, "long"),
    ).withColumnRenamed("length", "placed_length")
    if len(plan) <= MAX_BROADCAST_PLACEMENTS:
        placements = broadcast(placements)
    ranked = with_window_columns(
        pieces, ["length"], PIECE_ORDER, running={"rank": lit(1)}
    )
    relative_rank = col("rank") - 1 - col("first_rank")
    join_condition = (
        (col("length") == col("placed_length"))
        & (relative_rank >= 0)
        & (relative_rank < col("pieces"))
    )
    return (
        ranked.join(placements, join_condition)
        .withColumn("nth", relative_rank)
        .selectExpr(
            *PIECE_ORDER,
            "first_sequence + nth DIV per_sequence AS pack",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )


def _renumber_packs(assignments: DataFrame) -> DataFrame:
    """Renumber packs by their first piece's ``PIECE_ORDER`` instead of the plan's length order."""
    assignments = materialize(assignments, "places")
    first_pieces = assignments.filter(col("offset") == 0)
    ranked = with_window_columns(
        first_pieces, [], PIECE_ORDER, running={"turn": lit(1)}
    )
    sequence_ids = ranked.select("pack", (col("turn") - 1).alias("sequence_id"))
    return assignments.join(sequence_ids, "pack").select(
        "piece_no", "sequence_id", "offset"
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_offsets = subdivide_offsets(doc_offsets, max_length)
    doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "token_ids": to_binary_array(
                token_ids.view(np.uint8), piece_offsets * ID_TYPE.itemsize
            ),
        }
    )
