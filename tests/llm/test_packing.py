import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aeromart.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_packs,
    tokenize_into_pieces,
)
from aeromart.llm.queries import TOKENIZER_FILE, packed_pieces
from aeromart.llm.rows import tag_rows_by_position
from aeromart.llm.tokens import WordEncoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    doc,
    documents,
    random_text,
    read_input_rows,
)
from tests.support import make_df

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
WORD_ENCODER = WordEncoder(TOKENIZER.to_str())
FRAGMENTS = [*"  \n\t\xa0\x85\u2003\u3000\x1cas'é7.,—", "<|endoftext|>"]


def assert_gapless(pieces, capacity):
    """Assert (sequence, offset, length) pieces fit contiguously; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = []
    for _, ids, bounds in WORD_ENCODER.encode(pa.array(texts, pa.string())):
        actual += [part.tolist() for part in np.split(ids, bounds[1:-1])]
    assert actual == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
def test_plan_matches_naive_worst_fit_decreasing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if packs and min(packs) + length <= 16:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    pieces = []
    ranks = defaultdict(list)
    sequence_lengths = Counter()
    for step in plan_packs(histogram, 16):
        for i in range(step.pieces):
            sequence_offset, position = divmod(i, step.per_sequence)
            sequence = step.first_sequence + sequence_offset
            pieces.append(
                (sequence, step.first_offset + position * step.length, step.length)
            )
            ranks[step.length].append(step.first_rank + i)
            sequence_lengths[sequence] += step.length
    assert_gapless(pieces, 16)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert sorted(sequence_lengths.values()) == sorted(packs)


def test_plan_size_does_not_grow_with_piece_counts():
    small, large = ({300: 100 * n, 40: 10 * n, 2048: n} for n in (10, 10**10))
    assert len(plan_packs(large, 2048)) == len(plan_packs(small, 2048))


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_cases_round_trip_through_packed_sequences(spark, file_name):
    path = str(TOKENIZER_DIR / file_name)
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, EDGE_CASE_DOCS), path, 1, 512), 512
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed, 0, 512).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {512}
    pieces = packed.drop("token_ids").collect()
    assert_gapless([(p.sequence_id, p.offset, p.length) for p in pieces], 512)
    actual = [
        (p.doc_id, p.start, *sequences[p.sequence_id][p.offset :][: p.length])
        for p in pieces
    ]
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for row in EDGE_CASE_DOCS:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        expected += [
            (row["doc_id"], i, *ids[i : i + 512]) for i in range(0, len(ids), 512)
        ]
    assert Counter(actual) == Counter(expected)


def test_packing_orders_sequences_by_first_piece_and_preserves_columns(spark):
    rows = [(i // 2, i % 2, 1 + i * 7 % 16, -i, f"own {i}") for i in range(120)]
    pieces = make_df(
        spark, "doc_id long, start long, length long, piece_no long, pack string", rows
    )
    packed = pack_pieces(pieces.repartition(3), 16).orderBy("sequence_id").collect()
    assert sorted(piece[:5] for piece in packed) == rows
    assert_gapless([(p.sequence_id, p.offset, p.length) for p in packed], 16)
    first_pieces = [
        (piece.doc_id, piece.start) for piece in packed if piece.offset == 0
    ]
    assert first_pieces == sorted(first_pieces)


def test_position_tags_preserve_sort_order_across_files(spark, tmp_path):
    rows = [doc(i, random_text(i, 1 + i % 40)) for i in range(200)]
    sorted_df = (
        documents(spark, rows)
        .repartitionByRange(5, "text")
        .sortWithinPartitions("text")
    )
    sorted_df.write.option("maxRecordsPerFile", 15).parquet(str(tmp_path / "sorted"))
    tagged = tag_rows_by_position(spark.read.parquet(str(tmp_path / "sorted")), "text")
    assert [row.text for row in sorted(tagged.collect())] == sorted(
        row["text"] for row in rows
    )


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                documents(spark, []), TOKENIZER_DIR / TOKENIZER_FILE, 1
            )
        ).count()
        == 0
    )


def test_query_packs_all_tokens_with_under_one_percent_padding(spark, sample_data):
    pieces = packed_pieces(spark, sample_data).collect()
    expected = []
    for row in read_input_rows(sample_data):
        ids = np.array(
            [*TOKENIZER.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            tokens = ids[start : start + 2048]
            expected.append(
                (row["doc_id"], start, len(tokens), zlib.crc32(tokens), len(ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    num_sequences = assert_gapless(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 2048
    )
    assert sum(piece.length for piece in pieces) > 0.99 * num_sequences * 2048
