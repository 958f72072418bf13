import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aeromart.llm.queries import repeated_passages
from aeromart.llm.substring_dedup import remove_duplicate_substrings
from aeromart.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    doc,
    documents,
    random_text,
    read_input_rows,
    utf8,
)
from tests.support import to_multiset, collect_multiset


def brute_force(rows, length):
    """Yield the document ID, size in bytes, removed spans and retained bytes for each row."""
    texts = [utf8(row) for row in rows]
    substring_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield row["doc_id"], len(text), spans, bytes(
            b for b, masked in zip(text, duplicate_mask) if not masked
        )


def assert_equals_brute_force(spark, rows, length, **kwargs):
    result = remove_duplicate_substrings(
        documents(spark, rows), length, **kwargs
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 1, 1, 2, 3, 2**30]), max_size=60))
def test_suffix_array_matches_naive_suffix_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_handles_edge_cases_and_duplicates_near_length_threshold(spark):
    passage, other_passage, split_passage = (
        random_text(seed, 100)[:400] for seed in (10, 11, 12)
    )
    rows = [
        *EDGE_CASE_DOCS,
        doc(20, f"<{passage[:200]}>"),
        doc(21, f"[{passage[:200]}]"),
        doc(22, f"<{other_passage[:199]}>"),
        doc(23, f"[{other_passage[:199]}]"),
        doc(24, split_passage[:150]),
        doc(25, split_passage[150:300]),
        doc(26, split_passage),
        doc(27, f"{random_text(13, 50)}|{random_text(14, 9)}#{random_text(13, 50)}"),
        doc(28, "b" * 200),
        doc(29, "c" * 201),
        doc(30, "xyz" * 67 + "xy"),
        doc(31, "é" * 99 + "uuè"),
        doc(32, "é" * 99 + "uué"),
    ]
    assert_equals_brute_force(spark, rows, 200)


@pytest.mark.parametrize("bucket_bytes", [1 << 19, 150])
def test_removes_dense_overlapping_duplicates_at_any_bucket_size(spark, bucket_bytes):
    shared_text = random_text(99, 12, "ab")
    rows = [
        doc(
            i,
            random_text(i, 14, "ab") + shared_text * (i % 3) + random_text(-i, 3, "ab"),
        )
        for i in range(90)
    ]
    assert_equals_brute_force(spark, rows, 16, bucket_bytes=bucket_bytes)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(
            read_input_rows(small_data), 200
        )
    ]
    assert collect_multiset(repeated_passages(spark, small_data)) == to_multiset(
        expected
    )
