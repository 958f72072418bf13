import random
import re

import numpy as np
import pytest
import xxhash

from aeromart.llm.bit_views import choose_block_count
from aeromart.llm.gray_index import find_close_pairs
from aeromart.llm.queries import near_copies
from aeromart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_fingerprint_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_rows_preserved,
    doc,
    documents,
    random_text,
    read_input_rows,
    utf8,
)
from tests.support import to_multiset, collect_multiset, make_df, values


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.lower())
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] != components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(codes, max_distance):
    return [
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    fingerprints = [(row["doc_id"], reference_fingerprint(utf8(row))) for row in rows]
    codes = {code for _, code in fingerprints}
    components = find_connected_components(codes, find_pairs_within_distance(codes, 4))
    for doc_id, code in fingerprints:
        ids = [
            i
            for i, other in fingerprints
            if other in components[code] and i is not None
        ]
        yield doc_id, code, min(ids, default=None)


def make_fingerprint_chains(count):
    """Generate chains of signed 64-bit fingerprints, flipping up to seven bits per step."""
    rng = random.Random(0)
    codes = [0, 2**64 - 1, 2**63]
    while len(codes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        codes.append(
            rng.choice(codes) ^ flip_mask if len(codes) % 40 else rng.getrandbits(64)
        )
    return sorted({code - 2**63 for code in codes})


def test_index_finds_exactly_the_pairs_within_hamming_distance():
    codes = make_fingerprint_chains(300)
    left, right = (np.array(part).view(np.uint64) for part in (codes[::7], codes))
    actual = [
        (codes[7 * i], codes[j])
        for batch in find_close_pairs(left, right, 5, np.uint64(0))
        for i, j in zip(*batch, strict=True)
    ]
    assert sorted(actual) == [
        pair for pair in find_pairs_within_distance(codes, 5) if pair[0] in codes[::7]
    ]


@pytest.mark.parametrize(
    ("distance", "page_size", "blocks"),
    [
        (4, 7, None),
        (4, 10_000, None),
        (0, 50, None),
        (6, 64, None),
        (4, 16, 6),
        (4, 200, 7),
    ],
)
def test_edges_yield_same_components_as_all_pairs(spark, distance, page_size, blocks):
    codes = make_fingerprint_chains(500)
    fingerprints = make_df(spark, "fingerprint long", [(code,) for code in codes])
    edges = build_fingerprint_edges(fingerprints, distance, page_size, blocks).collect()
    assert find_connected_components(codes, edges) == find_connected_components(
        codes, find_pairs_within_distance(codes, distance)
    )


def test_block_count_grows_with_corpus_size():
    sizes = (0, 10**9, 10**11, 10**13)
    assert [choose_block_count(size / 2**17, 4) for size in sizes] == [5, 5, 6, 7]


def test_edge_cases_match_brute_force(spark):
    rows = [
        *EDGE_CASE_DOCS,
        doc(30, "One TWO"),
        doc(31, "one\ntwo "),
        doc(32, random_text(4, 59_990)),
    ]
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(
        (i, code % 2**64, min_id) for i, code, min_id in actual
    ) == to_multiset(brute_force(rows))


def test_dedup_keeps_one_row_per_group(spark):
    docs = documents(spark, [*EDGE_CASE_DOCS, doc(32, random_text(4, 59_990))])
    deduplicated = drop_near_duplicates(docs)
    assert values(deduplicated, "doc_id") == [None, None, -(2**63), 1, 1, 8, 9, 32]
    assert_rows_preserved(deduplicated, docs)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_data):
    rows = brute_force(read_input_rows(sample_data))
    expected = [(doc_id, f"{code:016x}", min_id) for doc_id, code, min_id in rows]
    assert collect_multiset(near_copies(spark, sample_data)) == to_multiset(expected)
