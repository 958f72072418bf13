import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from aeromart.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_collision_free_id_bytes,
)
from aeromart.llm.queries import exact_copies
from aeromart.llm.rows import text_bytes
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_query_matches_sql,
    assert_rows_preserved,
    doc,
    documents,
    random_text,
    utf8,
)
from tests.support import to_multiset, collect_multiset, values


def test_chunks_reconstruct_text_and_are_stable_under_edits(spark):
    text = random_text(1, 20_000)
    docs = documents(
        spark, [doc(1, text), doc(2, f"new {text}"), doc(3, text), doc(4, "")], 1
    )
    chunks = dict(
        docs.select("doc_id", content_defined_chunks(text_bytes(), 256)).collect()
    )
    assert b"".join(chunks[1]) == text.encode()
    assert chunks[1] == chunks[3] and chunks[4] == []
    assert len(chunks[1]) > 200 and len(set(chunks[1]) - set(chunks[2])) <= 2


def test_chunk_ids_are_lengthened_on_collision(spark):
    chunks = spark.range(300).select(
        col("id").cast("string").cast("binary").alias("chunk")
    )
    assert find_collision_free_id_bytes(chunks.union(chunks), 1) == 5
    assert find_collision_free_id_bytes(chunks.union(chunks), 12) == 12


@pytest.mark.parametrize(("chunk_bytes", "id_bytes"), [(1024, 12), (16, 1)])
def test_edge_cases_match_brute_force(spark, chunk_bytes, id_bytes):
    near_duplicates = [
        random_text(4, 60_000) + " ",
        random_text(1, 80).upper(),
        "é",
        "é",
        "a" * 3001,
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *[doc(50 + i, text) for i, text in enumerate(near_duplicates)],
    ]
    rows += [doc(100 + i, str(i)) for i in range(300)]
    expected = []
    for row in rows:
        ids = [other["doc_id"] for other in rows if utf8(other) == utf8(row)]
        max_id = max((i for i in ids if i is not None), default=None)
        expected.append(
            (row["doc_id"], max_id, len(ids), hashlib.sha256(utf8(row)).hexdigest())
        )
    result = find_exact_duplicates(documents(spark, rows), chunk_bytes, id_bytes)
    assert collect_multiset(result.drop("kept")) == to_multiset(expected)
    retained_rows = collect_multiset(result.filter("kept"), "doc_id", "text_sha256")
    assert retained_rows == Counter(
        {(max_id, digest) for _, max_id, _, digest in expected}
    )


def test_dedup_keeps_one_row_per_text(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    deduplicated = drop_exact_duplicates(docs)
    assert values(deduplicated, "doc_id") == [
        None,
        -(2**63),
        1,
        2,
        4,
        5,
        8,
        9,
        2**63 - 1,
    ]
    assert_rows_preserved(deduplicated, docs)


def test_handles_skewed_duplicate_group(spark):
    text = when(col("id") % 3 == 0, "same").otherwise(col("id").cast("string"))
    docs = spark.range(60_000).select(col("id").alias("doc_id"), text.alias("text"))
    sizes = find_exact_duplicates(docs).groupBy("group_size", "kept").count()
    assert collect_multiset(sizes) == to_multiset(
        [(1, True, 40_000), (20_000, True, 1), (20_000, False, 19_999)]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_data):
    assert_query_matches_sql(spark, exact_copies, sample_data, "documents")
