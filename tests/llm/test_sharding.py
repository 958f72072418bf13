import zlib
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, repeat, when

from aeromart.llm.queries import document_shards
from aeromart.llm.sharding import (
    assign_shards,
    load_shard_map,
    plan_shards,
    rebalance,
    save_shard_map,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents, read_input_rows, utf8
from tests.support import to_multiset, collect_multiset


def numbered_docs(spark, count, first=0):
    text = repeat(col("id").cast("string"), (col("id") % 40 + 1).cast("int"))
    return spark.range(first, first + count).select(
        col("id").alias("doc_id"), text.alias("text")
    )


def measure_shard_skew(docs, shard_map):
    shard_sizes = [
        row[1]
        for row in assign_shards(docs, shard_map).groupBy("shard").sum("size").collect()
    ]
    assert len(shard_sizes) == shard_map.shards
    return max(shard_sizes) / min(shard_sizes) - 1


def test_query_balances_bytes_and_numbers_rows_within_shards(spark, sample_data):
    rows = document_shards(spark, sample_data).collect()
    expected = [
        (r["doc_id"], len(utf8(r)) + 1, zlib.crc32(utf8(r)))
        for r in read_input_rows(sample_data)
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(8)]
    assert max(shard_sizes) < 1.001 * min(shard_sizes)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {r.text_crc32 for r in rows}
    )


def test_skewed_duplicate_group_is_split_across_shards(spark):
    skewed_text = when(col("doc_id") % 3 == 0, "copy " * 20).otherwise(col("text"))
    docs = numbered_docs(spark, 6000).withColumn("text", skewed_text)
    shard_map = plan_shards(docs, 8)
    assert len(shard_map.spread_groups) == 1
    assert measure_shard_skew(docs, shard_map) < 0.01


def test_rebalance_splits_newly_skewed_group(spark):
    docs = numbered_docs(spark, 6000)
    skewed_docs = docs.union(
        numbered_docs(spark, 3000, 6000).withColumn("text", lit("copy " * 20))
    )
    rebalanced = rebalance(skewed_docs, plan_shards(docs, 8))
    assert (
        len(rebalanced.spread_groups) == 1
        and measure_shard_skew(skewed_docs, rebalanced) < 0.02
    )
    assert rebalance(docs, rebalanced).spread_groups == rebalanced.spread_groups


def test_rebalance_minimizes_slot_reassignment(spark):
    docs = numbered_docs(spark, 6000)
    initial = plan_shards(docs, 8)
    assert rebalance(docs, initial).owners == initial.owners

    scaled_out = rebalance(docs, initial, shards=9)
    assert {
        new for old, new in zip(initial.owners, scaled_out.owners) if old != new
    } == {8}
    assert measure_shard_skew(docs, scaled_out) < 0.02

    scaled_in = rebalance(docs, scaled_out, shards=6)
    assert {
        old for old, new in zip(scaled_out.owners, scaled_in.owners) if old != new
    } == {6, 7, 8}
    assert (scaled_in.version, measure_shard_skew(docs, scaled_in) < 0.02) == (3, True)

    all_docs = docs.union(numbered_docs(spark, 1000, first=10**15))
    assert (
        measure_shard_skew(all_docs, rebalance(all_docs, initial))
        < 0.02
        < measure_shard_skew(all_docs, initial)
    )


def test_shard_map_versions_are_stored_separately(spark, tmp_path):
    docs = numbered_docs(spark, 200)
    path = str(tmp_path)
    map_v1 = plan_shards(docs, 2, slots=64)
    map_v2 = rebalance(docs, map_v1, shards=3)
    for shard_map in (map_v1, map_v2):
        save_shard_map(spark, shard_map, path)
    assert (load_shard_map(spark, path, 1), load_shard_map(spark, path)) == (
        map_v1,
        map_v2,
    )
    with pytest.raises(AnalysisException):
        save_shard_map(spark, map_v2, path)
    with pytest.raises(LookupError):
        load_shard_map(spark, path, 3)


def test_edge_cases_round_trip_through_shards(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_DOCS)
    path = str(tmp_path / "shards")
    write_shards(docs, plan_shards(docs, 3), path)
    expected = [
        (row["doc_id"], row["text"], len(utf8(row)) + 1) for row in EDGE_CASE_DOCS
    ]
    actual = spark.read.parquet(path).filter("shard BETWEEN 0 AND 2")
    assert collect_multiset(actual, "doc_id", "text", "size") == to_multiset(expected)


def test_empty_table_assigns_slots_round_robin(spark):
    assert plan_shards(documents(spark, []), 4, slots=8).owners == [0, 1, 2, 3] * 2
