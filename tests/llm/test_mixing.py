from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from aeromart.llm.mixing import (
    MixPlan,
    plan_capped_mix,
    mix_sources,
    schedule_mix,
    schedule_period,
)
from aeromart.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_DOCS, assert_rows_preserved, doc, documents
from tests.support import to_multiset, collect_multiset, make_df


def assert_fair(schedule, weights):
    """Assert that each source is less than one block from its target share after every slot."""
    counts, period = Counter(), sum(weights.values())
    for elapsed, source in enumerate(schedule, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(w * elapsed, period)) < 1
            for s, w in weights.items()
        )


def make_docs_by_source(spark, num_partitions=3, **sizes):
    names = Counter(sizes).elements()
    return documents(
        spark,
        [doc(i, "x", source=name) for i, name in enumerate(names)],
        num_partitions,
    )


def make_ids_by_source(spark, sizes):
    """Build a DataFrame of only doc_id and source, to keep large inputs cheap."""
    sources = make_df(spark, "source string, size long", list(sizes.items()))
    exploded = sources.withColumn("number", explode(sequence(lit(1), "size")))
    return exploded.select(xxhash64("source", "number").alias("doc_id"), "source")


def count_selected_by_source(mix):
    return dict(mix.filter("selected").groupBy("source").count().collect())


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=8))
def test_blocks_are_scheduled_between_release_and_deadline(weights):
    schedule = schedule_period(weights)
    assert all(block.release <= block.slot < block.deadline for block in schedule)
    assert_fair([block.lane for block in schedule] * 2, dict(enumerate(weights)))


def test_mix_matches_weights_by_downsampling_and_upsampling(spark):
    plan = MixPlan({"web": 5, "books": 3, "code": 2}, slots=100, block_docs=2, epochs=4)
    rows = schedule_mix(
        make_docs_by_source(spark, web=300, books=60, code=15, spam=5), plan
    ).collect()
    mixed = sorted((row for row in rows if row.selected), key=lambda row: row.position)
    assert [row.position for row in mixed] == list(range(200))
    assert [row.source for row in mixed[::2]] == [row.source for row in mixed[1::2]]
    assert_fair([row.source for row in mixed[::2]], plan.weights)
    doc_counts = Counter((row.source, row.doc_id) for row in mixed)
    repeat_counts = {(source, count) for (source, _), count in doc_counts.items()}
    assert repeat_counts == {("web", 1), ("books", 1), ("code", 2), ("code", 3)}
    assert Counter(row.source for row in rows if not row.selected) == {
        "web": 200,
        "spam": 5,
    }


def test_order_does_not_depend_on_partitioning(spark):
    plan = MixPlan({"web": 2, "books": 1}, slots=30)
    results = [
        mix_sources(make_docs_by_source(spark, n, web=50, books=20), plan).collect()
        for n in (1, 5)
    ]
    assert results[0] == results[1]
    assert_fair([row.source for row in results[0]], plan.weights)


def test_exhausted_source_does_not_affect_other_sources(spark):
    mixed = mix_sources(
        make_docs_by_source(spark, web=50, books=2),
        MixPlan({"web": 1, "books": 1}, slots=20),
    )
    assert Counter(row.source for row in mixed.collect()) == {"web": 10, "books": 2}


def test_capped_plan_downsamples_only_the_dominant_source(spark):
    docs = make_docs_by_source(spark, web=800, books=100, code=98, rare=1, odd=1)
    plan = plan_capped_mix(docs, min_share=0.01)
    assert (plan.weights, plan.slots) == (
        {"books": 100, "code": 98, "web": 400, None: 2},
        600,
    )


def test_thousands_of_small_sources_keep_every_document(spark):
    small_sources = {f"site{i}": 3 for i in range(3000)}
    docs = make_ids_by_source(spark, {"web": 4500, **small_sources})
    # The cap (twice the mean source size) is just under 9 documents, rounded up to three blocks.
    mix = schedule_mix(docs, plan_capped_mix(docs, block_docs=4))
    assert count_selected_by_source(mix) == {"web": 12, **small_sources}


def test_pooling_does_not_change_selected_documents(spark):
    small_sources = {f"site{i}": 3 for i in range(200)}
    docs = make_ids_by_source(
        spark, {"web": 300, "books": 100, "forum": 40, None: 30, **small_sources}
    )
    plans = [
        plan_capped_mix(docs, block_docs=4, min_share=share) for share in (0, 0.05, 1)
    ]
    mixes = [schedule_mix(docs, plan).filter("selected") for plan in plans]
    assert (
        count_selected_by_source(mixes[1])
        == dict.fromkeys(["web", "books", "forum", None], 12) | small_sources
    )
    unpooled, partly_pooled, pooled = [collect_multiset(mix, "doc_id") for mix in mixes]
    assert unpooled == partly_pooled == pooled
    assert sorted(row.position for row in mixes[2].collect()) == list(range(648))


def test_epochs_repeat_only_documents_within_quota(spark):
    plan = MixPlan({None: 1}, slots=100, epochs=2, quota=5)
    mixed = mix_sources(make_docs_by_source(spark, web=20, books=3), plan).collect()
    assert mixed[:8] == mixed[8:]
    assert Counter(row.source for row in mixed) == {"web": 10, "books": 6}


def test_equal_sized_sources_are_fully_selected_across_periods(spark):
    sizes = {f"site{i}": 5000 for i in range(20)}
    docs = make_ids_by_source(spark, sizes)
    plan = plan_capped_mix(docs, block_docs=4)
    assert plan.slots > sum(plan.weights.values())
    assert count_selected_by_source(schedule_mix(docs, plan)) == sizes


def test_cap_is_exact_across_periods(spark):
    under_cap = {"books": 9001, "code": 7003, "news": 3995, "rare": 1}
    docs = make_ids_by_source(spark, {"web": 80_010, **under_cap})
    plan = plan_capped_mix(docs, block_docs=4)
    assert plan.slots > sum(plan.weights.values())
    assert count_selected_by_source(schedule_mix(docs, plan)) == {
        "web": 40_004,
        **under_cap,
    }


def test_mix_includes_all_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    mixed = mix_sources(docs, plan_capped_mix(docs))
    expected = [(row["doc_id"], row["text"], row["source"]) for row in EDGE_CASE_DOCS]
    assert collect_multiset(mixed, "doc_id", "text", "source") == to_multiset(expected)
    assert_rows_preserved(mixed, docs)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, plan_capped_mix(docs)).count() == 0


def test_weights_must_be_positive():
    with pytest.raises(ValueError):
        MixPlan({"web": 0}, slots=1)


def test_query_schedules_every_document_once(spark, sample_data):
    rows = source_mix(spark, sample_data).collect()
    assert (
        len(rows)
        == len({row.doc_id for row in rows})
        == len({row.position for row in rows})
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(
        abs(row.block + 1 - row.target_weight * (row.slot + 1)) < 1 for row in rows
    )
