"""Tests for toxicity scoring, using made-up words in place of real insults."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from aeromart.llm.batches import lengths_to_offsets
from aeromart.llm.block_max import BlockMaxIndex
from aeromart.llm.queries import document_toxicity
from aeromart.llm.terms import SparseVectors, count_terms
from aeromart.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    platt_scaling,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_rows_preserved,
    doc,
    documents,
    random_text,
    read_input_rows,
)
from tests.support import make_df

INSULTS = ["grobnik", "zlurp", "fnargle", "quonk"]
LABELS = "doc_id long, toxic int"


def labelled_text(doc_id):
    insults = random.Random(doc_id).sample(INSULTS, 2) if doc_id % 4 == 0 else []
    return " ".join([random_text(doc_id, 40), *insults])


@pytest.fixture(scope="module")
def model(spark):
    unlabelled = [doc(1000 + i, "zlurp") for i in range(50)]
    rows = [
        *EDGE_CASE_DOCS,
        *unlabelled,
        *[doc(i, labelled_text(i)) for i in range(100, 400)],
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(100, 400)]
    labels += [(100, 0), (None, 1), (101, None), (102, 7), (1, 0), (3, 0), (5000, 1)]
    return fit_toxicity(documents(spark, rows), make_df(spark, LABELS, labels))


def to_sparse(dense):
    rows, terms = np.nonzero(dense)
    return SparseVectors(
        lengths_to_offsets((dense > 0).sum(axis=1)), terms, dense[rows, terms]
    )


def random_unit_vectors(rng, count):
    dense = rng.integers(1, 3, (count, 30)) * (rng.random((count, 30)) < 0.08)
    return dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)


def test_count_terms_extracts_lowercase_words_and_stems():
    counts, terms = count_terms(pa.array([None, "Été—ÉTÉ, 4x4!", "", "Moron"])[1:])
    actual = zip(
        counts.owners(),
        terms.take(counts.terms).to_pylist(),
        counts.values,
        strict=True,
    )
    stems = {(2, "moron", 1), (2, "moro*", 1), (2, "moron*", 1)}
    assert set(actual) == {(0, "été", 2), (0, "4x4", 1), *stems}


def test_index_matches_brute_force_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    indexed = random_unit_vectors(rng, 2000)
    queries = random_unit_vectors(rng, 200)
    indexed = indexed[np.argsort(indexed.argmax(axis=1))]
    index = BlockMaxIndex(to_sparse(indexed), 30, block_size=8)
    blocks_read = []
    score_blocks = index.score_blocks
    monkeypatch.setattr(
        index, "score_blocks", lambda q, b: blocks_read.extend(b) or score_blocks(q, b)
    )
    neighbour_indices, cosines = index.nearest(to_sparse(queries), 5)
    exact_cosines = (queries @ indexed.T).round(9)
    expected = np.argsort(-exact_cosines, axis=1, kind="stable")[:, :5]
    assert np.allclose(cosines, np.take_along_axis(exact_cosines, expected, axis=1))
    assert (neighbour_indices == expected)[cosines > 0].all()
    assert len(blocks_read) < 0.3 * len(queries) * index.blocks


def test_platt_scaling_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    scores = rng.random(50_000)
    labels = rng.random(50_000) < 1 / (1 + np.exp(4 - 6 * scores))
    assert platt_scaling(scores, labels) == pytest.approx((6, -4), abs=0.2)


def test_idf_includes_unlabelled_documents(model):
    idf = dict(zip(model.vocabulary.to_pylist(), model.idf, strict=True))
    doc_freq = 50 + sum("zlurp" in labelled_text(i) for i in range(100, 400))
    assert idf["zlurp"] == pytest.approx(
        1 + np.log((351 + len(EDGE_CASE_DOCS)) / (1 + doc_freq))
    )


def test_evidence_lists_nearest_training_examples(spark, model):
    docs = documents(
        spark, [doc(1, f"{random_text(7, 50_000)} Zlurp, QUONK!"), doc(2, "kind words")]
    )
    toxic_row, non_toxic_row = sorted(score_toxicity(docs, model).collect())
    assert (
        toxic_row.score > 0.9
        and non_toxic_row.score < 0.1
        and non_toxic_row.evidence == []
    )
    nearest = toxic_row.evidence[0]
    assert nearest.toxic == 1 and set(labelled_text(nearest.doc_id).split()) >= {
        "zlurp",
        "quonk",
    }
    assert toxic_row.evidence == sorted(
        toxic_row.evidence, key=lambda example: -example.cosine
    )


def test_drops_only_toxic_rows(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_DOCS, doc(1, "you grobnik fnargle"), doc(None, "quonk zlurp")],
    )
    filtered_df = drop_toxic(docs, model, 0.7)
    assert filtered_df.count() == len(EDGE_CASE_DOCS)
    assert_rows_preserved(filtered_df, documents(spark, EDGE_CASE_DOCS))


def test_large_vocabulary_retains_all_discriminative_terms(spark):
    insults = [f"{i:04d}zlurp" for i in range(500)]
    texts = [f"{insult} {copy}" for insult in insults for copy in range(10)]
    texts += [f"kind {i} {i % 10}" for i in range(10, 10_010)]
    docs = make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    labels = make_df(
        spark, LABELS, [(i, int("zlurp" in text)) for i, text in enumerate(texts)]
    )
    large_vocab_model = fit_toxicity(docs, labels)
    *toxic_rows, non_toxic_row = large_vocab_model.assess(
        pa.array([*insults, "kind words"])
    ).to_pylist()
    assert (
        sum(row["score"] > 0.9 for row in toxic_rows) == len(insults)
        and non_toxic_row["score"] < 0.1
    )
    # Each insult contributes five terms: the full word and four stems.
    assert len(large_vocab_model.vocabulary) == 5 * len(insults)


def test_max_examples_limits_training_sample(spark):
    docs = documents(spark, [doc(i, labelled_text(i)) for i in range(300)])
    labels = make_df(spark, LABELS, [(i, 1) for i in range(300)])
    assert fit_toxicity(docs, labels, max_examples=20).base_rate == 21 / 22


def test_handles_empty_training_and_scoring_data(spark):
    untrained = fit_toxicity(documents(spark, []), make_df(spark, LABELS, []))
    assert score_toxicity(documents(spark, []), untrained).collect() == []
    assert score_toxicity(documents(spark, [doc(1, "words")]), untrained).first() == (
        1,
        0.5,
        [],
    )


def test_held_out_recall_and_false_positive_rate(spark, sample_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_input_rows(sample_data, "labels")
    }
    predictions = document_toxicity(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    eval_pairs = [
        (r.predicted, labels[r.doc_id])
        for r in predictions
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for predicted, toxic in eval_pairs if toxic]) > 0.7
    assert np.mean([predicted for predicted, toxic in eval_pairs if not toxic]) < 0.02
