import zlib

import numpy as np
import pytest

from aeromart.llm import byte_cnn
from aeromart.llm.language_id import fit_language_model, identify_languages
from aeromart.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    doc,
    documents,
    random_text,
    read_input_rows,
)
from tests.support import to_multiset, collect_multiset

LETTERS = {"el": "αβγδεζηθικ", "en": "etaoinshr", "fi": "aäökltuiy"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        doc(i, random_text(i, 60, LETTERS[lang]), lang)
        for i, lang in enumerate([*LETTERS] * 20)
    ]
    return fit_language_model(
        documents(spark, [*rows, doc(None, None, "xx"), doc(7, "abc")])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [array.astype(float) for array in byte_cnn.init_network(3, rng)]
    windows = rng.integers(257, size=(6, 20))
    labels = np.array([0, 1, 2, 0, 1, 2])

    def compute_loss():
        probabilities = byte_cnn.predict_proba(
            byte_cnn.NetworkWeights(*weights), windows
        )
        return -np.log(probabilities[np.arange(6), labels]).mean()

    gradients = byte_cnn.compute_gradients(
        byte_cnn.NetworkWeights(*weights), windows, labels
    )
    for array, gradient in zip(weights, gradients, strict=True):
        delta = 1e-7 * rng.normal(size=array.shape) * (gradient != 0)
        loss_before = compute_loss()
        array += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_prediction_uses_full_text(spark, model):
    mostly_greek = (
        f"{random_text(1, 3000, LETTERS['en'])} {random_text(2, 9000, LETTERS['el'])}"
    )
    rows = [
        doc(1, mostly_greek, "en"),
        doc(2, random_text(3, 10, LETTERS["fi"]), "el"),
        doc(3, "ζηθ"),
    ]
    actual = sorted(identify_languages(documents(spark, rows), model).collect())
    assert [row.lang_pred for row in actual] == ["el", "fi", "el"]
    assert 0.7 < actual[0].score < 0.9


def test_edge_cases_are_undetermined_only_without_letters(spark, model):
    actual = identify_languages(documents(spark, EDGE_CASE_DOCS), model).collect()
    expected = [
        (r["doc_id"], any(map(str.isalpha, r["text"] or ""))) for r in EDGE_CASE_DOCS
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred in LETTERS) for row in actual
    ) == to_multiset(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in actual
    )


def test_empty_training_or_prediction_input(spark, model):
    untrained_model = fit_language_model(documents(spark, []))
    actual = identify_languages(documents(spark, [doc(1, "words")]), untrained_model)
    assert collect_multiset(actual) == to_multiset([(1, "und", 0.0)])
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_data):
    labels = {row["doc_id"]: row["lang"] for row in read_input_rows(sample_data)}
    actual = document_languages(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert len(actual) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.97
    )
