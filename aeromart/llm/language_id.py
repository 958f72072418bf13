"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled texts. For inference, each text is split into
fixed-length windows and every window is classified. The probabilities are averaged, weighted by
byte length, so each text is assigned its dominant language.

Predictions depend only on the text, so duplicate rows get the same one and ids are unconstrained.
Null texts and texts without a letter are labelled ``und`` with a score of 0, as are all texts if
there was no training data. Ties go to the language that sorts first. Other columns are ignored, and
empty input gives an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    floor,
    greatest,
    length,
    lit,
    row_number,
    substring,
    when,
)
from pyspark.sql.window import Window

from aeromart.llm import byte_cnn
from aeromart.llm.batches import flatten_to_bytes, subdivide_offsets
from aeromart.llm.byte_cnn import WINDOW, extract_windows, predict_proba
from aeromart.llm.rows import random_fraction

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: Sequence[str]
    network: byte_cnn.NetworkWeights | None


def fit_language_model(
    labelled_docs: DataFrame,
    docs_per_language: int = 2000,
    excerpt_chars: int = 512,
    max_languages: int = 200,
    steps_per_language: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train a ``text`` classifier for the ``max_languages`` most common non-null ``lang`` labels.

    Samples up to ``docs_per_language`` texts per language and uses one random excerpt from each.
    """
    sample = _sample_excerpts(
        labelled_docs, docs_per_language, excerpt_chars, max_languages, seed
    )
    rows = sorted(sample.collect())
    if not rows:
        return LanguageModel([], None)
    languages = sorted({row.lang for row in rows})
    data, offsets = flatten_to_bytes(pa.array([row.excerpt for row in rows]))
    labels = [languages.index(row.lang) for row in rows]
    steps = steps_per_language * len(languages)
    return LanguageModel(languages, byte_cnn.train(data, offsets, labels, steps, seed))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``."""

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.pad(predict_language_probabilities(model, texts), ((0, 0), (1, 0)))
        labels = pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1))
        scores = pa.array(probs.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    valid_text = when(col("text").rlike(LETTER), col("text"))
    return docs.select("doc_id", predict(valid_text).alias("guess")).select(
        "doc_id", "guess.*"
    )


def predict_language_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return each text's byte-weighted mean probability per language, or zeros for empty text."""
    weighted_sums = np.zeros((len(texts), len(model.languages)))
    if model.network is None:
        return weighted_sums
    data, offsets = flatten_to_bytes(texts)
    window_offsets = subdivide_offsets(offsets, WINDOW)
    for start in range(0, len(window_offsets) - 1, WINDOWS_PER_BATCH):
        batch_offsets = window_offsets[start : start + WINDOWS_PER_BATCH + 1]
        text_idx = np.searchsorted(offsets, batch_offsets[:-1], side="right") - 1
        windows = extract_windows(
            data, batch_offsets[:-1], offsets[text_idx], offsets[text_idx + 1]
        )
        np.add.at(
            weighted_sums,
            text_idx,
            predict_proba(model.network, windows) * np.diff(batch_offsets)[:, None],
        )
    return weighted_sums / np.maximum(np.diff(offsets), 1)[:, None]


def _sample_excerpts(
    labelled_docs: DataFrame,
    docs_per_language: int,
    excerpt_chars: int,
    max_languages: int,
    seed: int,
) -> DataFrame:
    valid_docs = labelled_docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
    )
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = 1 + floor(random_fraction(seed + 1, "text") * (max_offset + 1)).cast("int")
    # Pre-filter to about twice the sample size to bound the rows in each window partition.
    return (
        valid_docs.join(broadcast(lang_counts), "lang")
        .withColumn("draw", random_fraction(seed, "text"))
        .filter(
            (col("draw") * col("count") < 2 * docs_per_language)
            & col("text").rlike(LETTER)
        )
        .select(
            "lang", "draw", substring("text", start, excerpt_chars).alias("excerpt")
        )
        .distinct()
        .withColumn(
            "nth", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("nth") <= docs_per_language)
        .select("lang", "excerpt")
    )
