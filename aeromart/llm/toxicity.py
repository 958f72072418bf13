"""Toxicity scoring with k-nearest neighbours, using exact TF-IDF cosine similarity.

Toxicity usually comes from a few words, which topic terms would dominate in a full vocabulary.
Features are therefore limited to terms that a likelihood-ratio test associates with the toxic label
(Yang and Pedersen, "A Comparative Study on Feature Selection in Text Categorization", 1997).
Document frequencies come from the whole corpus. Votes are weighted by similarity and calibrated to
probabilities with Platt scaling, fitted on the labelled examples' leave-one-out votes.

A score depends only on the full text, so duplicate rows get the same score and ids are
unconstrained. Texts that share no term with any example, including null and empty texts, get the
same low baseline score and no evidence. Ties between neighbours are broken deterministically. With
no examples every score is 0.5, and an empty input gives an empty result. Other columns, regardless
of name, are ignored when scoring and preserved when filtering.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, count, lit, log
from pyspark.sql.pandas.types import from_arrow_type

from aeromart.llm.batches import lengths_to_offsets, to_list_array
from aeromart.llm.block_max import BlockMaxIndex
from aeromart.llm.rows import random_fraction
from aeromart.llm.terms import SparseVectors, count_terms, iter_text_slices
from aeromart.sources.scratch import materialize, materialize_and_measure

# Minimum ratio of a term's rate in toxic examples to its rate in clean examples.
MIN_TERM_LIFT = 20
# Approximate number of tested terms allowed to pass the significance test by chance.
EXPECTED_FALSE_POSITIVE_TERMS = 10
# Weight of the base rate prior, which keeps a few distant neighbours from dominating the vote.
PRIOR_WEIGHT = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted kNN model: vocabulary, IDF weights, example index and calibration parameters."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    example_labels: np.ndarray
    base_rate: float
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def votes(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return each row's smoothed fraction of toxic neighbours, weighted by squared cosine."""
        weights = cosines**2
        labels = np.zeros(cosines.shape)
        labels[cosines > 0] = self.example_labels[neighbour_indices[cosines > 0]]
        toxic_weight = (weights * labels).sum(axis=1) + PRIOR_WEIGHT * self.base_rate
        return toxic_weight / (weights.sum(axis=1) + PRIOR_WEIGHT)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score``, with its nearest neighbours as ``evidence``."""
        queries = tf_idf(count_terms(texts, self.vocabulary)[0], self.idf)
        neighbour_indices, cosines = self.index.nearest(queries, self.neighbours)
        scores = _sigmoid(
            self.slope * self.votes(neighbour_indices, cosines) + self.intercept
        )
        matched = neighbour_indices[cosines > 0]
        neighbours = pa.StructArray.from_arrays(
            [
                self.example_ids.take(matched),
                self.example_labels[matched],
                cosines[cosines > 0],
            ],
            ["doc_id", "toxic", "cosine"],
        )
        evidence = to_list_array(
            neighbours, lengths_to_offsets((cosines > 0).sum(axis=1))
        )
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    num_neighbours: int = 30,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` documents labelled 0 or 1.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are ignored. Examples are
    deduplicated by text, and conflicting labels resolve to toxic. The model keeps every
    discriminative term in the sample and scores each text from its ``num_neighbours`` neighbours.
    """
    examples = materialize(
        _sample_examples(docs, labels, max_examples, seed), "examples"
    )
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    num_toxic = class_sizes.get(1, 0)
    num_clean = class_sizes.get(0, 0)
    vocabulary = _select_discriminative_terms(examples, num_toxic, num_clean)
    idf = _compute_idf(docs, vocabulary)
    ids, example_labels, counts = _collect_example_term_counts(examples, vocabulary)
    vectors = tf_idf(counts, idf)
    index_order = _argsort_by_top_term(vectors)
    index = BlockMaxIndex(vectors.take(index_order), len(vocabulary))
    base_rate = (num_toxic + 1) / (num_toxic + num_clean + 2)
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        ids.take(index_order),
        example_labels[index_order],
        base_rate,
        num_neighbours,
    )
    votes = np.full(len(example_labels), base_rate)
    votes[index_order] = _leave_one_out_votes(model, vectors.take(index_order))
    slope, intercept = platt_scaling(votes, example_labels)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``evidence`` (neighbours, nearest first) for each row."""
    return docs.select("doc_id", _score_text(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns. Requires no shuffle."""
    return docs.where(_score_text(model)["score"] < threshold)


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalized TF-IDF vectors with sublinear term frequency (1 + log count)."""
    weights = (1 + np.log(counts.values)) * idf[counts.terms]
    rows = counts.owners()
    return counts._replace(
        values=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a damped Newton logistic fit to smoothed labels."""
    num_toxic = labels.sum()
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (len(labels) - num_toxic + 2)
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    params, step = np.zeros(2), np.ones(2)

    def loss(candidate: np.ndarray) -> float:
        logits = inputs @ candidate
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    while np.abs(step).max() > 1e-6:
        probs = _sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        while np.abs(step).max() > 1e-6 and loss(params + step) >= loss(params):
            step /= 2
        params += step
    return float(params[0]), float(params[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _score_text(model: ToxicityModel) -> Column:
    empty_result = model.assess(pa.array([], pa.string()))

    @arrow_udf(from_arrow_type(empty_result.type))
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [empty_result, *[model.assess(texts[s]) for s in iter_text_slices(texts)]]
        )

    return score_batch("text")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    valid_labels, num_labels = materialize_and_measure(
        valid_labels, "labels", count("*")
    )
    sample_key = random_fraction(seed, "doc_id")
    sampled_labels = (
        valid_labels.where(sample_key * num_labels < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )


def _term_frequencies(texts: DataFrame, vocabulary: pa.Array | None) -> DataFrame:
    """Count the documents containing each ``term``: all (``docs``) and toxic only (``toxic``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                counts, terms = count_terms(batch["text"][text_slice], vocabulary)
                is_toxic = batch["toxic"][text_slice].to_numpy()[counts.owners()] == 1
                doc_counts = np.bincount(counts.terms, minlength=len(terms))
                toxic_counts = np.bincount(counts.terms[is_toxic], minlength=len(terms))
                yield pa.record_batch(
                    {"term": terms, "docs": doc_counts, "toxic": toxic_counts}
                )

    partial_counts = texts.select("text", "toxic").mapInArrow(
        count_partition, "term string, docs long, toxic long"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
    )


def _select_discriminative_terms(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> pa.Array:
    """Select terms with high toxic lift that are significant after multiple-testing correction."""
    if not num_toxic or not num_clean:
        return pa.array([], pa.string())
    candidates = _term_frequencies(examples, None).where(col("toxic") > 0)
    candidates, num_tested = materialize_and_measure(candidates, "terms", count("*"))
    toxic_freq = col("toxic")
    clean_freq = col("docs") - col("toxic")

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            coalesce(n * log(n / trials), lit(0.0))
            for n in (successes, trials - successes)
        )

    log_likelihood_ratio = (
        log_likelihood(toxic_freq, num_toxic)
        + log_likelihood(clean_freq, num_clean)
        - log_likelihood(col("docs"), num_toxic + num_clean)
    )
    has_min_lift = toxic_freq / num_toxic >= MIN_TERM_LIFT * clean_freq / num_clean
    is_significant = log_likelihood_ratio >= math.log(
        1 + num_tested / EXPECTED_FALSE_POSITIVE_TERMS
    )
    selected = candidates.where(has_min_lift & is_significant).orderBy(
        log_likelihood_ratio.desc(), "term"
    )
    return pa.array(
        [row.term for row in selected.select("term").collect()], pa.string()
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    unlabelled = docs.select("text", lit(0).alias("toxic"))
    doc_counts = dict(
        _term_frequencies(unlabelled, vocabulary).select("term", "docs").collect()
    )
    frequencies = np.array([doc_counts.get(term, 0) for term in vocabulary.to_pylist()])
    return 1 + np.log((1 + docs.count()) / (1 + frequencies))


def _collect_example_term_counts(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[pa.Array, np.ndarray, SparseVectors]:
    """Collect the examples' ids, labels and term counts to the driver, sorted by id."""

    @arrow_udf("array<struct<term long, times long>>")
    def count_batch_terms(texts: pa.Array) -> pa.Array:
        chunks = []
        for text_slice in iter_text_slices(texts):
            counts, _ = count_terms(texts[text_slice], vocabulary)
            pairs = pa.StructArray.from_arrays(
                [counts.terms, counts.values], ["term", "times"]
            )
            chunks.append(to_list_array(pairs, counts.bounds))
        return pa.concat_arrays(chunks)

    table = (
        examples.select("doc_id", "toxic", count_batch_terms("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids, labels, term_lists = [column.combine_chunks() for column in table.columns]
    terms, term_counts = [field.to_numpy() for field in term_lists.flatten().flatten()]
    offsets = lengths_to_offsets(term_lists.value_lengths().to_numpy())
    return ids, labels.to_numpy(), SparseVectors(offsets, terms, term_counts)


def _argsort_by_top_term(vectors: SparseVectors) -> np.ndarray:
    """Return non-empty vector indices sorted by top term, so similar vectors share a block."""
    non_empty = np.flatnonzero(np.diff(vectors.bounds))
    top_entries = np.lexsort((-vectors.values, vectors.owners()))[
        vectors.bounds[non_empty]
    ]
    return non_empty[np.argsort(vectors.terms[top_entries], kind="stable")]


def _leave_one_out_votes(
    model: ToxicityModel, indexed_vectors: SparseVectors
) -> np.ndarray:
    neighbour_indices, cosines = model.index.nearest(
        indexed_vectors, model.neighbours + 1
    )
    is_not_self = neighbour_indices != np.arange(len(neighbour_indices))[:, None]
    in_top_k = is_not_self & (is_not_self.cumsum(axis=1) <= model.neighbours)
    return model.votes(neighbour_indices, cosines * in_top_k)
