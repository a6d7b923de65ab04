"""Toxicity scoring with positive-unlabelled (PU) learning from confirmed toxic documents and unlabelled text.

Moderators label toxic documents but rarely clean ones. Unlabelled text is used as the negative class, and the
non-negative risk estimator (Kiryo et al., 2017) corrects for the fraction of toxic documents it contains.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from cartcast.llm.arrays import SpanHashes, code_points, offsets, find_true_runs
from cartcast.llm.corpus import bounded_sample, text_or_empty, utf8_texts
from cartcast.llm.execution import batch_udf, map_batches, stored

THRESHOLD = 0.7

# Each word yields one term per prefix length plus one for the full word, so that inflected forms share terms.
_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Term frequencies are measured per this many words, with half as many added to each text's length for smoothing.
_PASSAGE_WORDS = 200

_FILTER_SLOTS = 2**18

# One entry of a sparse feature vector.
_ENTRY = np.dtype([("column", "<i4"), ("value", "<f4")])


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifiers.

    Attributes:
        max_toxic_rows: Maximum number of confirmed toxic documents to sample. No other data is sampled.
        bag_rows: Approximate number of unlabelled documents per classifier; a larger corpus trains more classifiers.
        max_terms: Maximum vocabulary size.
        min_evidence: Minimum log-likelihood ratio in favour of the toxic sample for a term to be selected.
        penalty: Strength of both the L1 and L2 regularisation of the weights.
    """

    max_toxic_rows: int = 4_000
    bag_rows: int = 12_000
    max_terms: int = 512
    min_evidence: float = 6.0
    n_steps: int = 300
    learning_rate: float = 0.2
    penalty: float = 1e-5
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier whose vocabulary is a sorted array of 64-bit term hashes."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def toxicity(self, texts: pa.Array) -> pa.Array:
        row, column, value = _extract_features(texts, self.terms)
        return pa.array(
            _sigmoid(
                self.bias + np.bincount(row, value * self.weights[column], len(texts))
            )
        )


def train_toxicity_model(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train with documents whose ``doc_id`` is in ``toxic_ids`` as positives and all ``documents`` as unlabelled data.

    ``prior`` is the fraction of toxic documents in the corpus. Terms are selected using counts over the whole corpus.
    All documents are then split into random bags, a classifier is fitted on each bag, and the weights are averaged.

    Toxic ids are deduplicated, and null ones are ignored. Every row counts as unlabelled data, with null text treated
    as empty. If there are no toxic examples or no discriminative terms, the model scores every text as zero.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    corpus = documents.select("doc_id", text_or_empty().alias("text"))
    toxic_docs = _toxic_sample(corpus, toxic_ids, settings)
    n_documents = corpus.count()
    terms = _select_discriminative_terms(toxic_docs, corpus, n_documents, settings)
    if len(terms) == 0:
        return ToxicityModel(terms, np.zeros(0), -np.inf)

    features = _sparse_features(documents.sparkSession, terms).alias("features")
    toxic_features = sorted(
        row.features for row in toxic_docs.select(features).collect()
    )

    def fit_classifier(bag: pa.Table) -> pa.Table:
        bag = bag.sort_by("features")
        matrix = _dense_matrix(toxic_features + bag["features"].to_pylist(), len(terms))
        unlabelled_counts = np.append(np.zeros(len(toxic_features)), bag["count"])
        coefficients = fit_non_negative_pu(
            matrix, unlabelled_counts == 0, unlabelled_counts, prior, settings
        )
        return pa.table({"number": np.arange(len(coefficients)), "value": coefficients})

    # Duplicate rows hash to the same bag, so they are shuffled as one row with a count.
    bag_id = pmod(
        xxhash64(lit(settings.seed), "doc_id", "text"),
        lit(ceil(n_documents / settings.bag_rows)),
    )
    bags = (
        corpus.select(bag_id.alias("bag_no"), features)
        .groupBy("bag_no", "features")
        .count()
    )
    bag_parameters = bags.groupBy("bag_no").applyInArrow(
        fit_classifier, "number long, value double"
    )
    # Average as decimals so that the result does not depend on summation order.
    means = bag_parameters.groupBy("number").agg(
        avg(col("value").cast("decimal(20, 12)")).cast("double")
    )
    parameters = np.array([mean for _, mean in sorted(means.collect())])
    return ToxicityModel(terms, parameters[:-1], parameters[-1])


def train_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train from ``labels`` (``doc_id``, ``toxic``). Label 1 marks a positive; 0s are only used to estimate the prior."""
    is_toxic = col("toxic").cast("int") == 1
    ((prior,),) = labels.agg(coalesce(avg(is_toxic.cast("int")), lit(0.0))).collect()
    return train_toxicity_model(documents, labels.filter(is_toxic), prior, settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on the row's full text.

    Null text is scored as empty text. All rows and columns are preserved; an existing ``score`` is overwritten.
    """
    score_udf = batch_udf(documents.sparkSession, model.toxicity, "double")
    return documents.withColumn("score", score_udf(text_or_empty()))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    score_udf = batch_udf(documents.sparkSession, model.toxicity, "double")
    return documents.filter(score_udf(text_or_empty()) < threshold)


def fit_non_negative_pu(
    matrix: np.ndarray,
    toxic_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
    settings: TrainingSettings,
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss and return the weights followed by the bias.

    ``toxic_counts`` and ``unlabelled_counts`` give the number of documents of each kind that a row represents.

    The negative-class risk is estimated as the risk on unlabelled rows minus ``prior`` times that on toxic rows. The
    true risk cannot be below zero, so a negative estimate indicates overfitting and triggers a gradient ascent step.
    Weights are constrained to be non-negative, so that added words cannot cancel out a toxic one.
    """
    row, column = np.nonzero(matrix)
    value = matrix[row, column]
    pos_weight = prior * toxic_counts / max(toxic_counts.sum(), 1)
    neg_weight = unlabelled_counts / max(unlabelled_counts.sum(), 1) - pos_weight
    parameters, first_moment, second_moment = np.zeros((3, matrix.shape[1] + 1))
    for step in range(1, settings.n_steps + 1):
        weights, bias = parameters[:-1], parameters[-1]
        score = _sigmoid(bias + np.bincount(row, value * weights[column], len(matrix)))
        neg_risk = np.sum(neg_weight * score)
        logit_grad = (
            score
            * (1 - score)
            * (neg_weight - pos_weight if neg_risk >= 0 else -neg_weight)
        )
        weight_grad = np.bincount(
            column, value * logit_grad[row], len(weights)
        ) + settings.penalty * (1 + weights)
        gradient = np.append(weight_grad, logit_grad.sum())
        # Adam update with the standard decay rates.
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters = parameters - settings.learning_rate * update
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _toxic_sample(
    corpus: DataFrame, toxic_ids: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Sample up to ``max_toxic_rows`` confirmed toxic ids and return one text per id."""
    confirmed_ids = (
        toxic_ids.select("doc_id")
        .distinct()
        .join(corpus.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_ids = bounded_sample(confirmed_ids, settings.max_toxic_rows, settings.seed)
    return stored(
        corpus.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )


def _select_discriminative_terms(
    toxic: DataFrame, corpus: DataFrame, n_documents: int, settings: TrainingSettings
) -> np.ndarray:
    """Select the terms whose occurrence or recurrence is most overrepresented in toxic texts relative to the corpus.

    Recurrence within a passage is much rarer than occurrence and less likely to be chance, so its score is doubled.
    """

    def count_doc_frequencies(texts: DataFrame, is_toxic: bool) -> DataFrame:
        term_counts = map_batches(
            texts.select("text"), _count_terms, "term long, occurs long, recurs long"
        )
        return term_counts.withColumn("toxic", lit(is_toxic))

    def log_likelihood_ratio(count_col: str) -> Column:
        toxic_rate = (F.sum(when(col("toxic"), col(count_col)).otherwise(0)) + 1e-6) / (
            n_toxic + 2e-6
        )
        base_rate = (F.sum(when(col("toxic"), 0).otherwise(col(count_col))) + 0.5) / (
            n_documents + 1
        )
        kl_divergence = toxic_rate * ln(toxic_rate / base_rate) + (1 - toxic_rate) * ln(
            (1 - toxic_rate) / (1 - base_rate)
        )
        return when(toxic_rate > base_rate, n_toxic * kl_divergence)

    n_toxic = toxic.count()
    per_term = (
        count_doc_frequencies(toxic, True)
        .unionByName(count_doc_frequencies(corpus, False))
        .groupBy("term")
    )
    scored_terms = per_term.agg(
        greatest(
            log_likelihood_ratio("occurs"), 2 * log_likelihood_ratio("recurs")
        ).alias("evidence")
    )
    ranked_terms = scored_terms.filter(
        col("evidence") >= settings.min_evidence
    ).orderBy(desc("evidence"), "term")
    return np.array(
        sorted(term for term, _ in ranked_terms.take(settings.max_terms)), np.int64
    )


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each term in a batch, count the texts in which it occurs and those in which it recurs."""
    rows, term_hashes, n_words = _extract_terms(batch["text"])
    terms, columns = np.unique(term_hashes, return_inverse=True)
    row, column, count = _count_cells(rows, columns, len(terms))
    is_recurring = (count > 1) & (_term_rate(count, n_words[row]) >= 1)
    doc_counts = [
        np.bincount(term_idx, minlength=len(terms))
        for term_idx in (column, column[is_recurring])
    ]
    return pa.record_batch([terms, *doc_counts], ["term", "occurs", "recurs"])


def _sparse_features(spark: SparkSession, terms: np.ndarray) -> Column:
    """Return a column with each text's sparse vector from ``_extract_features``, packed as bytes."""

    def vectorise_texts(texts: pa.Array) -> pa.Array:
        row, column, value = _extract_features(texts, terms)
        packed = np.rec.fromarrays([column, value], dtype=_ENTRY).tobytes()
        byte_offsets = offsets(np.bincount(row, minlength=len(texts))) * _ENTRY.itemsize
        return pa.array(
            [packed[start:end] for start, end in pairwise(byte_offsets)], pa.binary()
        )

    return batch_udf(spark, vectorise_texts, "binary")("text")


def _dense_matrix(sparse_rows: list[bytes], n_columns: int) -> np.ndarray:
    entries = np.frombuffer(b"".join(sparse_rows), _ENTRY)
    rows = np.repeat(
        np.arange(len(sparse_rows)),
        [len(row) // _ENTRY.itemsize for row in sparse_rows],
    )
    matrix = np.zeros((len(sparse_rows), n_columns), np.float32)
    matrix[rows, entries["column"]] = entries["value"]
    return matrix


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the square roots of the normalised term frequencies as a sparse COO matrix (row, column, value)."""
    rows, term_hashes, n_words = _extract_terms(texts)
    vocab_filter = np.zeros(_FILTER_SLOTS, bool)
    vocab_filter[terms & (_FILTER_SLOTS - 1)] = True
    hits = np.flatnonzero(vocab_filter[term_hashes & (_FILTER_SLOTS - 1)])
    hits = hits[np.isin(term_hashes[hits], terms)]
    row, column, count = _count_cells(
        rows[hits], np.searchsorted(terms, term_hashes[hits]), len(terms)
    )
    return row, column, np.sqrt(_term_rate(count, n_words[row]))


def _term_rate(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return count / (n_words / _PASSAGE_WORDS + 0.5)


def _count_cells(
    rows: np.ndarray, columns: np.ndarray, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and count of each distinct cell."""
    cells, counts = np.unique(rows * n_columns + columns, return_counts=True)
    return *np.divmod(cells, n_columns), counts


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term in a batch, and the word count of each text."""
    lowercased = [text.decode(errors="replace").lower() for text in utf8_texts(texts)]
    characters = code_points(" ".join([*lowercased, ""]))
    is_word_char = _word_char_mask()[characters]
    starts, ends = find_true_runs(is_word_char)
    n_words = np.diff(
        np.searchsorted(starts, offsets([len(text) + 1 for text in lowercased]))
    )
    rows = np.repeat(np.arange(len(lowercased)), n_words)
    hashes = SpanHashes(np.where(is_word_char, characters, ord(" ")))
    # Include the trailing space to distinguish a full word from an identical prefix.
    term_groups = [(rows, hashes.of(starts, ends + 1))]
    for length in _STEM_LENGTHS:
        long_enough = ends - starts >= length
        rows = rows[long_enough]
        starts = starts[long_enough]
        ends = ends[long_enough]
        term_groups.append((rows, hashes.of(starts, starts + length)))
    rows, terms = map(np.concatenate, zip(*term_groups))
    return rows, terms.view(np.int64), n_words


@cache
def _word_char_mask() -> np.ndarray:
    """Return a boolean lookup table of the code points that are Unicode letters, marks or numbers."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
