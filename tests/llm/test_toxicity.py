import numpy as np
import pyarrow.parquet as pq
import pytest

from cartcast.llm import queries
from cartcast.llm.toxicity import (
    THRESHOLD,
    TrainingSettings,
    fit_non_negative_pu,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    collect_by_doc_id,
    make_documents_from_texts,
    random_text,
)

# Fictional insults used as test data.
INSULTS = ["grobnik", "grobniks", "Schmörgel"]


def text_of(doc_id):
    return random_text(40, doc_id) + (
        f" {INSULTS[doc_id % 3]}! {INSULTS[doc_id % 2]}" if doc_id % 5 == 0 else ""
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with only a quarter of the toxic documents labelled positive; the rest are unlabelled."""
    corpus = make_documents_from_texts(spark, map(text_of, range(1000)))
    return train_toxicity_model(
        corpus, corpus.filter("doc_id % 5 = 0 AND doc_id < 250"), prior=0.2
    )


def test_classifies_unseen_documents_without_negative_labels(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(
            make_documents_from_texts(spark, map(text_of, range(1000, 1100))), model
        ),
        "score",
    )
    assert {doc_id for doc_id, score in scores.items() if score >= THRESHOLD} == set(
        range(0, 100, 5)
    )


def test_bagging_is_independent_of_partitioning_and_handles_duplicate_rows(spark):
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(1000)] + [
        (None, text_of(1))
    ] * 500
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    positives_df = corpus.filter("doc_id % 5 = 0 AND doc_id < 250")
    settings = TrainingSettings(bag_rows=400)
    model, other_model = (
        train_toxicity_model(corpus.repartition(n), positives_df, 200 / 1500, settings)
        for n in (1, 3)
    )
    assert model.bias == other_model.bias and np.array_equal(
        model.weights, other_model.weights
    )
    scores = collect_by_doc_id(
        score_toxicity(
            make_documents_from_texts(spark, map(text_of, range(1000, 1100))), model
        ),
        "score",
    )
    assert {doc_id for doc_id, score in scores.items() if score >= THRESHOLD} == set(
        range(0, 100, 5)
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = random_text(20_000, seed=1)
    scores = collect_by_doc_id(
        score_toxicity(
            make_documents_from_texts(
                spark, [clean_text, clean_text + " GROBNIK," * 400]
            ),
            model,
        ),
        "score",
    )
    assert scores[0] < THRESHOLD <= scores[1]


def test_scoring_handles_edge_case_rows(odd_documents, model):
    scored_df = score_toxicity(odd_documents, model)
    assert_preserves_columns(scored_df, replaced=["score"])
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < THRESHOLD for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1


def test_model_trained_on_empty_input_scores_zero(odd_documents, no_documents):
    model = train_toxicity_model(no_documents, no_documents, prior=0.1)
    assert set(
        collect_by_doc_id(score_toxicity(odd_documents, model), "score").values()
    ) == {0}
    assert score_toxicity(no_documents, model).collect() == []


def test_training_handles_edge_case_rows(odd_documents):
    model = train_toxicity_model(
        odd_documents, odd_documents.filter("source = 'b' OR text IS NULL"), prior=0.3
    )
    assert all(
        0 <= row.score <= 1 for row in score_toxicity(odd_documents, model).collect()
    )


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    is_toxic = np.arange(60) < 20
    parameters = fit_non_negative_pu(
        np.eye(60), is_toxic, ~is_toxic, 0.5, TrainingSettings()
    )
    scores = 1 / (1 + np.exp(-parameters[:-1] - parameters[-1]))
    assert scores[~is_toxic].mean() - 0.5 * scores[is_toxic].mean() > -0.05


def test_held_out_precision_and_recall(spark, test_data):
    corpus_dir = test_data / "sf0.1"
    labels = pq.read_table(corpus_dir / "labels.parquet").to_pydict()
    report = {
        row.doc_id: row for row in queries.toxicity_report(spark, corpus_dir).collect()
    }
    labelled_rows = zip(labels["toxic"], map(report.get, labels["doc_id"]))
    pairs = [(label, row.predicted) for label, row in labelled_rows if row.held_out]
    true_positives = pairs.count((1, 1))
    assert len(report) == pq.read_metadata(corpus_dir / "documents.parquet").num_rows
    assert (
        true_positives / (true_positives + pairs.count((0, 1))) > 0.95
        and true_positives / (true_positives + pairs.count((1, 0))) > 0.9
    )
