"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, regardless of column names. Every stage treats null text as an empty string and
returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.llm import bpe, curriculum, exact_dedup, simhash, toxicity
from cartcast.llm.corpus import read_corpus_table
from cartcast.llm.execution import stored
from cartcast.llm.queries import default_tokenizer_path, standard_plan


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the documents and labels in ``sf_dir``. Rows are scored on text only."""
    documents, labels = (
        read_corpus_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.train_from_labels(documents, labels))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, including identical rows, keeping the row with the smallest ID (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, including identical rows, keeping the row with the smallest ID (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the curriculum, sorted by position so the output files are in training order.

    A null source forms its own group, duplicate rows count as separate documents, and texts with no words are dropped.
    """
    return curriculum.training_order(standard_plan(curriculum.Curriculum(docs))).select(
        "document.*"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, returning ``doc_id``, ``source``, ``n_tokens`` and ``token_ids``.

    ``sequence_no`` is the row's index in the training order, derived from the file order of ``docs``.
    """
    encoded = bpe.encode_texts(
        curriculum.with_sequence_numbers(docs), default_tokenizer_path()
    )
    return encoded.select("doc_id", "source", "n_tokens", "token_ids", "sequence_no")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
