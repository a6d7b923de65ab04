from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cartcast.llm.curriculum import Curriculum, training_order
from cartcast.llm.execution import stored
from cartcast.llm.queries import default_tokenizer_path, standard_plan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    row_counts,
    collect_by_doc_id,
    random_text,
)
from tests.llm.test_bpe import pack_token_ids
from tests.llm.test_simhash import close_groups, simhash
from tests.support import session_settings

STAGES = dict(corpus_pipeline.STAGES)
ALL_ROWS = Counter(row[:2] for row in EDGE_CASE_ROWS)

EXACT_DUPLICATES = [
    (2, ""),
    (None, None),
    (4, "One  small\ttext"),
    (5, "One small\ntext"),
    (None, random_text(80, seed=1)),
]
DROPPED_BY_STAGE = {
    "toxicity": [],
    "exact_dedup": EXACT_DUPLICATES,
    "simhash_near_dedup": [
        *EXACT_DUPLICATES,
        (3, " \t\n\x0b\x0c\r"),
        (2**63 - 1, LONG_TEXT),
    ],
}


@pytest.mark.parametrize("name", DROPPED_BY_STAGE)
def test_filter_stage_drops_only_expected_edge_case_rows(
    spark, odd_documents, small_corpus, name
):
    filtered_df = STAGES[name](spark, odd_documents, small_corpus)
    assert_preserves_columns(filtered_df)
    assert row_counts(filtered_df, "doc_id", "text") == ALL_ROWS - Counter(
        DROPPED_BY_STAGE[name]
    )


def test_mixing_and_encoding_handle_edge_case_rows(spark, odd_documents, small_corpus):
    mixed_df = STAGES["mixing"](spark, odd_documents, small_corpus)
    assert_preserves_columns(mixed_df)
    assert all(
        0 < count <= 3 * ALL_ROWS[row] and row[1].split()
        for row, count in row_counts(mixed_df, "doc_id", "text").items()
    )
    assert len(STAGES["bpe"](spark, odd_documents, small_corpus).collect()) == len(
        EDGE_CASE_ROWS
    )


def test_encoding_preserves_curriculum_order(spark, small_corpus):
    documents = spark.read.parquet(str(small_corpus / "documents.parquet"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = stored(STAGES["mixing"](spark, documents, small_corpus))
    expected_order = training_order(standard_plan(Curriculum(documents))).collect()
    encoded_df = STAGES["bpe"](spark, mixed_df, small_corpus)
    assert len(mixed_df.inputFiles()) > 1
    assert row_counts(encoded_df, "sequence_no", "doc_id") == Counter(
        enumerate(row.document.doc_id for row in expected_order)
    )


@pytest.mark.parametrize("name", STAGES)
def test_handles_empty_input(spark, no_documents, small_corpus, name):
    assert STAGES[name](spark, no_documents, small_corpus).collect() == []


def test_end_to_end_run_encodes_non_toxic_deduplicated_documents(spark, medium_corpus):
    rows = corpus_pipeline.run(spark, str(medium_corpus)).collect()
    texts = collect_by_doc_id(
        spark.read.parquet(str(medium_corpus / "documents.parquet")), "text"
    )
    doc_counts = Counter(row.doc_id for row in rows)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert 1 < max(doc_counts.values()) <= 3 and len(doc_counts) > 0.4 * len(texts)
    assert all(
        row.token_ids == pack_token_ids(tokenizer.encode(texts[row.doc_id]).ids)
        for row in rows
    )

    groups = close_groups({simhash(texts[doc_id]) for doc_id in doc_counts})
    assert len(groups) == len(doc_counts) and all(
        len(group) == 1 for group in groups.values()
    )
    labels = pq.read_table(medium_corpus / "labels.parquet").to_pylist()
    is_toxic = [label["toxic"] for label in labels if label["doc_id"] in doc_counts]
    assert sum(is_toxic) < 0.03 * len(is_toxic)
