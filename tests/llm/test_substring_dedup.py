import random
from collections import Counter

import pytest

from cartcast.llm import queries, queries_sql
from cartcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    row_counts,
    collect_by_doc_id,
    make_documents,
    make_documents_from_texts,
    get_physical_plan,
    random_text,
)

RESULT_COLUMNS = ["doc_id", "text", "n_words", "n_removed"]


def reference_substring_dedup(rows, ngram_size):
    documents = [(doc_id, (text or "").encode().split()) for doc_id, text, *_ in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(doc for doc in documents if doc[0] is not None):
        for start in range(len(words) - ngram_size + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), doc_id
            )
    results = Counter()
    for doc_id, words in documents:
        removed_positions = set()
        for start in range(len(words) - ngram_size + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + ngram_size])] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        deduplicated = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id, deduplicated.decode(), len(words), len(removed_positions)] += 1
    return results


def test_handles_edge_case_rows(odd_documents):
    assert row_counts(
        remove_repeated_passages(odd_documents), *RESULT_COLUMNS
    ) == reference_substring_dedup(EDGE_CASE_ROWS, 50)


def test_handles_empty_input(no_documents):
    assert remove_repeated_passages(no_documents).collect() == []


def test_removes_only_cross_document_repeats_of_at_least_50_words(spark):
    shared_words = random_text(60, seed=1).split()
    unshared_text = random_text(55, seed=2)
    texts = [
        " ".join(shared_words),
        "a b " + "\n".join(shared_words[5:55]) + " c",
        " ".join(shared_words[:49]) + " d",
        f"{unshared_text} {unshared_text}",
    ]
    spans = collect_by_doc_id(
        remove_repeated_passages(make_documents_from_texts(spark, texts)),
        "removed_spans",
    )
    assert spans == {0: [], 1: [(2, 52)], 2: [], 3: []}


@pytest.mark.parametrize(("anchor_words", "max_partners"), [(3, 8), (7, 1), (7, 1000)])
def test_handles_overlapping_repeats_with_frequent_and_rare_anchors(
    spark, anchor_words, max_partners
):
    rng = random.Random(anchor_words)
    shared_words = random_text(30, seed=3).split()

    def make_segment():
        start = rng.randrange(20)
        choices = (
            rng.choices("xyz", k=rng.randrange(25)),
            shared_words[start : start + rng.randrange(20)],
        )
        return rng.choice([*choices, ["x", "y"] * rng.randrange(9)])

    rows = [
        (
            rng.randrange(400),
            " ".join(make_segment() + make_segment() + make_segment() + make_segment()),
        )
        for _ in range(200)
    ]
    result = remove_repeated_passages(
        make_documents(spark, rows + rows[:20]), 12, anchor_words, max_partners
    )
    assert row_counts(result, *RESULT_COLUMNS) == reference_substring_dedup(
        rows + rows[:20], 12
    )


def test_report_matches_sql_and_scans_documents_once(spark, small_corpus):
    report = queries.repeated_passage_report(spark, small_corpus)
    assert_matches_sql(report, small_corpus, queries_sql.REPEATED_PASSAGES)
    assert (
        get_physical_plan(report)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet [doc_id")
        == 1
    )
