import hashlib
import re
from collections import Counter, defaultdict

from cartcast.llm import queries, queries_sql
from cartcast.llm.exact_dedup import duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    row_counts,
    make_documents,
    null_last,
    random_text,
)
from tests.support import session_settings

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids, key=null_last),
            len(ids),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=null_last))
    )


def test_handles_edge_case_rows(odd_documents):
    assert row_counts(
        duplicate_groups(odd_documents), *RESULT_COLUMNS
    ) == reference_exact_dedup(EDGE_CASE_ROWS)


def test_handles_empty_input(no_documents):
    assert duplicate_groups(no_documents).collect() == []


def test_merges_groups_split_across_partitions(spark):
    prefix = random_text(30, seed=1)
    texts = [prefix] * 200 + ["x  y", "x\ny"] * 40 + [" x y", "x y ", "X y"]
    texts += [f"{prefix} {n // 2}" for n in range(100)]
    rows = [(doc_id * 7919 % 1009, text) for doc_id, text in enumerate(texts)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert row_counts(
            duplicate_groups(make_documents(spark, rows)), *RESULT_COLUMNS
        ) == reference_exact_dedup(rows)


def test_report_matches_sql(spark, medium_corpus):
    report = queries.exact_duplicate_report(spark, medium_corpus)
    assert_matches_sql(report, medium_corpus, queries_sql.EXACT_DUPLICATES)
