from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartcast.llm import queries
from cartcast.llm.curriculum import Curriculum, training_order, with_sequence_numbers
from cartcast.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    row_counts,
    make_documents,
)
from tests.support import session_settings


def make_schedules(spark, *entries):
    rows = [{"source": source, "weights": weights} for source, weights in entries]
    return create_local_df(spark, "source string, weights array<double>", rows)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_standard_mix(rows):
    """Assert that ``rows``, one (source, plan row) pair per document, meet the standard mixture targets."""
    by_source = defaultdict(list)
    for source, row in rows:
        by_source[source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert all(
            row.taken == row["size"] * len(row.positions) and len(row.positions) <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


@pytest.fixture(scope="module")
def even_sources(spark):
    return make_documents(
        spark, [(doc_id, "ten words " * 5, "abc"[doc_id % 3]) for doc_id in range(900)]
    )


def test_plan_handles_edge_case_rows(odd_documents):
    plan = queries.standard_plan(Curriculum(odd_documents)).collect()
    expected_sizes = Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.document.doc_id, row["size"]) for row in plan) == expected_sizes
    assert_standard_mix((row.document.source, row) for row in plan)


def test_empty_input_returns_no_rows(no_documents):
    assert queries.standard_plan(Curriculum(no_documents)).collect() == []


def test_mixture_report_meets_targets_regardless_of_partitioning(spark, medium_corpus):
    report = queries.mixture_report(spark, medium_corpus).collect()
    documents = pq.read_table(medium_corpus / "documents.parquet").to_pydict()
    source_by_doc_id = dict(zip(documents["doc_id"], documents["source"]))
    assert sorted(row.doc_id for row in report) == sorted(source_by_doc_id)
    assert_standard_mix((source_by_doc_id[row.doc_id], row) for row in report)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert queries.mixture_report(spark, medium_corpus).collect() == report


def test_training_order_follows_cumulative_schedule_weights(spark, even_sources):
    weights = {"a": [4, 0], "b": [0, 0, 6, 1]}
    plan = Curriculum(even_sources).plan(make_schedules(spark, *weights.items()))
    order = training_order(plan).select("position", "document.source").collect()
    assert [position for position, _ in order] == sorted(
        position for position, _ in order
    )
    assert {source for _, source in order} == set(weights)
    progress = (np.arange(10_000) + 0.5) / 10_000
    cumulative_weights = {
        source: np.interp(progress, np.linspace(0, 1, len(knots)), knots).cumsum()
        for source, knots in weights.items()
    }
    n_copies_per_unit = 900 / sum(curve[-1] for curve in cumulative_weights.values())
    for source, curve in cumulative_weights.items():
        cumulative_counts = np.searchsorted(
            [position for position, name in order if name == source], progress
        )
        assert np.abs(cumulative_counts - curve * n_copies_per_unit).max() < 1


@pytest.mark.parametrize("entries", [[("a", [1, -1])], [("a", [1]), ("a", [2])]])
def test_rejects_invalid_schedule(spark, even_sources, entries):
    with pytest.raises(Exception, match="one schedule"):
        Curriculum(even_sources).plan(make_schedules(spark, *entries))


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_sequence_numbers_follow_sort_order_regardless_of_file_read_order(
    spark, tmp_path, broadcast_limit
):
    """Later files are larger, so Spark reads them first, and each file spans several input splits."""
    df = spark.range(3000, numPartitions=4).selectExpr(
        "id", "repeat(sha2(string(id), 256), int(id / 500)) AS text"
    )
    path = str(tmp_path / "sorted")
    df.write.options(maxRecordsPerFile=500, compression="none").option(
        "parquet.block.size", 4096
    ).parquet(path)
    settings = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.cartcast.broadcastLimitBytes": broadcast_limit,
    }
    with session_settings(spark, settings):
        numbered_df = with_sequence_numbers(spark.read.parquet(path))
        assert row_counts(numbered_df, "id", "sequence_no") == Counter(
            enumerate(range(3000))
        )


def test_edge_case_rows_are_numbered_in_input_order(odd_documents, no_documents):
    numbered_df = with_sequence_numbers(
        odd_documents.selectExpr("*", "'earlier' AS sequence_no")
    )
    assert_preserves_columns(numbered_df.drop("sequence_no"))
    assert row_counts(numbered_df, "sequence_no", "doc_id") == Counter(
        enumerate(row[0] for row in EDGE_CASE_ROWS)
    )
    assert with_sequence_numbers(no_documents).collect() == []


def test_preserves_user_column_named_metadata(spark):
    numbered_df = with_sequence_numbers(spark.range(3).selectExpr("id AS _metadata"))
    assert row_counts(numbered_df, "_metadata", "sequence_no") == Counter(
        enumerate(range(3))
    )
