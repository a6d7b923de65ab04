"""Helpers for inspecting job results and output files."""

import csv
import json
import math
from contextlib import contextmanager

import duckdb
import pytest

from cartcast import MAIN, VARIANT
from tests.shops import TABLE_SCHEMAS

# Presets with models small enough for the test datasets.
QUICK_MAIN = MAIN.with_trees(n_trees=10, min_leaf_rows=5)
QUICK_VARIANT = VARIANT.with_trees(n_trees=10, min_leaf_rows=5)


class Stopped(Exception):
    """Simulates the application being killed at a chosen point."""


def connect_database(data_dir):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
    return connection


def query(data_dir, sql):
    return connect_database(data_dir).sql(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same schema and rows as the DuckDB query, ignoring row order."""
    connection = connect_database(data_dir)
    expected = connection.sql(sql).order("ALL")
    actual = connection.from_arrow(df.toArrow()).order("ALL")
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    assert_rows(actual.fetchall(), expected.fetchall())


def assert_rows(actual, expected, tolerance=1e-9):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def collect_sorted(df, *columns):
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_csv_parts(directory):
    """Read each CSV part file in a directory as a list of rows, including the header."""
    return [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(directory.glob("*.csv"))
    ]


def read_submitted_pairs(output_dir):
    parts = read_csv_parts(output_dir / "submission")
    assert parts and all(part[0] == ["user_id", "item_id"] for part in parts)
    return sorted(
        (int(user_id), int(item_id)) for part in parts for user_id, item_id in part[1:]
    )


def load_report(output_dir):
    return json.loads((output_dir / "report.json").read_text())


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def reference_best_threshold(scored, grid):
    """Return the best threshold (in hundredths) and its F1 for (score, label) rows, by brute-force search."""
    f1_scores = {
        hundredths: confusion_metrics(scored, hundredths / 100)[2]
        for hundredths in grid
    }
    best = max(f1_scores, key=f1_scores.get)
    return (best, f1_scores[best]) if f1_scores[best] > 0 else (50, 0.0)


def confusion_metrics(scored, threshold):
    """Return true positives, false positives and F1 for (score, label) rows."""
    selected_labels = [label for score, label in scored if score >= threshold]
    tp = sum(selected_labels)
    n_positives = sum(label for _, label in scored)
    return (
        tp,
        len(selected_labels) - tp,
        2 * tp / (len(selected_labels) + n_positives) if tp else 0.0,
    )


def auc(scored):
    """Return ROC AUC for (score, label) rows: the fraction of positive-negative pairs ranked correctly."""
    positives = [score for score, label in scored if label]
    negatives = [score for score, label in scored if not label]
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant / (len(positives) * len(negatives))


@contextmanager
def session_settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(owner, method, when=lambda *args: True):
    """Inject a crash before any ``method`` call whose arguments satisfy ``when``, and expect the block to raise."""
    original = getattr(owner, method)

    def crashing_wrapper(*args, **kwargs):
        if when(*args):
            raise Stopped("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, crashing_wrapper)
        yield


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
