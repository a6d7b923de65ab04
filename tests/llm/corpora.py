"""Small synthetic corpora and assertion helpers for testing the corpus operators."""

import random
from collections import Counter
from string import ascii_lowercase

import duckdb
from pyspark.sql.functions import lit

from cartcast.runtime import create_local_df

COLUMNS = ["doc_id", "text", "source"]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key row document size draw bucket position score fingerprint text_hash salt root kept content digest count "
    "token_ids n_tokens decoded findings licence pseudonyms odd.name"
).split()


def random_text(n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


LONG_TEXT = random_text(60_000, seed=0)

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", None),
    (4, "One  small\ttext", "b"),
    (4, "One  small\ttext", "b"),
    (5, "One small\ntext", "b"),
    (6, random_text(80, seed=1), "a"),
    (6, random_text(80, seed=2), None),
    (None, random_text(80, seed=1), "c"),
    (None, random_text(70, seed=3), "c"),
    (None, None, None),
    (-(2**63), "ÄÖ ß Σ İ 東京 😀 no break \x00 \x1c", "é"),
    (2**63 - 1, LONG_TEXT, "a"),
    (7, LONG_TEXT + " end", "c"),
]


def make_documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return create_local_df(
        spark,
        "doc_id long, text string, source string",
        [dict(zip(COLUMNS, row)) for row in rows],
    )


def make_documents_from_texts(spark, texts):
    return make_documents(spark, list(enumerate(texts)))


def with_conflicting_columns(spark, rows):
    return make_documents(spark, rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def row_counts(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_by_doc_id(df, column):
    return dict(df.select("doc_id", column).collect())


def assert_preserves_columns(result_df, replaced=()):
    """Assert that all conflicting columns are present and, except for those in ``replaced``, unchanged."""
    assert result_df.columns == COLUMNS + CONFLICTING_COLUMNS
    unchanged_columns = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert set(row_counts(result_df, *(f"`{name}`" for name in unchanged_columns))) == {
        tuple(unchanged_columns)
    }


def assert_matches_sql(result_df, data_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.sql(query)
    assert result_df.columns == expected.columns
    assert row_counts(result_df) == Counter(expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def null_last(doc_id):
    return doc_id is None, doc_id or 0


def reference_components(nodes, edges):
    """Map each node to its connected component using naive set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
