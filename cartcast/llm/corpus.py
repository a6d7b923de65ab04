"""Shared helpers for corpus operators: table loading, the word pattern, row keys, filtering and sampling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from cartcast.llm.execution import stored
from cartcast.operators.lookup import broadcast_if_small
from cartcast.sources.locations import PathName
from cartcast.sources.tables import table_path

# Words are delimited by ASCII whitespace, matching ``bytes.split()`` exactly.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Field names of the ``row_key`` struct.
ROW_KEY = ["doc_id", "text_hash"]


def read_corpus_table(spark: SparkSession, data_dir: PathName, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """Return a batch's texts as raw bytes, replacing nulls with empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def row_key() -> Column:
    """Build a compact document key from the id and a text hash, which disambiguates duplicate or null ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select the ``row_key`` columns and ``text``, replacing null text with an empty string."""
    key = row_key()
    return documents_df.select(
        *(key[name].alias(name) for name in ROW_KEY), text_or_empty().alias("text")
    )


def filter_kept_rows(documents_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows of ``documents_df`` that ``decisions_df`` marks as ``kept``, unmodified and deduplicated by key.

    ``decisions_df`` must have the ``row_key`` columns for each row. Only rejected and duplicate keys are joined, so
    the texts are not shuffled as long as those keys are few enough to broadcast.
    """
    key_stats_df = decisions_df.groupBy(struct(*ROW_KEY).alias("key")).agg(
        bool_or("kept").alias("one_stays"), count("*").alias("n_rows")
    )
    flagged_keys_df = stored(key_stats_df.filter("n_rows > 1 OR NOT one_stays"))
    keyed_df = documents_df.select(row_key().alias("key"), struct("*").alias("row"))
    result_df = keyed_df.join(
        broadcast_if_small(flagged_keys_df.select("key")), "key", "left_anti"
    )
    duplicate_keys_df = flagged_keys_df.filter("one_stays").select("key")
    if not duplicate_keys_df.isEmpty():
        result_df = result_df.unionByName(
            keyed_df.join(
                broadcast_if_small(duplicate_keys_df), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return result_df.select("row.*")


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hashes, a uniform sample that is independent of partitioning."""
    hash_range = 2**53
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(hash_range))
    # Pre-filter by hash so that each task does not emit its own lowest ``max_rows`` rows.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(row_hash < fraction * hash_range).orderBy(row_hash).limit(max_rows)
