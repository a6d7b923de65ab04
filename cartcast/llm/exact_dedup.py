"""Sort-based exact deduplication: sort by text so that duplicates are adjacent."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartcast.llm.corpus import filter_kept_rows, select_keyed_texts
from cartcast.llm.execution import prepare_workers, stored
from cartcast.operators.lookup import broadcast_if_small

# Matches any whitespace sequence that is not already a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_SPLITTER_PREFIX_BYTES = 16

_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "digest": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "kept": pa.bool_(),
        "edge": pa.int64(),
        "content": pa.binary(),
    }
)
_RUN_ROWS_PER_BATCH = 10_000


def normalise_whitespace(text: Column) -> Column:
    """Collapse each whitespace sequence into a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group rows with identical whitespace-normalised text and flag the row to keep in each group.

    The normalised texts are range-partitioned on sampled boundaries, sorted externally within each partition, and
    compared in full with the adjacent row. The partition key is the text's prefix, its digest and the id. This keeps
    the sample small regardless of text length and avoids skew from a common prefix or a very large duplicate group.
    Only the first and last runs of a partition can belong to a split group, so only those are merged afterwards.

    Returns ``doc_id``, ``text_hash``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text). Exactly one row per group is kept, even if rows are fully identical.
    Null text is treated as empty, and null ids sort last. Other columns are ignored, and empty input produces
    no rows.
    """
    normalised_df = select_keyed_texts(documents).select(
        "doc_id",
        "text_hash",
        normalise_whitespace(col("text")).cast("binary").alias("content"),
    )
    normalised_df = normalised_df.withColumns(
        {
            "prefix": substring("content", 1, _SPLITTER_PREFIX_BYTES),
            "digest": unhex(sha2("content", 256)),
        }
    )
    id_order = asc_nulls_last("doc_id")
    sorted_df = (
        normalised_df.repartitionByRange("prefix", "digest", id_order)
        .sortWithinPartitions("prefix", "digest", "content", id_order, "text_hash")
        .select(
            "doc_id",
            "text_hash",
            "content",
            "digest",
            spark_partition_id().alias("range_no"),
        )
    )
    prepare_workers(documents.sparkSession)
    runs_df = stored(
        sorted_df.mapInArrow(_compare_neighbours, from_arrow_schema(_RUN_SCHEMA))
    )
    return runs_df.join(
        broadcast_if_small(stored(_merge_boundary_runs(runs_df))), "edge", "left"
    ).select(
        "doc_id",
        "text_hash",
        coalesce("whole_keep_id", "keep_id").alias("keep_id"),
        coalesce("whole_size", "group_size").alias("group_size"),
        (col("kept") & coalesce("is_first_piece", lit(True))).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``duplicate_groups`` keeps, preserving all columns and the original text."""
    return filter_kept_rows(documents, duplicate_groups(documents))


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Aggregate duplicate groups across partition boundaries. Each partition has at most two boundary runs."""
    content_window = Window.partitionBy("content")
    return runs_df.where(col("content").isNotNull()).select(
        "edge",
        F.min("keep_id").over(content_window).alias("whole_keep_id"),
        F.sum("group_size").over(content_window).alias("whole_size"),
        (col("edge") == F.min("edge").over(content_window)).alias("is_first_piece"),
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sorted_rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    labelled_rows = _label_runs(sorted_rows)
    while rows := list(islice(labelled_rows, _RUN_ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_RUN_SCHEMA)


def _label_runs(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
    """Label runs of identical text in a partition. The first and last runs also emit a boundary id and their text."""
    runs = (
        (key, [row[:2] for row in rows])
        for key, rows in groupby(sorted_rows, itemgetter(2, 3, 4))
    )
    run, is_first = next(runs, None), True
    while run is not None:
        (content, digest, partition_id), members = run
        run = next(runs, None)
        boundary_id = (
            2 * partition_id + (not is_first) if is_first or run is None else None
        )
        for i, member in enumerate(members):
            boundary_content = content if i == 0 and boundary_id is not None else None
            yield *member, digest, members[0][0], len(
                members
            ), i == 0, boundary_id, boundary_content
        is_first = False
