"""Read CSV files with headers, either by column name or as raw lines."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cartcast.functions.csv_fields import header_fields, split_fields
from cartcast.operators.lookup import broadcast_if_small
from cartcast.runtime import map_concurrently
from cartcast.sources.locations import (
    Location,
    PathName,
    resolve_input_path,
    escape_glob,
)
from cartcast.sources.sinks import checkpoint_df, write_table
from cartcast.sources.tables import require_columns


def read_csv_columns(
    spark: SparkSession, path: PathName, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of a CSV file or directory as strings, splitting fields exactly as ingestion does.

    Each file is parsed using its own header. Empty lines and repeated headers are skipped, and a line with the wrong
    field count yields a row of nulls. The extra ``read_order`` column sorts rows by file path, then by position
    within the file.
    """
    files_by_header = defaultdict(list)
    for file, header_line, names in _read_headers(spark, path):
        require_columns(file, names, columns)
        files_by_header[header_line, tuple(names)].append(file)
    if not files_by_header:
        raise ValueError(f"{path} holds no CSV header")

    def read_files(
        header_line: str, names: Sequence[str], files: list[str]
    ) -> DataFrame:
        paths = (
            [escape_glob(file) for file in files]
            if len(files_by_header) > 1
            else [os.fspath(path)]
        )
        read_order = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
        lines_df = spark.read.text(paths).filter(~col("value").isin("", header_line))
        fields_df = lines_df.select(
            split_fields(col("value")).alias("fields"),
            expr(read_order).alias("read_order"),
        )
        exprs = (
            f"if(size(fields) = {len(names)}, fields[{names.index(name)}], NULL) AS `{name}`"
            for name in columns
        )
        return fields_df.selectExpr(*exprs, "read_order")

    return reduce(
        DataFrame.unionByName,
        (read_files(*header, files) for header, files in files_by_header.items()),
    )


def read_csv_lines(
    spark: SparkSession, path: PathName, kind: str, staging: Location
) -> DataFrame:
    """Read a CSV file or directory as (file_id, kind, line_no, line_text), where ``file_id`` is the file path.

    Large files stay distributed across tasks: only per-split line counts are shuffled. The lines are
    first written to ``staging``, because a second scan may use different split boundaries.
    """
    lines_df = write_table(_read_lines(spark, path), staging)
    cumulative_window = Window.partitionBy("file_id").orderBy("split_start")
    splits_df = checkpoint_df(
        lines_df.groupBy("file_id", "split_start")
        .agg(count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .withColumn(
            "first_line_no",
            F.sum("n_lines").over(cumulative_window) - col("n_lines") + 1,
        )
    )
    return lines_df.join(
        broadcast_if_small(splits_df), ["file_id", "split_start"]
    ).select(
        "file_id",
        lit(kind).alias("kind"),
        expr("first_line_no + position - first_position AS line_no"),
        "line_text",
    )


def _read_lines(spark: SparkSession, path: PathName) -> DataFrame:
    """Read text lines with a ``position`` that is consecutive within each file split."""
    return spark.read.text(resolve_input_path(spark, path).path).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )


def _read_headers(
    spark: SparkSession, path: PathName
) -> list[tuple[str, str, list[str]]]:
    """Return the path, header line and column names of each non-empty file, reading only its first line."""

    def read_header(file: str) -> list[tuple[str, str, list[str]]]:
        lines_df = spark.read.text(escape_glob(file))
        return [
            (file, *header)
            for header in lines_df.select("value", header_fields(col("value"))).take(1)
        ]

    files = sorted(map(unquote, _read_lines(spark, path).inputFiles()))
    return list(chain.from_iterable(map_concurrently(spark, read_header, files)))
