"""Input table schemas and readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.sources.locations import Location, PathName, resolve_input_path

# Columns required by the jobs; the files may contain additional columns.
SCHEMAS = {
    "behavior_log": "user_id bigint, item_id bigint, behavior_type int, time_text string",
    "item_catalog": "line_no bigint, item_id bigint, item_category bigint",
    "pair_scores": "user_id bigint, item_id bigint, label_day date, score double",
    "behavior_feed": (
        "record_id bigint, sent_at timestamp_ntz, "
        "user_id bigint, item_id bigint, behavior_type int, time_text string"
    ),
    "csv_lines": "file_id bigint, kind string, line_no bigint, line_text string",
}

# By default a stream skips files more than a week older than the newest one; this effectively disables the limit.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: PathName, table: str) -> str:
    return posixpath.join(os.fspath(data_dir), f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: PathName, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(
        _validate_source(spark, data_dir, table).path
    )


def stream_table(
    spark: SparkSession,
    data_dir: PathName,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the table as a file stream, including files added to its directory later."""
    source = _validate_source(spark, data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        re.sub(r"[^/]+\Z", r"{\g<0>}", source.path) if source.is_file() else source.path
    )


def require_columns(
    source: object, actual_columns: Collection[str], required_columns: Iterable[str]
) -> None:
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise ValueError(f"{source} lacks the columns: {', '.join(missing)}")


def _validate_source(spark: SparkSession, data_dir: PathName, table: str) -> Location:
    """Check for missing columns, which an explicit schema would read as null, silently dropping every row later."""
    source = resolve_input_path(spark, table_path(data_dir, table))
    if source.first_file() is not None:
        actual_columns = spark.read.parquet(source.path).columns
        require_columns(
            source.path, actual_columns, StructType.fromDDL(SCHEMAS[table]).names
        )
    return source
