"""Read job inputs by path, from CSV with a header or from Parquet. Columns are resolved by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from cartcast.functions.csv_fields import (
    is_valid_category,
    is_valid_code,
    is_valid_score,
)
from cartcast.sources.csv_files import read_csv_columns
from cartcast.sources.locations import Location, PathName, resolve_input_path
from cartcast.sources.sinks import write_table
from cartcast.sources.tables import require_columns


def read_log(
    spark: SparkSession, path: PathName, staging: Location | None = None
) -> DataFrame:
    """The raw behaviour log as (user_id, item_id, behavior_type, time_text). CSV ids keep their text.

    Exactly the CSV lines that ingestion accepts give events; the others have a null or a time that is not valid.
    A job that makes several passes gives a ``staging`` folder, to which a CSV log is first copied as Parquet.
    """
    source = resolve_input_path(spark, path)
    if _is_parquet(source):
        return _read_parquet_columns(
            source, ["user_id", "item_id", "behavior_type", "time_text"]
        )
    log_df = read_csv_columns(
        spark, path, ["user_id", "item_id", "behavior_type", "time"]
    ).select(
        expr("nullif(user_id, '') AS user_id"),
        expr("nullif(item_id, '') AS item_id"),
        when(
            is_valid_code("behavior_type"), col("behavior_type").try_cast("int")
        ).alias("behavior_type"),
        expr("nullif(`time`, '') AS time_text"),
    )
    return write_table(log_df, staging) if staging else log_df


def read_log_times(spark: SparkSession, path: PathName) -> DataFrame:
    """Read only the ``time_text`` of a log. No other columns are required."""
    source = resolve_input_path(spark, path)
    if _is_parquet(source):
        return _read_parquet_columns(source, ["time_text"])
    return read_csv_columns(spark, path, ["time"]).selectExpr("`time` AS time_text")


def read_catalog(spark: SparkSession, path: PathName) -> DataFrame:
    """The catalogue as (line_no, item_id, item_category), where a later line has a greater ``line_no``."""
    source = resolve_input_path(spark, path)
    if _is_parquet(source):
        return _read_parquet_columns(source, ["line_no", "item_id", "item_category"])
    valid_df = read_csv_columns(spark, path, ["item_id", "item_category"]).filter(
        is_valid_category("item_category")
    )
    return valid_df.selectExpr(
        "read_order AS line_no",
        "nullif(item_id, '') AS item_id",
        "try_cast(item_category AS bigint) AS item_category",
    )


def read_scores(spark: SparkSession, path: PathName) -> DataFrame:
    """Read the ``score`` column of a scorer's output. Empty, NaN and non-numeric values become null."""
    source = resolve_input_path(spark, path)
    if _is_parquet(source):
        scores_df = _read_parquet_columns(source, ["score"])
    else:
        scores_df = read_csv_columns(spark, path, ["score"]).withColumn(
            "score", when(is_valid_score("score"), col("score"))
        )
    return scores_df.selectExpr("nanvl(try_cast(score AS double), NULL) AS score")


def _is_parquet(source: Location) -> bool:
    """Check for a ``.parquet`` extension on the path or, for a directory, on its first data file."""
    return source.path.rstrip("/").endswith(".parquet") or (
        source.first_file() or source
    ).path.endswith(".parquet")


def _read_parquet_columns(source: Location, columns: Sequence[str]) -> DataFrame:
    df = source.spark.read.parquet(source.path)
    require_columns(source.path, df.columns, columns)
    return df.select(*columns)
