"""Validation and type casting for input CSV files, given as rows of (file_id, kind, line_no, line_text).

Each line is validated independently against its file's header, so large files are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, array_join, col, expr, lit, when

from cartcast.functions.csv_fields import (
    header_fields,
    is_valid_category,
    is_valid_code,
    is_valid_score,
    split_fields,
)
from cartcast.functions.times import TimeFormats, cast_time, is_valid_time
from cartcast.operators.catalog import latest_line_per_item
from cartcast.operators.lookup import lookup_join
from cartcast.sources.sinks import checkpoint_df

FILE_KEY = ["file_id", "kind"]


@dataclass(frozen=True)
class FileKind:
    """Expected columns and validation rules for one kind of file.

    Attributes:
        needed: Required columns. A file missing any of them is rejected.
        optional: Columns that are read if present.
        faults: Returns a mapping from rejection reason to its condition on a line's raw string fields.
        to_table: Converts the valid lines to a typed DataFrame.
    """

    needed: Sequence[str]
    optional: Sequence[str]
    faults: Callable[[], dict[str, Column]]
    to_table: Callable[[DataFrame], DataFrame]


def _behavior_reject_rules(time_formats: TimeFormats) -> dict[str, Column]:
    return {
        "missing_user": expr("user_id = ''"),
        "missing_item": expr("item_id = ''"),
        "bad_code": ~is_valid_code("behavior_type"),
        "bad_time": ~is_valid_time("`time`", time_formats),
    }


def _behavior_table(lines: DataFrame, time_formats: TimeFormats) -> DataFrame:
    code = col("behavior_type").try_cast("int")
    event_time = cast_time("`time`", time_formats)
    return lines.select(
        "file_id",
        "user_id",
        "item_id",
        code.alias("behavior_type"),
        event_time.alias("event_time"),
    )


def _catalog_reject_rules() -> dict[str, Column]:
    return {
        "missing_item": expr("item_id = ''"),
        "bad_category": ~is_valid_category("item_category"),
    }


def _catalog_table(lines: DataFrame) -> DataFrame:
    typed_df = lines.selectExpr(
        "item_id",
        "try_cast(item_category AS bigint) AS item_category",
        "struct(file_id, line_no) AS line_no",
    )
    return latest_line_per_item(typed_df, expr("count(*) AS n_lines"))


def _score_reject_rules() -> dict[str, Column]:
    return {"bad_score": ~is_valid_score("score")}


def _score_table(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "file_id",
        "nullif(user_id, '') AS user_id",
        "nullif(item_id, '') AS item_id",
        "nanvl(try_cast(score AS double), NULL) AS score",
    )


def file_kinds(time_formats: TimeFormats = ()) -> dict[str, FileKind]:
    rules = partial(_behavior_reject_rules, time_formats)
    to_table = partial(_behavior_table, time_formats=time_formats)
    return {
        "behavior": FileKind(
            ["user_id", "item_id", "behavior_type", "time"], [], rules, to_table
        ),
        "catalog": FileKind(
            ["item_id", "item_category"], [], _catalog_reject_rules, _catalog_table
        ),
        "scores": FileKind(
            ["score"], ["user_id", "item_id"], _score_reject_rules, _score_table
        ),
    }


def file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` and a comma-separated list of missing required columns."""
    required_columns = array().cast("array<string>")
    for name, kind in file_kinds().items():
        required_columns = when(col("kind") == name, lit(list(kind.needed))).otherwise(
            required_columns
        )
    return checkpoint_df(
        lines.selectExpr(*FILE_KEY, "if(line_no = 1, line_text, NULL) AS first_line")
        .distinct()
        .groupBy(*FILE_KEY)
        .agg(F.max("first_line").alias("first_line"))
        .select(*FILE_KEY, header_fields(col("first_line")).alias("header"))
        .withColumn(
            "missing_columns", array_join(array_except(required_columns, "header"), ",")
        )
    )


def audit_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Report each file's missing columns and its counts of empty, ragged and repeated header lines."""
    is_nonempty_data_line = "line_no != 1 AND line_text != ''"
    return (
        _split_and_join_headers(lines, headers)
        .groupBy(*FILE_KEY, "missing_columns")
        .agg(
            expr("count_if(line_no != 1) AS n_lines"),
            expr("count_if(line_no != 1 AND line_text = '') AS n_empty"),
            expr(
                f"count_if({is_nonempty_data_line} AND size(fields) != size(header)) AS n_ragged"
            ),
            expr(
                f"count_if({is_nonempty_data_line} AND fields = header) AS n_header_repeats"
            ),
        )
    )


def classify_lines(lines: DataFrame, headers: DataFrame, kind: FileKind) -> DataFrame:
    """Parse data lines into the columns of ``kind`` and add a rejection ``reason``, which is null if valid."""
    columns = [*kind.needed, *kind.optional]
    indexed_headers = headers.selectExpr(
        "*",
        *(
            f"int(array_position(header, '{name}')) - 1 AS {name}_at"
            for name in columns
        ),
    )
    parsed_df = _split_and_join_headers(
        lines.filter("line_no > 1"), indexed_headers
    ).selectExpr("*", *(f"get(fields, {name}_at) AS `{name}`" for name in columns))
    reason = (
        when(expr("missing_columns != ''"), "refused_file")
        .when(expr("line_text = ''"), "empty_line")
        .when(expr("size(fields) != size(header)"), "ragged_line")
        .when(expr("fields = header"), "repeated_header")
    )
    for name, condition in kind.faults().items():
        reason = reason.when(condition, name)
    return parsed_df.withColumn("reason", reason)


def _split_and_join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return lookup_join(
        lines.withColumn("fields", split_fields(col("line_text"))),
        headers,
        FILE_KEY,
        "inner",
    )
