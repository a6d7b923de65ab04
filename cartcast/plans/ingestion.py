"""Jobs that audit and ingest input CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartcast.functions.times import TimeFormats
from cartcast.operators.csv_ingest import (
    audit_files,
    classify_lines,
    file_headers,
    file_kinds,
)
from cartcast.runtime import run_concurrently
from cartcast.sources.csv_files import read_csv_lines
from cartcast.sources.locations import PathName, resolve_output_dir, write_report
from cartcast.sources.sinks import write_table
from cartcast.sources.tables import read_table


def ingest_lines(
    lines: DataFrame,
    kind: str,
    output_dir: PathName | None = None,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Load the CSV lines of one ``kind`` into the typed table ``<output>/<kind>`` and return it.

    Files missing a required column are listed in ``refused_files``. Their lines, and invalid lines from other
    files, are written to ``quarantine`` with the file, line number and reason, so every line is accounted for.
    """
    spark = lines.sparkSession
    output = resolve_output_dir(spark, output_dir)
    lines = lines.filter(col("kind") == kind)
    headers = file_headers(lines)
    rules = file_kinds(time_formats)[kind]
    classified = classify_lines(lines, headers, rules)
    valid_rows = rules.to_table(classified.filter("reason IS NULL"))
    rejected_lines = classified.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "line_text", "reason"
    )
    rejected_files = headers.filter("missing_columns != ''").select(
        "file_id", "missing_columns"
    )
    table, n_rejected_lines, n_rejected_files = run_concurrently(
        spark,
        lambda: write_table(valid_rows, output / kind),
        lambda: write_table(rejected_lines, output / "quarantine").count(),
        lambda: write_table(rejected_files, output / "refused_files").count(),
    )
    write_report(
        output,
        n_rows=table.count(),
        n_quarantined_lines=n_rejected_lines,
        n_refused_files=n_rejected_files,
    )
    return table


def run_ingestion(
    spark: SparkSession,
    path: PathName,
    kind: str,
    output_dir: PathName | None = None,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Run ``ingest_lines`` on a CSV file or directory. Files whose names sort later are treated as newer."""
    output = resolve_output_dir(spark, output_dir)
    return ingest_lines(
        read_csv_lines(spark, path, kind, output / "staged_lines"),
        kind,
        output.path,
        time_formats,
    )


def ingest_behavior_csv(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Load behavior files into one typed event table, regardless of their column order."""
    return ingest_lines(
        read_table(spark, data_dir, "csv_lines"), "behavior", output_dir, time_formats
    )


def ingest_catalog_csv(
    spark: SparkSession, data_dir: PathName, output_dir: PathName | None = None
) -> DataFrame:
    """Load catalog files and deduplicate by item, keeping the last category in file and line order."""
    return ingest_lines(read_table(spark, data_dir, "csv_lines"), "catalog", output_dir)


def ingest_scores_csv(
    spark: SparkSession, data_dir: PathName, output_dir: PathName | None = None
) -> DataFrame:
    """Load score files into one table, converting empty and NaN scores to null."""
    return ingest_lines(read_table(spark, data_dir, "csv_lines"), "scores", output_dir)


def csv_file_audit(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Check each file before ingestion for missing columns, empty lines, ragged rows and repeated headers."""
    lines = read_table(spark, data_dir, "csv_lines")
    return audit_files(lines, file_headers(lines))
