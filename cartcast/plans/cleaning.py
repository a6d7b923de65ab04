"""Cleaning jobs for the raw log and catalog, and data quality checks to review before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from cartcast.columns import PAIR_KEY
from cartcast.functions.behavior import behavior_flags, event_weight, has_known_code
from cartcast.functions.times import TimeFormats
from cartcast.operators.catalog import latest_line_per_item
from cartcast.operators.events import rejected_rows, require_codes
from cartcast.plans.common import CLEAN_LOG, open_catalog, open_log, open_raw_log
from cartcast.settings import MAIN, Settings
from cartcast.sources.locations import PathName, resolve_output_dir, write_report
from cartcast.sources.partitioned import write_partitioned
from cartcast.sources.sinks import write_table
from cartcast.sources.tables import read_table


def clean_behavior_log(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    strict: bool = False,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Write valid events partitioned by date, with parsed timestamps, string IDs and the catalog category.

    Invalid rows are dropped and counted in the report. With ``strict``, the job fails before overwriting
    any output if a row has a valid timestamp but no behavior code.
    """
    log = open_raw_log(spark, data_dir, time_formats)
    if strict:
        require_codes(log.rows, time_formats)
    events = open_catalog(spark, data_dir, log.rows).categorise(log.events())
    events = events.withColumns(
        {column: col(column).cast("string") for column in PAIR_KEY}
    )
    output = resolve_output_dir(spark, output_dir)
    clean_events = write_partitioned(events, output / CLEAN_LOG, "event_date")
    n_rows = log.rows.count()
    n_events = clean_events.count()
    write_report(output, n_rows=n_rows, n_events=n_events, n_dropped=n_rows - n_events)
    return clean_events


def behavior_quarantine(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Quarantine the log rows that cleaning drops, with a rejection reason so they can be repaired."""
    rejected = rejected_rows(read_table(spark, data_dir, "behavior_log"), time_formats)
    return write_table(rejected, resolve_output_dir(spark, output_dir) / "quarantine")


def log_summary(
    spark: SparkSession, data_dir: PathName, time_formats: TimeFormats = ()
) -> DataFrame:
    """Return a single row with the log's date range, size and catalog coverage after cleaning."""
    log = open_log(spark, data_dir, time_formats)
    pair_stats = (
        log.events(log.days)
        .groupBy(*PAIR_KEY)
        .agg(
            expr("count(*) AS n_events"),
            count_if(~has_known_code()).alias("n_unknown_code"),
            expr("bit_or(shiftleft(1, hour(event_time))) AS hours_seen"),
        )
    )
    summary = (
        open_catalog(spark, data_dir, log.rows)
        .flag(pair_stats)
        .selectExpr(
            "coalesce(bit_count(bit_or(hours_seen)), 0L) AS n_hours",
            "count(DISTINCT user_id) AS n_users",
            "count(DISTINCT item_id) AS n_items",
            "count(*) AS n_pairs",
            "coalesce(sum(n_unknown_code), 0) AS n_unknown_code",
            "coalesce(sum(if(in_catalog, n_events, 0)), 0) AS n_catalog_events",
        )
    )
    return summary.select(
        lit(log.rows.count()).cast("bigint").alias("n_rows"),
        lit(log.n_events).cast("bigint").alias("n_events"),
        lit(log.first_day).cast("date").alias("first_day"),
        lit(log.last_day).cast("date").alias("last_day"),
        lit(len(log.totals)).cast("bigint").alias("n_days"),
        "*",
    )


def catalog_dimension(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Deduplicate the catalog to the latest row per item, with counts of its source lines and distinct categories."""
    return latest_line_per_item(
        read_table(spark, data_dir, "item_catalog"),
        expr("count(*) AS n_lines"),
        expr("count(DISTINCT item_category) AS n_categories"),
    )


def event_weights(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Return each event with its four behavior flags and its manually configured interest weight."""
    weight = event_weight(settings.weights).alias("manual_weight")
    events = open_log(spark, data_dir).events()
    return events.select(
        *PAIR_KEY, "behavior_type", "event_time", *behavior_flags(), weight
    )
