"""Structured Streaming jobs that incrementally update tables from the behaviour log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hour

from cartcast.columns import FEATURE_TABLE_COLUMNS, PAIR_KEY, PAIR_WINDOW_KEY
from cartcast.functions.behavior import BUY
from cartcast.functions.times import TimeFormats, cast_time, is_valid_time
from cartcast.operators.events import parse_events
from cartcast.operators.features import (
    merge_window_counts,
    derive_features,
    explode_to_windows,
    window_counts,
)
from cartcast.operators.lookup import repartition_by_key, prefilter
from cartcast.operators.selection import select_cart_recommendations
from cartcast.operators.windows import shift_days
from cartcast.plans.common import open_catalog
from cartcast.runtime import cached, create_local_df
from cartcast.settings import MAIN, Settings
from cartcast.sources.locations import PathName, resolve_output_dir
from cartcast.sources.partitioned import AppendOnlyTable, MergeOnReadTable
from cartcast.sources.sinks import write_table
from cartcast.sources.tables import read_table, stream_table
from cartcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_FEATURE_COLUMNS = [
    column for column in FEATURE_TABLE_COLUMNS if column != "item_category"
]


def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Maintain a running count of log rows by hour of day."""
    output = resolve_output_dir(spark, output_dir)
    target = output / "hourly_counts"
    hourly_counts = (
        stream_table(spark, data_dir, "behavior_log", pace.files_per_batch)
        .filter(is_valid_time("time_text", time_formats))
        .groupBy(hour(cast_time("time_text", time_formats)).alias("hour"))
        .count()
    )
    run_stream(
        hourly_counts,
        output,
        lambda batch_df, _: write_table(batch_df, target),
        pace,
        "complete",
    )
    if not target.exists():
        return create_local_df(spark, hourly_counts.schema)
    return spark.read.schema(hourly_counts.schema).parquet(target.path)


def stream_pair_features(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
    pace: TriggerConfig = AVAILABLE_NOW,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Maintain features per user-item pair and window. Each micro-batch writes partial counts, merged on read."""
    output = resolve_output_dir(spark, output_dir)
    log_stream = stream_table(spark, data_dir, "behavior_log", pace.files_per_batch)

    def count_by_window(events: DataFrame) -> DataFrame:
        return (
            explode_to_windows(events, settings.window_days)
            .groupBy(*PAIR_WINDOW_KEY)
            .agg(*window_counts())
        )

    def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
        return merge_window_counts(repartition_by_key(partial_counts, PAIR_WINDOW_KEY))

    def process_batch(df: DataFrame, batch_id: int) -> None:
        events = repartition_by_key(
            parse_events(df, time_formats=time_formats),
            PAIR_KEY,
            df.dropna(subset=PAIR_KEY),
        )
        table.add(count_by_window(events), batch_id)

    schema = count_by_window(parse_events(log_stream, time_formats=time_formats)).schema
    table = MergeOnReadTable(
        output / "features", schema, "label_day", merge_partial_counts
    )
    run_stream(log_stream, output, process_batch, pace)
    return derive_features(table.read(), settings).select(*_FEATURE_COLUMNS)


def stream_cart_rescue(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Stream next-day recommendations for catalogue items added to a cart, deduplicated by user, item and day."""
    output = resolve_output_dir(spark, output_dir)
    catalog = open_catalog(spark, data_dir, read_table(spark, data_dir, "behavior_log"))
    recommendations = select_cart_recommendations(
        _read_event_stream(spark, data_dir, pace, time_formats)
    )
    table = AppendOnlyTable(
        output / "recommendations", recommendations.schema, "label_day"
    )
    run_stream(
        recommendations,
        output,
        lambda df, _: table.append_new(catalog.restrict(df), [*PAIR_KEY, "label_day"]),
        pace,
    )
    return table.read()


def stream_positive_labels(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
    pace: TriggerConfig = AVAILABLE_NOW,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Build positive labels by matching purchases to earlier interactions, regardless of arrival order.

    A stream-stream join would keep every event of a hot key in state and join them all. Instead, each micro-batch
    writes two timestamps per user-item pair and day to ``activity``, and only the pairs in that batch are looked up
    there and matched.
    """
    output = resolve_output_dir(spark, output_dir)
    base_schema = "user_id bigint, item_id bigint, first_buy_time timestamp_ntz, last_time timestamp_ntz"

    def open_table(date_col: str, name: str) -> MergeOnReadTable:
        return MergeOnReadTable(
            output / name,
            f"{date_col} date, {base_schema}",
            date_col,
            lambda df: _aggregate_time_bounds(df, date_col),
        )

    activity = open_table("event_date", "activity")
    labels = open_table("label_day", "positive_labels")

    def match_purchases(daily_activity: DataFrame) -> DataFrame:
        purchases = daily_activity.filter("first_buy_time IS NOT NULL").withColumn(
            "label_day", col("event_date")
        )
        interactions = explode_to_windows(daily_activity, settings.window_days).select(
            *PAIR_WINDOW_KEY, "last_time"
        )
        combined = purchases.select(*PAIR_WINDOW_KEY, "first_buy_time").unionByName(
            interactions, allowMissingColumns=True
        )
        return _aggregate_time_bounds(combined, "label_day").dropna()

    def process_batch(events: DataFrame, batch_id: int) -> None:
        buy_time = expr(f"if(behavior_type = {BUY}, event_time, NULL)")
        event_times = events.withColumns(
            {"first_buy_time": buy_time, "last_time": col("event_time")}
        )
        with cached(_aggregate_time_bounds(event_times, "event_date")) as new_activity:
            batch_days = map(
                date.fromisoformat, activity.parts.partitions_of(new_activity)
            )
            lookup_days = shift_days(
                batch_days, range(-settings.window_days, settings.window_days + 1)
            )
            prior_activity = activity.parts_before(batch_id, lookup_days)
            labels.add(
                match_purchases(
                    prefilter(
                        prior_activity, new_activity.select(*PAIR_KEY)
                    ).unionByName(new_activity)
                ),
                batch_id,
            )
            activity.add(new_activity, batch_id)

    run_stream(
        _read_event_stream(spark, data_dir, pace, time_formats),
        output,
        process_batch,
        pace,
    )
    return labels.read()


def _aggregate_time_bounds(df: DataFrame, date_col: str) -> DataFrame:
    agg_exprs = expr("min(first_buy_time) AS first_buy_time"), expr(
        "max(last_time) AS last_time"
    )
    return df.groupBy(date_col, *PAIR_KEY).agg(*agg_exprs)


def _read_event_stream(
    spark: SparkSession,
    data_dir: PathName,
    pace: TriggerConfig,
    time_formats: TimeFormats,
) -> DataFrame:
    return parse_events(
        stream_table(spark, data_dir, "behavior_log", pace.files_per_batch),
        time_formats=time_formats,
    )
