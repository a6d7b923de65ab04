"""Streaming jobs over the live event feed, which delivers late and duplicate records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartcast.columns import PAIR_WINDOW_KEY
from cartcast.functions.behavior import BUY
from cartcast.functions.metrics import sum_columns
from cartcast.functions.times import TimeFormats, is_on_days
from cartcast.operators.event_store import EventStore
from cartcast.operators.events import parse_events
from cartcast.operators.lookup import prefilter
from cartcast.operators.scores import deduplicate_scores
from cartcast.operators.selection import select_purchases
from cartcast.plans.common import open_catalog
from cartcast.runtime import cached
from cartcast.sources.locations import PathName, resolve_output_dir
from cartcast.sources.partitioned import MergeOnReadTable
from cartcast.sources.tables import read_table, stream_table
from cartcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_clean_feed(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Write deduplicated events with their item category, partitioned by day, and quarantine invalid records."""
    output = resolve_output_dir(spark, output_dir)
    catalog = open_catalog(
        spark, data_dir, read_table(spark, data_dir, "behavior_feed")
    )
    store = EventStore(output, catalog, time_formats)
    feed_df = stream_table(spark, data_dir, "behavior_feed", pace.files_per_batch)
    run_stream(feed_df, output, lambda batch_df, _: store.add(batch_df), pace)
    return store.events.read()


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Track lateness and delivery counts per event date, to show when that day's labels become reliable."""
    output = resolve_output_dir(spark, output_dir)
    feed_df = stream_table(spark, data_dir, "behavior_feed", pace.files_per_batch)
    deliveries_df = parse_events(
        feed_df, "record_id", "sent_at", time_formats=time_formats
    ).selectExpr(
        "event_date",
        "record_id",
        "datediff(date(sent_at), event_date) AS days_late",
        f"behavior_type = {BUY} AS is_buy",
        "1L AS n_deliveries",
    )

    def sum_deliveries(df: DataFrame) -> DataFrame:
        return df.groupBy("event_date", "record_id", "days_late", "is_buy").agg(
            *sum_columns("n_deliveries")
        )

    table = MergeOnReadTable(
        output / "records", deliveries_df.schema, "event_date", sum_deliveries
    )
    run_stream(
        deliveries_df,
        output,
        lambda batch_df, batch_id: table.add(sum_deliveries(batch_df), batch_id),
        pace,
    )
    return (
        table.read()
        .groupBy("event_date", "days_late")
        .agg(
            *sum_columns("n_deliveries"),
            expr("count(*) AS n_records"),
            expr("count_if(is_buy) AS n_buys"),
        )
    )


def stream_recommendation_hits(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    threshold: float = 0.5,
    pace: TriggerConfig = AVAILABLE_NOW,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Count the catalogue purchases predicted by the published scores, per day and hour.

    A purchase is attributed to the hour of its earliest buy event, so a late record can move it to an earlier hour.
    Each micro-batch looks up only its own purchases and writes deltas to the hourly metrics.
    """
    output = resolve_output_dir(spark, output_dir)
    scores_df = read_table(spark, data_dir, "pair_scores")
    catalog = open_catalog(
        spark, data_dir, read_table(spark, data_dir, "behavior_feed")
    )
    feed_df = stream_table(spark, data_dir, "behavior_feed", pace.files_per_batch)
    purchases_df = select_purchases(
        parse_events(feed_df, time_formats=time_formats)
    ).selectExpr(*PAIR_WINDOW_KEY, "hour(event_time) AS hour")

    def get_first_purchases(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR_WINDOW_KEY).agg(expr("min(hour) AS hour"))

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("label_day", "hour").agg(
            *sum_columns("n_bought", "n_scored", "n_hit")
        )

    purchases_table = MergeOnReadTable(
        output / "purchases", purchases_df.schema, "label_day", get_first_purchases
    )
    hits_schema = (
        "label_day date, hour int, n_bought bigint, n_scored bigint, n_hit bigint"
    )
    hits_table = MergeOnReadTable(
        output / "hits", hits_schema, "label_day", aggregate_by_hour
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(catalog.restrict(get_first_purchases(batch_df))) as incoming_df:
            days = purchases_table.parts.partitions_of(incoming_df)
            keys_df = incoming_df.select(*PAIR_WINDOW_KEY)
            existing_df = get_first_purchases(
                prefilter(purchases_table.parts_before(batch_id, days), keys_df)
            )
            day_scores_df = scores_df.filter(
                is_on_days("label_day", [date.fromisoformat(day) for day in days])
            )
            deltas_df = (
                incoming_df.join(
                    existing_df.withColumnRenamed("hour", "known_hour"),
                    PAIR_WINDOW_KEY,
                    "left",
                )
                .filter("known_hour IS NULL OR hour < known_hour")
                .join(
                    deduplicate_scores(prefilter(day_scores_df, keys_df)),
                    PAIR_WINDOW_KEY,
                    "left",
                )
                .selectExpr(
                    "label_day",
                    "score",
                    "stack(2, hour, 1L, known_hour, -1L) AS (hour, n_bought)",
                )
                .filter("hour IS NOT NULL")
                .withColumn("n_scored", expr("if(score IS NULL, 0, n_bought)"))
                .withColumn("n_hit", expr(f"if(score >= {threshold}D, n_bought, 0)"))
            )
            hits_table.add(aggregate_by_hour(deltas_df), batch_id)
            purchases_table.add(incoming_df, batch_id)

    run_stream(purchases_df, output, process_batch, pace)
    return hits_table.read().filter("n_bought > 0")
