"""Daily incremental jobs that update stored tables and recommendations with new and late-arriving events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cartcast.columns import COUNT_COLUMNS, PAIR_KEY, PAIR_WINDOW_KEY
from cartcast.functions.behavior import BUY
from cartcast.functions.metrics import sum_columns
from cartcast.functions.times import TimeFormats, is_on_days
from cartcast.operators.boosting import PurchaseModel
from cartcast.operators.event_store import EventStore, split_delivery_batches
from cartcast.operators.events import (
    CombinedLog,
    RepartitionedLog,
    EventLog,
    ParsedLog,
    parse_events,
    recoverable_rows,
    rejected_rows,
)
from cartcast.operators.features import candidate_pairs, labelled_pairs
from cartcast.operators.lookup import repartition_by_key
from cartcast.operators.tuning import fit_production_model
from cartcast.operators.windows import prediction_days, shift_days, training_days
from cartcast.plans.common import open_catalog, open_log, open_raw_log
from cartcast.plans.recommendation import (
    DECISIONS_SCHEMA,
    publish,
    report_no_eligible_windows,
)
from cartcast.runtime import cached, run_concurrently
from cartcast.settings import MAIN, Settings
from cartcast.sources.identity import content_fingerprint
from cartcast.sources.locations import (
    Metrics,
    PathName,
    resolve_output_dir,
    write_report,
)
from cartcast.sources.partitioned import AppendOnlyTable, UpdatableTable
from cartcast.sources.sinks import write_table
from cartcast.sources.stages import Stage
from cartcast.sources.tables import read_table

FALLBACK_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm")

_VALUE_COLUMNS = [*COUNT_COLUMNS, "last_time", "label"]


def append_feed_to_log(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    n_batches: int = 2,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Merge each feed record into the stored log exactly once and return the log's daily totals."""
    log = open_raw_log(spark, data_dir)
    feed = read_table(spark, data_dir, "behavior_feed")
    store = EventStore(resolve_output_dir(spark, output_dir), time_formats=time_formats)
    store.seed(log.rows)
    for batch in split_delivery_batches(feed, n_batches):
        store.add(batch)
    return (
        repartition_by_key(store.events.read(), ["event_date", *PAIR_KEY])
        .groupBy("event_date", *PAIR_KEY)
        .agg(
            expr("count_if(record_id IS NULL) AS n_log"),
            expr("count(record_id) AS n_feed"),
            expr(f"count_if(behavior_type = {BUY}) AS n_buys"),
        )
        .groupBy("event_date")
        .agg(*sum_columns("n_log", "n_feed", "n_buys"), expr("count(*) AS n_pairs"))
    )


def recover_quarantined_events(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    time_formats: TimeFormats = FALLBACK_TIME_FORMATS,
) -> DataFrame:
    """Add events quarantined only for their timestamp format to the stored log, and return them.

    If the output directory is shared with ``append_feed_to_log``, that job's earlier batches are recovered too. Rows
    that remain invalid are kept in ``quarantine`` (feed) and ``log_quarantine`` (log). Reruns add no duplicates.
    """
    log = open_raw_log(spark, data_dir).rows
    feed = read_table(spark, data_dir, "behavior_feed")
    output = resolve_output_dir(spark, output_dir)
    store = EventStore(output, time_formats=time_formats)

    def recover_events(df: DataFrame, source: str) -> DataFrame:
        df = recoverable_rows(df, time_formats).withColumn("source", lit(source))
        events = parse_events(
            df, "source", "record_id", "time_text", time_formats=time_formats
        )
        return events.select(
            "source",
            "record_id",
            *PAIR_KEY,
            "behavior_type",
            "time_text",
            "event_time",
            "event_date",
        )

    def ingest_feed() -> DataFrame:
        table = AppendOnlyTable(
            output / "recovered_from_feed",
            recover_events(feed, "feed").schema,
            "event_date",
        )

        def append_recovered(records: DataFrame) -> None:
            table.append_new(recover_events(records, "feed"), ["record_id"])

        store.release_quarantined(append_recovered)
        append_recovered(feed)
        store.add(feed)
        return table.read()

    log_with_null_ids = log.withColumn("record_id", lit(None).cast("bigint"))
    store.seed(log)
    recovered_feed, recovered_log, log_quarantine = run_concurrently(
        spark,
        ingest_feed,
        lambda: write_table(
            recover_events(log_with_null_ids, "log"), output / "recovered_from_log"
        ),
        lambda: write_table(
            rejected_rows(log, time_formats), output / "log_quarantine"
        ),
    )
    recovered = recovered_log.unionByName(recovered_feed)
    n_recovered = recovered.count()
    n_quarantined = log_quarantine.count() + store.quarantine.read().count()
    write_report(
        output,
        n_clean=store.log().n_events - n_recovered,
        n_recovered=n_recovered,
        n_quarantined=n_quarantined,
    )
    return recovered


def upsert_features_from_feed(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Upsert features from the feed into the stored training table and return the inserted and updated rows.

    Loads are marked as applied only when the job completes. It recomputes the label days affected by pending loads
    and overwrites the partitions that changed. After an interrupted run, a rerun with the same or the next feed
    therefore repairs the table and returns all changes since the last successful run. With no new records, a run
    changes nothing and returns the same rows again. Changing the log or settings triggers a full rebuild.
    """
    history = open_log(spark, data_dir, time_formats)
    feed = read_table(spark, data_dir, "behavior_feed")
    output = resolve_output_dir(spark, output_dir)
    feed_store = EventStore(output / "arrivals", time_formats=time_formats)
    checkpoint = output / "applied.json"

    def build_features(
        log: EventLog, label_days: list[date] | None = None
    ) -> DataFrame:
        days = [
            day
            for day in training_days(log, settings)
            if label_days is None or day in label_days
        ]
        return labelled_pairs(log, settings, days).select(
            *PAIR_WINDOW_KEY, *_VALUE_COLUMNS
        )

    def init_table() -> None:
        checkpoint.write_json({})
        table.overwrite(build_features(history))

    table = UpdatableTable(
        output / "features", build_features(history, []).schema, "label_day"
    )
    log_fingerprint = content_fingerprint(history.rows, output / "log_identity.json")
    inputs = {
        "log": log_fingerprint,
        "time_formats": time_formats,
        "settings": settings.to_json(),
    }
    run_concurrently(
        spark,
        lambda: Stage(output / "table_built.json", inputs).run_once(init_table),
        lambda: feed_store.add(feed),
    )

    loads, applied_ids = feed_store.events.loads(), (checkpoint.read_json() or {}).get(
        "loads"
    )
    if applied_ids == sorted(loads):
        return spark.read.parquet((output / "changes").path)
    applied_ids = set(applied_ids or ())
    old_log = CombinedLog(history, ParsedLog(feed_store.events.read_loads(applied_ids)))
    new_log = CombinedLog(history, feed_store.log())
    pending_days = (
        date.fromisoformat(day)
        for load_id in loads.keys() - applied_ids
        for day in loads[load_id]
    )
    new_label_days = set(training_days(new_log, settings)) - set(
        training_days(old_log, settings)
    )
    stale_days = sorted(
        new_label_days.union(shift_days(pending_days, range(settings.window_days + 1)))
    )
    with cached(build_features(new_log, stale_days)) as new_features:
        # Recompute the old rows from events, because an interrupted run may have partially overwritten the table.
        changes = write_table(
            _changed_rows(build_features(old_log, stale_days), new_features),
            output / "changes",
        )
        change_counts = changes.groupBy("label_day", "change").count().collect()
        changed_days = sorted({row.label_day for row in change_counts})
        if changed_days:
            table.replace_partitions(
                new_features.filter(is_on_days("label_day", changed_days))
            )
    write_report(
        output,
        n_inserted=sum(row["count"] for row in change_counts if row.change == "insert"),
        n_updated=sum(row["count"] for row in change_counts if row.change == "update"),
        changed_days=[str(day) for day in changed_days],
    )
    checkpoint.write_json({"loads": sorted(loads)})
    return changes


def daily_recommendation_refresh(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Ingest the feed, retrain the model and publish next-day recommendations, keeping earlier days' output.

    The model, threshold and submission are written to ``<output>/days/<label day>``. Each stage writes a completion
    marker there, so a restart resumes after the last completed stage. A day is retrained only if the events or
    settings changed, and republished if those or the catalog changed.
    """
    history = open_raw_log(spark, data_dir)
    feed = read_table(spark, data_dir, "behavior_feed")
    catalog = open_catalog(spark, data_dir, feed)
    output = resolve_output_dir(spark, output_dir)
    store = EventStore(output, time_formats=time_formats)
    log_fingerprint = store.seed(history.rows)
    store.add(feed)
    stored_log = store.log()
    log = RepartitionedLog(stored_log.rows, stored_log.totals)
    if not log.totals:
        return report_no_eligible_windows(log, output).drop("in_catalog")

    (label_day,) = prediction_days(log)
    day_dir = output / "days" / label_day
    # The feed is append-only, so the event count is enough to detect new data.
    inputs = {
        "log": log_fingerprint,
        "n_events": log.n_events,
        "settings": settings.to_json(),
    }

    def train() -> Metrics:
        fitted = fit_production_model(log, settings, day_dir)
        if fitted is None:
            return {"threshold": None}
        fitted.model.save(day_dir / "model")
        return {"threshold": fitted.threshold, "windows": fitted.windows}

    train_result = Stage(day_dir / "trained.json", inputs).run_once(train)
    if train_result["threshold"] is None:
        return report_no_eligible_windows(log, day_dir).drop("in_catalog")

    def score_and_publish() -> None:
        candidates = PurchaseModel.load(day_dir / "model").score_pairs(
            candidate_pairs(log, settings)
        )
        publish(
            log,
            candidates,
            train_result["threshold"],
            catalog,
            day_dir,
            windows=train_result["windows"],
        )

    Stage(
        day_dir / "published.json", inputs | {"catalog": catalog.fingerprint()}
    ).run_once(score_and_publish)
    decisions = spark.read.schema(DECISIONS_SCHEMA).parquet(
        (day_dir / "decisions").path
    )
    return decisions.filter("in_catalog").drop("in_catalog")


def _changed_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    values_expr = f"struct({', '.join(_VALUE_COLUMNS)})"
    return (
        new_df.join(
            old_df.selectExpr(*PAIR_WINDOW_KEY, f"{values_expr} AS before"),
            PAIR_WINDOW_KEY,
            "left",
        )
        .filter(f"before IS DISTINCT FROM {values_expr}")
        .selectExpr(
            *PAIR_WINDOW_KEY,
            "if(before IS NULL, 'insert', 'update') AS change",
            *_VALUE_COLUMNS,
        )
    )
