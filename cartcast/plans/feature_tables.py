"""Jobs that build the sliding windows and their user-item features and labels."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartcast.columns import FEATURE_TABLE_COLUMNS, PAIR_KEY, PAIR_WINDOW_KEY
from cartcast.functions.metrics import sum_columns
from cartcast.operators.context import with_context_features
from cartcast.operators.features import (
    candidate_pairs,
    labelled_pairs,
    pair_counts,
    pair_outcomes,
    explode_to_windows,
)
from cartcast.operators.lookup import repartition_by_key
from cartcast.operators.windows import (
    build_calendar,
    prediction_days,
    shift_days,
    training_days,
)
from cartcast.plans.common import open_catalog, open_log
from cartcast.runtime import create_local_df
from cartcast.settings import MAIN, VARIANT, Settings
from cartcast.sources.locations import PathName, resolve_output_dir
from cartcast.sources.partitioned import write_partitioned
from cartcast.sources.sinks import checkpoint_df


def window_calendar(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """List each training and prediction window with its event count and whether the variant preset uses it."""
    log = open_log(spark, data_dir)
    training = build_calendar(spark, log, "label_day", skip=settings.window_days)
    prediction = create_local_df(
        spark, "label_day date", ({"label_day": day} for day in prediction_days(log))
    )
    windows = training.selectExpr("*", "'train' AS window_role").union(
        prediction.selectExpr("*", "'predict'")
    )
    daily_counts = create_local_df(
        spark,
        "event_date date, n_events bigint",
        (
            {"event_date": day, "n_events": totals.n_events}
            for day, totals in log.totals.items()
        ),
    )
    sizes = (
        explode_to_windows(daily_counts, settings.window_days)
        .groupBy("label_day")
        .agg(*sum_columns("n_events"))
    )
    start_expr = f"date_sub(label_day, {settings.window_days})"
    return windows.join(sizes, "label_day", "left").selectExpr(
        "label_day",
        "window_role",
        f"{start_expr} AS feat_start",
        "date_sub(label_day, 1) AS feat_end",
        "coalesce(n_events, 0) AS n_events",
        f"window_role = 'predict' OR {start_expr} >= DATE '{VARIANT.first_window_start}' AS in_variant",
    )


def training_features(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Write user-item features and labels for all sliding windows, partitioned by label day."""
    log = open_log(spark, data_dir)
    catalog = open_catalog(spark, data_dir, log.rows)
    reference_df = log.rows.dropna(subset=PAIR_KEY)

    def enrich_events(events: DataFrame) -> DataFrame:
        return repartition_by_key(
            catalog.categorise(events, reference_df), PAIR_KEY, reference_df
        )

    pairs = labelled_pairs(log, settings, enrich=enrich_events)
    target = resolve_output_dir(spark, output_dir) / "training_features"
    return write_partitioned(
        pairs.select(*FEATURE_TABLE_COLUMNS, "label"), target, "label_day"
    )


def single_window_features(
    spark: SparkSession,
    data_dir: PathName,
    start: date = date(2014, 12, 1),
    length: int = 7,
    settings: Settings = MAIN,
) -> DataFrame:
    """Compute features and labels for one window of ``length`` days from ``start``, to test another lookback period.

    If the log ends before the label day, the label is null and only prediction candidates are returned.
    """
    log = open_log(spark, data_dir)
    settings = replace(settings, window_days=length)
    label_day = start + timedelta(days=length)
    if log.reaches(label_day):
        pairs = labelled_pairs(log, settings, [label_day])
    else:
        pairs = candidate_pairs(log, settings, [label_day]).withColumn(
            "label", lit(None).cast("int")
        )
    events = log.events(shift_days([start], range(length)))
    return (
        open_catalog(spark, data_dir, log.rows)
        .categorise(pairs, events)
        .select(*FEATURE_TABLE_COLUMNS, "label")
    )


def prediction_candidates(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Compute candidate pair features for the day after the log ends, including items not in the catalog."""
    log = open_log(spark, data_dir)
    pairs = candidate_pairs(log, settings)
    events = log.events(
        shift_days(prediction_days(log), range(-settings.window_days, 0))
    )
    return (
        open_catalog(spark, data_dir, log.rows)
        .categorise(pairs, events)
        .select(*FEATURE_TABLE_COLUMNS)
    )


def purchase_labels(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Return purchased pairs per label day, flagging those in the feature window; the rest cannot be predicted."""
    log = open_log(spark, data_dir)
    first_day = log.first_day
    label_days = [
        day for day in log.days if (day - first_day).days >= settings.window_days
    ]
    purchases = pair_outcomes(log, settings, label_days).filter("n_buys > 0")
    return purchases.selectExpr(
        *PAIR_WINDOW_KEY, "n_buys", "last_time IS NOT NULL AS in_window"
    )


def user_item_context(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Compute user, item and category aggregates for each pair within its training or prediction window."""
    log = open_log(spark, data_dir)
    pairs = pair_counts(
        log, settings, [*training_days(log, settings), *prediction_days(log)]
    )
    pairs = pairs.select(*PAIR_WINDOW_KEY, "buy_cnt")
    return with_context_features(
        checkpoint_df(
            open_catalog(spark, data_dir, log.rows).categorise(pairs, log.rows)
        )
    )
