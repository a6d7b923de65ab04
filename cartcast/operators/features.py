"""Features and labels for user-item pairs, computed over any number of sliding windows in a single shuffle.

Each event is exploded to the label days it contributes to, and one aggregation by label day and pair produces
both counts and label. The grouping key includes both IDs and tasks aggregate map-side, so promoted items,
crawlers and large numbers of duplicate rows do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartcast.columns import COUNT_COLUMNS, LAST_DAY_COUNT_COLUMNS, PAIR_WINDOW_KEY
from cartcast.functions.behavior import BUY, BEHAVIOR_CODES, cart_ratio, interest_score
from cartcast.functions.metrics import sum_columns
from cartcast.functions.times import hours_until, is_on_days
from cartcast.operators.events import EventLog
from cartcast.operators.windows import prediction_days, shift_days, training_days
from cartcast.settings import Settings

Enrichment = Callable[[DataFrame], DataFrame]


def explode_to_windows(
    events: DataFrame, window_days: int, with_outcome: bool = False
) -> DataFrame:
    """Explode each event into one row per window containing it, adding ``label_day`` and ``days_before``.

    If ``with_outcome`` is set, a buy also gets a row for its own day (``days_before`` 0) to derive the label from.
    """
    lags_sql = f"sequence(1, {window_days})"
    if with_outcome:
        lags_sql = f"if(behavior_type = {BUY}, sequence(0, {window_days}), {lags_sql})"
    exploded_df = events.selectExpr("*", f"explode({lags_sql}) AS days_before")
    return exploded_df.selectExpr("*", "date_add(event_date, days_before) AS label_day")


def window_counts() -> list[Column]:
    """Return the feature window's aggregate expressions for exploded events, excluding the label day itself."""
    counts = [
        f"count_if(behavior_type = {code} AND days_before > 0) AS {name}_cnt"
        for name, code in BEHAVIOR_CODES.items()
    ]
    last_day_counts = [
        f"count_if(behavior_type = {BEHAVIOR_CODES[name]} AND days_before = 1) AS last_day_{name}_cnt"
        for name in ("view", "cart", "buy")
    ]
    last_time = "max(if(days_before > 0, event_time, NULL)) AS last_time"
    return [expr(aggregate) for aggregate in (*counts, *last_day_counts, last_time)]


def merge_window_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial ``window_counts`` computed over disjoint sets of events."""
    return partial_counts.groupBy(*PAIR_WINDOW_KEY).agg(
        *sum_columns(*COUNT_COLUMNS, *LAST_DAY_COUNT_COLUMNS),
        F.max("last_time").alias("last_time"),
    )


def derive_features(counts: DataFrame, settings: Settings) -> DataFrame:
    """Add the interest score, cart ratio and recency features derived from ``window_counts``."""
    return counts.withColumns(
        {
            "script_b_score": interest_score(settings.weights),
            "cart_ratio": cart_ratio(),
            "hours_to_pred": hours_until("label_day", "last_time"),
        }
    )


def pair_outcomes(
    log: EventLog,
    settings: Settings,
    label_days: Collection[date],
    enrich: Enrichment | None = None,
) -> DataFrame:
    """Compute ``window_counts`` and label-day ``n_buys`` for pairs active in a window or bought on its label day.

    ``enrich`` may add event columns that depend only on the pair; these are kept in the result.
    Joining before the explode shuffles far less data than joining onto the wide rows of every window.
    """
    events = log.events(shift_days(label_days, range(-settings.window_days, 1)))
    enriched_df = enrich(events) if enrich else events
    return (
        explode_to_windows(enriched_df, settings.window_days, with_outcome=True)
        .filter(is_on_days("label_day", label_days))
        .groupBy(
            *PAIR_WINDOW_KEY,
            *(name for name in enriched_df.columns if name not in events.columns),
        )
        .agg(*window_counts(), expr("count_if(days_before = 0) AS n_buys"))
    )


def labelled_pairs(
    log: EventLog,
    settings: Settings,
    label_days: Collection[date] | None = None,
    enrich: Enrichment | None = None,
) -> DataFrame:
    """Return features and ``label`` for the pairs active in each window. Defaults to all training windows."""
    if label_days is None:
        label_days = training_days(log, settings)
    active_pairs = pair_outcomes(log, settings, label_days, enrich).filter(
        "last_time IS NOT NULL"
    )
    return (
        derive_features(active_pairs, settings)
        .withColumn("label", expr("int(n_buys > 0)"))
        .drop("n_buys")
    )


def candidate_pairs(
    log: EventLog, settings: Settings, label_days: Collection[date] | None = None
) -> DataFrame:
    """Return features for the candidate pairs to score. Defaults to the day after the log ends."""
    if label_days is None:
        label_days = prediction_days(log)
    return as_candidates(pair_counts(log, settings, label_days), settings)


def pair_counts(
    log: EventLog, settings: Settings, label_days: Collection[date]
) -> DataFrame:
    """Compute ``window_counts`` for every pair active in the windows of ``label_days``."""
    events = log.events(shift_days(label_days, range(-settings.window_days, 0)))
    return (
        explode_to_windows(events, settings.window_days)
        .filter(is_on_days("label_day", label_days))
        .groupBy(*PAIR_WINDOW_KEY)
        .agg(*window_counts())
    )


def as_candidates(counts: DataFrame, settings: Settings) -> DataFrame:
    """Derive features from ``window_counts`` and filter to the pairs eligible for scoring."""
    is_candidate = "script_b_score > 0"
    if settings.keep_last_day_interest:
        is_candidate += " OR last_day_view_cnt > 0 OR last_day_cart_cnt > 0"
    return derive_features(counts, settings).filter(is_candidate)
