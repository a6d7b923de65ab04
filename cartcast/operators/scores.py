"""Scores from outside the model: an external score table, or the hand-weighted interest score."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartcast.columns import PAIR_WINDOW_KEY
from cartcast.functions.behavior import BUY
from cartcast.functions.metrics import is_finite
from cartcast.functions.times import is_on_days
from cartcast.operators.events import EventLog, ParsedLog, RawLog
from cartcast.operators.selection import select_purchases
from cartcast.operators.thresholds import as_outcomes


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a non-null label day and pair key and a finite score."""
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in PAIR_WINDOW_KEY)
    return (
        scores.filter(keys_not_null)
        .filter(is_finite("score"))
        .select(*PAIR_WINDOW_KEY, "score")
    )


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Keep the highest valid score for each label day and pair."""
    return (
        filter_valid_scores(scores)
        .groupBy(*PAIR_WINDOW_KEY)
        .agg(expr("max(score) AS score"))
    )


def filter_past_scores(scores: DataFrame, log: EventLog) -> DataFrame:
    """Keep scores up to the log's last day, for which outcomes are known."""
    return scores.filter(
        f"label_day <= DATE '{log.last_day}'" if log.totals else "false"
    )


def scored_days(scores: DataFrame) -> list[date]:
    """Return the distinct label days in ``scores`` within Python's date range. Collects only one row per day."""
    days = (
        scores.select("label_day")
        .filter(f"label_day BETWEEN DATE '{date.min}' AND DATE '{date.max}'")
        .distinct()
    )
    return sorted(day for (day,) in days.collect())


def score_outcomes(
    scores: DataFrame, log: RawLog | ParsedLog, days: Collection[date] | None = None
) -> DataFrame:
    """Return outcomes for the scored pairs on ``days`` (default: all label days). Unscored purchases are ignored.

    Scores and purchases go through one aggregation, which deduplicates and matches them in a single shuffle.
    """
    if days is None:
        days = scored_days(scores)
    else:
        scores = scores.filter(is_on_days("label_day", days))
    purchases = select_purchases(log.only(BUY).events(days)).selectExpr(
        *PAIR_WINDOW_KEY, "1 AS label"
    )
    pairs = (
        filter_valid_scores(scores)
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy(*PAIR_WINDOW_KEY)
        .agg(expr("max(score) AS score"), expr("coalesce(max(label), 0) AS label"))
    )
    return as_outcomes(pairs.filter("score IS NOT NULL"))


def score_by_interest(pairs: DataFrame) -> DataFrame:
    """Add a ``score`` below 1 that increases monotonically with the hand-weighted interest score."""
    return pairs.withColumn("score", expr("script_b_score / (1 + script_b_score)"))
