"""Find the score threshold that maximises F1.

The input is always *outcomes*: rows with ``label_day``, ``score``, and the counts ``pos_n`` and ``neg_n`` of bought
and unbought pairs that the row represents. A pair is predicted positive if its score is at least the threshold.
Thresholds are held as integer hundredths until they are applied, which keeps their means exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from cartcast.functions.metrics import f1_score, grid_floor, sum_columns
from cartcast.operators.windows import search_backwards
from cartcast.settings import Settings

# Used for days on which no threshold yields a true positive.
FALLBACK_THRESHOLD_HUNDREDTHS = 50


def as_outcomes(scored: DataFrame) -> DataFrame:
    """Convert individual pairs with ``score`` and ``label`` to outcomes."""
    return scored.selectExpr(
        "label_day", "score", "bigint(label) AS pos_n", "bigint(1 - label) AS neg_n"
    )


def bin_outcomes(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate outcomes into score bins that are lossless for any grid threshold or mean of recent thresholds."""
    steps = 100 * math.lcm(*range(1, settings.threshold_windows + 1))
    score = grid_floor("score", steps) / steps if steps < 2**31 else col("score")
    return outcomes.groupBy("label_day", score.alias("score")).agg(
        *sum_columns("pos_n", "neg_n")
    )


def confusion_counts(threshold_col: str) -> list[Column]:
    """Return the aggregates ``tp``, ``fp`` and ``fn`` for outcomes at the threshold in ``threshold_col``."""
    return [
        expr(f"sum(if(score >= {threshold_col}, pos_n, 0)) AS tp"),
        expr(f"sum(if(score >= {threshold_col}, neg_n, 0)) AS fp"),
        expr(f"sum(if(score >= {threshold_col}, 0, pos_n)) AS fn"),
    ]


def threshold_curve(outcomes: DataFrame, presets: Sequence[Settings]) -> DataFrame:
    """Return (label_day, preset, hundredths, tp, fp, fn, f1) for every threshold on each preset's grid.

    Outcomes are first aggregated into 100 bins per day; all thresholds are then evaluated on those bins.
    """
    grids = ", ".join(
        f"'{settings.preset}', array({', '.join(map(str, settings.threshold_grid))})"
        for settings in presets
    )

    def sum_bins(count_col: str, comparison: str) -> str:
        return f"aggregate(bins, 0L, (n, bin) -> n + if(bin.start {comparison} hundredths, bin.{count_col}, 0L))"

    return (
        outcomes.groupBy("label_day", grid_floor("score", 100).alias("start"))
        .agg(*sum_columns("pos_n", "neg_n"))
        .groupBy("label_day")
        .agg(expr("collect_list(struct(start, pos_n, neg_n)) AS bins"))
        .selectExpr("*", f"explode(map({grids})) AS (preset, grid)")
        .selectExpr("*", "explode(grid) AS hundredths")
        .selectExpr(
            "label_day",
            "preset",
            "hundredths",
            f"{sum_bins('pos_n', '>=')} AS tp",
            f"{sum_bins('neg_n', '>=')} AS fp",
            f"{sum_bins('pos_n', '<')} AS fn",
        )
        .withColumn("f1", f1_score())
    )


def best_threshold_per_day(
    outcomes: DataFrame, presets: Sequence[Settings]
) -> DataFrame:
    """Return (label_day, preset, pos_n, hundredths, f1) at the lowest threshold that maximises each day's F1."""
    best_threshold = "min_by(hundredths, struct(-f1, hundredths))"
    return (
        threshold_curve(outcomes, presets)
        .groupBy("label_day", "preset")
        .agg(
            expr("max(tp + fn) AS pos_n"),
            expr(
                f"if(max(f1) > 0, {best_threshold}, {FALLBACK_THRESHOLD_HUNDREDTHS}) AS hundredths"
            ),
            expr("max(f1) AS f1"),
        )
    )


def threshold_history(outcomes: DataFrame, presets: Sequence[Settings]) -> DataFrame:
    """Return ``best_threshold_per_day`` for each preset's eligible days, with the rolling mean ``next_threshold``."""
    preset_window = Window.partitionBy("preset").orderBy("label_day")
    is_eligible = lit(False)
    next_threshold = lit(None)
    for settings in presets:
        matches_preset = col("preset") == settings.preset
        rolling_window = preset_window.rowsBetween(
            1 - settings.threshold_windows, Window.currentRow
        )
        rolling_mean = F.sum("hundredths").over(rolling_window) / (
            100 * count("*").over(rolling_window)
        )
        next_threshold = when(matches_preset, rolling_mean).otherwise(next_threshold)
        is_eligible |= matches_preset & expr(
            f"pos_n >= {settings.min_positives} AND label_day >= DATE '{settings.first_label_day}'"
        )
    return (
        best_threshold_per_day(outcomes, presets)
        .filter(is_eligible)
        .withColumn("next_threshold", next_threshold)
    )


def summarise_history(history: DataFrame) -> DataFrame:
    """Summarise a ``threshold_history`` per preset, with the mean best F1 and the threshold for the next day."""
    return history.groupBy("preset").agg(
        expr("count(*) AS n_windows"),
        expr("max(label_day) AS last_label_day"),
        expr("avg(f1) AS mean_f1"),
        expr("max_by(next_threshold, label_day) AS final_threshold"),
    )


def tune_threshold(
    days: list[date],
    get_outcomes: Callable[[list[date]], DataFrame],
    settings: Settings,
) -> float | None:
    """Return the mean best threshold of the latest eligible ``days``, or None if no day is eligible."""

    def collect_thresholds(label_days: list[date]) -> list[int]:
        rows = sorted(
            best_threshold_per_day(get_outcomes(label_days), [settings]).collect(),
            key=lambda row: row.label_day,
        )
        return [row.hundredths for row in rows if row.pos_n >= settings.min_positives]

    return mean_recent_threshold(
        search_backwards(days, settings.threshold_windows, collect_thresholds), settings
    )


def mean_recent_threshold(
    hundredths: Sequence[int], settings: Settings
) -> float | None:
    """Average the latest of the eligible days' best thresholds, given oldest first. Return None if there are none."""
    recent = hundredths[-settings.threshold_windows :]
    return sum(recent) / (100 * len(recent)) if recent else None
