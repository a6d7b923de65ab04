"""Jobs that evaluate external scores against actual purchases and tune the score threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag

from cartcast.functions.behavior import BUY, CART
from cartcast.functions.metrics import f1_score, grid_floor, sum_columns
from cartcast.functions.times import is_on_days
from cartcast.operators.calibration import Calibration
from cartcast.operators.ranking import compute_ranking_metrics
from cartcast.operators.scores import (
    filter_past_scores,
    score_outcomes,
    scored_days,
    deduplicate_scores,
    filter_valid_scores,
)
from cartcast.operators.selection import as_signals, compare_strategies
from cartcast.operators.thresholds import (
    best_threshold_per_day,
    bin_outcomes,
    confusion_counts,
    summarise_history,
    threshold_curve,
    threshold_history,
)
from cartcast.operators.windows import prediction_days, shift_days
from cartcast.plans.common import open_catalog, open_log
from cartcast.runtime import create_local_df
from cartcast.settings import MAIN, PRESETS, Settings
from cartcast.sources.locations import PathName
from cartcast.sources.sinks import checkpoint_df
from cartcast.sources.tables import read_table


def f1_curve(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Compute the confusion counts and F1 at every candidate threshold for each past day."""
    return threshold_curve(_load_past_outcomes(spark, data_dir), [settings]).drop(
        "preset"
    )


def best_thresholds(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return each past day's best threshold and its F1 on both the fine and coarse grids."""
    best = best_threshold_per_day(
        _load_past_outcomes(spark, data_dir), list(PRESETS.values())
    )
    return best.selectExpr(
        "label_day", "preset", "pos_n", "hundredths / 100 AS threshold", "f1"
    )


def final_threshold(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return the mean best F1 across eligible days and the next-day threshold for each preset."""
    return summarise_history(
        threshold_history(_load_outcomes(spark, data_dir), list(PRESETS.values()))
    )


def walk_forward_thresholds(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Evaluate each eligible day at the threshold tuned on earlier days, including its best F1 for comparison."""
    outcomes = checkpoint_df(bin_outcomes(_load_outcomes(spark, data_dir), settings))
    prior_threshold = lag("next_threshold").over(
        Window.partitionBy("preset").orderBy("label_day")
    )
    daily_thresholds = (
        threshold_history(outcomes, [settings])
        .select(
            "label_day", prior_threshold.alias("threshold"), col("f1").alias("best_f1")
        )
        .filter("threshold IS NOT NULL")
    )
    # Small enough to broadcast: there is only one row per day.
    return (
        outcomes.join(broadcast(daily_thresholds), "label_day")
        .groupBy(*daily_thresholds.columns)
        .agg(*confusion_counts("threshold"))
        .select(
            "label_day",
            "threshold",
            "tp",
            "fp",
            "fn",
            f1_score().alias("f1"),
            "best_f1",
        )
    )


def fusion_backtest(
    spark: SparkSession, data_dir: PathName, threshold: float = 0.5
) -> DataFrame:
    """Evaluate the score threshold, the cart rule and their union against each past day's catalogue purchases."""
    log = open_log(spark, data_dir)
    scores = filter_valid_scores(
        filter_past_scores(read_table(spark, data_dir, "pair_scores"), log)
    )
    is_cart = f"behavior_type = {CART}"
    events = log.only(CART, BUY).events(shift_days(scored_days(scores), range(-1, 1)))
    events = events.withColumn(
        "label_day", expr(f"date_add(event_date, int({is_cart}))")
    )
    signals = as_signals(
        scores.filter(col("score") >= threshold), by_score="true"
    ).union(as_signals(events, by_cart=is_cart, bought=f"behavior_type = {BUY}"))
    return compare_strategies(
        scores.select("label_day").distinct(),
        signals,
        open_catalog(spark, data_dir, log.rows),
    )


def score_ranking_quality(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Compute the exact AUC and average precision of the scores for each past day."""
    return compute_ranking_metrics(_load_past_outcomes(spark, data_dir), ["label_day"])


def score_calibration(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Compare the mean score with the observed purchase rate in ten score bins across all eligible days."""
    return (
        _load_outcomes(spark, data_dir)
        .groupBy("label_day", grid_floor("score", 10).alias("band"))
        .agg(expr("count(*) AS n_pairs"), *sum_columns("pos_n", "score"))
        .withColumn("day_pos_n", F.sum("pos_n").over(Window.partitionBy("label_day")))
        .filter(col("day_pos_n") >= settings.min_positives)
        .groupBy("band")
        .agg(*sum_columns("n_pairs", "pos_n", "score"))
        .selectExpr(
            "band",
            "n_pairs",
            "pos_n",
            "score / n_pairs AS mean_score",
            "pos_n / n_pairs AS buy_rate",
        )
    )


def item_demand_forecast(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Forecast next-day buyers per catalogue item using scores calibrated on eligible past days."""
    log = open_log(spark, data_dir)
    scores = read_table(spark, data_dir, "pair_scores")
    calibration = Calibration.fit(score_outcomes(scores, log), settings.min_positives)
    if calibration is None:
        return create_local_df(
            spark,
            "label_day date, item_id bigint, n_pairs bigint, expected_buyers double",
        )
    calibrated = calibration.with_probability(
        deduplicate_scores(scores.filter(is_on_days("label_day", prediction_days(log))))
    )
    item_demand = calibrated.groupBy("label_day", "item_id").agg(
        expr("count(*) AS n_pairs"), expr("sum(probability) AS expected_buyers")
    )
    return open_catalog(spark, data_dir, scores).restrict(item_demand)


def _load_outcomes(spark: SparkSession, data_dir: PathName) -> DataFrame:
    return score_outcomes(
        read_table(spark, data_dir, "pair_scores"), open_log(spark, data_dir)
    )


def _load_past_outcomes(spark: SparkSession, data_dir: PathName) -> DataFrame:
    log = open_log(spark, data_dir)
    return score_outcomes(
        filter_past_scores(read_table(spark, data_dir, "pair_scores"), log), log
    )
