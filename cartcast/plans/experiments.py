"""Model experiments: backtesting, pooled training, loss curves, hyperparameter search and feature importance."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cartcast.columns import FEATURE_COLUMNS, PAIR_WINDOW_KEY
from cartcast.functions.metrics import f1_score
from cartcast.functions.times import is_on_days
from cartcast.operators.boosting import PurchaseModel
from cartcast.operators.features import labelled_pairs
from cartcast.operators.ranking import compute_ranking_metrics
from cartcast.operators.sampling import balanced_sample, class_counts
from cartcast.operators.thresholds import confusion_counts, mean_recent_threshold
from cartcast.operators.training_set import (
    TrainingSet,
    eligible_windows,
    max_negative_count,
    store_patterns,
)
from cartcast.operators.tuning import fit_latest_model, fit_window
from cartcast.operators.weight_fit import fit_count_weights
from cartcast.plans.common import open_log
from cartcast.runtime import map_concurrently, run_concurrently, create_local_df
from cartcast.settings import MAIN, PRESETS, Settings
from cartcast.sources.locations import (
    Metrics,
    PathName,
    resolve_output_dir,
    write_report,
)
from cartcast.sources.partitioned import PartitionedTable
from cartcast.sources.sinks import checkpoint_df, write_table

_SEARCH_SCHEMA = (
    "preset string, max_leaves int, train_day date, test_day date, pos_n bigint, "
    "threshold double, tp bigint, fp bigint, f1 double, is_best boolean"
)
_CURVE_SCHEMA = (
    "n_trees int, train_day date, test_day date, train_loss double, test_loss double"
)


def holdout_backtest(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Run a walk-forward backtest, evaluating each eligible window with a model and threshold from earlier windows."""
    log = open_log(spark, data_dir)
    output = resolve_output_dir(spark, output_dir)
    training = TrainingSet.resumed(log, settings, (), output)
    folds = list(zip(training.days, training.days[1:]))
    holdout_scores = PartitionedTable(
        output / "held_out_scores",
        "label_day date, score double, pos_n bigint, neg_n bigint",
        "label_day",
    )

    def fit_and_score_fold(fold: tuple[date, date]) -> int:
        model_day, label_day = fold
        tuned = fit_window(training, model_day, settings)
        outcomes = tuned.model.score(training.whole(label_day)).select(
            "score", "pos_n", "neg_n"
        )
        write_table(outcomes, holdout_scores.partition(label_day))
        return tuned.hundredths

    thresholds = map_concurrently(spark, fit_and_score_fold, folds)
    fold_thresholds = create_local_df(
        spark,
        "label_day date, model_day date, threshold double",
        (
            {
                "label_day": label_day,
                "model_day": model_day,
                "threshold": mean_recent_threshold(thresholds[:n], settings),
            }
            for n, (model_day, label_day) in enumerate(folds, start=1)
        ),
    )
    outcomes = holdout_scores.read(training.days[1:])
    # Safe to broadcast: with one row per window, the size is bounded by the number of days.
    return (
        outcomes.join(broadcast(fold_thresholds), "label_day")
        .groupBy(*fold_thresholds.columns)
        .agg(*confusion_counts("threshold"))
        .join(compute_ranking_metrics(outcomes, ["label_day"]), "label_day")
        .select(
            "label_day",
            "model_day",
            "pos_n",
            "neg_n",
            "threshold",
            "tp",
            "fp",
            f1_score().alias("f1"),
            "auc",
        )
    )


def pooled_windows_model(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Fit and save one model on pooled samples from all earlier windows, and score the latest as a holdout set."""
    with eligible_windows(open_log(spark, data_dir), settings) as (windows, pairs):
        if len(windows) < 2:
            return create_local_df(
                spark,
                "label_day date, user_id bigint, item_id bigint, label int, score double",
            )
        is_holdout = is_on_days("label_day", [windows[-1].label_day])
        pooled = balanced_sample(
            pairs.filter(~is_holdout), settings, max_negative_count(windows)
        )
        model = PurchaseModel.fit(
            checkpoint_df(pooled.groupBy(*FEATURE_COLUMNS).agg(*class_counts())),
            settings,
        )
        scored = model.score_pairs(pairs.filter(is_holdout)).select(
            *PAIR_WINDOW_KEY, "label", "score"
        )
        output = resolve_output_dir(spark, output_dir)
        saved_scores, _ = run_concurrently(
            spark,
            lambda: write_table(scored, output / "scores"),
            lambda: model.save(output / "model"),
        )
        return saved_scores


def feature_importance(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Return each feature's share of the total split gain in the production model."""
    model = fit_latest_model(open_log(spark, data_dir), settings)
    importances = model.importances() if model else {}
    return create_local_df(
        spark,
        "feature string, feature_no int, importance double",
        (
            {"feature": feature, "feature_no": feature_no, "importance": importance}
            for feature_no, (feature, importance) in enumerate(
                importances.items(), start=1
            )
        ),
    )


def boosting_curve(
    spark: SparkSession, data_dir: PathName, settings: Settings = MAIN
) -> DataFrame:
    """Return the training and next-window test loss per boosting iteration, for tuning the number of trees."""
    training = TrainingSet.from_log(open_log(spark, data_dir), settings, latest=2)
    if len(training.windows) < 2:
        return create_local_df(spark, _CURVE_SCHEMA)
    train_day, test_day = training.days
    model = PurchaseModel.fit(training.sample(train_day), settings)
    curves = map_concurrently(
        spark,
        model.loss_by_tree_count,
        [training.sample(train_day), training.whole(test_day)],
    )
    split_days = {"train_day": train_day, "test_day": test_day}
    return create_local_df(
        spark,
        _CURVE_SCHEMA,
        (
            split_days
            | {"n_trees": n_trees, "train_loss": train_loss, "test_loss": test_loss}
            for n_trees, (train_loss, test_loss) in enumerate(zip(*curves), start=1)
        ),
    )


def model_settings_search(
    spark: SparkSession,
    data_dir: PathName,
    settings: Settings = MAIN,
    leaf_limits: tuple[int, ...] = (8, 32),
) -> DataFrame:
    """Run a grid search over presets (class balancing and threshold grid) and tree sizes, selecting by holdout F1.

    Each combination is fitted and tuned on the second latest eligible window and evaluated on the latest.
    All other hyperparameters, such as the number of trees, come from ``settings``.
    """
    presets = [
        replace(
            settings,
            preset=name,
            negative_ratios=preset.negative_ratios,
            threshold_step=preset.threshold_step,
        )
        for name, preset in PRESETS.items()
    ]
    with eligible_windows(open_log(spark, data_dir), settings, latest=2) as (
        windows,
        pairs,
    ):
        if len(windows) < 2:
            return create_local_df(spark, _SEARCH_SCHEMA)
        patterns = map_concurrently(
            spark, lambda preset: store_patterns(pairs, windows, preset), presets
        )
    patterns_by_preset = dict(zip(presets, patterns))
    train, test = windows

    def run_trial(params: tuple[Settings, int]) -> Metrics:
        preset, max_leaves = params
        training = TrainingSet(windows, patterns_by_preset[preset])
        tuned = fit_window(
            training, train.label_day, preset.with_trees(max_leaves=max_leaves)
        )
        threshold = tuned.hundredths / 100
        outcomes = tuned.model.score(training.whole(test.label_day))
        (metrics,) = (
            outcomes.agg(*confusion_counts(f"{threshold}D"))
            .withColumn("f1", f1_score())
            .collect()
        )
        return metrics.asDict() | {
            "preset": preset.preset,
            "max_leaves": max_leaves,
            "threshold": threshold,
        }

    trials = map_concurrently(spark, run_trial, product(presets, leaf_limits))
    best = max(trials, key=lambda trial: trial["f1"])
    split_info = {
        "train_day": train.label_day,
        "test_day": test.label_day,
        "pos_n": test.pos_n,
    }
    return create_local_df(
        spark,
        _SEARCH_SCHEMA,
        (trial | split_info | {"is_best": trial is best} for trial in trials),
    )


def fit_behavior_weights(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Fit weights for the four behavior counts using the next-day purchase labels of all windows."""
    fit = fit_count_weights(labelled_pairs(open_log(spark, data_dir), settings))
    output = resolve_output_dir(spark, output_dir)
    if fit is None:
        write_report(output, converged=False, iterations=0)
    else:
        write_report(
            output, converged=fit.converged, iterations=fit.iterations, loss=fit.loss
        )
    weights = fit.weights if fit else {}
    return create_local_df(
        spark,
        "term string, weight double",
        ({"term": term, "weight": weight} for term, weight in weights.items()),
    )
