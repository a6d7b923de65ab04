"""Jobs that backtest all windows and train the production model."""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from cartcast.columns import PAIR_WINDOW_KEY
from cartcast.functions.times import TimeFormats
from cartcast.operators.boosting import PurchaseModel
from cartcast.operators.events import EventLog
from cartcast.operators.features import candidate_pairs
from cartcast.operators.thresholds import mean_recent_threshold
from cartcast.operators.training_set import TrainingSet, TrainingWindow
from cartcast.operators.tuning import fit_latest_model, fit_window
from cartcast.operators.windows import shift_days, training_days
from cartcast.plans.common import log_path_in, open_log_at
from cartcast.runtime import map_concurrently, create_local_df
from cartcast.settings import MAIN, VARIANT, Settings
from cartcast.sources.locations import (
    Metrics,
    Location,
    PathName,
    resolve_output_dir,
    write_report,
)
from cartcast.sources.sinks import write_csv, write_table
from cartcast.sources.stages import Stage

_METRICS_SCHEMA = "label_day date, pos_n bigint, neg_n bigint, train_n bigint, n_trees int, threshold double, f1 double"
_SCORES_SCHEMA = (
    "label_day date, user_id bigint, item_id bigint, n_trees int, score double"
)


def run_backtest(
    spark: SparkSession,
    log_path: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Fit and tune a model on every eligible window of a CSV or Parquet log, returning one row of metrics for each.

    Metrics are checkpointed to ``<output>/windows`` as each window completes. Later runs skip that window, including
    feature generation, unless the settings or its daily event counts have changed. A restarted run also reuses
    the aggregated windows in ``<output>/patterns``. The last window's model is saved to ``<output>/models/<day>``.
    """
    output = resolve_output_dir(spark, output_dir)
    log = open_log_at(log_path, output, time_formats)
    stages = {
        day: _window_stage(log, day, settings, output)
        for day in training_days(log, settings)
    }
    metrics = {
        day: saved_metrics
        for day, stage in stages.items()
        if (saved_metrics := stage.figures())
    }
    training_set = TrainingSet.resumed(log, settings, metrics.keys(), output)
    model_day = max([*metrics, *training_set.days], default=None)
    model_dir = output / "models" / model_day

    def fit(window: TrainingWindow) -> Metrics:
        tuned = fit_window(training_set, window.label_day, settings)
        if window.label_day == model_day:
            tuned.model.save(model_dir)
        return {
            "pos_n": window.pos_n,
            "neg_n": window.neg_n,
            "train_n": window.train_n,
            "n_trees": tuned.model.n_trees,
            "hundredths": tuned.hundredths,
            "threshold": tuned.hundredths / 100,
            "f1": tuned.f1,
            "model_saved": window.label_day == model_day,
        }

    def fit_and_checkpoint(window: TrainingWindow) -> tuple[date, Metrics]:
        return window.label_day, stages[window.label_day].run(lambda: fit(window))

    # Fit the most recent windows first, since they matter most if the run is interrupted.
    metrics.update(
        map_concurrently(spark, fit_and_checkpoint, reversed(training_set.windows))
    )
    if metrics and not metrics[model_day]["model_saved"]:
        # The log was truncated to a window that was not the latest when fitted, so its model was never saved.
        fit_latest_model(log, settings).save(model_dir)
    window_metrics = [{"label_day": day, **metrics[day]} for day in sorted(metrics)]
    write_report(
        output,
        n_windows=len(window_metrics),
        mean_f1=fmean(row["f1"] for row in window_metrics) if window_metrics else None,
        final_threshold=mean_recent_threshold(
            [row["hundredths"] for row in window_metrics], settings
        ),
        model_day=model_day,
    )
    return write_table(
        create_local_df(spark, _METRICS_SCHEMA, window_metrics).coalesce(1),
        output / "metrics",
    )


def window_backtest(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Balance the classes, fit boosted trees and find the best in-sample threshold for every sliding window."""
    return run_backtest(spark, log_path_in(spark, data_dir), output_dir, settings)


def window_backtest_variant(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = VARIANT,
) -> DataFrame:
    """Run the backtest with the variant preset: later start, more negatives and coarser thresholds."""
    return window_backtest(spark, data_dir, output_dir, settings)


def run_training(
    spark: SparkSession,
    log_path: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Fit and save the production model, then reload it from storage and score the next-day candidates.

    The scores are also exported to ``<output>/scores_csv``, which the score profile job can read.
    """
    output = resolve_output_dir(spark, output_dir)
    log = open_log_at(log_path, output, time_formats)
    fitted = fit_latest_model(log, settings, output)
    if fitted is None:
        write_report(output, **log.extent(), trained=False)
        return create_local_df(spark, _SCORES_SCHEMA)
    fitted.save(output / "model")
    model = PurchaseModel.load(output / "model")
    scores = model.score_pairs(candidate_pairs(log, model.settings))
    saved_scores = write_table(
        scores.selectExpr(*PAIR_WINDOW_KEY, f"{model.n_trees} AS n_trees", "score"),
        output / "scores",
    )
    write_csv(saved_scores.drop("n_trees"), output / "scores_csv")
    write_report(output, **log.extent(), trained=True)
    return saved_scores


def train_latest_model(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
) -> DataFrame:
    """Fit the model on the latest eligible window, save it, and score all next-day candidates."""
    return run_training(spark, log_path_in(spark, data_dir), output_dir, settings)


def _window_stage(
    log: EventLog, label_day: date, settings: Settings, output: Location
) -> Stage:
    totals = [
        log.totals.get(day)
        for day in shift_days([label_day], range(-settings.window_days, 1))
    ]
    return Stage(
        output / "windows" / f"{label_day}.json",
        {"day_totals": totals, "settings": settings.to_json()},
    )
