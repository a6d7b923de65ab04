"""Fit one model per window and tune its threshold on the same window."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from cartcast.operators.boosting import PurchaseModel
from cartcast.operators.events import EventLog
from cartcast.operators.thresholds import best_threshold_per_day, mean_recent_threshold
from cartcast.operators.training_set import TrainingSet
from cartcast.runtime import map_concurrently
from cartcast.settings import Settings
from cartcast.sources.locations import Metrics, Location


@dataclass(frozen=True)
class WindowFit:
    """A window's model with its best threshold in ``hundredths``. The ``f1`` is in-sample and therefore optimistic."""

    model: PurchaseModel
    hundredths: int
    f1: float


@dataclass(frozen=True)
class ProductionFit:
    """The model and threshold for next-day prediction, with each source window's label day, threshold and F1."""

    model: PurchaseModel
    threshold: float
    windows: list[Metrics]


def fit_window(training: TrainingSet, day: date, settings: Settings) -> WindowFit:
    """Fit a model on the window's balanced sample and tune its threshold on the full, imbalanced window."""
    model = PurchaseModel.fit(training.sample(day), settings)
    (best,) = best_threshold_per_day(
        model.score(training.whole(day)), [settings]
    ).collect()
    return WindowFit(model, best.hundredths, best.f1)


def fit_latest_model(
    log: EventLog, settings: Settings, output: Location | None = None
) -> PurchaseModel | None:
    """Fit a model on the latest eligible window, or return None if no window is eligible."""
    training = TrainingSet.from_log(log, settings, latest=1, output=output)
    return (
        PurchaseModel.fit(training.sample(training.days[-1]), settings)
        if training.windows
        else None
    )


def fit_production_model(
    log: EventLog, settings: Settings, output: Location
) -> ProductionFit | None:
    """Fit the latest eligible windows and return the last model with their mean threshold, or None if there are none.

    Older windows affect neither the model nor the threshold, so they are skipped.
    """
    training = TrainingSet.from_log(
        log, settings, latest=settings.threshold_windows, output=output
    )
    fits = map_concurrently(
        output.spark, lambda day: fit_window(training, day, settings), training.days
    )
    if not fits:
        return None
    window_metrics = [
        {"label_day": str(day), "threshold": fit.hundredths / 100, "f1": fit.f1}
        for day, fit in zip(training.days, fits)
    ]
    return ProductionFit(
        fits[-1].model,
        mean_recent_threshold([fit.hundredths for fit in fits], settings),
        window_metrics,
    )
