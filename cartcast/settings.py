"""Prediction job settings and their two presets."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from typing import Any


@dataclass(frozen=True)
class BehaviorWeights:
    """Fixed interest weight for each behaviour type, expressed as purchases per event of that type."""

    view: float = 20989 / 1863827
    fav: float = 20989 / 32506
    cart: float = 20989 / 53646
    buy: float = 1.0


@dataclass(frozen=True)
class TreeSettings:
    """Size and regularisation hyperparameters for the boosted trees."""

    n_trees: int = 1500
    learning_rate: float = 0.05
    max_leaves: int = 32
    min_leaf_rows: int = 50
    feature_fraction: float = 0.8
    row_fraction: float = 1.0
    min_split_gain: float = 0.0
    max_bins: int = 255

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.min_leaf_rows < 1 or self.max_leaves < 2:
            raise ValueError(
                "a model needs at least one tree, two leaves and one row per leaf"
            )

    @property
    def max_depth(self) -> int:
        """The maximum depth at which a tree cannot exceed ``max_leaves`` leaves."""
        return self.max_leaves.bit_length() - 1


@dataclass(frozen=True)
class Settings:
    """Training and recommendation settings for a run.

    Attributes:
        preset: Name under which results are reported.
        window_days: Length in days of the feature window preceding each label day.
        first_window_start: Windows starting before this date are excluded from training.
        min_positives: Minimum number of purchased pairs for a window to be eligible for training.
        ratio_limits: Positive counts at which the next entry in ``negative_ratios`` applies.
        negative_ratios: Negatives sampled per positive, ordered from small to large windows.
        threshold_step: Step between candidate thresholds, in hundredths.
        threshold_windows: Number of most recent eligible windows whose best thresholds are averaged.
        keep_last_day_interest: Score pairs viewed or added to the cart on the last day even if their
            weighted interest is zero.
    """

    preset: str = "main"
    window_days: int = 2
    first_window_start: date | None = None
    min_positives: int = 5
    ratio_limits: tuple[int, ...] = (100, 500)
    negative_ratios: tuple[float, ...] = (3, 2, 1.5)
    threshold_step: int = 1
    threshold_windows: int = 3
    keep_last_day_interest: bool = True
    seed: int = 42
    weights: BehaviorWeights = BehaviorWeights()
    trees: TreeSettings = TreeSettings()

    def __post_init__(self) -> None:
        for name in (
            "window_days",
            "min_positives",
            "threshold_step",
            "threshold_windows",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if len(self.negative_ratios) != len(self.ratio_limits) + 1:
            raise ValueError("negative_ratios needs one entry more than ratio_limits")

    @property
    def threshold_grid(self) -> range:
        """The candidate thresholds, in hundredths."""
        return range(10, 95, self.threshold_step)

    @property
    def first_label_day(self) -> date:
        """The earliest label day whose window starts on or after ``first_window_start``."""
        if self.first_window_start is None:
            return date.min
        return self.first_window_start + timedelta(days=self.window_days)

    def with_trees(self, **overrides: Any) -> Settings:
        """Return a copy with the given tree settings overridden."""
        return replace(self, trees=replace(self.trees, **overrides))

    def to_json(self) -> dict[str, Any]:
        start = self.first_window_start
        return asdict(self) | {"first_window_start": start and start.isoformat()}

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> Settings:
        start = data["first_window_start"]
        parsed_fields = {
            "first_window_start": start and date.fromisoformat(start),
            "ratio_limits": tuple(data["ratio_limits"]),
            "negative_ratios": tuple(data["negative_ratios"]),
            "weights": BehaviorWeights(**data["weights"]),
            "trees": TreeSettings(**data["trees"]),
        }
        return cls(**(data | parsed_fields))


MAIN = Settings()

VARIANT = Settings(
    preset="variant",
    first_window_start=date(2014, 12, 1),
    negative_ratios=(5, 3, 2),
    threshold_step=5,
    keep_last_day_interest=False,
    trees=TreeSettings(n_trees=1000),
)

PRESETS = {settings.preset: settings for settings in (MAIN, VARIANT)}
