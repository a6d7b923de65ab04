"""Next-day purchase prediction and e-commerce behaviour analytics on Apache Spark."""

from cartcast.settings import (
    MAIN,
    PRESETS,
    VARIANT,
    BehaviorWeights,
    Settings,
    TreeSettings,
)

__all__ = ["MAIN", "PRESETS", "VARIANT", "BehaviorWeights", "Settings", "TreeSettings"]
