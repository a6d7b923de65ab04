"""Calibrate model scores, which are inflated by class balancing, into purchase probabilities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from cartcast.functions.metrics import sum_columns
from cartcast.functions.times import is_on_days
from cartcast.sources.sinks import checkpoint_df


@dataclass(frozen=True)
class Calibration:
    """Isotonic regression from score to purchase probability, fitted on historical purchases.

    Predictions are linearly interpolated between observed scores and constant outside their range. Spark ML pools
    score ranges in parallel and then merges only the resulting steps, which are few because labels are binary.
    """

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, outcomes: DataFrame, min_positives: int) -> Calibration | None:
        """Fit on the days with at least ``min_positives`` positive outcomes, or return None if no day qualifies."""
        daily_counts = checkpoint_df(
            outcomes.groupBy("label_day", "score").agg(*sum_columns("pos_n", "neg_n"))
        )
        eligible_days = (
            daily_counts.groupBy("label_day")
            .agg(*sum_columns("pos_n"))
            .filter(f"pos_n >= {min_positives}")
            .collect()
        )
        if not eligible_days:
            return None
        rates = (
            daily_counts.filter(
                is_on_days("label_day", [row.label_day for row in eligible_days])
            )
            .groupBy("score")
            .agg(*sum_columns("pos_n", "neg_n"))
            .selectExpr(
                "score",
                "pos_n / (pos_n + neg_n) AS label",
                "double(pos_n + neg_n) AS n_pairs",
            )
        )
        return cls(
            IsotonicRegression(
                featuresCol="score", weightCol="n_pairs", predictionCol="probability"
            ).fit(rates)
        )

    def with_probability(self, scored: DataFrame) -> DataFrame:
        return self.model.transform(scored)
