"""Learn the four behaviour weights by logistic regression on each pair's event counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from cartcast.columns import COUNT_COLUMNS
from cartcast.sources.sinks import checkpoint_df


@dataclass(frozen=True)
class WeightFit:
    """A logistic regression result. ``weights`` holds the intercept and one coefficient per count column."""

    weights: dict[str, float]
    loss: float
    iterations: int
    converged: bool


def fit_count_weights(
    pairs: DataFrame, penalty: float = 0.0005, max_iterations: int = 500
) -> WeightFit | None:
    """Minimise the mean log loss of labelled pairs plus ``penalty`` times the sum of the squared weights.

    Pairs with equal counts and label are aggregated into one weighted row, which preserves the objective and makes
    each iteration a pass over a small table. Return None unless both classes are present.
    """
    examples = checkpoint_df(
        pairs.groupBy(*COUNT_COLUMNS, "label")
        .count()
        .select(
            array_to_vector(array(*COUNT_COLUMNS)).alias("features"), "label", "count"
        )
    )
    if examples.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(
        weightCol="count",
        # Spark's L2 term is half of regParam times the sum of squares.
        regParam=2 * penalty,
        standardization=False,
        tol=1e-12,
        maxIter=max_iterations,
    ).fit(examples)
    summary = model.summary
    return WeightFit(
        weights={"intercept": model.intercept}
        | dict(zip(COUNT_COLUMNS, model.coefficients.toArray().tolist())),
        loss=summary.objectiveHistory[-1],
        iterations=summary.totalIterations,
        converged=summary.totalIterations < max_iterations,
    )
