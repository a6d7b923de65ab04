"""Column expressions for scores, counts and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite(column: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Null input yields null."""
    return expr(f"{column} > double('-inf') AND {column} < double('inf')")


def grid_floor(score: str, steps: int) -> Column:
    """Return the largest k from 0 to ``steps - 1`` with ``score >= k / steps``, or 0 if there is none.

    Flooring the product would misplace scores on a bin boundary: in floating point, 0.29 * 100 is just below 29.
    """
    nearest = f"int(rint(least(greatest({score}, 0D), 1D) * {steps}))"
    return expr(
        f"least(greatest({nearest} - int({score} < {nearest} / {steps}D), 0), {steps - 1})"
    )


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def f1_score(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> Column:
    """Return the F1 score of the positive class, or 0 if there are no predicted or actual positives."""
    return ratio_or_zero(f"2 * ({tp})", f"2 * ({tp}) + ({fp}) + ({fn})")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]
