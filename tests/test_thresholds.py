from dataclasses import replace

import pytest

from cartcast import MAIN, VARIANT
from cartcast.operators.thresholds import (
    as_outcomes,
    best_threshold_per_day,
    mean_recent_threshold,
    threshold_history,
)
from cartcast.runtime import create_local_df
from tests.shops import day
from tests.support import collect_sorted


def make_outcomes(spark, *daily_scores):
    rows = (
        {"label_day": day(10 + index), "score": score, "label": label}
        for index, scored in enumerate(daily_scores)
        for score, label in scored
    )
    return as_outcomes(
        create_local_df(spark, "label_day date, score double, label int", rows)
    )


@pytest.mark.parametrize(
    ("scored", "main", "variant"),
    [
        pytest.param(
            [(0.905, 1), (0.705, 0), (0.605, 1), (0.305, 0), (0.205, 0)],
            (31, 0.8),
            (35, 0.8),
            id="tie",
        ),
        pytest.param([(0.9, 0), (0.2, 0)], (50, 0.0), (50, 0.0), id="no positives"),
        pytest.param(
            [(0.05, 1), (0.9, 0)], (50, 0.0), (50, 0.0), id="positives below the grid"
        ),
        pytest.param(
            [(0.29, 1), (0.28, 0)], (29, 1.0), (10, 2 / 3), id="score on the threshold"
        ),
        pytest.param(
            [(7.0, 1), (0.93, 0)], (94, 1.0), (10, 2 / 3), id="score above the grid"
        ),
    ],
)
def test_selects_lowest_threshold_with_best_f1(spark, scored, main, variant):
    best_df = best_threshold_per_day(make_outcomes(spark, scored), [MAIN, VARIANT])
    assert collect_sorted(best_df, "preset", "hundredths", "f1") == [
        ("main", *main),
        ("variant", *variant),
    ]


def test_only_the_latest_thresholds_are_averaged():
    assert mean_recent_threshold([20, 40, 50, 90], MAIN) == 0.6
    assert mean_recent_threshold([20, 40], MAIN) == 0.3
    assert mean_recent_threshold([], MAIN) is None


def test_threshold_history_skips_days_with_too_few_positives(spark):
    def make_scores(best_hundredths, pos_n=5):
        return [(best_hundredths / 100, 1)] * pos_n + [((best_hundredths - 1) / 100, 0)]

    outcomes_df = make_outcomes(
        spark,
        make_scores(20),
        make_scores(40),
        make_scores(77, pos_n=4),
        make_scores(50),
        make_scores(90),
    )
    history_df = threshold_history(
        outcomes_df, [MAIN, replace(MAIN, preset="short", threshold_windows=1)]
    )
    thresholds = [
        row[-1]
        for row in collect_sorted(history_df, "preset", "label_day", "next_threshold")
    ]
    assert thresholds == [0.2, 0.3, 110 / 300, 0.6, 0.2, 0.4, 0.5, 0.9]
