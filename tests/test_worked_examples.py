"""Check job output against hand-computed results, independently of the reference SQL."""

from datetime import datetime

import pytest

from cartcast.jobs import JOBS
from tests.shops import day, write_dataset
from tests.support import assert_rows, collect_sorted

VIEW = 20989 / 1863827
FAV = 20989 / 32506
CART = 20989 / 53646

EXPECTED_TINY_RESULTS = {
    "catalog_dimension": [(10, 100, 1, 1), (20, 201, 2, 2), (40, 400, 1, 1)],
    "window_calendar": [
        (day(17), "train", day(15), day(16), 5, True),
        (day(18), "train", day(16), day(17), 7, True),
        (day(19), "predict", day(17), day(18), 8, True),
    ],
    "purchase_labels": [
        (day(17), 1, 10, 2, True),
        (day(17), 2, 20, 1, False),
        (day(18), 4, 20, 1, False),
    ],
    "approx_hot_keys": [
        *(("item", item, n, 13) for item, n in {10: 9, 20: 3, 30: 1}.items()),
        *(
            ("user", user, n, 13)
            for user, n in {1: 6, 2: 2, 3: 1, 4: 2, 5: 1, 6: 1}.items()
        ),
    ],
    "behavior_weight_estimates": [
        (1, 3, 4 / 3, VIEW),
        (2, 1, 4.0, FAV),
        (3, 4, 1.0, CART),
        (4, 4, 1.0, 1.0),
    ],
    "category_conversion": [
        (-1, 0, 0, 1, 0, 1, 1, 0, 1.0, 0.0),
        (100, 3, 1, 2, 2, 1, 4, 1, 0.5, 0.25),
        (201, 0, 0, 1, 2, 1, 2, 2, 1.0, 1.0),
    ],
    "cart_to_buy_lag": [(-1, 1, 0.25, None), (0, 1, 0.25, 1.0), (1, 2, 0.5, 5.0)],
    "purchase_rate_by_recency": [
        (1, "open", 2, 1, 0.5),
        (12, "none", 1, 0, 0.0),
        (16, "none", 1, 0, 0.0),
        (48, "none", 1, 0, 0.0),
    ],
}

EXPECTED_SCORED_RESULTS = {
    "window_eligibility": [
        (day(3), 0, 1, False, False, False),
        *((day(day_num), 0, 0, False, False, False) for day_num in (4, 5)),
        (day(6), 0, 1, False, False, False),
        (day(7), 0, 1, False, False, False),
        (day(8), 5, 1, True, False, True),
        (day(9), 5, 2, True, True, True),
    ],
    "design_matrix": [
        *(
            (day(9), user, 1, [0, 0, 1, 1, CART + 1, 0, 0, 1, 1, 14], 1)
            for user in range(1, 6)
        ),
        (day(9), 6, 1, [1, 0, 0, 0, VIEW, 0, 0, 0, 0, 36], 0),
        (day(9), 7, 1, [0, 0, 0, 1, 1, 0, 0, 1, 0, 15], 0),
    ],
    # The best threshold for day 8 is just above its only negative (0.3); for day 9 it predicts all pairs positive.
    "walk_forward_thresholds": [(day(9), 0.31, 4, 1, 1, 0.8, 10 / 11)],
    "fusion_backtest": [
        *(
            (day(8), strategy, 5, 6, 5, 1.0, 5 / 6, 10 / 11)
            for strategy in ("cart", "score", "union")
        ),
        (day(9), "cart", 0, 5, 0, 0.0, 0.0, 0.0),
        *(
            (day(9), strategy, 5, 5, 4, 0.8, 0.8, 0.8)
            for strategy in ("score", "union")
        ),
    ],
    "score_calibration": [
        (2, 1, 1, 0.2, 1.0),
        (3, 1, 0, 0.3, 0.0),
        (6, 5, 5, 0.6, 1.0),
        (9, 5, 4, 0.91, 0.8),
    ],
    "window_length_comparison": [
        (1, 12, 11, 10, 10 / 12, 10 / 11),
        (2, 13, 11, 10, 10 / 13, 10 / 11),
        (3, 14, 11, 11, 11 / 14, 1.0),
        (7, 15, 11, 11, 11 / 15, 1.0),
    ],
}


@pytest.fixture(scope="module")
def scored_shop(tmp_path_factory):
    """Users 1-5 add to cart on day 7 and buy on days 8 and 9. User 6 only views; user 7 buys after three days."""
    buyer_events = [(3, f"{day(7)} 20"), (4, f"{day(8)} 10"), (4, f"{day(9)} 10")]
    log = [(user, 1, *event) for user in range(1, 6) for event in buyer_events]
    log += [
        (6, 1, 1, f"{day(7)} 12"),
        (7, 1, 2, f"{day(5)} 9"),
        (7, 1, 4, f"{day(8)} 9"),
        (8, 2, 1, f"{day(1)} 0"),
    ]
    scores_by_day = {
        8: [0.6, 0.6, 0.6, 0.6, 0.6, 0.3],
        9: [0.9, 0.9, 0.9, 0.9, 0.2, 0.95],
    }
    scores = [
        (user, 1, day(day_num), score)
        for day_num in scores_by_day
        for user, score in enumerate(scores_by_day[day_num], start=1)
    ]
    data_dir = tmp_path_factory.mktemp("scored_shop")
    return write_dataset(
        data_dir, behavior_log=log, pair_scores=scores, item_catalog=[(1, 1, 100)]
    )


@pytest.mark.parametrize("job", EXPECTED_TINY_RESULTS)
def test_job_results_on_tiny_dataset(spark, tiny_shop, job):
    assert_rows(collect_sorted(JOBS[job](spark, tiny_shop)), EXPECTED_TINY_RESULTS[job])


@pytest.mark.parametrize("job", EXPECTED_SCORED_RESULTS)
def test_job_results_on_scored_dataset(spark, scored_shop, job):
    assert_rows(
        collect_sorted(JOBS[job](spark, scored_shop)), EXPECTED_SCORED_RESULTS[job]
    )


def test_event_weights(spark, tiny_shop):
    rows = collect_sorted(JOBS["event_weights"](spark, tiny_shop))
    assert len(rows) == 13 and rows[1] == rows[2] == (
        1,
        10,
        1,
        datetime(2014, 12, 16, 10),
        1,
        0,
        0,
        0,
        VIEW,
    )
    assert {(row[2], *row[4:]) for row in rows} == {
        (1, 1, 0, 0, 0, VIEW),
        (2, 0, 1, 0, 0, FAV),
        (3, 0, 0, 1, 0, CART),
        (4, 0, 0, 0, 1, 1.0),
        (9, 0, 0, 0, 0, 0.0),
    }


def test_traffic_by_day_and_hour(spark, tiny_shop):
    hourly_counts = {
        row[:2]: row[2:]
        for row in collect_sorted(JOBS["traffic_by_day_and_hour"](spark, tiny_shop))
    }
    assert (
        len(hourly_counts) == 4 * 24
        and sum(sum(counts[:5]) for counts in hourly_counts.values()) == 13
    )
    assert hourly_counts[day(16), 10] == (2, 0, 0, 0, 0, 1) and hourly_counts[
        day(18), 5
    ] == (0, 0, 0, 0, 1, 1)
    assert hourly_counts[day(18), 23] == (0, 0, 0, 0, 0, 0)


def test_forecast_applies_isotonic_calibration_with_interpolation(spark, tmp_path):
    # Buyers out of ten pairs at each score. Isotonic regression pools the rates to 0.1, 0.4, 0.4 and 0.8.
    buyers_by_score = {0.2: 1, 0.4: 5, 0.6: 3, 0.8: 8}
    calibration_scores = [
        (user, item, day(2), score)
        for item, score in enumerate(buyers_by_score)
        for user in range(10)
    ]
    log = [
        (user, item, 4, f"{day(2)} 1")
        for user, item, _, score in calibration_scores
        if user < buyers_by_score[score]
    ]
    ineligible_day_scores = [(user, 0, day(1), 0.8) for user in range(10)]
    next_day_scores = [
        (1, 1, day(3), 0.0),
        (2, 1, day(3), 0.3),
        (3, 1, day(3), 0.5),
        (1, 2, day(3), 0.7),
        (1, 2, day(3), 9.0),
    ]
    data_dir = write_dataset(
        tmp_path,
        behavior_log=log,
        pair_scores=calibration_scores
        + ineligible_day_scores
        + next_day_scores
        + [(1, 3, day(3), 0.9)],
        item_catalog=[(1, 1, 5), (2, 2, 5), (3, 2, 6), (4, 4, 5)],
    )
    assert_rows(
        collect_sorted(JOBS["item_demand_forecast"](spark, data_dir)),
        [(day(3), 1, 3, 0.75), (day(3), 2, 1, 0.8)],
    )


def test_forecast_is_empty_without_calibration_data(spark, tiny_shop):
    assert JOBS["item_demand_forecast"](spark, tiny_shop).collect() == []
