"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cartcast.plans.profiles import SCORE_PERCENTILES, approx_score_percentiles
from cartcast.plans.traffic import approx_window_sizes
from cartcast.plans.traffic_sql import EXACT_WINDOW_SIZES
from tests.support import query, collect_sorted


@pytest.fixture(params=["month_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_approx_window_sizes_are_within_five_percent(spark, shop):
    estimated = collect_sorted(approx_window_sizes(spark, shop))
    exact = sorted(query(shop, EXACT_WINDOW_SIZES))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_approx_percentiles_are_within_rank_error_bound(spark, shop):
    sql = """SELECT label_day, list(score ORDER BY score) FROM pair_scores
        WHERE label_day IS NOT NULL AND isfinite(score) GROUP BY label_day"""
    scores_by_day = dict(query(shop, sql))
    estimated = collect_sorted(approx_score_percentiles(spark, shop))
    assert [row[:2] for row in estimated] == sorted(
        (day, len(values)) for day, values in scores_by_day.items()
    )
    for day, count, *values in estimated:
        assert values == sorted(values)
        for percentile, value in zip(SCORE_PERCENTILES, values):
            assert (
                bisect_left(scores_by_day[day], value)
                <= (percentile / 100 + 0.001) * count + 1
            )
            assert (
                bisect_right(scores_by_day[day], value)
                >= (percentile / 100 - 0.001) * count - 1
            )
