from dataclasses import replace
from datetime import date

import pytest

from cartcast import MAIN, VARIANT, BehaviorWeights
from cartcast.columns import FEATURE_COLUMNS, PAIR_KEY, PAIR_WINDOW_KEY
from cartcast.operators.features import candidate_pairs, labelled_pairs
from cartcast.operators.windows import search_backwards, training_days
from cartcast.plans.common import open_log, open_log_at
from cartcast.plans.feature_tables import (
    prediction_candidates,
    single_window_features,
    training_features,
)
from cartcast.sources.locations import resolve_output_dir
from tests.shops import TINY_LOG, day, write_dataset
from tests.support import assert_rows, collect_sorted


def test_training_features_match_hand_computed_values(spark, tiny_shop, tmp_path):
    features_df = training_features(spark, tiny_shop, tmp_path)
    assert_rows(
        collect_sorted(
            features_df, *PAIR_WINDOW_KEY, *FEATURE_COLUMNS, "item_category", "label"
        ),
        [
            (day(17), 1, 10, 3, 0, 1, 0, 0.425034, 2, 1, 0, 0.25, 1, 100, 1),
            (day(17), 2, 10, 0, 1, 0, 0, 0.645696, 0, 0, 0, 0, 48, 100, 0),
            (day(18), 1, 10, 2, 0, 1, 2, 2.413773, 0, 0, 2, 0.333333, 16, 100, 0),
            (day(18), 2, 20, 0, 0, 0, 1, 1, 0, 0, 1, 0, 12, 201, 0),
            (day(18), 6, 10, 0, 0, 1, 0, 0.39125, 0, 1, 0, 1, 1, 100, 0),
        ],
        tolerance=1e-6,
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "training_features" / "label_day=2014-12-17")
        ).count()
        == 2
    )


def test_candidates_exclude_pairs_with_only_unknown_behavior_types(spark, tiny_shop):
    assert collect_sorted(
        prediction_candidates(spark, tiny_shop),
        *PAIR_KEY,
        "item_category",
        "hours_to_pred",
    ) == [
        (1, 10, 100, 40),
        (2, 20, 201, 36),
        (3, 30, -1, 4),
        (4, 20, 201, 2),
        (6, 10, 100, 25),
    ]


def test_only_main_preset_keeps_zero_weight_last_day_carts(spark, tiny_shop):
    def get_candidate_users(preset):
        settings = replace(preset, weights=BehaviorWeights(cart=0))
        return collect_sorted(
            candidate_pairs(open_log(spark, tiny_shop), settings), "user_id"
        )

    assert get_candidate_users(MAIN) == [(1,), (2,), (3,), (4,)]
    assert get_candidate_users(VARIANT) == [(1,), (2,), (4,)]


@pytest.mark.parametrize("length", [1, 3])
def test_single_window_features_match_multi_window_features(spark, odd_shop, length):
    all_windows_df = labelled_pairs(
        open_log(spark, odd_shop), replace(MAIN, window_days=length)
    )
    single_window_df = single_window_features(
        spark, odd_shop, start=day(11 - length), length=length
    )
    expected = collect_sorted(all_windows_df.filter(f"label_day = '{day(11)}'"))
    assert (
        expected
        and collect_sorted(single_window_df, *all_windows_df.columns) == expected
    )


def test_label_day_after_log_end_yields_unlabelled_candidates(spark, tiny_shop):
    window_df = single_window_features(spark, tiny_shop, start=day(17), length=2)
    assert collect_sorted(window_df) == [
        (*row, None) for row in collect_sorted(prediction_candidates(spark, tiny_shop))
    ]


def test_events_on_or_after_label_day_do_not_leak_into_features(
    spark, tiny_shop, tmp_path
):
    future_events = [
        (user_id, 10, code, f"{day(day_num)} 00")
        for user_id in (2, 8)
        for code in (1, 3, 4)
        for day_num in (17, 18)
    ]
    modified_shop = write_dataset(tmp_path, behavior_log=TINY_LOG + future_events)
    before_df, after_df = (
        labelled_pairs(open_log(spark, shop), MAIN, [day(17)])
        for shop in (tiny_shop, modified_shop)
    )
    assert collect_sorted(after_df.drop("label")) == collect_sorted(
        before_df.drop("label")
    )
    assert collect_sorted(after_df, "user_id", "label") == [(1, 1), (2, 1)]


def test_custom_timestamp_format_preserves_minutes(spark, tmp_path):
    log_rows = [
        (1, 10, 3, "2014-12-01 22:30:00"),
        (2, 10, 3, "2014-12-01 25:00:00"),
        (3, 10, 3, "2015"),
    ]
    log_path = write_dataset(tmp_path, behavior_log=log_rows) / "behavior_log.parquet"
    output_dir = resolve_output_dir(spark)
    assert open_log_at(log_path, output_dir).n_events == 0
    candidates_df = candidate_pairs(
        open_log_at(log_path, output_dir, ("yyyy-MM-dd HH:mm:ss",)), MAIN
    )
    assert collect_sorted(candidates_df, "label_day", "user_id", "hours_to_pred") == [
        (day(2), 1, 1.5)
    ]


def test_variant_preset_training_days_start_later(spark, odd_shop):
    log = open_log(spark, odd_shop)
    assert training_days(log, MAIN)[:3] == [
        date(2014, 3, 11),
        date(2014, 3, 12),
        day(-1),
    ]
    assert training_days(log, VARIANT) == [
        day(day_num) for day_num in (3, 4, 5, 8, 9, 10, 11, 12)
    ]


def test_labelled_pairs_handles_min_and_max_dates(spark, tmp_path):
    boundary_events = [
        (1, 10, 1, "0001-01-01 0"),
        (1, 10, 1, "9999-12-30 23"),
        (1, 10, 4, "9999-12-31 23"),
    ]
    pairs_df = labelled_pairs(
        open_log(spark, write_dataset(tmp_path, behavior_log=boundary_events)), MAIN
    )
    assert collect_sorted(pairs_df, "label_day", "hours_to_pred", "label") == [
        (date(1, 1, 3), 48, 0),
        (date.max, 1, 1),
    ]


def test_timestamp_lookup_falls_back_to_parsing_for_large_date_ranges(spark, odd_shop):
    log = open_log(spark, odd_shop)
    decade_days = [day(day_num) for day_num in range(-3650, 3)]
    assert collect_sorted(log.events(decade_days)) == collect_sorted(
        log.events([d for d in log.days if d < day(3)])
    )


def test_search_backwards_stops_at_requested_match_count():
    batch_sizes = []

    def find_multiples_of_four(days):
        batch_sizes.append(len(days))
        return [d.day for d in days if d.day % 4 == 0]

    month_days = [day(day_num) for day_num in range(1, 32)]
    assert search_backwards(month_days, 2, find_multiples_of_four) == [24, 28]
    assert batch_sizes == [2, 4, 8]
    assert search_backwards(month_days[:9], 3, find_multiples_of_four) == [4, 8]
