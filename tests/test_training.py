from statistics import fmean

import pytest

from cartcast.jobs import JOBS
from cartcast.operators.boosting import PurchaseModel
from cartcast.plans import training
from cartcast.plans.common_sql import FEED_EVENTS, PAIRS
from cartcast.plans.profiles import model_score_profile, run_score_profile
from cartcast.plans.training import (
    train_latest_model,
    window_backtest,
    window_backtest_variant,
)
from cartcast.plans.training_sets_sql import BALANCE_PLAN
from cartcast.runtime import map_concurrently
from cartcast.sources.locations import Location
from tests.shops import day, make_predictable_tables, write_dataset
from tests.support import (
    QUICK_MAIN,
    QUICK_VARIANT,
    assert_rows,
    auc,
    get_file_mtimes,
    query,
    load_report,
    collect_sorted,
    stopped_at,
)

TWO_TREES = QUICK_MAIN.with_trees(n_trees=2)


@pytest.mark.parametrize(
    ("job", "preset", "shop_name"),
    [
        (window_backtest, QUICK_MAIN, "odd_shop"),
        (window_backtest_variant, QUICK_VARIANT, "month_shop"),
    ],
)
def test_backtest_trains_every_eligible_window(
    spark, request, tmp_path, job, preset, shop_name
):
    data_dir = request.getfixturevalue(shop_name)
    settings = preset.with_trees(n_trees=2)
    windows = sorted(job(spark, data_dir, tmp_path, settings).collect())
    assert [window[:5] for window in windows] == query(
        data_dir,
        f"""SELECT label_day, pos_n, neg_n, pos_n + neg_kept, 2 FROM ({BALANCE_PLAN})
        WHERE preset = '{preset.preset}' AND pos_n >= 5 AND label_day >= '{preset.first_label_day}' ORDER BY 1""",
    )
    for window in windows:
        assert window.threshold in [
            hundredths / 100 for hundredths in preset.threshold_grid
        ]
        if window.pos_n >= 50:
            assert window.f1 > 1.5 * 2 * window.pos_n / (
                2 * window.pos_n + window.neg_n
            )

    report = load_report(tmp_path)
    assert report["mean_f1"] == pytest.approx(fmean(window.f1 for window in windows))
    assert report["final_threshold"] == pytest.approx(
        fmean(window.threshold for window in windows[-3:])
    )
    assert report["model_day"] == str(windows[-1].label_day)
    assert (
        PurchaseModel.load(
            Location(spark, str(tmp_path / "models" / report["model_day"]))
        ).settings
        == settings
    )


def test_restarted_backtest_fits_only_unfinished_and_changed_windows(
    spark, tmp_path, monkeypatch
):
    log = make_predictable_tables()["behavior_log"]
    data_dir = write_dataset(tmp_path / "shop", behavior_log=log)
    output_dir = tmp_path / "output"
    with stopped_at(
        training, "fit_window", lambda _, label_day, __: label_day == day(4)
    ):
        window_backtest(spark, data_dir, output_dir, TWO_TREES)

    fitted_days = []
    original_fit_window = training.fit_window
    pattern_mtimes = get_file_mtimes(output_dir / "patterns")

    def fit_window_spy(windows, label_day, settings):
        fitted_days.append(label_day)
        return original_fit_window(windows, label_day, settings)

    monkeypatch.setattr(training, "fit_window", fit_window_spy)
    metrics = collect_sorted(
        window_backtest(spark, data_dir, output_dir, TWO_TREES), "label_day", "f1"
    )
    assert metrics == [(day(day_num), 1.0) for day_num in (3, 4, 5, 6)]
    assert (
        fitted_days == [day(4)]
        and get_file_mtimes(output_dir / "patterns") == pattern_mtimes != {}
    )

    write_dataset(data_dir, behavior_log=[*log, (0, 0, 2, f"{day(1)} 10")])
    window_backtest(spark, data_dir, output_dir, TWO_TREES)
    assert fitted_days == [day(4), day(3)]

    write_dataset(
        data_dir,
        behavior_log=[event for event in log if (event[-1] or "") < str(day(6))],
    )
    assert window_backtest(spark, data_dir, output_dir, TWO_TREES).count() == 3
    assert PurchaseModel.is_saved_in(
        Location(spark, str(output_dir / "models" / str(day(5))))
    )


def test_latest_model_ranks_next_day_purchases_higher(spark, month_shop, tmp_path):
    scores = collect_sorted(train_latest_model(spark, month_shop, tmp_path, QUICK_MAIN))
    labels = query(
        month_shop,
        f"""WITH {PAIRS}, {FEED_EVENTS}
        SELECT label_day, user_id, item_id, 10, (label_day, user_id, item_id) IN (
            SELECT (event_date, user_id, item_id) FROM feed_events WHERE behavior_type = 4)
        FROM candidates ORDER BY ALL""",
    )
    assert [row[:4] for row in scores] == [row[:4] for row in labels]
    assert all(0 <= row[-1] <= 1 for row in scores)
    assert (
        auc(
            [
                (score_row[-1], label_row[-1])
                for score_row, label_row in zip(scores, labels)
            ]
        )
        > 0.7
    )


def test_exported_score_profile_matches_stored_score_profile(spark, odd_shop, tmp_path):
    profile = collect_sorted(model_score_profile(spark, odd_shop, tmp_path, TWO_TREES))
    assert_rows(
        collect_sorted(run_score_profile(spark, tmp_path / "scores_csv")), profile
    )
    expected_sql = (
        f"SELECT count(*), avg(score), median(score) FROM '{tmp_path}/scores_csv/*.csv'"
    )
    assert_rows(
        [(count, mean, p50) for count, mean, _, _, p50, *_ in profile],
        query(odd_shop, expected_sql),
    )


@pytest.mark.parametrize(
    "job",
    [
        "balanced_training_sample",
        "window_backtest",
        "train_latest_model",
        "recommend_next_day",
        "recommendation_scorecard",
        "daily_recommendation_refresh",
        "holdout_backtest",
        "pooled_windows_model",
        "feature_importance",
        "boosting_curve",
        "model_settings_search",
        "stream_candidate_scores",
    ],
)
def test_job_returns_no_rows_without_eligible_window(spark, tiny_shop, empty_shop, job):
    assert map_concurrently(
        spark,
        lambda data_dir: JOBS[job](spark, data_dir).collect(),
        [tiny_shop, empty_shop],
    ) == [[], []]
