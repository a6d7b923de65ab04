from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from cartcast.columns import COUNT_COLUMNS, FEATURE_COLUMNS, PAIR_KEY
from cartcast.operators.boosting import PurchaseModel
from cartcast.operators.features import labelled_pairs
from cartcast.operators.training_set import TrainingSet
from cartcast.plans import experiments
from cartcast.plans.common import open_log
from cartcast.plans.common_sql import PAIRS
from cartcast.plans.training import window_backtest
from cartcast.sources.locations import Location
from tests.shops import day, make_predictable_tables, write_dataset
from tests.support import (
    QUICK_MAIN,
    QUICK_VARIANT,
    auc,
    confusion_metrics,
    query,
    load_report,
    collect_sorted,
)

TWO_TREES = QUICK_MAIN.with_trees(n_trees=2)


def test_holdout_uses_previous_model_and_earlier_thresholds(spark, odd_shop):
    backtest = sorted(window_backtest(spark, odd_shop, settings=TWO_TREES).collect())
    holdout = sorted(
        experiments.holdout_backtest(spark, odd_shop, settings=TWO_TREES).collect()
    )
    assert len(holdout) == len(backtest) - 1 > 3
    for i, row in enumerate(holdout, start=1):
        window = backtest[i]
        assert row[:4] == (
            window.label_day,
            backtest[i - 1].label_day,
            window.pos_n,
            window.neg_n,
        )
        assert row.threshold == pytest.approx(
            fmean(prior_window.threshold for prior_window in backtest[:i][-3:])
        )

    last, log = holdout[-1], open_log(spark, odd_shop)
    model = PurchaseModel.fit(
        TrainingSet.from_log(log, TWO_TREES, latest=2).sample(last.model_day), TWO_TREES
    )
    scored = collect_sorted(
        model.score(labelled_pairs(log, TWO_TREES, [last.label_day])), "score", "label"
    )
    assert (last.tp, last.fp, last.f1, last.auc) == pytest.approx(
        (*confusion_metrics(scored, last.threshold), auc(scored))
    )


def test_pooled_model_exceeds_min_auc_on_holdout_window(spark, month_shop, tmp_path):
    scored = collect_sorted(
        experiments.pooled_windows_model(spark, month_shop, tmp_path, QUICK_MAIN)
    )
    latest_pairs = query(
        month_shop,
        f"WITH {PAIRS} SELECT label_day, user_id, item_id, label FROM latest ORDER BY ALL",
    )
    assert [row[:4] for row in scored] == latest_pairs
    assert auc([(score, label) for *_, label, score in scored]) > 0.75
    assert (
        PurchaseModel.load(Location(spark, str(tmp_path / "model"))).settings
        == QUICK_MAIN
    )


def test_holdout_labels_do_not_leak_into_pooled_model(
    spark, predictable_shop, tmp_path
):
    extra_purchases = [(user_id, 0, 4, f"{day(6)} 12") for user_id in range(20)]
    modified_shop = write_dataset(
        tmp_path,
        behavior_log=make_predictable_tables()["behavior_log"] + extra_purchases,
    )
    before_df, after_df = (
        experiments.pooled_windows_model(spark, shop, settings=TWO_TREES)
        for shop in (predictable_shop, modified_shop)
    )
    assert collect_sorted(before_df, *PAIR_KEY, "label") != collect_sorted(
        after_df, *PAIR_KEY, "label"
    )
    assert collect_sorted(before_df, *PAIR_KEY, "score") == collect_sorted(
        after_df, *PAIR_KEY, "score"
    )


def test_predictive_feature_has_highest_importance(spark, predictable_shop):
    importances_df = experiments.feature_importance(spark, predictable_shop, QUICK_MAIN)
    rows = collect_sorted(importances_df, "feature_no", "feature", "importance")
    assert [row[:2] for row in rows] == list(enumerate(FEATURE_COLUMNS, start=1))
    assert sum(row[2] for row in rows) == pytest.approx(1)
    assert max(rows, key=lambda row: row[2])[1] == "last_day_cart_cnt"


def test_cart_importance_exceeds_view_importance_on_real_traffic(spark, month_shop):
    importances = dict(
        collect_sorted(
            experiments.feature_importance(spark, month_shop, QUICK_MAIN),
            "feature",
            "importance",
        )
    )
    cart_importance = sum(
        importances[name]
        for name in ("cart_cnt", "last_day_cart_cnt", "cart_ratio", "script_b_score")
    )
    assert cart_importance > importances["view_cnt"] + importances["last_day_view_cnt"]


def test_previous_day_model_exceeds_min_auc_on_real_traffic(spark, month_shop):
    last_week_settings = replace(QUICK_MAIN, first_window_start=day(11))
    rows = sorted(
        experiments.holdout_backtest(
            spark, month_shop, settings=last_week_settings
        ).collect()
    )
    assert len(rows) > 2 and all(row.auc > 0.6 for row in rows)


def test_loss_decreases_with_each_tree_on_predictable_data(spark, predictable_shop):
    curve = sorted(
        experiments.boosting_curve(spark, predictable_shop, QUICK_MAIN).collect()
    )
    assert [row[:3] for row in curve] == [
        (n_trees, day(5), day(6)) for n_trees in range(1, 11)
    ]
    for previous, current in zip(curve, curve[1:]):
        assert (
            0 < current.train_loss < previous.train_loss
            and 0 < current.test_loss < previous.test_loss
        )


def test_grid_search_flags_trial_with_best_holdout_f1(spark, month_shop):
    trials = sorted(
        experiments.model_settings_search(spark, month_shop, TWO_TREES).collect()
    )
    assert [trial[:2] for trial in trials] == [
        ("main", 8),
        ("main", 32),
        ("variant", 8),
        ("variant", 32),
    ]
    test, train = query(
        month_shop,
        f"WITH {PAIRS} FROM classes WHERE pos_n >= 5 ORDER BY label_day DESC LIMIT 2",
    )
    test_day, pos_n, neg_n = test
    for trial in trials:
        assert (trial.train_day, trial.test_day, trial.pos_n) == (
            train[0],
            test_day,
            pos_n,
        )
        assert trial.f1 == pytest.approx(2 * trial.tp / (trial.tp + trial.fp + pos_n))
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert (
        best_trial.f1
        == max(trial.f1 for trial in trials)
        > 1.5 * 2 * pos_n / (2 * pos_n + neg_n)
    )


def test_grid_search_trial_matches_holdout_backtest_with_same_settings(spark, odd_shop):
    trials_df = experiments.model_settings_search(spark, odd_shop, TWO_TREES).filter(
        "preset = 'variant'"
    )
    single_window_settings = replace(QUICK_VARIANT, threshold_windows=1).with_trees(
        n_trees=2, max_leaves=8
    )
    holdout_df = experiments.holdout_backtest(
        spark, odd_shop, settings=single_window_settings
    )
    metric_columns = ["pos_n", "threshold", "tp", "fp", "f1"]
    assert (
        collect_sorted(trials_df.filter("max_leaves = 8"), "test_day", *metric_columns)
        == collect_sorted(holdout_df, "label_day", *metric_columns)[-1:]
    )


@pytest.mark.parametrize("shop_name", ["month_shop", "odd_shop", "tiny_shop"])
def test_behavior_weights_minimize_regularized_log_loss(
    spark, request, tmp_path, shop_name
):
    shop = request.getfixturevalue(shop_name)
    coefficients = dict(
        collect_sorted(experiments.fit_behavior_weights(spark, shop, tmp_path))
    )
    weights = np.array([coefficients[term] for term in ("intercept", *COUNT_COLUMNS)])
    examples = np.array(
        query(
            shop,
            f"WITH {PAIRS} SELECT label, 1, {', '.join(COUNT_COLUMNS)} FROM training",
        ),
        dtype=float,
    )
    labels, features = examples[:, 0], examples[:, 1:]

    l2_penalty = np.diag([0, 0.001, 0.001, 0.001, 0.001])
    probabilities = 1 / (1 + np.exp(-features @ weights))
    gradient = (
        features.T @ (probabilities - labels) / len(labels) + l2_penalty @ weights
    )
    hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
        labels
    ) + l2_penalty
    weights_after_newton_step = weights - np.linalg.solve(hessian, gradient)
    assert weights == pytest.approx(weights_after_newton_step, rel=1e-3, abs=1e-6)
    assert load_report(tmp_path)["converged"] is True


def test_behavior_weights_are_empty_for_single_class_data(spark, tmp_path):
    views_only_shop = write_dataset(
        tmp_path, behavior_log=[(1, 1, 1, f"{day(day_num)} 10") for day_num in range(5)]
    )
    assert experiments.fit_behavior_weights(spark, views_only_shop).collect() == []
