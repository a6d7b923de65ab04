import csv

import pytest

from cartcast.columns import PAIR_KEY
from cartcast.operators.boosting import PurchaseModel
from cartcast.operators.features import candidate_pairs
from cartcast.operators.scores import score_by_interest
from cartcast.plans import recommendation
from cartcast.plans.common import open_catalog, open_log
from cartcast.plans.common_sql import FEED_EVENTS, IN_CATALOG, PAIRS
from cartcast.plans.recommendation_sql import RELATED_ITEMS
from cartcast.plans.training import window_backtest
from cartcast.settings import MAIN
from cartcast.sources.locations import Location
from tests.shops import day, make_edge_case_tables, make_predictable_tables
from tests.support import (
    QUICK_MAIN,
    QUICK_VARIANT,
    assert_matches_sql,
    assert_rows,
    query,
    load_report,
    collect_sorted,
    stopped_at,
    read_submitted_pairs,
)

TWO_TREES = QUICK_MAIN.with_trees(n_trees=2)


def test_publish_applies_threshold_cart_rule_and_catalog_filter(
    spark, tiny_shop, tmp_path
):
    log = open_log(spark, tiny_shop)
    candidates_df = score_by_interest(candidate_pairs(log, MAIN))
    catalog = open_catalog(spark, tiny_shop, log.rows)
    recommendation.publish(
        log, candidates_df, 0.5, catalog, Location(spark, str(tmp_path))
    )
    assert read_submitted_pairs(tmp_path) == [(1, 10), (2, 20), (4, 20)]
    assert load_report(tmp_path) == {
        "first_day": "2014-12-15",
        "last_day": "2014-12-18",
        "n_events": 13,
        "n_rows": 14,
        "n_dropped": 1,
        "published": True,
        "submission_day": "2014-12-19",
        "threshold": 0.5,
        "n_candidates": 5,
        "n_unscored": 0,
        "n_model": 3,
        "n_rescue": 2,
        "n_union": 4,
        "n_final": 3,
    }


@pytest.mark.parametrize(
    ("job", "preset"),
    [
        (recommendation.recommend_next_day, QUICK_MAIN),
        (recommendation.recommend_next_day_variant, QUICK_VARIANT),
    ],
)
def test_training_last_three_windows_matches_full_backtest(
    spark, odd_shop, tmp_path, job, preset
):
    settings = preset.with_trees(n_trees=2)
    decisions_df = job(spark, odd_shop, tmp_path / "new" / "output", settings)
    assert collect_sorted(decisions_df, "label_day", *PAIR_KEY, "carted") == query(
        odd_shop,
        f"""WITH {PAIRS} SELECT label_day, user_id, item_id, last_day_cart_cnt > 0 FROM candidates
        WHERE {IN_CATALOG} ORDER BY ALL""",
    )

    windows = collect_sorted(
        window_backtest(spark, odd_shop, tmp_path / "backtest", settings),
        "label_day",
        "threshold",
        "f1",
    )
    reported = [
        tuple(window.values())
        for window in load_report(tmp_path / "new" / "output")["windows"]
    ]
    assert reported == [
        (str(label_day), *metrics) for label_day, *metrics in windows[-3:]
    ]
    backtest_report = load_report(tmp_path / "backtest")
    model = PurchaseModel.load(
        Location(
            spark, str(tmp_path / "backtest" / "models" / backtest_report["model_day"])
        )
    )
    scored = collect_sorted(
        model.score(candidate_pairs(open_log(spark, odd_shop), settings)),
        *PAIR_KEY,
        "score",
    )
    for row in decisions_df.collect():
        assert (
            row.user_id,
            row.item_id,
            row.score,
        ) in scored and row.threshold == backtest_report["final_threshold"]
        assert row.recommended == (row.score >= row.threshold or row.carted)
    assert read_submitted_pairs(tmp_path / "new" / "output") == collect_sorted(
        decisions_df.filter("recommended"), *PAIR_KEY
    )


def test_recommends_all_predictable_purchases(spark, predictable_shop, tmp_path):
    recommendation.recommend_next_day(spark, predictable_shop, tmp_path, QUICK_MAIN)
    next_day_feed = make_predictable_tables()["behavior_feed"]
    purchased = [
        (user, item)
        for *_, user, item, code, _ in next_day_feed
        if code == 4 and item < 10
    ]
    assert read_submitted_pairs(tmp_path) == sorted(purchased)


def test_csv_inputs_give_the_same_recommendations_as_parquet(spark, odd_shop, tmp_path):
    tables = make_edge_case_tables()
    with open(tmp_path / "log.csv", "w", newline="", encoding="utf-8") as file:
        rows = [
            (time and time.replace("\n", " "), *row[::-1])
            for *row, time in tables["behavior_log"]
        ]
        csv.writer(file).writerows(
            [("time", "behavior_type", "item_id", "user_id"), *rows]
        )
    with open(tmp_path / "items.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("position", "item_id", "item_category"), *sorted(tables["item_catalog"])]
        )

    from_csv_df = recommendation.run_recommendation(
        spark, tmp_path / "log.csv", tmp_path / "items.csv", tmp_path / "a", TWO_TREES
    )
    from_parquet_df = recommendation.recommend_next_day(
        spark, odd_shop, tmp_path / "b", TWO_TREES
    )
    assert collect_sorted(from_csv_df, "score") == collect_sorted(
        from_parquet_df, "score"
    )
    assert (
        read_submitted_pairs(tmp_path / "a")
        == read_submitted_pairs(tmp_path / "b")
        != []
    )
    assert load_report(tmp_path / "a") == load_report(tmp_path / "b")


def test_scorecard_evaluates_strategies_against_feed_purchases(
    spark, odd_shop, tmp_path
):
    scorecard_df = recommendation.recommendation_scorecard(
        spark, odd_shop, tmp_path, TWO_TREES
    )
    purchased = set(
        query(
            odd_shop,
            f"""WITH {FEED_EVENTS} SELECT user_id, item_id FROM feed_events
            WHERE behavior_type = 4 AND event_date = '{day(13)}' AND {IN_CATALOG}""",
        )
    )
    decisions_df = spark.read.parquet(str(tmp_path / "decisions")).filter("in_catalog")
    expected = []
    for strategy, predicate in {
        "cart": "carted",
        "score": "score >= threshold",
        "union": "recommended",
    }.items():
        predicted = set(collect_sorted(decisions_df.filter(predicate), *PAIR_KEY))
        hits = len(predicted & purchased)
        metrics = (
            hits / len(predicted),
            hits / len(purchased),
            2 * hits / (len(predicted) + len(purchased)),
        )
        expected.append(
            (day(13), strategy, len(predicted), len(purchased), hits, *metrics)
        )
    assert_rows(collect_sorted(scorecard_df), expected)


@pytest.mark.parametrize(
    "job",
    [recommendation.recommend_from_scores, recommendation.recommend_by_weighted_score],
)
def test_jobs_without_training_export_returned_pairs(spark, odd_shop, tmp_path, job):
    pairs = collect_sorted(job(spark, odd_shop, tmp_path), *PAIR_KEY)
    assert (
        read_submitted_pairs(tmp_path) == pairs
        and load_report(tmp_path)["n_final"] == len(pairs) > 0
    )


def test_empty_rerun_writes_header_only_submission_and_keeps_other_files(
    spark, tiny_shop, empty_shop, tmp_path
):
    recommendation.cart_rescue_submission(spark, tiny_shop, tmp_path)
    assert read_submitted_pairs(tmp_path) == [(4, 20)]
    (tmp_path / "notes.txt").write_text("not the job's")
    recommendation.cart_rescue_submission(spark, empty_shop, tmp_path)
    assert read_submitted_pairs(tmp_path) == [] and (tmp_path / "notes.txt").exists()


def test_failed_run_clears_report_and_rerun_overwrites_output(
    spark, odd_shop, predictable_shop, tmp_path
):
    recommendation.recommend_by_weighted_score(spark, predictable_shop, tmp_path)
    with stopped_at(recommendation, "write_submission"):
        recommendation.recommend_from_scores(spark, odd_shop, tmp_path)
    assert load_report(tmp_path) == {}
    pairs = collect_sorted(
        recommendation.recommend_from_scores(spark, odd_shop, tmp_path), *PAIR_KEY
    )
    assert (
        read_submitted_pairs(tmp_path) == pairs and load_report(tmp_path)["published"]
    )


def test_skips_submission_when_no_window_is_eligible(spark, tiny_shop, tmp_path):
    recommendation.recommend_next_day(spark, tiny_shop, tmp_path)
    assert (
        not (tmp_path / "submission").exists()
        and load_report(tmp_path)["published"] is False
    )


def test_report_keeps_previous_submission_day_when_not_published(
    spark, predictable_shop, tiny_shop, tmp_path
):
    recommendation.recommend_by_weighted_score(spark, predictable_shop, tmp_path)
    recommendation.recommend_by_weighted_score(spark, tiny_shop, tmp_path)
    assert (
        load_report(tmp_path)["published"],
        load_report(tmp_path)["submission_day"],
    ) == (False, str(day(7)))


def test_related_items_are_independent_of_heavy_user_threshold(spark, test_data):
    data_dir = test_data / "sf0.001"
    assert_matches_sql(
        recommendation.recommend_related_items(spark, data_dir, light_user_items=8),
        data_dir,
        RELATED_ITEMS,
    )


def test_missing_input_fails_before_writing_output(spark, tiny_shop, tmp_path):
    with pytest.raises(FileNotFoundError, match="items.csv"):
        recommendation.run_recommendation(
            spark, tiny_shop / "behavior_log.parquet", tmp_path / "items.csv", tmp_path
        )
    with pytest.raises(FileNotFoundError, match="behavior_log"):
        recommendation.recommend_from_scores(spark, tmp_path, tmp_path)
    assert list(tmp_path.iterdir()) == []
