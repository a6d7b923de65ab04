"""Check each job with an exact result against its reference SQL on typical, edge-case and empty datasets."""

import pytest

from cartcast.jobs import JOBS
from cartcast.plans import (
    behavior_studies_sql,
    cleaning_sql,
    feature_tables_sql,
    incremental_sql,
    ingestion_sql,
    profiles_sql,
    recommendation_sql,
    score_evaluation_sql,
    traffic_sql,
    training_sets_sql,
)
from cartcast.runtime import map_concurrently
from cartcast.streaming import catalog_stream_sql, feed_streams_sql, log_streams_sql
from tests.support import assert_matches_sql

STATEMENTS = {
    "recommend_from_scores": recommendation_sql.RECOMMEND_FROM_SCORES,
    "recommend_by_weighted_score": recommendation_sql.RECOMMEND_BY_WEIGHTED_SCORE,
    "cart_rescue_submission": recommendation_sql.CART_RESCUE_SUBMISSION,
    "selection_funnel": recommendation_sql.SELECTION_FUNNEL,
    "top_items_per_user": recommendation_sql.TOP_ITEMS_PER_USER,
    "recommend_related_items": recommendation_sql.RELATED_ITEMS,
    "append_feed_to_log": incremental_sql.STORED_LOG_BY_DAY,
    "recover_quarantined_events": incremental_sql.RECOVERED_EVENTS,
    "upsert_features_from_feed": incremental_sql.FEATURE_CHANGES,
    "ingest_behavior_csv": ingestion_sql.INGEST_BEHAVIOR_CSV,
    "ingest_catalog_csv": ingestion_sql.INGEST_CATALOG_CSV,
    "ingest_scores_csv": ingestion_sql.INGEST_SCORES_CSV,
    "csv_file_audit": ingestion_sql.CSV_FILE_AUDIT,
    "clean_behavior_log": cleaning_sql.CLEAN_BEHAVIOR_LOG,
    "behavior_quarantine": cleaning_sql.BEHAVIOR_QUARANTINE,
    "log_summary": cleaning_sql.LOG_SUMMARY,
    "catalog_dimension": cleaning_sql.CATALOG_DIMENSION,
    "event_weights": cleaning_sql.EVENT_WEIGHTS,
    "window_calendar": feature_tables_sql.WINDOW_CALENDAR,
    "training_features": feature_tables_sql.TRAINING_FEATURES,
    "single_window_features": feature_tables_sql.SINGLE_WINDOW_FEATURES,
    "prediction_candidates": feature_tables_sql.PREDICTION_CANDIDATES,
    "purchase_labels": feature_tables_sql.PURCHASE_LABELS,
    "user_item_context": feature_tables_sql.USER_ITEM_CONTEXT,
    "window_eligibility": training_sets_sql.WINDOW_ELIGIBILITY,
    "balance_plan": training_sets_sql.BALANCE_PLAN,
    "design_matrix": training_sets_sql.DESIGN_MATRIX,
    "f1_curve": score_evaluation_sql.F1_CURVE,
    "best_thresholds": score_evaluation_sql.BEST_THRESHOLDS,
    "final_threshold": score_evaluation_sql.FINAL_THRESHOLD,
    "walk_forward_thresholds": score_evaluation_sql.WALK_FORWARD_THRESHOLDS,
    "fusion_backtest": score_evaluation_sql.FUSION_BACKTEST,
    "score_ranking_quality": score_evaluation_sql.SCORE_RANKING_QUALITY,
    "score_calibration": score_evaluation_sql.SCORE_CALIBRATION,
    "hourly_traffic_report": traffic_sql.HOURLY_TRAFFIC,
    "traffic_by_day_and_hour": traffic_sql.TRAFFIC_BY_DAY_AND_HOUR,
    "approx_hot_keys": traffic_sql.HOT_KEYS,
    "behavior_weight_estimates": behavior_studies_sql.BEHAVIOR_WEIGHT_ESTIMATES,
    "category_conversion": behavior_studies_sql.CATEGORY_CONVERSION,
    "cart_to_buy_lag": behavior_studies_sql.CART_TO_BUY_LAG,
    "window_length_comparison": behavior_studies_sql.WINDOW_LENGTH_COMPARISON,
    "purchase_rate_by_recency": behavior_studies_sql.PURCHASE_RATE_BY_RECENCY,
    "score_profile": profiles_sql.SCORE_PROFILE,
    "feature_profile": profiles_sql.FEATURE_PROFILE,
    "feature_drift": profiles_sql.FEATURE_DRIFT,
    "stream_hourly_traffic": traffic_sql.HOURLY_TRAFFIC,
    "stream_pair_features": log_streams_sql.PAIR_FEATURES,
    "stream_cart_rescue": log_streams_sql.CART_RECOMMENDATIONS,
    "stream_positive_labels": log_streams_sql.POSITIVE_LABELS,
    "stream_clean_feed": feed_streams_sql.CLEAN_FEED,
    "stream_feed_lateness": feed_streams_sql.FEED_LATENESS,
    "stream_recommendation_hits": feed_streams_sql.RECOMMENDATION_HITS,
    "stream_catalog_upsert": catalog_stream_sql.LATEST_LINES,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, month_shop, odd_shop, empty_shop, job):
    def check_dataset(data_dir):
        assert_matches_sql(JOBS[job](spark, str(data_dir)), data_dir, STATEMENTS[job])

    map_concurrently(spark, check_dataset, [month_shop, odd_shop, empty_shop])
