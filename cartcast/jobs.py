"""Registry of the jobs that run on a directory of shop tables, keyed by name. Each takes ``(spark, data_dir)``."""

from cartcast.plans import (
    behavior_studies,
    cleaning,
    experiments,
    feature_tables,
    incremental,
    ingestion,
    profiles,
    recommendation,
    score_evaluation,
    traffic,
    training,
    training_sets,
)
from cartcast.streaming import catalog_stream, feed_streams, log_streams, scoring_stream

_ALL_JOBS = [
    recommendation.recommend_next_day,
    recommendation.recommend_next_day_variant,
    recommendation.recommendation_scorecard,
    recommendation.recommend_from_scores,
    recommendation.recommend_by_weighted_score,
    recommendation.cart_rescue_submission,
    recommendation.selection_funnel,
    recommendation.top_items_per_user,
    recommendation.recommend_related_items,
    training.window_backtest,
    training.window_backtest_variant,
    training.train_latest_model,
    experiments.holdout_backtest,
    experiments.pooled_windows_model,
    experiments.feature_importance,
    experiments.boosting_curve,
    experiments.model_settings_search,
    experiments.fit_behavior_weights,
    incremental.append_feed_to_log,
    incremental.recover_quarantined_events,
    incremental.upsert_features_from_feed,
    incremental.daily_recommendation_refresh,
    ingestion.ingest_behavior_csv,
    ingestion.ingest_catalog_csv,
    ingestion.ingest_scores_csv,
    ingestion.csv_file_audit,
    cleaning.clean_behavior_log,
    cleaning.behavior_quarantine,
    cleaning.log_summary,
    cleaning.catalog_dimension,
    cleaning.event_weights,
    feature_tables.window_calendar,
    feature_tables.training_features,
    feature_tables.single_window_features,
    feature_tables.prediction_candidates,
    feature_tables.purchase_labels,
    feature_tables.user_item_context,
    training_sets.window_eligibility,
    training_sets.balance_plan,
    training_sets.balanced_training_sample,
    training_sets.design_matrix,
    score_evaluation.f1_curve,
    score_evaluation.best_thresholds,
    score_evaluation.final_threshold,
    score_evaluation.walk_forward_thresholds,
    score_evaluation.fusion_backtest,
    score_evaluation.score_ranking_quality,
    score_evaluation.score_calibration,
    score_evaluation.item_demand_forecast,
    traffic.hourly_traffic_report,
    traffic.traffic_by_day_and_hour,
    traffic.approx_window_sizes,
    traffic.approx_hot_keys,
    behavior_studies.behavior_weight_estimates,
    behavior_studies.category_conversion,
    behavior_studies.cart_to_buy_lag,
    behavior_studies.window_length_comparison,
    behavior_studies.purchase_rate_by_recency,
    profiles.score_profile,
    profiles.model_score_profile,
    profiles.approx_score_percentiles,
    profiles.feature_profile,
    profiles.feature_drift,
    log_streams.stream_hourly_traffic,
    log_streams.stream_pair_features,
    log_streams.stream_cart_rescue,
    log_streams.stream_positive_labels,
    feed_streams.stream_clean_feed,
    feed_streams.stream_feed_lateness,
    feed_streams.stream_recommendation_hits,
    catalog_stream.stream_catalog_upsert,
    scoring_stream.stream_candidate_scores,
]

JOBS = {job.__name__: job for job in _ALL_JOBS}
