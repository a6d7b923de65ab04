"""DuckDB SQL reference queries for the exact score and feature profiles."""

from cartcast.plans.common_sql import FEATURES, PAIRS

SCORE_PROFILE = """
SELECT count(*) AS count, avg(score) AS mean, stddev_samp(score) AS std, min(score) AS min,
    quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.7) AS p70, quantile_cont(score, 0.8) AS p80,
    quantile_cont(score, 0.9) AS p90, quantile_cont(score, 0.95) AS p95, quantile_cont(score, 0.99) AS p99,
    max(score) AS max
FROM pair_scores WHERE isfinite(score)"""

FEATURE_PROFILE = f"""
WITH {PAIRS}
SELECT feature, label, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.99) AS p99, max(value) AS max
FROM training UNPIVOT (value FOR feature IN ({FEATURES})) GROUP BY feature, label"""

FEATURE_DRIFT = f"""
WITH {PAIRS},
both_groups AS (
    FROM (SELECT *, 1 AS train FROM latest UNION ALL SELECT *, 0 FROM upcoming WHERE EXISTS (FROM latest))
    UNPIVOT (value FOR feature IN ({FEATURES}))),
gaps AS (
    SELECT *, sum(train) OVER up_to / sum(train) OVER whole
        - sum(1 - train) OVER up_to / sum(1 - train) OVER whole AS gap
    FROM both_groups WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, avg(value) FILTER (train = 1) AS train_mean, avg(value) FILTER (train = 0) AS predict_mean,
    max(abs(gap)) AS distance
FROM gaps GROUP BY feature"""
