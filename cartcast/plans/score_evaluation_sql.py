"""DuckDB SQL reference queries for evaluating external scores."""

from cartcast.plans.common_sql import EVENTS, IN_CATALOG, OUTCOMES, SCORED, THRESHOLDS

_IS_PAST = "label_day <= (SELECT last_day FROM span)"

F1_CURVE = f"""
WITH {EVENTS}, {OUTCOMES}, {THRESHOLDS}
SELECT label_day, hundredths, tp, fp, fn, f1 FROM curve WHERE {_IS_PAST}"""

BEST_THRESHOLDS = f"""
WITH {EVENTS}, {OUTCOMES}, {THRESHOLDS}
SELECT label_day, preset, pos_n, chosen / 100 AS threshold, f1 FROM best WHERE {_IS_PAST}"""

FINAL_THRESHOLD = f"""
WITH {EVENTS}, {OUTCOMES}, {THRESHOLDS}
SELECT preset, count(*) AS n_windows, max(label_day) AS last_label_day, avg(f1) AS mean_f1,
    threshold AS final_threshold
FROM eligible JOIN tuned USING (preset) GROUP BY preset, threshold"""

WALK_FORWARD_THRESHOLDS = f"""
WITH {EVENTS}, {OUTCOMES}, {THRESHOLDS},
inherited AS (
    SELECT d.label_day, d.f1 AS best_f1, sum(e.chosen) / (100 * count(*)) AS threshold
    FROM eligible d JOIN eligible e ON e.preset = d.preset AND e.recency - d.recency BETWEEN 1 AND 3
    WHERE d.preset = 'main' GROUP BY d.label_day, d.f1)
SELECT label_day, threshold,
    count(*) FILTER (score >= threshold AND label = 1) AS tp,
    count(*) FILTER (score >= threshold AND label = 0) AS fp,
    count(*) FILTER (score < threshold AND label = 1) AS fn,
    2 * tp / (2 * tp + fp + fn) AS f1, best_f1
FROM inherited JOIN outcomes USING (label_day) GROUP BY label_day, threshold, best_f1"""

FUSION_BACKTEST = f"""
WITH {EVENTS}, {SCORED},
by_score AS (SELECT label_day, user_id, item_id FROM scored WHERE score >= 0.5 AND {IN_CATALOG}),
by_cart AS (SELECT DISTINCT event_date + 1, user_id, item_id FROM events WHERE behavior_type = 3 AND {IN_CATALOG}),
bought AS (
    SELECT DISTINCT event_date AS label_day, user_id, item_id FROM events WHERE behavior_type = 4 AND {IN_CATALOG}),
picks AS (
    SELECT *, 'score' AS strategy FROM by_score
    UNION ALL SELECT *, 'cart' FROM by_cart
    UNION ALL SELECT *, 'union' FROM (FROM by_score UNION FROM by_cart)),
counted AS (
    SELECT label_day, strategy,
        (SELECT count(*) FROM picks p WHERE p.label_day = d.label_day AND p.strategy = d.strategy) AS n_picked,
        (SELECT count(*) FROM bought b WHERE b.label_day = d.label_day) AS n_bought,
        (SELECT count(*) FROM picks p JOIN bought USING (label_day, user_id, item_id)
            WHERE p.label_day = d.label_day AND p.strategy = d.strategy) AS n_hit
    FROM (
        SELECT label_day, unnest(['score', 'cart', 'union']) AS strategy
        FROM (SELECT DISTINCT label_day FROM scored WHERE {_IS_PAST})) d)
SELECT *, coalesce(n_hit / nullif(n_picked, 0), 0) AS hit_rate, coalesce(n_hit / nullif(n_bought, 0), 0) AS recall,
    coalesce(2 * n_hit / nullif(n_picked + n_bought, 0), 0) AS f1
FROM counted"""

SCORE_RANKING_QUALITY = f"""
WITH {EVENTS}, {OUTCOMES},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank, avg(label) OVER falling AS share
    FROM outcomes WHERE {_IS_PAST}
    WINDOW rising AS (PARTITION BY label_day ORDER BY score), falling AS (PARTITION BY label_day ORDER BY score DESC))
SELECT label_day, count(*) FILTER (label = 1) AS pos_n, count(*) FILTER (label = 0) AS neg_n,
    (sum(mean_rank) FILTER (label = 1) - pos_n * (pos_n + 1) / 2) / nullif(pos_n * neg_n, 0) AS auc,
    avg(share) FILTER (label = 1) AS average_precision
FROM ranked GROUP BY label_day"""

SCORE_CALIBRATION = f"""
WITH {EVENTS}, {OUTCOMES}
SELECT len([k FOR k IN range(1, 10) IF score >= k / 10])::INT AS band, count(*) AS n_pairs,
    count(*) FILTER (label = 1) AS pos_n, avg(score) AS mean_score, avg(label) AS buy_rate
FROM outcomes WHERE label_day IN (SELECT label_day FROM outcomes GROUP BY label_day HAVING sum(label) >= 5)
GROUP BY band"""
