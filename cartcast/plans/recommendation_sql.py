"""DuckDB SQL reference queries for the recommendation jobs that do not require a trained model."""

from cartcast.plans.common_sql import (
    EVENTS,
    IN_CATALOG,
    OUTCOMES,
    PAIRS,
    SCORED,
    THRESHOLDS,
)

_RECOMMENDATIONS = f"""
FROM (
    SELECT user_id, item_id, score, (SELECT threshold FROM tuned WHERE preset = 'main') AS threshold,
        last_day_cart_cnt > 0 AS carted
    FROM scored_candidates)
WHERE threshold IS NOT NULL AND (score >= threshold OR carted) AND {IN_CATALOG}"""

RECOMMEND_FROM_SCORES = f"""
WITH {PAIRS}, {OUTCOMES}, {THRESHOLDS},
scored_candidates AS (FROM candidates LEFT JOIN scored USING (label_day, user_id, item_id))
{_RECOMMENDATIONS}"""

RECOMMEND_BY_WEIGHTED_SCORE = f"""
WITH {PAIRS},
outcomes AS (SELECT *, script_b_score / (1 + script_b_score) AS score FROM training),
scored_candidates AS (SELECT *, script_b_score / (1 + script_b_score) AS score FROM candidates),
{THRESHOLDS}
{_RECOMMENDATIONS}"""

CART_RESCUE_SUBMISSION = f"""
WITH {PAIRS}
SELECT label_day, user_id, item_id, last_day_cart_cnt FROM candidates WHERE last_day_cart_cnt > 0 AND {IN_CATALOG}"""

SELECTION_FUNNEL = f"""
WITH {PAIRS}, {SCORED}
SELECT count(*) AS n_candidates, count(*) - count(score) AS n_unscored, count(*) FILTER (score >= 0.5) AS n_model,
    count(*) FILTER (last_day_cart_cnt > 0) AS n_rescue,
    count(*) FILTER (score >= 0.5 OR last_day_cart_cnt > 0) AS n_union,
    count(*) FILTER ((score >= 0.5 OR last_day_cart_cnt > 0) AND {IN_CATALOG}) AS n_final
FROM candidates LEFT JOIN scored USING (label_day, user_id, item_id)"""

TOP_ITEMS_PER_USER = f"""
WITH {SCORED}
SELECT label_day, user_id, item_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS item_rank, score
FROM scored WHERE label_day = (SELECT max(label_day) FROM scored) AND {IN_CATALOG} QUALIFY item_rank <= 3"""

RELATED_ITEMS = f"""
WITH {EVENTS},
recent AS (FROM events WHERE event_date >= (SELECT last_day - 1 FROM span)),
wants AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_users
    FROM (SELECT DISTINCT user_id, item_id FROM events WHERE behavior_type IN (2, 3, 4))),
alike AS (
    SELECT a.item_id AS seed_item_id, b.item_id, count(*) / (a.n_users + b.n_users - count(*)) AS similarity
    FROM wants a JOIN wants b USING (user_id) GROUP BY a.item_id, b.item_id, a.n_users, b.n_users),
offers AS (
    FROM (SELECT DISTINCT user_id, item_id AS seed_item_id FROM recent WHERE behavior_type IN (2, 3, 4))
    JOIN alike USING (seed_item_id) ANTI JOIN recent USING (user_id, item_id) WHERE {IN_CATALOG}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY similarity DESC, seed_item_id) = 1)
SELECT (SELECT last_day + 1 FROM span) AS label_day, user_id, item_id,
    row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, item_id)::INT AS item_rank,
    seed_item_id, similarity
FROM offers QUALIFY item_rank <= 3"""
