"""DuckDB reference queries for the window and feature tables."""

from cartcast.plans.common_sql import EVENTS, ITEMS, LABEL_DAYS, PAIRS, window_pairs_sql

_COLUMNS = """label_day, user_id, item_id, view_cnt, fav_cnt, cart_cnt, buy_cnt, last_time,
    coalesce(item_category, -1) AS item_category, script_b_score,
    last_day_view_cnt, last_day_cart_cnt, last_day_buy_cnt, cart_ratio, hours_to_pred"""

WINDOW_CALENDAR = f"""
WITH {EVENTS}, {LABEL_DAYS}
SELECT label_day, window_role, label_day - 2 AS feat_start, label_day - 1 AS feat_end,
    (SELECT count(*) FROM events WHERE event_date IN (label_day - 2, label_day - 1)) AS n_events,
    window_role = 'predict' OR label_day - 2 >= DATE '2014-12-01' AS in_variant
FROM (
    SELECT label_day, 'train' AS window_role FROM label_days
    UNION ALL SELECT last_day + 1, 'predict' FROM span WHERE last_day IS NOT NULL)"""

TRAINING_FEATURES = f"""
WITH {PAIRS}, {ITEMS}
SELECT {_COLUMNS}, label FROM training LEFT JOIN items USING (item_id)"""

SINGLE_WINDOW_FEATURES = f"""
WITH {EVENTS}, {ITEMS},
pairs AS (SELECT *, label_day <= (SELECT last_day FROM span) AS is_past FROM ({window_pairs_sql(days=7)}))
SELECT {_COLUMNS}, CASE WHEN is_past THEN label END AS label FROM pairs LEFT JOIN items USING (item_id)
WHERE label_day = DATE '2014-12-08' AND (is_past OR script_b_score > 0)"""

PREDICTION_CANDIDATES = f"""
WITH {PAIRS}, {ITEMS}
SELECT {_COLUMNS} FROM candidates LEFT JOIN items USING (item_id)"""

PURCHASE_LABELS = f"""
WITH {EVENTS}
SELECT b.*, EXISTS (
    FROM events e WHERE e.user_id = b.user_id AND e.item_id = b.item_id
    AND e.event_date BETWEEN b.label_day - 2 AND b.label_day - 1) AS in_window
FROM (
    SELECT event_date AS label_day, user_id, item_id, count(*) AS n_buys FROM events
    WHERE behavior_type = 4 AND event_date >= (SELECT first_day + 2 FROM span) GROUP BY ALL) b"""

USER_ITEM_CONTEXT = f"""
WITH {PAIRS}, {ITEMS}
SELECT label_day, user_id, item_id, category AS item_category,
    count(DISTINCT item_id) OVER by_user AS user_items, count(DISTINCT user_id) OVER by_item AS item_users,
    count(DISTINCT user_id) OVER by_category AS category_users,
    count(DISTINCT item_id) OVER by_both AS user_category_items,
    (sum(buy_cnt) OVER by_user)::BIGINT AS user_buys, (sum(buy_cnt) OVER by_item)::BIGINT AS item_buys,
    (sum(buy_cnt) OVER by_category)::BIGINT AS category_buys, (sum(buy_cnt) OVER by_both)::BIGINT AS user_category_buys
FROM (
    SELECT *, coalesce(item_category, -1) AS category
    FROM (FROM training UNION ALL FROM upcoming) LEFT JOIN items USING (item_id))
WINDOW by_user AS (PARTITION BY label_day, user_id), by_item AS (PARTITION BY label_day, item_id),
    by_category AS (PARTITION BY label_day, category), by_both AS (PARTITION BY label_day, user_id, category)"""
