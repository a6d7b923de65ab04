"""DuckDB reference queries for the cleaning jobs."""

from cartcast.plans.common_sql import EVENTS, IN_CATALOG, ITEMS, EVENT_TIME, WEIGHT

CLEAN_BEHAVIOR_LOG = f"""
WITH {EVENTS}, {ITEMS}
SELECT user_id::VARCHAR AS user_id, item_id::VARCHAR AS item_id, behavior_type, event_time, event_date,
    coalesce(item_category, -1) AS item_category
FROM events LEFT JOIN items USING (item_id)"""

BEHAVIOR_QUARANTINE = f"""
SELECT user_id, item_id, behavior_type, time_text, CASE
    WHEN time_text IS NULL OR time_text = '' THEN 'missing_time'
    WHEN {EVENT_TIME} IS NULL THEN 'bad_time'
    WHEN behavior_type IS NULL THEN 'missing_code'
    WHEN user_id IS NULL THEN 'missing_user'
    WHEN item_id IS NULL THEN 'missing_item' END AS reason
FROM behavior_log WHERE reason IS NOT NULL"""

LOG_SUMMARY = f"""
WITH {EVENTS}
SELECT (SELECT count(*) FROM behavior_log) AS n_rows, count(*) AS n_events,
    min(event_date) AS first_day, max(event_date) AS last_day,
    count(DISTINCT event_date) AS n_days, count(DISTINCT hour(event_time)) AS n_hours,
    count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(DISTINCT (user_id, item_id)) AS n_pairs,
    count(*) FILTER (behavior_type NOT BETWEEN 1 AND 4) AS n_unknown_code,
    count(*) FILTER ({IN_CATALOG}) AS n_catalog_events
FROM events"""

CATALOG_DIMENSION = f"""
WITH {ITEMS}
SELECT item_id, i.item_category, count(*) AS n_lines, count(DISTINCT c.item_category) AS n_categories
FROM items i JOIN item_catalog c USING (item_id) GROUP BY item_id, i.item_category"""

EVENT_WEIGHTS = f"""
WITH {EVENTS}
SELECT user_id, item_id, behavior_type, event_time,
    (behavior_type = 1)::INT AS is_view, (behavior_type = 2)::INT AS is_fav,
    (behavior_type = 3)::INT AS is_cart, (behavior_type = 4)::INT AS is_buy, {WEIGHT} AS manual_weight
FROM events"""
