"""DuckDB SQL for the expected feed stream outputs after all records have been processed."""

from cartcast.plans.common_sql import (
    EVENT_COLUMNS,
    FEED_EVENTS,
    IN_CATALOG,
    ITEMS,
    SCORED,
    events_sql,
)

CLEAN_FEED = f"""
WITH {FEED_EVENTS}, {ITEMS}
SELECT record_id, {EVENT_COLUMNS}, coalesce(item_category, -1) AS item_category
FROM feed_events LEFT JOIN items USING (item_id)"""

FEED_LATENESS = f"""
SELECT event_date, (sent_at::DATE - event_date)::INT AS days_late, count(*) AS n_deliveries,
    count(DISTINCT record_id) AS n_records, count(DISTINCT record_id) FILTER (behavior_type = 4) AS n_buys
FROM ({events_sql("behavior_feed")}) GROUP BY event_date, days_late"""

RECOMMENDATION_HITS = f"""
WITH {FEED_EVENTS}, {SCORED},
purchases AS (
    SELECT event_date AS label_day, user_id, item_id, hour(min(event_time))::INT AS hour
    FROM feed_events WHERE behavior_type = 4 AND {IN_CATALOG} GROUP BY 1, 2, 3)
SELECT label_day, hour, count(*) AS n_bought, count(score) AS n_scored, count(*) FILTER (score >= 0.5) AS n_hit
FROM purchases LEFT JOIN scored USING (label_day, user_id, item_id) GROUP BY label_day, hour"""
