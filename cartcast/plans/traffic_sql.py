"""DuckDB SQL reference queries for the traffic jobs, including exact counts for the approximate jobs."""

from cartcast.plans.common_sql import COUNTS, EVENTS, LABEL_DAYS, EVENT_TIME

HOURLY_TRAFFIC = f"""
SELECT hour({EVENT_TIME})::INT AS hour, count(*) AS count FROM behavior_log WHERE hour IS NOT NULL GROUP BY hour"""

TRAFFIC_BY_DAY_AND_HOUR = f"""
WITH {EVENTS},
hours AS (
    SELECT unnest(range(first_day::TIMESTAMP, (last_day + 1)::TIMESTAMP, INTERVAL 1 HOUR)) AS event_time FROM span)
SELECT event_time::DATE AS event_date, hour(event_time)::INT AS hour, {COUNTS},
    count(*) FILTER (behavior_type NOT BETWEEN 1 AND 4) AS other_cnt, count(DISTINCT user_id) AS n_users
FROM hours LEFT JOIN events USING (event_time) GROUP BY event_time"""

EXACT_WINDOW_SIZES = f"""
WITH {EVENTS}, {LABEL_DAYS}
SELECT label_day, count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(DISTINCT (user_id, item_id)) AS n_pairs
FROM label_days JOIN events ON event_date BETWEEN label_day - 2 AND label_day - 1 GROUP BY label_day"""

HOT_KEYS = f"""
WITH {EVENTS}
SELECT key_kind, key_id, count(*) AS n_events, (SELECT count(*) FROM events) AS n_total
FROM (SELECT 'user' AS key_kind, user_id AS key_id FROM events UNION ALL SELECT 'item', item_id FROM events)
GROUP BY key_kind, key_id HAVING 500 * count(*) >= (SELECT count(*) FROM events)"""
