"""DuckDB reference queries that compute the incremental jobs' expected results from scratch."""

from cartcast.plans.common_sql import (
    EVENT_COLUMNS,
    EVENTS,
    FEED_EVENTS,
    PAIRS,
    window_pairs_sql,
)

_ALL_EVENTS = f"""{FEED_EVENTS},
all_events AS (SELECT *, false AS from_feed FROM events UNION ALL SELECT {EVENT_COLUMNS}, true FROM feed_events)"""

_VALUE_COLUMNS = "view_cnt, fav_cnt, cart_cnt, buy_cnt, last_time, label"

STORED_LOG_BY_DAY = f"""
WITH {EVENTS}, {_ALL_EVENTS}
SELECT event_date, count(*) FILTER (NOT from_feed) AS n_log, count(*) FILTER (from_feed) AS n_feed,
    count(*) FILTER (behavior_type = 4) AS n_buys, count(DISTINCT (user_id, item_id)) AS n_pairs
FROM all_events GROUP BY event_date"""

FEATURE_CHANGES = f"""
WITH {PAIRS}, {_ALL_EVENTS},
changed AS (
    SELECT label_day, user_id, item_id, {_VALUE_COLUMNS} FROM ({window_pairs_sql("all_events")})
    WHERE label_day BETWEEN (SELECT min(event_date) + 2 FROM all_events) AND (SELECT max(event_date) FROM all_events)
    EXCEPT SELECT label_day, user_id, item_id, {_VALUE_COLUMNS} FROM training)
SELECT label_day, user_id, item_id, if(known, 'update', 'insert') AS change, {_VALUE_COLUMNS}
FROM changed LEFT JOIN (SELECT label_day, user_id, item_id, true AS known FROM training)
USING (label_day, user_id, item_id)"""

RECOVERED_EVENTS = """
SELECT *, event_time::DATE AS event_date
FROM (
    SELECT source, record_id, user_id, item_id, behavior_type, time_text,
        try_strptime(time_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) AS event_time
    FROM (
        SELECT 'log' AS source, * FROM behavior_log
        UNION ALL BY NAME SELECT DISTINCT 'feed' AS source, * FROM behavior_feed)
    WHERE regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){1,2}')
        AND NOT starts_with(time_text, '0000'))
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior_type IS NOT NULL AND event_time IS NOT NULL"""
