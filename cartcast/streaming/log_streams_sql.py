"""DuckDB reference queries for the expected output of the log streams once all files are processed."""

from cartcast.plans.common_sql import EVENTS, IN_CATALOG, PAIRS

PAIR_FEATURES = f"""
WITH {PAIRS}
SELECT * EXCLUDE (label) FROM pairs"""

CART_RECOMMENDATIONS = f"""
WITH {EVENTS}
SELECT DISTINCT event_date + 1 AS label_day, user_id, item_id FROM events WHERE behavior_type = 3 AND {IN_CATALOG}"""

POSITIVE_LABELS = f"""
WITH {PAIRS},
buys AS (
    SELECT event_date AS label_day, user_id, item_id, min(event_time) AS first_buy_time
    FROM events WHERE behavior_type = 4 GROUP BY ALL)
SELECT label_day, user_id, item_id, first_buy_time, last_time
FROM buys JOIN pairs USING (label_day, user_id, item_id)"""
