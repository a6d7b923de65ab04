"""DuckDB reference queries for the behaviour studies."""

from cartcast.plans.common_sql import COUNTS, EVENTS, ITEMS, PAIRS, WEIGHT

BEHAVIOR_WEIGHT_ESTIMATES = f"""
WITH {EVENTS}
SELECT behavior_type, count(user_id) AS n_events,
    (SELECT count(*) FROM events WHERE behavior_type = 4) / nullif(count(user_id), 0) AS estimated_weight,
    {WEIGHT} AS fixed_weight
FROM (SELECT unnest([1, 2, 3, 4]) AS behavior_type) LEFT JOIN events USING (behavior_type)
GROUP BY behavior_type"""

CATEGORY_CONVERSION = f"""
WITH {EVENTS}, {ITEMS}
SELECT coalesce(item_category, -1) AS item_category, {COUNTS},
    count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (behavior_type = 4) AS n_buyers,
    cart_cnt / (view_cnt + 1) AS cart_ratio, n_buyers / n_users AS buyer_rate
FROM events LEFT JOIN items USING (item_id) GROUP BY 1"""

CART_TO_BUY_LAG = f"""
WITH {EVENTS},
buys AS (
    SELECT b.event_time, c.event_time AS cart_time
    FROM (FROM events WHERE behavior_type = 4) b ASOF LEFT JOIN (FROM events WHERE behavior_type = 3) c
    ON b.user_id = c.user_id AND b.item_id = c.item_id AND b.event_time >= c.event_time)
SELECT coalesce(event_time::DATE - cart_time::DATE, -1)::INT AS lag_days, count(*) AS n_buys,
    count(*) / (SELECT count(*) FROM buys) AS share, avg(date_diff('hour', cart_time, event_time)) AS mean_hours
FROM buys GROUP BY lag_days"""

WINDOW_LENGTH_COMPARISON = f"""
WITH {EVENTS},
seen AS (
    SELECT event_date + ahead::INT AS label_day, user_id, item_id, min(ahead) AS days_before
    FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM events) GROUP BY ALL),
bought AS (
    SELECT DISTINCT event_date AS label_day, user_id, item_id, true AS bought FROM events WHERE behavior_type = 4),
evaluated AS (
    FROM seen FULL JOIN bought USING (label_day, user_id, item_id)
    WHERE label_day BETWEEN (SELECT first_day + 7 FROM span) AND (SELECT last_day FROM span))
SELECT *, pos_n / nullif(n_pairs, 0) AS positive_rate, pos_n / nullif(n_bought, 0) AS coverage
FROM (
    SELECT window_days,
        (SELECT count(*) FROM evaluated WHERE days_before <= window_days) AS n_pairs,
        (SELECT count(*) FROM evaluated WHERE bought) AS n_bought,
        (SELECT count(*) FROM evaluated WHERE bought AND days_before <= window_days) AS pos_n
    FROM (SELECT unnest([1, 2, 3, 7]) AS window_days))"""

PURCHASE_RATE_BY_RECENCY = f"""
WITH {PAIRS}
SELECT hours_to_pred::INT AS hours_to_pred,
    CASE WHEN last_day_cart_cnt > 0 THEN if(last_day_buy_cnt > 0, 'bought', 'open') ELSE 'none' END AS cart_state,
    count(*) AS n_pairs, count(*) FILTER (label = 1) AS pos_n, avg(label) AS buy_rate
FROM training GROUP BY 1, 2"""
