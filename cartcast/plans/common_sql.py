"""Common table expressions from which the jobs' DuckDB statements are put together.

The statements spell out each result in the most direct way, with joins where the jobs use cheaper means.
"""

EVENT_TIME = """CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3])')
    AND NOT starts_with(time_text, '0000') THEN try_strptime(time_text, '%Y-%m-%d %H') END"""


def events_sql(rows: str) -> str:
    return f"""
    SELECT *, event_time::DATE AS event_date FROM (SELECT *, {EVENT_TIME} AS event_time FROM {rows})
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior_type IS NOT NULL AND event_time IS NOT NULL"""


EVENT_COLUMNS = "user_id, item_id, behavior_type, event_time, event_date"

EVENTS = f"""events AS (SELECT {EVENT_COLUMNS} FROM ({events_sql("behavior_log")})),
span AS (SELECT min(event_date) AS first_day, max(event_date) AS last_day FROM events)"""

FEED_EVENTS = (
    f"""feed_events AS ({events_sql("(SELECT DISTINCT * FROM behavior_feed)")})"""
)

ITEMS = """items AS (
    SELECT item_id, line_no, coalesce(item_category, -1) AS item_category FROM item_catalog
    WHERE item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1)"""

IN_CATALOG = "item_id IN (SELECT item_id FROM item_catalog WHERE item_id IS NOT NULL)"

COUNTS = """count(*) FILTER (behavior_type = 1) AS view_cnt, count(*) FILTER (behavior_type = 2) AS fav_cnt,
    count(*) FILTER (behavior_type = 3) AS cart_cnt, count(*) FILTER (behavior_type = 4) AS buy_cnt"""

# The hand-set interest weights of a view, a favourite, a cart and a buy.
WEIGHT = """CASE behavior_type WHEN 1 THEN 20989 / 1863827 WHEN 2 THEN 20989 / 32506 WHEN 3 THEN 20989 / 53646
    WHEN 4 THEN 1 ELSE 0 END"""


def window_pairs_sql(events: str = "events", days: int = 2) -> str:
    """Features and label of every pair in every window that has an event, partial windows included."""
    return f"""
    SELECT p.*, EXISTS (
        FROM {events} b WHERE b.behavior_type = 4 AND b.event_date = p.label_day
        AND b.user_id = p.user_id AND b.item_id = p.item_id)::INT AS label
    FROM (
        SELECT event_date + ahead::INT AS label_day, user_id, item_id, {COUNTS},
            max(event_time) AS last_time,
            view_cnt * 20989 / 1863827 + fav_cnt * 20989 / 32506 + cart_cnt * 20989 / 53646 + buy_cnt
                AS script_b_score,
            count(*) FILTER (behavior_type = 1 AND ahead = 1) AS last_day_view_cnt,
            count(*) FILTER (behavior_type = 3 AND ahead = 1) AS last_day_cart_cnt,
            count(*) FILTER (behavior_type = 4 AND ahead = 1) AS last_day_buy_cnt,
            cart_cnt / (view_cnt + 1) AS cart_ratio,
            date_diff('hour', last_time, label_day::TIMESTAMP)::DOUBLE AS hours_to_pred
        FROM (SELECT *, unnest(range(1, {days + 1})) AS ahead FROM {events})
        GROUP BY label_day, user_id, item_id) p"""


PAIRS = f"""{EVENTS},
pairs AS ({window_pairs_sql()}),
training AS (
    FROM pairs WHERE label_day BETWEEN (SELECT first_day + 2 FROM span) AND (SELECT last_day FROM span)),
upcoming AS (FROM pairs WHERE label_day = (SELECT last_day + 1 FROM span)),
candidates AS (FROM upcoming WHERE view_cnt + fav_cnt + cart_cnt + buy_cnt > 0),
classes AS (
    SELECT label_day, count(*) FILTER (label = 1) AS pos_n, count(*) FILTER (label = 0) AS neg_n
    FROM training GROUP BY label_day),
latest AS (FROM training WHERE label_day = (SELECT max(label_day) FROM classes WHERE pos_n >= 5))"""

LABEL_DAYS = """label_days AS (
    SELECT first_day + unnest(range(2, last_day - first_day + 1))::INT AS label_day FROM span)"""

FEATURES = """view_cnt, fav_cnt, cart_cnt, buy_cnt, script_b_score,
    last_day_view_cnt, last_day_cart_cnt, last_day_buy_cnt, cart_ratio, hours_to_pred"""

SCORED = """scored AS (
    SELECT label_day, user_id, item_id, max(score) AS score FROM pair_scores
    WHERE label_day IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(score)
    GROUP BY ALL)"""

OUTCOMES = f"""{SCORED},
outcomes AS (
    SELECT s.*, EXISTS (
        FROM events b WHERE b.behavior_type = 4 AND b.event_date = s.label_day
        AND b.user_id = s.user_id AND b.item_id = s.item_id)::INT AS label
    FROM scored s)"""

THRESHOLDS = """curve AS (
    SELECT label_day, hundredths,
        count(*) FILTER (score >= hundredths / 100 AND label = 1) AS tp,
        count(*) FILTER (score >= hundredths / 100 AND label = 0) AS fp,
        count(*) FILTER (score < hundredths / 100 AND label = 1) AS fn,
        CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
    FROM (SELECT label_day, score, label, unnest(range(10, 95))::INT AS hundredths FROM outcomes)
    GROUP BY label_day, hundredths),
best AS (
    SELECT label_day, preset, tp + fn AS pos_n, CASE WHEN f1 > 0 THEN hundredths ELSE 50 END AS chosen, f1
    FROM (
        SELECT *, 'main' AS preset FROM curve
        UNION ALL SELECT *, 'variant' FROM curve WHERE hundredths IN (SELECT unnest(range(10, 95, 5))))
    QUALIFY row_number() OVER (PARTITION BY label_day, preset ORDER BY f1 DESC, hundredths) = 1),
eligible AS (
    SELECT *, row_number() OVER (PARTITION BY preset ORDER BY label_day DESC) AS recency FROM best
    WHERE pos_n >= 5 AND (preset = 'main' OR label_day >= DATE '2014-12-03')),
tuned AS (
    SELECT preset, sum(chosen) / (100 * count(*)) AS threshold FROM eligible WHERE recency <= 3 GROUP BY preset)"""
