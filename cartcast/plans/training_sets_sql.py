"""Window eligibility, class balancing and the design matrix in DuckDB SQL."""

from cartcast.plans.common_sql import FEATURES, LABEL_DAYS, PAIRS

WINDOW_ELIGIBILITY = f"""
WITH {PAIRS}, {LABEL_DAYS},
ranked AS (SELECT label_day, row_number() OVER (ORDER BY label_day DESC) AS recency FROM classes WHERE pos_n >= 5)
SELECT label_day, coalesce(pos_n, 0) AS pos_n, coalesce(neg_n, 0) AS neg_n, recency IS NOT NULL AS eligible,
    coalesce(recency = 1, false) AS gives_model, coalesce(recency <= 3, false) AS sets_threshold
FROM label_days LEFT JOIN classes USING (label_day) LEFT JOIN ranked USING (label_day)"""

BALANCE_PLAN = f"""
WITH {PAIRS},
ratios AS (
    SELECT *, 'main' AS preset, CASE WHEN pos_n < 100 THEN 3 WHEN pos_n < 500 THEN 2 ELSE 1.5 END AS ratio
    FROM classes
    UNION ALL SELECT *, 'variant', CASE WHEN pos_n < 100 THEN 5 WHEN pos_n < 500 THEN 3 ELSE 2 END FROM classes)
SELECT label_day, preset, pos_n, neg_n,
    if(pos_n = 0, neg_n, least(neg_n, floor(pos_n * ratio)::BIGINT)) AS neg_kept,
    CASE WHEN pos_n > 0 AND neg_kept > 0 THEN (pos_n + neg_kept) / (2 * pos_n) END AS pos_weight,
    CASE WHEN pos_n > 0 AND neg_kept > 0 THEN (pos_n + neg_kept) / (2 * neg_kept) END AS neg_weight
FROM ratios"""

DESIGN_MATRIX = f"""
WITH {PAIRS}
SELECT label_day, user_id, item_id, [{FEATURES}]::DOUBLE[] AS features, label FROM latest"""
