"""DuckDB SQL reference queries for the CSV ingestion jobs."""

from cartcast.plans.common_sql import EVENT_TIME

_LINES = """split AS (
    SELECT *, CASE WHEN content = '' THEN [] ELSE [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] END AS fields
    FROM (
        SELECT *, if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS content
        FROM csv_lines)),
lines AS (
    SELECT s.*, coalesce(h.fields, []) AS names
    FROM split s LEFT JOIN split h ON h.file_id = s.file_id AND h.kind = s.kind AND h.line_no = 1),
named AS (
    SELECT file_id, kind, line_no,
        fields[list_position(names, 'user_id')] AS user_id, fields[list_position(names, 'item_id')] AS item_id,
        fields[list_position(names, 'behavior_type')] AS code, fields[list_position(names, 'time')] AS time_text,
        fields[list_position(names, 'item_category')] AS category, fields[list_position(names, 'score')] AS number
    FROM lines WHERE line_no > 1 AND line_text != '' AND len(fields) = len(names))"""

INGEST_BEHAVIOR_CSV = f"""
WITH {_LINES}
SELECT file_id, user_id, item_id, code::INT AS behavior_type, {EVENT_TIME} AS event_time FROM named
WHERE kind = 'behavior' AND user_id != '' AND item_id != '' AND regexp_full_match(code, '-?[0-9]{{1,9}}')
    AND event_time IS NOT NULL"""

INGEST_CATALOG_CSV = f"""
WITH {_LINES}
SELECT item_id, last(coalesce(nullif(category, '')::BIGINT, -1) ORDER BY file_id, line_no) AS item_category,
    count(*) AS n_lines
FROM named WHERE kind = 'catalog' AND item_id != '' AND regexp_full_match(category, '(-?[0-9]{{1,18}})?')
GROUP BY item_id"""

INGEST_SCORES_CSV = f"""
WITH {_LINES}
SELECT file_id, nullif(user_id, '') AS user_id, nullif(item_id, '') AS item_id,
    CASE WHEN lower(number) NOT IN ('', 'nan') THEN number::DOUBLE END AS score
FROM named
WHERE kind = 'scores' AND (lower(number) IN ('', 'nan') OR (
    regexp_full_match(number, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(number AS DOUBLE))))"""

CSV_FILE_AUDIT = f"""
WITH {_LINES}
SELECT file_id, kind,
    coalesce(array_to_string([name FOR name IN CASE kind
        WHEN 'behavior' THEN ['user_id', 'item_id', 'behavior_type', 'time']
        WHEN 'catalog' THEN ['item_id', 'item_category']
        WHEN 'scores' THEN ['score'] ELSE [] END IF NOT list_contains(names, name)], ','), '') AS missing_columns,
    count(*) FILTER (line_no != 1) AS n_lines,
    count(*) FILTER (line_no != 1 AND line_text = '') AS n_empty,
    count(*) FILTER (line_no != 1 AND line_text != '' AND len(fields) != len(names)) AS n_ragged,
    count(*) FILTER (line_no != 1 AND line_text != '' AND fields = names) AS n_header_repeats
FROM lines GROUP BY file_id, kind, names"""
