"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM contents
WINDOW copies AS (PARTITION BY content)
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
