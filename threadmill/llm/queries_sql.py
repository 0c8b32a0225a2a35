"""DuckDB reference queries that define the expected output of some corpus reports."""

REPEATED_WORDS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
              AS run
    FROM placed
),
judged AS (
    SELECT *, place + 20 <= size AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# The license report columns that depend only on the base phrases.
BASE_LICENSE_POSITIONS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
labelled AS (
    SELECT *, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward, '') AS run,
           CASE WHEN starts_with(run, 'cc by ') THEN 'cc-by'
                WHEN run = 'general public license ' THEN 'gpl'
                WHEN run = 'all rights reserved ' THEN 'reserved'
           END AS label
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(word) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN labelled USING (doc_id)
GROUP BY doc_id
"""
