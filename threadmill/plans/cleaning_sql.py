"""DuckDB reference SQL for the cleaning queries."""

from threadmill.plans import shared_sql
from threadmill.plans.shared_sql import (
    CLEAN_TEXT,
    COMMENTS,
    LANGUAGE,
    TASK_TYPE,
    TOKENS,
)

CLEAN_COMMENTS = f"SELECT comment_id, user_id, text, language, created_at, task_type FROM {shared_sql.CLEAN_COMMENTS}"

CLEAN_COLLAPSE_WHITESPACE = rf"""
SELECT comment_id, text, {TASK_TYPE} AS task_type, text <> by_default AS differs
FROM (
    SELECT comment_id, {CLEAN_TEXT} AS by_default, trim(regexp_replace(lower(text), '[\t-\r ]+', ' ', 'g'), ' ') AS text
    FROM {COMMENTS}
)
WHERE text <> ''
"""

DETECT_LANGUAGE = f"""
WITH declared AS (SELECT comment_id, {LANGUAGE} AS language, {TOKENS} AS tokens FROM {COMMENTS}),
hits AS (
    SELECT comment_id, language, count(*) AS hits
    FROM (SELECT comment_id, unnest(tokens) AS word FROM declared WHERE language = 'und')
    JOIN (SELECT DISTINCT language, lower(word) AS word FROM language_profiles WHERE word <> '') USING (word)
    GROUP BY ALL
),
guesses AS (SELECT comment_id, first(language ORDER BY hits DESC, language) AS guess FROM hits GROUP BY ALL)
SELECT comment_id, coalesce(guess, language) AS language, guess IS NOT NULL AS detected
FROM declared LEFT JOIN guesses USING (comment_id)
"""
