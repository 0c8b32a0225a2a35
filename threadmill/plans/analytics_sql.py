"""DuckDB reference SQL for the analytics reports."""

from threadmill.plans.shared_sql import (
    CLEAN_COMMENTS,
    COMMENTS,
    LATEST_RESULTS,
    HAS_TEXT,
    SCORES,
    SENTIMENT,
    TOXICITY,
    json_object,
    string_field,
    join_comments_sql,
)

_WITH_METADATA = f"(SELECT *, {json_object('metadata')} AS body FROM {COMMENTS})"

LANGUAGE_TASK_SCORES = f"""
SELECT language, task_type, count(*) AS comment_count,
       avg({SENTIMENT}) AS mean_sentiment, avg({TOXICITY}) AS mean_toxicity
FROM {CLEAN_COMMENTS}
GROUP BY ALL
"""

SCORES_BY_METADATA_SOURCE = f"""
SELECT coalesce(nullif({string_field("source")}, ''), 'unknown') AS source, count(*) AS comment_count,
       count(*) FILTER (({HAS_TEXT}) IS NOT TRUE) AS blank_count,
       avg({SENTIMENT}) FILTER ({HAS_TEXT}) AS mean_sentiment, avg({TOXICITY}) FILTER ({HAS_TEXT}) AS mean_toxicity
FROM {_WITH_METADATA}
GROUP BY ALL
"""

METADATA_FIELD_PROFILE = f"""
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(DISTINCT id) AS comment_count, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (SELECT *, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind FROM {_WITH_METADATA})
GROUP BY ALL
"""

USER_SCORE_PROFILES = f"""
SELECT user_id, count(*) AS comment_count, count(*) FILTER (toxicity >= 0.5) AS toxic_count,
       count(DISTINCT created_at::DATE) AS active_days,
       avg(sentiment) AS mean_sentiment, avg(toxicity) AS mean_toxicity,
       first(id ORDER BY created_at DESC, id DESC) FILTER (toxicity >= 0.5) AS last_toxic_id
FROM (SELECT *, {SCORES} FROM {COMMENTS})
GROUP BY user_id
"""

FREQUENT_TEXTS = f"""
SELECT text, count(*) AS estimated_count
FROM {CLEAN_COMMENTS}
GROUP BY text
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""

DAILY_SCORE_ROLLUP = f"""
SELECT model_version, ['day_language', 'day', 'language', 'total'][grouping(dt, language) + 1] AS grain, dt, language,
       count(*) AS result_count, count(*) FILTER (toxicity >= 0.5) AS toxic_count,
       count(DISTINCT user_id) AS user_count,
       avg(sentiment) AS mean_sentiment, avg(toxicity) AS mean_toxicity
FROM {join_comments_sql(LATEST_RESULTS)}
GROUP BY model_version, CUBE (dt, language)
"""

TOP_TOXIC_COMMENTS = f"""
SELECT dt, language, row_number() OVER (PARTITION BY dt, language ORDER BY toxicity DESC, comment_id)::INT AS place,
       comment_id, user_id, toxicity, text
FROM {join_comments_sql(LATEST_RESULTS)}
WHERE model_version = 'v0.9.0' AND toxicity >= 0.5 AND comment_found
QUALIFY place <= 10
"""

SCORING_COVERAGE = f"""
WITH expected AS (
    SELECT comment_id, created_at::DATE AS created_date,
           unnest((SELECT list(DISTINCT model_version) FROM stored_results)) AS model_version
    FROM {COMMENTS}
    WHERE {HAS_TEXT}
)
SELECT created_date, model_version, count(*) AS scorable_count, count(processed_at) AS scored_count,
       scored_count / scorable_count AS coverage
FROM expected LEFT JOIN {LATEST_RESULTS} USING (comment_id, model_version)
GROUP BY created_date, model_version
"""
