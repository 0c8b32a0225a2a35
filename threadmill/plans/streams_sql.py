"""Expected output of the streaming jobs after processing all available input, in DuckDB SQL."""

from threadmill.plans.monitoring_sql import (
    BATCH_DELAY_ALERTS,
    ERROR_RATE_ALERTS,
    LAG_ALERTS,
    SILENCE_ALERTS,
)
from threadmill.plans.shared_sql import (
    CHANGES,
    COMMENTS,
    ISO_CREATED_AT,
    LANGUAGE,
    LATEST_CHANGES,
    RAW,
    SCORES,
    TASK_TYPE,
    TASKS,
    TOXICITY,
    VALID_RAW,
    VALID_RESULTS,
    VALID_TASKS,
    cleaned,
    embedded,
    five_minute_window_start,
    header,
    parse_messages,
    join_comments_sql,
)

STREAM_PUBLISH_CHANGES = f"""
SELECT lsn, comment_id, comment_id::VARCHAR AS msg_key, false AS tombstone, user_id, coalesce(text, '') AS text,
       coalesce(nullif(language, ''), 'und') AS language, {ISO_CREATED_AT} AS created_at
FROM {CHANGES} WHERE op <> 'd'
UNION ALL
SELECT lsn, comment_id, comment_id::VARCHAR, true, NULL, NULL, NULL, NULL FROM {CHANGES} WHERE op = 'd'
"""

STREAM_CLEAN_ROUTE = f"""
WITH survivors AS (
    SELECT comment_id::VARCHAR AS msg_key, comment_id, user_id, text,
           coalesce(lower(language), 'und') AS language, created_at
    FROM {cleaned(RAW)}
)
SELECT 'cleaned' AS topic, *, NULL AS task_type FROM survivors
UNION ALL
SELECT 'tasks', *, {TASK_TYPE} FROM survivors
"""

# All columns except the scoring timestamp.
TASK_RESULTS = f"SELECT comment_id, {SCORES}, embedding, 'v1.0.0' AS model_version FROM {embedded(VALID_TASKS)}"

STREAM_MONITOR_MESSAGES = f"""
SELECT msg_partition, msg_offset, comment_id, coalesce(body ->> 'language', 'und') AS language,
       length(coalesce(body ->> 'text', ''))::INT AS text_len
FROM {TASKS}
WHERE comment_id IS NOT NULL
"""

STREAM_DROP_REDELIVERIES = f"SELECT DISTINCT comment_id, msg_value FROM {VALID_RAW}"

STREAM_RESULTS_TO_STORE = f"""
SELECT comment_id, model_version, sentiment, toxicity, embedding, processed_at, dt, language
FROM {join_comments_sql(VALID_RESULTS)}
QUALIFY row_number() OVER (
    PARTITION BY comment_id, model_version ORDER BY processed_at DESC, msg_partition DESC, msg_offset DESC
) = 1
"""

# All columns except the scoring date.
LATEST_MESSAGE_RESULTS = f"""
SELECT comment_id, 'v1.0.0' AS model_version, {LANGUAGE} AS language, {TASK_TYPE} AS task_type, {SCORES}, embedding
FROM {embedded(cleaned(VALID_RAW))}
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
"""

STREAM_MERGE_CHANGES = f"""
SELECT comment_id AS id, user_id, text, created_at, language, metadata, lsn FROM {LATEST_CHANGES} WHERE op <> 'd'
UNION ALL
SELECT id, user_id, text, created_at, language, metadata, NULL
FROM {COMMENTS}
WHERE id NOT IN (SELECT comment_id FROM {CHANGES})
"""

STREAM_TOPIC_INGRESS = f"""
SELECT {five_minute_window_start("msg_time")} AS window_start, count(*) AS message_count,
       sum(strlen(coalesce(msg_value, '')))::BIGINT AS value_bytes, count(*) FILTER (NOT is_valid) AS invalid_count
FROM {RAW}
GROUP BY ALL
"""

STREAM_HOURLY_SCORES = f"""
SELECT model_version, date_trunc('hour', processed_at) AS hour_start, count(*) AS result_count,
       count(*) FILTER (toxicity >= 0.5) AS toxic_count,
       avg(sentiment) AS mean_sentiment, avg(toxicity) AS mean_toxicity
FROM (SELECT DISTINCT ON (msg_value) * FROM {VALID_RESULTS})
GROUP BY ALL
"""

STREAM_OVERDUE_RESULTS = f"""
WITH requests AS (SELECT *, {header("trace_id")} AS trace_id FROM {parse_messages("raw_messages")}),
answers AS (SELECT *, {header("trace_id")} AS trace_id FROM {parse_messages("result_messages")})
SELECT msg_partition, msg_offset, trace_id, msg_time
FROM requests
WHERE trace_id IS NOT NULL AND NOT EXISTS (
    SELECT * FROM answers
    WHERE answers.trace_id = requests.trace_id
      AND answers.msg_time BETWEEN requests.msg_time - INTERVAL 1 MINUTE AND requests.msg_time + INTERVAL 10 MINUTE
)
"""

STREAM_TOXIC_BURSTS = f"""
WITH toxic AS (
    SELECT user_id, created_at,
           created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM {COMMENTS}
    WHERE {TOXICITY} > 0
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS toxic_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session FROM toxic)
GROUP BY user_id, session
HAVING count(*) >= 3
"""

# All columns except the scoring date.
LIVE_COMMENT_RESULTS = f"""
SELECT id AS comment_id, 'v1.0.0' AS model_version, lsn, {LANGUAGE} AS language, {TASK_TYPE} AS task_type, {SCORES},
       embedding
FROM {embedded(cleaned(f"({STREAM_MERGE_CHANGES})"))}
"""

STREAM_APPEND_SERVING_RESULTS = f"""
SELECT msg_partition, msg_offset, comment_id, model_version, sentiment, toxicity, embedding, processed_at,
       row_number() OVER (
           PARTITION BY comment_id, model_version ORDER BY processed_at DESC, msg_partition DESC, msg_offset DESC
       ) = 1 AS is_current
FROM {VALID_RESULTS}
"""

# The streaming alerts converge to the same output as the batch rules.
STREAM_ERROR_RATE_ALERTS = ERROR_RATE_ALERTS
STREAM_LAG_ALERTS = LAG_ALERTS
STREAM_BATCH_DELAY_ALERTS = BATCH_DELAY_ALERTS
STREAM_SILENCE_ALERTS = SILENCE_ALERTS
