"""The message queries in DuckDB SQL."""

from threadmill.plans.shared_sql import (
    ISO_CREATED_AT,
    RAW,
    PARSED_RESULTS,
    TASK_TYPE,
    TASKS,
    VALID_RAW,
    VALID_TASKS,
    cleaned,
    header,
    parse_iso_timestamp,
    integer_field,
    json_object,
    parse_messages,
    string_field,
)

_IS_BLANK = r"regexp_full_match(coalesce(msg_value, ''), '[ \t\n\r]*')"

# The spacing and key order of `metadata` may differ from the query's.
RAW_EVENTS = f"""
SELECT msg_partition, msg_offset, comment_id, user_id, text, language, {parse_iso_timestamp("created_at")} AS created_at,
       nullif((body -> 'metadata')::VARCHAR, 'null') AS metadata, {string_field("$.metadata.source")} AS metadata_source
FROM {RAW}
"""

PARSE_TASKS = f"""
SELECT msg_partition, msg_offset, comment_id, text,
       CASE WHEN {_IS_BLANK} THEN 'empty_payload' WHEN body IS NULL THEN 'malformed'
            WHEN comment_id IS NULL THEN 'bad_comment_id' WHEN text IS NULL THEN 'bad_text' END AS reason
FROM {TASKS}
"""

DEAD_LETTERS = f"""
SELECT msg_partition, msg_offset, msg_key, msg_value,
       CASE WHEN {_IS_BLANK} THEN 'empty_payload'
            WHEN body IS NULL
                 OR (comment_id IS NULL AND (body ->> 'comment_id') IS NOT NULL)
                 OR (user_id IS NULL AND (body ->> 'user_id') IS NOT NULL) THEN 'malformed'
            ELSE 'missing_comment_id' END AS reason
FROM {RAW}
WHERE NOT is_valid
"""


def _integer_or_quoted(name: str) -> str:
    return rf"TRY_CAST(regexp_extract(body ->> '{name}', '^-?\d+$') AS BIGINT)"


_CREATED_MS = f"""CASE WHEN {integer_field("created_ms")} BETWEEN -62135596800000 AND 253402300799999
                  THEN make_timestamp_ms({integer_field("created_ms")}) END"""

REDRIVE_DEAD_LETTERS = f"""
WITH dead AS (
    SELECT msg_partition, msg_offset, coalesce({header("schema_version")}, '2') AS version,
           CASE WHEN json_valid(msg_value) THEN msg_value END AS sent,
           CASE WHEN json_type(sent) = 'VARCHAR' THEN 'encoded_twice'
                WHEN json_array_length(sent) = 1 AND json_type(sent, '$[0]') = 'OBJECT' THEN 'in_a_list'
           END AS wrapping,
           CASE wrapping WHEN 'encoded_twice' THEN sent ->> '$' WHEN 'in_a_list' THEN sent ->> 0 ELSE sent END AS inside
    FROM {RAW}
    WHERE NOT is_valid
),
opened AS (SELECT *, {json_object("inside")} AS body, {_integer_or_quoted("user_id")} AS user_id FROM dead),
repaired AS (
    SELECT *, 'quoted_id' AS kind, {_integer_or_quoted("comment_id")} AS comment_id, body ->> 'text' AS text,
           body ->> 'language' AS language, {parse_iso_timestamp("(body ->> 'created_at')")} AS created_at
    FROM opened WHERE version = '2'
    UNION ALL
    SELECT *, 'old_schema', {integer_field("id")}, body ->> 'body', body ->> 'lang', {_CREATED_MS}
    FROM opened WHERE version = '1'
)
SELECT msg_partition, msg_offset, coalesce(wrapping, kind) AS repair, comment_id, user_id, coalesce(text, '') AS text,
       coalesce(nullif(language, ''), 'und') AS language, {ISO_CREATED_AT} AS created_at
FROM repaired
WHERE comment_id IS NOT NULL AND (user_id IS NOT NULL OR (body ->> 'user_id') IS NULL)
"""

UPGRADE_MESSAGES = f"""
WITH versioned AS (SELECT *, coalesce({header("schema_version")}, '2') AS schema_version FROM {RAW})
SELECT * FROM (
    SELECT msg_partition, msg_offset, schema_version, comment_id, user_id, text, language,
           {parse_iso_timestamp("created_at")} AS created_at
    FROM versioned WHERE schema_version = '2'
    UNION ALL
    SELECT msg_partition, msg_offset, schema_version, {integer_field("id")}, user_id, body ->> 'body', body ->> 'lang',
           {_CREATED_MS}
    FROM versioned WHERE schema_version = '1'
)
WHERE comment_id IS NOT NULL
"""

CARRY_TRACE_IDS = f"""
SELECT msg_partition, msg_offset, comment_id, {TASK_TYPE} AS task_type, {header("trace_id")} AS trace_id
FROM {cleaned(VALID_RAW)}
"""

VALIDATE_RESULT_MESSAGES = f"""
SELECT msg_partition, msg_offset, msg_value, reason FROM {PARSED_RESULTS} WHERE reason IS NOT NULL
"""

BATCH_TASKS = f"""
WITH windowed AS (
    SELECT *, coalesce({string_field("task_type")}, 'unknown') AS task_type,
           time_bucket(INTERVAL 10 SECOND, msg_time) AS window_start
    FROM {VALID_TASKS}
),
placed AS (
    SELECT *, row_number() OVER by_arrival AS place
    FROM windowed
    WINDOW by_arrival AS (PARTITION BY task_type, window_start ORDER BY msg_time, msg_partition, msg_offset)
)
SELECT task_type, window_start, ((place - 1) // 256 + 1)::INT AS batch_no, count(*)::INT AS task_count,
       list(comment_id ORDER BY place) AS comment_ids, sum(length(text))::BIGINT AS text_chars
FROM placed
GROUP BY ALL
"""

BATCH_TASKS_BY_IDLE_GAP = f"""
WITH paused AS (
    SELECT *, epoch_us(msg_time) - epoch_us(lag(msg_time) OVER in_order) > 200000 AS after_pause
    FROM {parse_messages("task_messages")}
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
),
bursts AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS burst FROM paused
),
batches AS (
    SELECT *, (row_number() OVER (PARTITION BY msg_partition, burst ORDER BY msg_offset) - 1) // 256 AS batch
    FROM bursts
)
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*)::INT AS message_count,
       (epoch_us(max(msg_time)) - epoch_us(min(msg_time))) // 1000 AS span_ms
FROM batches
GROUP BY msg_partition, burst, batch
"""
