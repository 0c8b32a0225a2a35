"""DuckDB reference SQL for the delivery audits."""

from threadmill.plans.shared_sql import COMMENTS, VALID_RAW, header, parse_messages

RECONCILE_SOURCE_AND_TOPIC = f"""
WITH delivered AS (
    SELECT comment_id, count(*) AS messages,
           first(coalesce(text, '') ORDER BY msg_partition DESC, msg_offset DESC) AS sent_text
    FROM {VALID_RAW}
    GROUP BY comment_id
)
SELECT comment_id,
       CASE WHEN id IS NULL THEN 'unknown'
            WHEN messages IS NULL AND created_at >= DATE '2026-05-19' THEN 'missing'
            WHEN sent_text <> coalesce(text, '') THEN 'differs' END AS finding,
       coalesce(messages, 0) AS message_count
FROM {COMMENTS} FULL JOIN delivered USING (comment_id)
WHERE finding IS NOT NULL
"""

TOPIC_PARTITION_HEALTH = f"""
WITH delays AS (
    SELECT *,
           epoch_us(max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset)) - epoch_us(msg_time) AS delay
    FROM {parse_messages("raw_messages")}
)
SELECT msg_partition, count(*) AS message_count, sum(strlen(coalesce(msg_value, '')))::BIGINT AS value_bytes,
       count(*) / avg(count(*)) OVER () AS load_ratio,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (delay > 0) AS late_count, max(delay) // 1000 AS max_late_ms
FROM delays
GROUP BY msg_partition
"""

REDELIVERY_REPORT = f"""
WITH copies AS (
    SELECT msg_time, row_number() OVER same_value > 1 AS redelivered,
           epoch_us(msg_time) - epoch_us(first(msg_time) OVER same_value) AS delay
    FROM {VALID_RAW}
    WINDOW same_value AS (PARTITION BY msg_value ORDER BY msg_time, msg_partition, msg_offset)
)
SELECT date_trunc('hour', msg_time) AS hour_start, count(*) AS message_count,
       count(*) FILTER (redelivered) AS redelivered_count, redelivered_count / message_count AS redelivered_share,
       max(delay) FILTER (redelivered) // 1000 AS max_delay_ms
FROM copies
GROUP BY hour_start
"""

TRACE_LATENCY = f"""
WITH starts AS (
    SELECT {header("trace_id")} AS trace_id, min(msg_time) AS started_at FROM {parse_messages("raw_messages")} GROUP BY ALL
),
ends AS (
    SELECT {header("trace_id")} AS trace_id, min(msg_time) AS ended_at FROM {parse_messages("result_messages")} GROUP BY ALL
),
latencies AS (
    SELECT started_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1000 AS latency
    FROM starts LEFT JOIN ends USING (trace_id)
    WHERE trace_id IS NOT NULL
)
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS traces, count(latency) AS finished,
       quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.95) AS p95_ms, max(latency) AS max_ms
FROM latencies
GROUP BY ALL
"""
