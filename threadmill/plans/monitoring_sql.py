"""The dashboard and alert queries in DuckDB SQL."""

from threadmill.plans.shared_sql import five_minute_window_start, to_utc

LOG_LINES = f"""(
    SELECT *, {five_minute_window_start("logged_at")} AS window_start
    FROM (
        SELECT DISTINCT * REPLACE ({to_utc("logged_at")} AS logged_at, coalesce(model_version, 'unknown') AS model_version)
        FROM service_logs
    )
)"""

_METRIC_SAMPLES = f"""(
    SELECT *, {five_minute_window_start("sampled_at")} AS window_start
    FROM (
        SELECT DISTINCT * REPLACE ({to_utc("sampled_at")} AS sampled_at, coalesce(topic, 'unknown') AS topic)
        FROM metric_samples
    )
    WHERE reading IS NOT NULL
)"""

INGESTION_METRICS = f"""
SELECT window_start, count(*) AS polls, sum(coalesce(records, 0))::BIGINT AS extracted, extracted / 300 AS per_second,
       count(DISTINCT instance_name) AS instances,
       avg(lag_seconds) AS mean_lag_seconds, max(lag_seconds) AS max_lag_seconds
FROM {LOG_LINES}
WHERE stage = 'extractor'
GROUP BY window_start
"""

PROCESSING_METRICS = f"""
SELECT instance_name, window_start, count(*) AS batches, count(*) FILTER (status = 'error') AS failed_batches,
       coalesce(sum(records) FILTER (status <> 'error'), 0)::BIGINT AS processed,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM {LOG_LINES}
WHERE stage = 'processor'
GROUP BY ALL
"""

INFERENCE_METRICS = f"""
SELECT model_version, window_start, count(*) AS requests, avg(records) AS mean_batch_size,
       coalesce(sum(records) FILTER (status <> 'error'), 0) / 300 AS per_second,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM {LOG_LINES}
WHERE stage = 'inference'
GROUP BY ALL
"""

RELIABILITY_METRICS = f"""
SELECT stage, window_start, count(*) AS operations, count(*) FILTER (status = 'error') AS errors,
       errors / operations AS error_rate, sum(coalesce(retries, 0))::BIGINT AS retries,
       sum(coalesce(dead_letters, 0))::BIGINT AS dead_letters,
       sum(coalesce(producer_errors, 0))::BIGINT AS producer_errors
FROM {LOG_LINES}
GROUP BY stage, window_start
"""

COUNTER_RATES = f"""
SELECT metric, window_start, sum(if(reading < previous, reading, reading - previous))::BIGINT AS increase,
       increase / 300 AS per_second, count(*) FILTER (reading < previous) AS resets
FROM (SELECT *, lag(reading) OVER (PARTITION BY metric, instance_name ORDER BY sampled_at) AS previous FROM {_METRIC_SAMPLES})
WHERE ends_with(metric, '_total') AND previous IS NOT NULL
GROUP BY metric, window_start
"""

TOPIC_LAG = f"""
SELECT topic, window_start, count(*) AS consumers, sum(reading)::BIGINT AS total_lag, max(reading) AS max_lag,
       first(instance_name ORDER BY reading DESC, instance_name) AS worst_consumer
FROM (
    SELECT * FROM {_METRIC_SAMPLES}
    WHERE metric = 'consumer_lag'
    QUALIFY sampled_at = max(sampled_at) OVER (PARTITION BY topic, window_start, instance_name)
)
GROUP BY ALL
"""

GPU_LOAD_PROFILE = f"""
SELECT model_version,
       CASE WHEN sampled_at >= logged_at - INTERVAL 60 SECOND THEN 10 * floor(reading / 10)
            ELSE -1 END::BIGINT AS gpu_band,
       count(*) AS requests, avg(records) AS mean_batch_size, avg(latency_ms) AS mean_latency_ms
FROM {LOG_LINES} AS line
ASOF LEFT JOIN (SELECT * FROM {_METRIC_SAMPLES} WHERE metric = 'gpu_utilization') AS gpu
    ON line.instance_name = gpu.instance_name AND logged_at >= sampled_at
WHERE stage = 'inference'
GROUP BY ALL
"""

LAG_ALERTS = f"""
WITH breaches AS (
    SELECT *, count(*) FILTER (reading <= 10000) OVER (PARTITION BY instance_name ORDER BY sampled_at) AS breach
    FROM {_METRIC_SAMPLES}
    WHERE metric = 'consumer_lag'
    QUALIFY reading > 10000
)
SELECT instance_name, started_at, min(sampled_at) FILTER (sampled_at >= started_at + INTERVAL 10 MINUTE) AS fired_at,
       max(sampled_at) AS last_seen_at, max(reading) AS peak_lag
FROM (SELECT *, min(sampled_at) OVER (PARTITION BY instance_name, breach) AS started_at FROM breaches)
GROUP BY instance_name, started_at
HAVING fired_at IS NOT NULL
"""

BATCH_DELAY_ALERTS = f"""
SELECT log_id, instance_name, logged_at, latency_ms, avg(latency_ms) OVER previous AS baseline_ms
FROM {LOG_LINES}
WHERE stage = 'processor' AND latency_ms IS NOT NULL
WINDOW previous AS (PARTITION BY instance_name ORDER BY logged_at, log_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER previous = 10 AND latency_ms > 2 * baseline_ms
"""

ERROR_RATE_ALERTS = f"""
SELECT model_version, date_trunc('minute', logged_at) - to_minutes(age) AS window_start, count(*) AS requests,
       count(*) FILTER (status = 'error') AS errors, errors / requests AS error_rate
FROM (SELECT * EXCLUDE (window_start), unnest(range(5)) AS age FROM {LOG_LINES} WHERE stage = 'inference')
GROUP BY model_version, window_start
HAVING 100 * errors > requests
"""

SILENCE_ALERTS = f"""
WITH marks AS (
    SELECT instance_name, logged_at FROM {LOG_LINES} WHERE stage = 'extractor' AND records > 0
    UNION
    SELECT instance_name, min(logged_at) FROM {LOG_LINES} WHERE stage = 'extractor' GROUP BY instance_name
),
spells AS (
    SELECT instance_name, logged_at AS silent_from,
           lead(logged_at) OVER (PARTITION BY instance_name ORDER BY logged_at) AS resumed_at
    FROM marks
),
ended AS (SELECT *, coalesce(resumed_at, (SELECT max(logged_at) FROM {LOG_LINES})) AS silent_to FROM spells)
SELECT instance_name, silent_from, resumed_at, (epoch_us(silent_to) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM ended
WHERE silent_seconds >= 120
"""
