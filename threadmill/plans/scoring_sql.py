"""The scoring queries in DuckDB SQL."""

from threadmill.plans.shared_sql import (
    CLEAN_COMMENTS,
    COMMENTS,
    RAW,
    SCORES,
    cleaned,
    embedded,
)

_LACKS_CANARY_RESULT = "comment_id NOT IN (SELECT comment_id FROM stored_results WHERE model_version = 'v1.1.0')"

SCORE_COMMENTS = f"SELECT comment_id, {SCORES} FROM {COMMENTS}"

EMBED_COMMENTS = f"SELECT comment_id, embedding FROM {embedded(COMMENTS)}"

# All columns except the scoring timestamp.
BATCH_RESULTS = f"""
WITH entries AS (
    SELECT batch_id, generate_subscripts(batch_items, 1)::INT AS item_no, unnest(batch_items, recursive := true)
    FROM predict_batches
    WHERE len(list_filter(batch_items, lambda item: item.comment_id IS NULL OR item.text IS NULL)) = 0
)
SELECT batch_id, item_no, comment_id, {SCORES}, embedding, 'v1.0.0' AS model_version FROM {embedded("entries")}
"""

CACHED_FEATURES = f"""
SELECT comment_id,
       created_at >= DATE '2026-05-15' AND min(created_at) OVER (PARTITION BY text) < DATE '2026-05-15' AS cache_hit,
       {SCORES}, embedding
FROM {embedded(CLEAN_COMMENTS)}
"""

REPLAY_OFFSETS = f"""
WITH in_range AS (
    SELECT * FROM {RAW}
    QUALIFY max(msg_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) >= DATE '2026-05-20'
),
last_messages AS (
    SELECT * FROM {cleaned("in_range")}
    WHERE is_valid AND {_LACKS_CANARY_RESULT}
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT comment_id, 'v1.1.0' AS model_version, msg_partition, msg_offset, {SCORES}, embedding
FROM {embedded("last_messages")}
"""

SCORE_MISSING_COMMENTS = f"""
SELECT comment_id, 'v1.1.0' AS model_version, {SCORES}, embedding
FROM {embedded(CLEAN_COMMENTS)}
WHERE {_LACKS_CANARY_RESULT}
"""
