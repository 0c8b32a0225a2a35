"""The storage queries in DuckDB SQL."""

from threadmill.plans.shared_sql import (
    LATEST_RESULTS,
    HAS_TEXT,
    LATEST_CHANGES,
    STORED_RESULTS,
    VALID_RESULTS,
    join_comments_sql,
)

_RESULT_COLUMNS = (
    "comment_id, model_version, sentiment, toxicity, embedding, processed_at"
)

ENRICH_RESULTS = f"SELECT {_RESULT_COLUMNS}, dt, language, comment_found FROM {join_comments_sql(STORED_RESULTS)}"

UPSERT_RESULTS = f"""
SELECT {_RESULT_COLUMNS}, origin
FROM (
    SELECT {_RESULT_COLUMNS}, 'incoming' AS origin, msg_partition, msg_offset FROM {VALID_RESULTS}
    UNION ALL
    SELECT {_RESULT_COLUMNS}, 'stored', NULL, NULL FROM {STORED_RESULTS}
)
QUALIFY row_number() OVER (
    PARTITION BY comment_id, model_version ORDER BY processed_at DESC, origin, msg_partition DESC, msg_offset DESC
) = 1
"""

WRITE_RESULT_LAKE = f"""
SELECT dt, language, count(*) AS result_count, count(embedding) AS embedded_count,
       min(comment_id) AS min_comment_id, max(comment_id) AS max_comment_id,
       sum(sentiment) AS sentiment_sum, sum(toxicity) AS toxicity_sum
FROM {join_comments_sql(LATEST_RESULTS)}
GROUP BY ALL
"""

READ_LAKE_SLICE = f"""
SELECT comment_id, model_version, dt, sentiment, toxicity, processed_at
FROM {join_comments_sql(LATEST_RESULTS)}
WHERE language = 'en' AND dt BETWEEN DATE '2026-05-14' AND DATE '2026-05-16'
"""

# The statistics that compaction must preserve: all columns except the file counts.
DAILY_CONTENT = f"""
SELECT dt, count(*) AS row_count, count(DISTINCT comment_id) AS comment_count,
       count(embedding) AS embedded_count, sum(toxicity) AS toxicity_sum
FROM {STORED_RESULTS}
GROUP BY ALL
"""

TIER_RESULTS = f"SELECT {_RESULT_COLUMNS}, dt, if(dt >= DATE '2026-05-15', 'hot', 'cold') AS tier FROM {STORED_RESULTS}"

EXPORT_RESULTS = f"SELECT {_RESULT_COLUMNS} FROM {LATEST_RESULTS}"

EXPORT_SEARCH_DOCUMENTS = f"""
SELECT comment_id || ':' || model_version AS document_id, comment_id, model_version,
       user_id, text, language, sentiment, toxicity
FROM {join_comments_sql(LATEST_RESULTS)}
WHERE {HAS_TEXT}
"""

PURGE_DELETED_RESULTS = f"""
SELECT {_RESULT_COLUMNS} FROM {STORED_RESULTS} WHERE comment_id NOT IN (SELECT comment_id FROM {LATEST_CHANGES} WHERE op = 'd')
"""

SWITCH_MODEL_VERSION = f"""
SELECT phase, {_RESULT_COLUMNS}
FROM (VALUES ('switched', ['v1.1.0', 'v0.9.0', 'v0.8.0']), ('rolled_back', ['v0.9.0', 'v0.8.0'])) AS _ (phase, versions)
JOIN {LATEST_RESULTS} ON list_contains(versions, model_version)
QUALIFY row_number() OVER (PARTITION BY phase, comment_id ORDER BY list_position(versions, model_version)) = 1
"""
