"""The extraction queries in DuckDB SQL."""

from threadmill.plans.shared_sql import (
    AFTER_INITIAL_CURSOR,
    CLEAN_COMMENTS,
    COMMENTS,
    ISO_CREATED_AT,
    SCORES,
    embedded,
)

_MID_IMPORT_CURSOR = "(TIMESTAMP '2026-05-02 12:00:00', 3001000000)"

_EVENTS = f"""(
    SELECT * REPLACE (
        coalesce(text, '') AS text,
        coalesce(nullif(language, ''), 'und') AS language,
        CASE WHEN json_valid(metadata) IS NOT TRUE THEN '{{}}'
             WHEN trim(metadata) IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}') THEN '{{}}'
             ELSE metadata END AS metadata
    )
    FROM {COMMENTS}
)"""

SCAN_COMMENTS = (
    f"SELECT id, user_id, text, created_at, language, metadata FROM {COMMENTS}"
)

AFTER_CURSOR = f"{SCAN_COMMENTS} WHERE {AFTER_INITIAL_CURSOR}"

TO_EVENTS = (
    f"SELECT comment_id, user_id, text, created_at, language, metadata FROM {_EVENTS}"
)

KEYSET_PAGE = f"""
SELECT id, row_number() OVER (ORDER BY created_at, id)::INT AS row_no, user_id, text, created_at, language, metadata
FROM {COMMENTS}
WHERE (created_at, id) > {_MID_IMPORT_CURSOR}
QUALIFY row_no <= 10000
"""

KEYSET_PAGE_CURSORS = f"""
SELECT (place - 1) // 10000 + 1 AS page_no, count(*) AS comment_count,
       min(created_at) AS first_created_at, arg_min(id, place) AS first_id,
       max(created_at) AS last_created_at, arg_max(id, place) AS last_id
FROM (SELECT *, row_number() OVER (ORDER BY created_at, id) AS place FROM {COMMENTS} WHERE {AFTER_INITIAL_CURSOR})
GROUP BY ALL
"""

HIGH_WATER_MARK = f"""
SELECT created_at AS last_created_at, id AS last_id, count(*) OVER () - 1 AS comment_count
FROM (SELECT created_at, id FROM {COMMENTS} WHERE {AFTER_INITIAL_CURSOR} UNION ALL SELECT TIMESTAMP '1970-01-01', 0)
ORDER BY created_at DESC, id DESC
LIMIT 1
"""

# The spacing and key order of `metadata` may differ from the query's.
PUBLISHED_COMMENTS = f"""
SELECT comment_id, id::VARCHAR AS msg_key, user_id, text, language, {ISO_CREATED_AT} AS created_at,
       metadata, metadata = '{{}}' AS metadata_empty
FROM {_EVENTS}
WHERE {AFTER_INITIAL_CURSOR}
"""

RESUME_EXTRACTION = f"""
SELECT comment_id, user_id, text, language, created_at, if((created_at, id) > {_MID_IMPORT_CURSOR}, 2, 1) AS run_no
FROM {_EVENTS}
WHERE {AFTER_INITIAL_CURSOR}
"""

# All columns but the time of scoring.
EXTRACTED_RESULTS = f"""
SELECT comment_id, language, task_type, {SCORES}, embedding, 'v1.0.0' AS model_version
FROM {embedded(CLEAN_COMMENTS)}
WHERE {AFTER_INITIAL_CURSOR}
"""

BACKFILL_SHARDS = f"""
SELECT created_at::DATE AS shard_date, floor(id / 1000000)::BIGINT AS id_window, count(*) AS comment_count,
       min(id) AS min_id, max(id) AS max_id, sum(strlen(coalesce(text, '')))::BIGINT AS text_bytes
FROM {COMMENTS}
GROUP BY ALL
"""
