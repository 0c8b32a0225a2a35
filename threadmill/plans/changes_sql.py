"""DuckDB reference SQL for the CDC queries."""

from threadmill.plans.extraction_sql import HIGH_WATER_MARK
from threadmill.plans.shared_sql import (
    CHANGES,
    CLEAN_COMMENTS,
    LATEST_CHANGES,
    SCORES,
    cleaned,
)

APPLY_CHANGES = f"""
SELECT comment_id, lsn, user_id, text, created_at, language, metadata FROM {LATEST_CHANGES} WHERE op <> 'd'
"""

COMMENT_VERSION_HISTORY = f"""
SELECT comment_id, lsn, (count(*) FILTER (op <> 'd') OVER in_order)::INT AS version_no, text, language,
       committed_at AS valid_from, lead(committed_at) OVER in_order AS valid_to,
       coalesce(lead(op) OVER in_order = 'd', false) AS ended_by_delete
FROM {CHANGES}
WINDOW in_order AS (PARTITION BY comment_id ORDER BY lsn)
QUALIFY op <> 'd'
"""

RESCORE_CHANGED_COMMENTS = f"""
SELECT comment_id, if(old_text IS NULL, 'new', 'edited') AS reason, {SCORES}
FROM {cleaned(LATEST_CHANGES)} LEFT JOIN (SELECT comment_id, text AS old_text FROM {CLEAN_COMMENTS}) USING (comment_id)
WHERE op <> 'd' AND text IS DISTINCT FROM old_text
"""

CURSOR_MISSED_INSERTS = f"""
WITH inserts AS (
    SELECT *, {{'created_at': created_at, 'id': comment_id}} AS own
    FROM {CHANGES}
    WHERE op = 'c' AND created_at IS NOT NULL
),
met AS (
    SELECT *, greatest(
        (SELECT {{'created_at': last_created_at, 'id': last_id}} FROM ({HIGH_WATER_MARK})),
        max(own) OVER (ORDER BY epoch_us(committed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) AS reached
    FROM inserts
)
SELECT lsn, comment_id, created_at, committed_at, reached.created_at AS cursor_created_at, reached.id AS cursor_id
FROM met
WHERE own <= reached
"""
