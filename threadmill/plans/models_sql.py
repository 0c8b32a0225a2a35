"""The exact model queries in DuckDB SQL."""

from threadmill.plans.shared_sql import (
    COMMENTS,
    LATEST_RESULTS,
    HAS_TEXT,
    POSITIVE_WORDS,
    TOKENS,
    TOXIC_WORDS,
    join_comments_sql,
)

_LATEST_LABELS = """(
    SELECT comment_id, last(toxic ORDER BY label_id) FILTER (toxic IS NOT NULL) AS toxic,
           last(positive ORDER BY label_id) FILTER (positive IS NOT NULL) AS positive
    FROM comment_labels
    GROUP BY comment_id
)"""

USABLE_VECTORS = f"""
SELECT comment_id, toxicity, embedding::DOUBLE[] AS embedding
FROM {LATEST_RESULTS}
WHERE model_version = 'v0.9.0' AND len(embedding) = 64
  AND len(list_filter(embedding, lambda x: isfinite(x))) = 64 AND len(list_filter(embedding, lambda x: x <> 0)) > 0
"""

COMPARE_MODEL_VERSIONS = f"""
SELECT language, count(*) AS pair_count,
       avg(abs(old.sentiment - new.sentiment)) AS sentiment_gap, avg(abs(old.toxicity - new.toxicity)) AS toxicity_gap,
       avg(old.toxicity) AS main_toxicity, avg(new.toxicity) AS canary_toxicity,
       count(*) FILTER (old.toxicity < 0.5 AND new.toxicity >= 0.5) AS newly_toxic,
       count(*) FILTER (old.toxicity >= 0.5 AND new.toxicity < 0.5) AS no_longer_toxic
FROM {join_comments_sql(LATEST_RESULTS)} AS old JOIN {LATEST_RESULTS} AS new USING (comment_id)
WHERE old.model_version = 'v0.9.0' AND new.model_version = 'v1.1.0'
GROUP BY language
"""

# Both distributions sum to 1, so the total variation distance equals the sum of a day's positive differences.
SCORE_DRIFT = f"""
WITH bins AS (
    SELECT model_version, dt, greatest(least(floor(10 * toxicity), 9), 0) AS bin, count(*) AS n, sum(toxicity) AS total
    FROM {LATEST_RESULTS}
    GROUP BY ALL
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY model_version, dt) AS on_day,
           sum(n) OVER (PARTITION BY model_version, bin) / sum(n) OVER (PARTITION BY model_version) AS overall
    FROM bins
)
SELECT model_version, dt, sum(n)::BIGINT AS result_count, sum(total) / sum(n) AS mean_toxicity,
       sum(greatest(on_day - overall, 0)) AS drift
FROM shares
GROUP BY ALL
"""

EVALUATE_WORD_SCORES = f"""
WITH labelled AS (SELECT * FROM {COMMENTS} JOIN {_LATEST_LABELS} USING (comment_id)),
judged AS (
    SELECT 'sentiment' AS model, len(list_intersect({TOKENS}, {POSITIVE_WORDS})) AS hits, positive AS truth
    FROM labelled
    UNION ALL
    SELECT 'toxicity', len(list_intersect({TOKENS}, {TOXIC_WORDS})), toxic FROM labelled
),
thresholds (model, min_hits) AS (
    VALUES ('sentiment', 1), ('sentiment', 2), ('sentiment', 3), ('toxicity', 1), ('toxicity', 2)
)
SELECT model, min_hits,
       count(*) FILTER (hits >= min_hits AND truth) AS true_pos,
       count(*) FILTER (hits >= min_hits AND NOT truth) AS false_pos,
       count(*) FILTER (hits < min_hits AND truth) AS false_neg,
       count(*) FILTER (hits < min_hits AND NOT truth) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM thresholds LEFT JOIN judged USING (model)
GROUP BY model, min_hits
"""

# Compute ROC AUC from the mean ranks of the toxic results (Mann-Whitney U statistic).
EVALUATE_MODEL_VERSIONS = f"""
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM {LATEST_RESULTS} JOIN {_LATEST_LABELS} USING (comment_id)
    WHERE toxic IS NOT NULL
    WINDOW by_score AS (PARTITION BY model_version ORDER BY toxicity)
)
SELECT model_version, count(*) AS labelled_count, count(*) FILTER (toxic) AS toxic_count,
       (avg(mean_rank) FILTER (toxic) - (toxic_count + 1) / 2) / nullif(labelled_count - toxic_count, 0) AS auc,
       avg((toxicity - toxic::INT) ** 2) AS brier
FROM ranked
GROUP BY model_version
"""

SIMILAR_TO_TOXIC = f"""
WITH candidates AS ({USABLE_VECTORS}),
probes AS (SELECT * FROM candidates ORDER BY toxicity DESC, comment_id LIMIT 20),
compared AS (
    SELECT probes.comment_id AS probe_id, candidates.comment_id AS neighbour_id,
           list_cosine_similarity(probes.embedding, candidates.embedding) AS similarity
    FROM probes JOIN candidates ON probes.comment_id <> candidates.comment_id
)
SELECT probe_id,
       row_number() OVER (PARTITION BY probe_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS place,
       neighbour_id, similarity
FROM compared
QUALIFY place <= 10
"""

# Training and evaluation datasets for the learned models.
_EXAMPLE_COLUMNS = """comment_id, text, target,
       CASE WHEN target IS NULL THEN 'unlabelled' WHEN comment_id % 5 = 0 THEN 'test' ELSE 'train' END AS role"""

TOXIC_TARGETS = f"""
SELECT {_EXAMPLE_COLUMNS} FROM {COMMENTS} LEFT JOIN (SELECT comment_id, toxic AS target FROM {_LATEST_LABELS}) USING (comment_id)
"""

POSITIVE_TARGETS = f"""
SELECT {_EXAMPLE_COLUMNS} FROM {COMMENTS} LEFT JOIN (SELECT comment_id, positive AS target FROM {_LATEST_LABELS}) USING (comment_id)
"""

TEACHER_TARGETS = f"""
SELECT {_EXAMPLE_COLUMNS}
FROM {COMMENTS}
LEFT JOIN (SELECT comment_id, toxicity AS target FROM {LATEST_RESULTS} WHERE model_version = 'v0.9.0') USING (comment_id)
"""

LANGUAGE_TARGETS = f"""
SELECT {_EXAMPLE_COLUMNS}
FROM (SELECT *, nullif(nullif(split_part(lower(trim(language, ' ')), '-', 1), ''), 'und') AS target FROM {COMMENTS})
WHERE {HAS_TEXT}
"""
