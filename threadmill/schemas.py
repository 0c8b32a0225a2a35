"""Explicit table schemas. Schema inference is never used."""

COMMENT_SCHEMA = "id bigint, user_id bigint, text string, created_at timestamp, language string, metadata string"

CHANGE_SCHEMA = (
    "lsn bigint, comment_id bigint, op string, committed_at timestamp, "
    f"before_row struct<{COMMENT_SCHEMA}>, after_row struct<{COMMENT_SCHEMA}>"
)

HEADER_SCHEMA = "struct<key string, value binary>"

MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, msg_time timestamp, "
    f"msg_key string, msg_value string, headers array<{HEADER_SCHEMA}>"
)

PREDICT_BATCH_SCHEMA = "batch_id bigint, received_at timestamp, batch_items array<struct<comment_id bigint, text string>>"

RESULT_SCHEMA = (
    "comment_id bigint, model_version string, sentiment double, toxicity double, "
    "embedding array<float>, processed_at timestamp"
)

LABEL_SCHEMA = "label_id bigint, comment_id bigint, toxic boolean, positive boolean"

LANGUAGE_PROFILE_SCHEMA = "language string, word string"

SERVICE_LOG_SCHEMA = (
    "log_id bigint, logged_at timestamp, stage string, instance_name string, status string, "
    "model_version string, records bigint, latency_ms bigint, lag_seconds bigint, retries bigint, "
    "producer_errors bigint, dead_letters bigint"
)

METRIC_SAMPLE_SCHEMA = "metric string, instance_name string, sampled_at timestamp, topic string, reading bigint"

TABLE_SCHEMAS = {
    "source_comments": COMMENT_SCHEMA,
    "comment_changes": CHANGE_SCHEMA,
    "raw_messages": MESSAGE_SCHEMA,
    "task_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "predict_batches": PREDICT_BATCH_SCHEMA,
    "stored_results": RESULT_SCHEMA,
    "comment_labels": LABEL_SCHEMA,
    "language_profiles": LANGUAGE_PROFILE_SCHEMA,
    "service_logs": SERVICE_LOG_SCHEMA,
    "metric_samples": METRIC_SAMPLE_SCHEMA,
}

POSITION_COLUMNS = ("msg_partition", "msg_offset")
MESSAGE_COLUMNS = (*POSITION_COLUMNS, "msg_time", "msg_key", "msg_value", "headers")
CHANGE_COLUMNS = ("lsn", "comment_id", "op", "committed_at", "before_row", "after_row")
RESULT_KEY = ("comment_id", "model_version")
FEATURE_COLUMNS = ("sentiment", "toxicity", "embedding")
RESULT_COLUMNS = (*RESULT_KEY, *FEATURE_COLUMNS, "processed_at")
