"""Schema, partitioning and clustering of each table that the jobs write."""

from threadmill import schemas
from threadmill.sources.snapshot_table import TableLayout

_POSITION_SCHEMA = "msg_partition bigint, msg_offset bigint"

COMMENTS = TableLayout(schemas.COMMENT_SCHEMA)

LANDED_COMMENTS = TableLayout(
    "comment_id bigint, user_id bigint, text string, language string, created_at timestamp, metadata string, run_no int"
)

BACKFILL = TableLayout(
    f"{schemas.COMMENT_SCHEMA}, shard_date date, id_window bigint",
    partition_by=("shard_date", "id_window"),
    cluster_by=("id",),
)

# `layer` is `base` for the bulk of the rows and `recent` for changes not yet compacted into the base layer.
REPLICA = TableLayout(
    f"{schemas.COMMENT_SCHEMA}, lsn bigint, deleted boolean, layer string",
    partition_by=("layer",),
)

TASK_BATCHES = TableLayout(
    "task_type string, window_start timestamp, batch_no int, "
    "batch_items array<struct<comment_id bigint, text string>>, text_chars bigint"
)

REJECTED_BATCHES = TableLayout("batch_id bigint, received_at timestamp, reason string")

SCORED_COMMENTS = TableLayout(
    f"{schemas.RESULT_SCHEMA}, language string, task_type string"
)

FEATURE_CACHE = TableLayout(
    "text_digest binary, sentiment double, toxicity double, embedding array<float>, model_version string",
    partition_by=("model_version",),
)

# The position columns identify a result's source message, if any. They break ties in upserts.
RESULT_STORE = TableLayout(
    f"{schemas.RESULT_SCHEMA}, {_POSITION_SCHEMA}, dt date",
    partition_by=("dt",),
    cluster_by=("comment_id",),
    optional=schemas.POSITION_COLUMNS,
)

RESULT_LAKE = TableLayout(
    f"{schemas.RESULT_SCHEMA}, task_type string, {_POSITION_SCHEMA}, dt date, language string",
    partition_by=("dt", "language"),
    cluster_by=("comment_id",),
    optional=("task_type", *schemas.POSITION_COLUMNS),
)

# `lsn` identifies the CDC event that was scored, or is null if the result was scored from the snapshot.
CHANGE_LAKE = TableLayout(
    f"{schemas.RESULT_SCHEMA}, task_type string, lsn bigint, dt date, language string",
    partition_by=("dt", "language"),
    cluster_by=("comment_id",),
)

TOMBSTONES = TableLayout(
    "comment_id bigint, lsn bigint, dt date",
    partition_by=("dt",),
    cluster_by=("comment_id",),
)

RELEASES = TableLayout(
    f"{schemas.RESULT_SCHEMA}, release_no int",
    partition_by=("release_no",),
    cluster_by=("comment_id",),
)

PURGE_AUDIT = TableLayout(
    "comment_id bigint, row_count bigint, store_version bigint",
    partition_by=("store_version",),
)

SERVING = TableLayout(
    schemas.RESULT_SCHEMA, partition_by=("model_version",), cluster_by=("comment_id",)
)

SEARCH_DOCUMENTS = TableLayout(
    "document_id string, comment_id bigint, model_version string, user_id bigint, text string, "
    "language string, sentiment double, toxicity double",
    file_format="json",
)

TRACED_MESSAGES = TableLayout(
    f"{_POSITION_SCHEMA}, trace_id string, msg_time timestamp, day date",
    partition_by=("day",),
    cluster_by=("msg_time",),
)

TOXIC_SESSIONS = TableLayout(
    "user_id bigint, started_at timestamp, ended_at timestamp, toxic_count bigint, is_burst boolean, day date",
    partition_by=("is_burst", "day"),
    cluster_by=("user_id",),
)

INGRESS_METRICS = TableLayout(
    "window_start timestamp, message_count bigint, value_bytes bigint, invalid_count bigint, day date",
    partition_by=("day",),
)

HOURLY_METRICS = TableLayout(
    "model_version string, hour_start timestamp, result_count bigint, toxic_count bigint, "
    "mean_sentiment double, mean_toxicity double, month date",
    partition_by=("month",),
)

CLUSTER_CENTROIDS = TableLayout("cluster_id int, size bigint, centre array<double>")
