"""Encode rows as JSON messages, keyed by `comment_id` to preserve per-comment ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.headers import add_headers, get_header, make_headers
from threadmill.functions.json_values import with_raw_field
from threadmill.functions.times import iso_text
from threadmill.operators.decoding import CURRENT_SCHEMA_VERSION, rejected
from threadmill.operators.extraction import to_events
from threadmill.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS

CLEANED_FIELDS = ("comment_id", "user_id", "text", "language", "created_at")
TASK_FIELDS = (*CLEANED_FIELDS, "task_type")

REASON_HEADER = "dead_letter_reason"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _to_keyed_messages(df: DataFrame, value: Column, headers: Column) -> DataFrame:
    key = F.col("comment_id").cast("string")
    return df.withColumns(
        {"msg_key": key, "msg_value": value, "headers": headers}
    ).select(*MESSAGE_COLUMNS)


def _with_position_columns(
    df: DataFrame, offset_col: str, timestamp: Column
) -> DataFrame:
    """Add partition, offset and timestamp columns so that database rows match rows read from a topic."""
    return df.withColumns(
        {
            "msg_partition": F.lit(0).cast("bigint"),
            "msg_offset": F.col(offset_col),
            "msg_time": timestamp,
        }
    )


def _event_json() -> Column:
    fields = F.struct(
        "comment_id",
        "user_id",
        "text",
        "language",
        iso_text("created_at").alias("created_at"),
    )
    return with_raw_field(F.to_json(fields, _KEEP_NULLS), "metadata", F.col("metadata"))


def _event_headers(*id_cols: str, **extra_headers: Column) -> Column:
    """Build headers that start a trace. The trace id is a hash of `id_cols`, so a resent event keeps the same id."""
    trace_id = F.md5(F.concat_ws(":", *id_cols))
    return make_headers(
        trace_id=trace_id, schema_version=F.lit(CURRENT_SCHEMA_VERSION), **extra_headers
    )


def encode_comments(comments: DataFrame) -> DataFrame:
    """Encode rows of the comments table as raw messages, embedding the metadata JSON as is."""
    events = _with_position_columns(
        to_events(comments), "comment_id", F.current_timestamp()
    )
    return _to_keyed_messages(events, _event_json(), _event_headers("comment_id"))


def encode_changes(changes: DataFrame) -> DataFrame:
    """Encode `changes.flatten` rows as raw messages with an `lsn` header. Deletes become tombstones (null values)."""
    events = _with_position_columns(to_events(changes), "lsn", F.col("committed_at"))
    value = F.when(~F.col("deleted"), _event_json())
    return _to_keyed_messages(
        events, value, _event_headers("comment_id", "lsn", lsn=F.col("lsn"))
    )


def encode_repaired(events: DataFrame) -> DataFrame:
    """Encode repaired dead letters as raw messages in the current schema, preserving their trace ids."""
    headers = make_headers(
        trace_id=get_header("trace_id"),
        schema_version=F.lit(CURRENT_SCHEMA_VERSION),
        repair=F.col("repair"),
    )
    return _to_keyed_messages(to_events(events), _event_json(), headers)


def encode_fields(
    df: DataFrame, *fields: Column | str, keep_metadata: bool = False
) -> DataFrame:
    """Re-encode `fields` of decoded rows as messages, omitting null fields and propagating the trace id."""
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    if keep_metadata:
        value = F.coalesce(with_raw_field(value, "metadata", F.col("metadata")), value)
    return _to_keyed_messages(df, value, make_headers(trace_id=get_header("trace_id")))


def encode_results(results: DataFrame) -> DataFrame:
    """Encode scored tasks as result messages."""
    processed_at = F.concat(iso_text("processed_at"), F.lit("+00:00")).alias(
        "processed_at"
    )
    return encode_fields(
        results,
        "comment_id",
        "sentiment",
        "toxicity",
        "embedding",
        processed_at,
        "model_version",
    )


def encode_dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the original invalid messages, adding headers for the rejection reason, source partition and offset."""
    source_position = {
        "source_partition": F.col("msg_partition"),
        "source_offset": F.col("msg_offset"),
    }
    headers = add_headers(**{REASON_HEADER: F.col("reason")}, **source_position)
    return rejected(decoded).withColumn("headers", headers).select(*MESSAGE_COLUMNS)


def encode_dead_changes(changes: DataFrame) -> DataFrame:
    """Encode change records with a rejection `reason` as dead letters containing the full record as JSON."""
    record = F.struct(*(name for name in changes.columns if name != "reason"))
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    messages = _with_position_columns(
        changes, "lsn", F.col("committed_at")
    ).withColumns(
        {
            "msg_key": F.col("comment_id").cast("string"),
            "msg_value": F.to_json(record, json_options),
            "headers": make_headers(),
        }
    )
    return encode_dead_letters(messages)


def build_dead_letter_report(dead_letters: DataFrame) -> DataFrame:
    """Return each message in a dead-letter topic with its source partition, offset and rejection `reason`."""
    source_position = (get_header("source_partition"), get_header("source_offset"))
    return dead_letters.select(
        *(
            column.cast("bigint").alias(name)
            for name, column in zip(POSITION_COLUMNS, source_position, strict=True)
        ),
        "msg_key",
        "msg_value",
        get_header(REASON_HEADER).alias("reason"),
    )
