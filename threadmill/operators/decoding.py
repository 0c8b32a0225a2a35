"""Decode messages into typed columns.

Each `decode_*` function preserves all input rows and columns, and adds the decoded fields and a
`reason` column, which is null for valid messages. `filter_valid` and `rejected` filter on that column.
Each message is parsed once, in the JVM, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.headers import get_header
from threadmill.functions.json_values import (
    as_string,
    parse_with_sentinel,
    quote_decimals,
    string_field,
    unquote_decimals,
    extract_parsed_object,
)
from threadmill.functions.text import UNDETERMINED_LANGUAGE, text_or_empty
from threadmill.functions.times import (
    from_epoch_millis,
    parse_iso,
    valid_timestamp_or_null,
)
from threadmill.operators.relational import with_column_no_pushdown
from threadmill.schemas import POSITION_COLUMNS

CURRENT_SCHEMA_VERSION = "2"

# Comment payload fields. A `string` field reads a value of any other JSON type as its JSON text.
COMMENT_FIELDS = {
    "comment_id": "bigint",
    "user_id": "bigint",
    "text": "string",
    "language": "string",
    "created_at": "string",
}
_VERSION_1_FIELDS = {
    "id": "bigint",
    "user_id": "bigint",
    "body": "string",
    "lang": "string",
    "created_ms": "bigint",
}
_TASK_FIELDS = {"comment_id": "bigint", "text": "variant", "task_type": "variant"}
_RESULT_FIELDS = {
    "comment_id": "bigint",
    "model_version": "variant",
    "sentiment": "double",
    "toxicity": "double",
    "embedding": "array<float>",
    "processed_at": "string",
}

# Schema of a log-based CDC record. Timestamps are microseconds since the Unix epoch.
_CDC_ROW_SCHEMA = "struct<id bigint, user_id bigint, text string, created_at bigint, language string, metadata string>"
_CHANGE_FIELDS = {
    "op": "string",
    "before": _CDC_ROW_SCHEMA,
    "after": _CDC_ROW_SCHEMA,
    "source": "struct<lsn bigint, ts_us bigint>",
}

_PAYLOAD = "_payload"


def _with_payload(
    df: DataFrame, fields: dict[str, str], source_col: str = "msg_value"
) -> DataFrame:
    """Parse `source_col` as JSON, adding `_PAYLOAD` (see `extract_parsed_object`) and a column for each of `fields`."""
    json_text = F.col(source_col)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    with_sentinel = df.withColumn("_sealed", parse_with_sentinel(json_text, schema))
    parsed = with_column_no_pushdown(
        with_sentinel, _PAYLOAD, extract_parsed_object(F.col("_sealed"), json_text)
    ).drop("_sealed")
    return parsed.withColumns(
        {name: F.col(f"{_PAYLOAD}.fields.{name}") for name in fields}
    )


def _with_exact_payload(messages: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Like `_with_payload`, for integer and string fields. Numbers read as strings keep their original digits."""
    quoted = messages.withColumn("_quoted", quote_decimals(F.col("msg_value")))
    string_columns = {
        name: unquote_decimals(F.col(name))
        for name, data_type in fields.items()
        if data_type == "string"
    }
    return (
        _with_payload(quoted, fields, "_quoted")
        .withColumns(string_columns)
        .drop("_quoted")
    )


def with_json_string(df: DataFrame, source_col: str, field_name: str) -> DataFrame:
    """Extract `field_name` from `source_col`; null unless the source is a JSON object and the field is a string."""
    return (
        _with_payload(df, {field_name: "variant"}, source_col)
        .withColumn(field_name, as_string(F.col(field_name)))
        .drop(_PAYLOAD)
    )


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Return the valid messages, without the `reason` column."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their rejection `reason`."""
    return decoded.filter(F.col("reason").isNotNull())


def _with_rejection_reason(parsed: DataFrame, **checks: Column) -> DataFrame:
    """Drop the payload column and add `reason`, the name of the first check that is false or null."""
    reason = F.coalesce(
        *(
            F.when(condition, None).otherwise(check_name)
            for check_name, condition in checks.items()
        )
    )
    return parsed.withColumn("reason", reason).drop(_PAYLOAD)


def _is_object() -> Column:
    return F.col(_PAYLOAD).isNotNull()


def _has_content() -> Column:
    return _is_object() | (F.btrim("msg_value", F.lit(" \t\n\r")) != "")


def _has_field(name: str) -> Column:
    return F.col(name).isNotNull()


def decode_comments(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Decode `COMMENT_FIELDS`, plus any `extra_fields` as strings.

    A valid message has a 64-bit integer `comment_id`, and a `user_id` that is either a 64-bit integer
    or missing. Parseable fields are still populated for invalid messages.
    """
    return _with_rejection_reason(
        _with_exact_payload(
            messages, COMMENT_FIELDS | dict.fromkeys(extra_fields, "string")
        ),
        empty_payload=_has_content(),
        malformed=~F.col(f"{_PAYLOAD}.mistyped"),
        missing_comment_id=_has_field("comment_id"),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Like `decode_comments`, but also add `metadata` as JSON text and its `source` field as `metadata_source`."""
    msg_value = F.col("msg_value")
    metadata_text = F.col("metadata")
    # A JSON string loses its quotes when read as text, so detecting one requires a second parse.
    # Most messages skip that parse: a string can only contain a quote if the message has an escaped quote.
    may_be_string = (
        ~metadata_text.contains('"')
        | msg_value.contains('\\"')
        | msg_value.contains("\\u0022")
    )
    is_json_string = may_be_string & string_field(msg_value, "metadata").isNotNull()
    metadata = F.when(
        is_json_string, F.to_json(metadata_text.cast("variant"))
    ).otherwise(metadata_text)
    events = decode_comments(messages, "metadata").withColumn("metadata", metadata)
    return events.withColumn(
        "metadata_source", string_field(F.col("metadata"), "source")
    )


def decode_any_version(messages: DataFrame) -> DataFrame:
    """Decode comments into `COMMENT_FIELDS` using their `schema_version` header, with `created_at` as a timestamp."""
    current_columns = {name: F.col(name) for name in COMMENT_FIELDS}
    current_columns["created_at"] = valid_timestamp_or_null(
        parse_iso(F.col("created_at"))
    )
    v1_columns = {
        "comment_id": F.col("id"),
        "user_id": F.col("user_id"),
        "text": F.col("body"),
        "language": F.col("lang"),
        "created_at": from_epoch_millis(F.col("created_ms")),
    }
    version = F.col("schema_version")
    columns = {
        name: F.when(version == CURRENT_SCHEMA_VERSION, current_columns[name]).when(
            version == "1", v1_columns[name]
        )
        for name in COMMENT_FIELDS
    }
    header_version = F.coalesce(
        get_header("schema_version"), F.lit(CURRENT_SCHEMA_VERSION)
    )
    versioned = with_column_no_pushdown(messages, "schema_version", header_version)
    parsed = _with_exact_payload(versioned, COMMENT_FIELDS | _VERSION_1_FIELDS)
    return _with_rejection_reason(
        parsed.withColumns(columns).drop(*_VERSION_1_FIELDS.keys() - COMMENT_FIELDS),
        unknown_version=version.isin(CURRENT_SCHEMA_VERSION, "1"),
        empty_payload=_has_content(),
        malformed=_is_object(),
        bad_comment_id=_has_field("comment_id"),
    )


def decode_tasks(messages: DataFrame) -> DataFrame:
    """Decode `comment_id`, `text` and `task_type`. A valid task has an integer `comment_id` and a string `text`."""
    task_type = F.coalesce(as_string(F.col("task_type")), F.lit("unknown"))
    return _with_rejection_reason(
        _with_payload(messages, _TASK_FIELDS).withColumns(
            {"text": as_string(F.col("text")), "task_type": task_type}
        ),
        empty_payload=_has_content(),
        malformed=_is_object(),
        bad_comment_id=_has_field("comment_id"),
        bad_text=_has_field("text"),
    )


def decode_results(messages: DataFrame) -> DataFrame:
    """Decode result messages. `reason` identifies the first field that violates the result schema."""
    parsed = with_column_no_pushdown(
        _with_payload(messages, _RESULT_FIELDS),
        "processed_at",
        parse_iso(F.col("processed_at")),
    )
    # JSON has no NaN, so this search never matches. For a non-null array, it returns null only if an element is null.
    has_null_elements = F.array_contains(
        "embedding", F.lit(float("nan")).cast("float")
    ).isNull()
    return _with_rejection_reason(
        parsed.withColumn("model_version", as_string(F.col("model_version"))),
        malformed=_is_object(),
        bad_comment_id=_has_field("comment_id"),
        bad_model_version=F.col("model_version") != "",
        bad_score=F.col("sentiment").between(0, 1) & F.col("toxicity").between(0, 1),
        bad_processed_at=_has_field("processed_at"),
        bad_embedding=~F.col(f"{_PAYLOAD}.mistyped")
        & ~(_has_field("embedding") & has_null_elements),
    )


def decode_changes(messages: DataFrame) -> DataFrame:
    """Decode `schemas.CHANGE_SCHEMA` columns from a key `{"id": ...}` and a value with `op`, row images and `source`."""

    def decode_row_image(name: str) -> Column:
        return F.col(name).withField(
            "created_at", F.timestamp_micros(f"{name}.created_at")
        )

    keyed = (
        _with_payload(messages, {"id": "bigint"}, "msg_key")
        .drop(_PAYLOAD)
        .withColumnRenamed("id", "comment_id")
    )
    log_position = {
        "lsn": F.col("source.lsn"),
        "committed_at": F.timestamp_micros("source.ts_us"),
    }
    row_images = {
        "before_row": decode_row_image("before"),
        "after_row": decode_row_image("after"),
    }
    return _with_rejection_reason(
        _with_payload(keyed, _CHANGE_FIELDS)
        .withColumns(log_position | row_images)
        .drop("before", "after", "source"),
        empty_payload=_has_content(),
        malformed=~F.col(f"{_PAYLOAD}.mistyped"),
        bad_key=_has_field("comment_id"),
        bad_source=_has_field("lsn") & _has_field("committed_at"),
    )


def build_monitor_view(messages: DataFrame) -> DataFrame:
    """Return the position, id, language and text length of each message with a parseable `comment_id`."""
    return (
        decode_comments(messages)
        .filter(_has_field("comment_id"))
        .select(
            *POSITION_COLUMNS,
            "comment_id",
            F.coalesce("language", F.lit(UNDETERMINED_LANGUAGE)).alias("language"),
            F.length(text_or_empty("text")).alias("text_len"),
        )
    )
