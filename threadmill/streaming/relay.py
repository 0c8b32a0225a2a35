"""Topic-to-topic streaming jobs. All are stateless and shuffle-free, except those that deduplicate."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill import schemas
from threadmill.operators import changes
from threadmill.operators.cleaning import clean, route
from threadmill.operators.decoding import (
    filter_valid,
    decode_changes,
    decode_comments,
    decode_events,
    decode_tasks,
    build_monitor_view,
)
from threadmill.operators.delivery import drop_redeliveries
from threadmill.operators.encoding import (
    CLEANED_FIELDS,
    TASK_FIELDS,
    encode_changes,
    encode_dead_changes,
    encode_dead_letters,
    encode_fields,
    encode_results,
)
from threadmill.operators.scoring import DEFAULT_MODEL, Model, score
from threadmill.sources.topics import StreamSettings, Topic, read_folder_stream
from threadmill.streaming.runtime import start

MONITOR_REPORT_SCHEMA = "msg_partition bigint, msg_offset bigint, comment_id bigint, language string, text_len int"


def land_changes(
    spark: SparkSession,
    cdc_topic: Topic,
    change_log_path: str,
    dead_letter_topic: Topic,
    settings: StreamSettings,
    dedup_window: timedelta | None = None,
) -> list[StreamingQuery]:
    """Decode a CDC topic into Parquet files at `change_log_path`, the source for downstream CDC jobs.

    Valid changes are deduplicated; see `drop_redeliveries` for the deduplication window. The tombstones
    that follow deletes are skipped, and invalid records go to the dead-letter topic.
    """
    decoded_df = decode_changes(
        cdc_topic.read_stream(spark, settings).filter(F.col("msg_value").isNotNull())
    )
    decoded_df = decoded_df.withColumn("reason", F.coalesce("reason", changes.fault()))
    dedup_key = F.concat_ws(":", "lsn", "comment_id")
    deduplicated_df = drop_redeliveries(
        filter_valid(decoded_df), schemas.CHANGE_COLUMNS, dedup_window, dedup_key
    )
    return start(
        settings,
        changes=deduplicated_df.writeStream.format("parquet").option(
            "path", change_log_path
        ),
        dead_letters=dead_letter_topic.stream_writer(encode_dead_letters(decoded_df)),
    )


def publish_changes(
    spark: SparkSession,
    change_log_path: str,
    raw_topic: Topic,
    dead_letter_topic: Topic,
    settings: StreamSettings,
) -> list[StreamingQuery]:
    """Publish change records from the `change_log_path` directory as raw messages and tombstones.

    Duplicate records produce duplicate messages, identifiable by their key and `lsn` header.
    """
    changes_df = read_folder_stream(
        spark, change_log_path, schemas.CHANGE_SCHEMA, settings
    )
    return start(
        settings,
        raw=raw_topic.stream_writer(encode_changes(changes.flatten(changes_df))),
        dead_letters=dead_letter_topic.stream_writer(
            encode_dead_changes(changes.check(changes_df))
        ),
    )


def clean_and_route(
    spark: SparkSession,
    raw_topic: Topic,
    cleaned_topic: Topic,
    tasks_topic: Topic,
    settings: StreamSettings,
    collapse_whitespace: bool = False,
    keep_metadata: bool = False,
) -> list[StreamingQuery]:
    """Clean raw messages that have text and publish them to `cleaned_topic` and, with a task type, `tasks_topic`.

    Messages without a parseable id are also forwarded; the scoring job dead-letters them.
    """
    decode = decode_events if keep_metadata else decode_comments
    comments_df = clean(
        decode(raw_topic.read_stream(spark, settings)), collapse_whitespace
    )
    return start(
        settings,
        cleaned=cleaned_topic.stream_writer(
            encode_fields(comments_df, *CLEANED_FIELDS, keep_metadata=keep_metadata)
        ),
        tasks=tasks_topic.stream_writer(
            encode_fields(route(comments_df), *TASK_FIELDS, keep_metadata=keep_metadata)
        ),
    )


def score_tasks(
    spark: SparkSession,
    tasks_topic: Topic,
    results_topic: Topic,
    dead_letter_topic: Topic,
    settings: StreamSettings,
    model: Model = DEFAULT_MODEL,
) -> list[StreamingQuery]:
    """Score each valid task and publish the result. Offsets are committed only after results are written."""
    decoded_df = decode_tasks(tasks_topic.read_stream(spark, settings))
    return start(
        settings,
        results=results_topic.stream_writer(
            encode_results(score(filter_valid(decoded_df), model))
        ),
        dead_letters=dead_letter_topic.stream_writer(encode_dead_letters(decoded_df)),
    )


def deduplicate(
    spark: SparkSession,
    raw_topic: Topic,
    output_topic: Topic,
    settings: StreamSettings,
    dedup_window: timedelta | None = None,
) -> list[StreamingQuery]:
    """Deduplicate valid raw messages, keeping the first; see `drop_redeliveries` for the deduplication window."""
    valid_df = filter_valid(decode_comments(raw_topic.read_stream(spark, settings)))
    return start(
        settings,
        unique=output_topic.stream_writer(
            drop_redeliveries(valid_df, schemas.MESSAGE_COLUMNS, dedup_window)
        ),
    )


def monitor(
    spark: SparkSession,
    topic: Topic,
    settings: StreamSettings,
    report_path: str | None = None,
) -> list[StreamingQuery]:
    """Write each message's id, language and text length to Parquet at `report_path`, or the console if unset."""
    writer = build_monitor_view(topic.read_stream(spark, settings)).writeStream
    writer = (
        writer.format("parquet").option("path", report_path)
        if report_path
        else writer.format("console")
    )
    return start(settings, report=writer)
