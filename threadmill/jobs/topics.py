"""One-off batch jobs over a topic's messages. Invalid messages go to a dead-letter topic and never fail a job."""

from datetime import timedelta

from pyspark.sql import DataFrame

from threadmill.operators.batching import BATCH_SIZE, BATCH_TIMEOUT, pack_batches
from threadmill.operators.cleaning import clean, route
from threadmill.operators.decoding import (
    filter_valid,
    decode_any_version,
    decode_comments,
    decode_tasks,
)
from threadmill.operators.encoding import (
    TASK_FIELDS,
    encode_dead_letters,
    encode_fields,
    encode_repaired,
)
from threadmill.operators.repair import repair
from threadmill.schemas import POSITION_COLUMNS
from threadmill.sources.snapshot_table import SnapshotTable
from threadmill.sources.topics import Topic


def split_dead_letters(
    raw_messages: DataFrame, valid_topic: Topic, dead_letters: Topic
) -> None:
    """Route each raw message, unchanged, to either the valid topic or the dead-letter topic."""
    decoded = decode_comments(raw_messages)
    dead_letters.write(encode_dead_letters(decoded))
    valid_topic.write(filter_valid(decoded))


def redrive(dead_letters: DataFrame, raw_topic: Topic) -> None:
    """Repair the raw topic's dead letters where possible and republish them to it in the extractor's format."""
    raw_topic.write(encode_repaired(repair(dead_letters)))


def upgrade_messages(raw_messages: DataFrame, dead_letters: Topic) -> DataFrame:
    """Dead-letter malformed messages and unknown schema versions, and return the rest in the current schema."""
    decoded = decode_any_version(raw_messages)
    dead_letters.write(encode_dead_letters(decoded))
    fields = (
        "schema_version",
        "comment_id",
        "user_id",
        "text",
        "language",
        "created_at",
    )
    return filter_valid(decoded).select(*POSITION_COLUMNS, *fields)


def forward_tasks(raw_messages: DataFrame, task_topic: Topic) -> None:
    """Publish a task for each valid raw message, propagating the message's trace context."""
    routed = route(clean(filter_valid(decode_comments(raw_messages))))
    task_topic.write(encode_fields(routed, *TASK_FIELDS))


def write_batches(
    task_messages: DataFrame,
    table: SnapshotTable,
    batch_size: int = BATCH_SIZE,
    timeout: timedelta = BATCH_TIMEOUT,
) -> None:
    """Overwrite a `layouts.TASK_BATCHES` table with the valid tasks, one record per inference batch."""
    table.replace(
        pack_batches(filter_valid(decode_tasks(task_messages)), batch_size, timeout)
    )
