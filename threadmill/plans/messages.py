"""Decoding, validation and re-encoding of topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import layouts
from threadmill.functions.headers import get_header
from threadmill.functions.times import parse_iso
from threadmill.jobs import topics as jobs
from threadmill.operators import decoding
from threadmill.operators.batching import batch_by_idle_gap
from threadmill.operators.encoding import (
    CLEANED_FIELDS,
    build_dead_letter_report,
    encode_dead_letters,
)
from threadmill.plans.workspace import Workspace, get_input_topic
from threadmill.schemas import POSITION_COLUMNS
from threadmill.sources.tables import read_table


def parse_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into typed rows with event time and metadata. Unparseable fields are null."""
    events = decoding.decode_events(
        get_input_topic(data_dir, "raw_messages").read(spark)
    )
    parsed_events = events.withColumn("created_at", parse_iso(F.col("created_at")))
    return parsed_events.select(
        *POSITION_COLUMNS, *CLEANED_FIELDS, "metadata", "metadata_source"
    )


def parse_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse task messages as the scoring job does, with a rejection reason for invalid messages."""
    tasks = decoding.decode_tasks(
        get_input_topic(data_dir, "task_messages").read(spark)
    )
    return tasks.select(*POSITION_COLUMNS, "comment_id", "text", "reason")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw messages to the valid or dead-letter topic, and return the dead letters with rejection reasons."""
    workspace = Workspace(spark, "dead-letters")
    dead_letter_topic = workspace.topic("dead_letters")
    jobs.split_dead_letters(
        get_input_topic(data_dir, "raw_messages").read(spark),
        workspace.topic("valid"),
        dead_letter_topic,
    )
    return build_dead_letter_report(dead_letter_topic.read(spark))


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive the raw topic's dead letters that can be repaired unambiguously, and return them decoded."""
    redrive_topic = Workspace(spark, "redrive").topic("raw")
    decoded = decoding.decode_comments(
        get_input_topic(data_dir, "raw_messages").read(spark)
    )
    jobs.redrive(encode_dead_letters(decoded), redrive_topic)
    redriven = decoding.decode_comments(redrive_topic.read(spark))
    return redriven.select(
        *POSITION_COLUMNS, get_header("repair").alias("repair"), *CLEANED_FIELDS
    )


def upgrade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade raw messages with a known schema version to a common schema, and dead-letter the rest."""
    dead_letter_topic = Workspace(spark, "upgrade").topic("dead_letters")
    return jobs.upgrade_messages(
        get_input_topic(data_dir, "raw_messages").read(spark), dead_letter_topic
    )


def carry_trace_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw messages as tasks, and return each task with its propagated trace id header."""
    task_topic = Workspace(spark, "traces").topic("tasks")
    jobs.forward_tasks(
        get_input_topic(data_dir, "raw_messages").read(spark), task_topic
    )
    tasks = decoding.decode_tasks(task_topic.read(spark))
    return tasks.select(
        *POSITION_COLUMNS,
        "comment_id",
        "task_type",
        get_header("trace_id").alias("trace_id")
    )


def validate_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result messages that fail schema validation, each with its first error."""
    decoded = decoding.decode_results(
        get_input_topic(data_dir, "result_messages").read(spark)
    )
    return decoding.rejected(decoded).select(*POSITION_COLUMNS, "msg_value", "reason")


def batch_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write inference batches grouped by task type and timeout window, and return each batch's contents."""
    batch_table = Workspace(spark, "batches").table("batches", layouts.TASK_BATCHES)
    jobs.write_batches(
        get_input_topic(data_dir, "task_messages").read(spark), batch_table
    )
    return batch_table.read().select(
        "task_type",
        "window_start",
        "batch_no",
        F.size("batch_items").alias("task_count"),
        F.col("batch_items.comment_id").alias("comment_ids"),
        "text_chars",
    )


def batch_tasks_by_idle_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate worker batching on the task topic, closing each batch at the size limit or after an idle gap."""
    return batch_by_idle_gap(read_table(spark, data_dir, "task_messages"))
