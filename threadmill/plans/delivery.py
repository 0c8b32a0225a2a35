"""Audits of message delivery across topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import delivery
from threadmill.plans.workspace import get_input_topic
from threadmill.sources.tables import read_table, read_tables

RAW_TOPIC_SINCE = datetime(2026, 5, 19, tzinfo=UTC)


def reconcile_source_and_topic(
    spark: SparkSession, data_dir: str, since: datetime = RAW_TOPIC_SINCE
) -> DataFrame:
    """Find comments that are missing from the raw topic, have mismatched text, or have no source row."""
    messages = get_input_topic(data_dir, "raw_messages").read(spark)
    return delivery.reconcile(
        read_table(spark, data_dir, "source_comments"), messages, since
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, offset gaps and late messages per raw topic partition, for sizing partitions and lateness limits."""
    return delivery.compute_partition_health(
        read_table(spark, data_dir, "raw_messages")
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly count of redelivered raw messages and their delay since the first delivery."""
    return delivery.build_redelivery_report(
        get_input_topic(data_dir, "raw_messages").read(spark)
    )


def trace_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly end-to-end latency from raw message to result, matched on trace id."""
    return delivery.compute_trace_latency(
        *read_tables(spark, data_dir, "raw_messages", "result_messages")
    )
