"""Packing scoring tasks into inference batches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.times import (
    floor_div,
    floor_time,
    to_micros,
    micros_between,
    millis_between,
)
from threadmill.operators.sequences import Ordering, with_row_index, with_runs
from threadmill.schemas import POSITION_COLUMNS

BATCH_SIZE = 256
BATCH_TIMEOUT = timedelta(seconds=10)
IDLE_GAP = timedelta(milliseconds=200)


def pack_batches(
    tasks: DataFrame, size: int = BATCH_SIZE, timeout: timedelta = BATCH_TIMEOUT
) -> DataFrame:
    """Cut the decoded tasks of each type and timeout window, in order of arrival, into batches of `size`.

    One row per batch, with its tasks in `batch_items`. A rush that fills one window is numbered
    across many tasks, and no group that is gathered holds more than `size` rows.
    """
    keys = ["task_type", "window_start"]
    arrivals = tasks.withColumn("window_start", floor_time("msg_time", timeout))
    arrivals = arrivals.select(
        *keys, "msg_time", *POSITION_COLUMNS, "comment_id", "text"
    )
    numbered = with_row_index(
        arrivals, keys, ["msg_time", *POSITION_COLUMNS], "arrival"
    )
    batch_no = (floor_div(F.col("arrival"), size) + 1).cast("int")
    batches = numbered.groupBy(*keys, batch_no.alias("batch_no")).agg(
        F.sort_array(
            F.collect_list(
                F.struct("arrival", F.struct("comment_id", "text").alias("item"))
            )
        ).alias("tasks"),
        F.sum(F.length("text")).alias("text_chars"),
    )
    return batches.select(
        *keys, "batch_no", F.col("tasks.item").alias("batch_items"), "text_chars"
    )


def batch_by_idle_gap(
    messages: DataFrame, size: int = BATCH_SIZE, idle_gap: timedelta = IDLE_GAP
) -> DataFrame:
    """The batches that a worker on each partition forms: closed when full, or by a pause over `idle_gap`."""
    bursts = with_runs(
        messages.select(*POSITION_COLUMNS, "msg_time"),
        Ordering.by_number(["msg_partition"], "msg_offset"),
        "msg_time",
        breaks=lambda previous, current: micros_between(previous, current)
        > to_micros(idle_gap),
    )
    batches = bursts.groupBy(
        "msg_partition",
        "run_start",
        floor_div(F.col("run_index"), size).alias("in_burst"),
    ).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").cast("int").alias("message_count"),
        millis_between(F.min("msg_time"), F.max("msg_time")).alias("span_ms"),
    )
    return batches.drop("run_start", "in_burst")
