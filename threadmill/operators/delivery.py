"""Message delivery: partition load and ordering, redeliveries, message loss and end-to-end latency."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.headers import get_header
from threadmill.functions.text import text_digest, text_or_empty
from threadmill.functions.times import (
    DASHBOARD_WINDOW,
    HOUR,
    floor_div,
    floor_time,
    to_interval_string,
    to_micros,
    micros_between,
    millis_between,
)
from threadmill.operators.decoding import filter_valid, decode_comments
from threadmill.operators.quantiles import exact_quantile, build_ranked_histogram
from threadmill.operators.relational import (
    deduplicate_within_batches,
    with_column_no_pushdown,
)
from threadmill.operators.sequences import Ordering, max_before, with_running_aggregates
from threadmill.schemas import POSITION_COLUMNS

# A result matches a request if sent from CLOCK_TOLERANCE before it (to allow for clock skew) to RESULT_DEADLINE after.
CLOCK_TOLERANCE = timedelta(minutes=1)
RESULT_DEADLINE = timedelta(minutes=10)


def _value_bytes() -> Column:
    return F.sum(F.octet_length(text_or_empty("msg_value"))).alias("value_bytes")


def get_traced_messages(messages: DataFrame) -> DataFrame:
    """Return the position, `trace_id` and timestamp of each message with a `trace_id` header."""
    with_trace_id = with_column_no_pushdown(
        messages, "trace_id", get_header("trace_id")
    )
    return with_trace_id.filter(F.col("trace_id").isNotNull()).select(
        *POSITION_COLUMNS, "trace_id", "msg_time"
    )


def get_offsets_for_time(messages: DataFrame, timestamp: datetime) -> dict[int, int]:
    """Return each partition's earliest offset at or after `timestamp`. Partitions without one are omitted."""
    min_offsets = (
        messages.filter(F.col("msg_time") >= F.lit(timestamp))
        .groupBy("msg_partition")
        .agg(F.min("msg_offset"))
    )
    return dict(min_offsets.collect())


def drop_redeliveries(
    messages: DataFrame,
    columns: Sequence[str],
    state_ttl: timedelta | None = None,
    dedup_key: Column | str = "msg_value",
) -> DataFrame:
    """Deduplicate a message stream on `dedup_key` and return the selected `columns`.

    By default, a digest of every key stays in the state store indefinitely. With `state_ttl`, each
    digest expires that long after arrival, which bounds the state but lets later duplicates through.
    Late messages are never dropped for lateness in either mode.
    """
    keyed = deduplicate_within_batches(
        messages.select(*columns, text_digest(dedup_key).alias("_digest")), "_digest"
    )
    if state_ttl is None:
        return keyed.dropDuplicates(["_digest"]).drop("_digest")
    with_arrival_time = keyed.withColumn("_arrived_at", F.current_timestamp())
    watermarked = with_arrival_time.withWatermark(
        "_arrived_at", to_interval_string(state_ttl)
    )
    return watermarked.dropDuplicatesWithinWatermark(["_digest"]).drop(
        "_digest", "_arrived_at"
    )


def ingress(
    messages: DataFrame, window_duration: timedelta = DASHBOARD_WINDOW
) -> DataFrame:
    """Count the raw topic's messages, bytes and invalid messages per time window."""
    return (
        decode_comments(messages)
        .groupBy(floor_time("msg_time", window_duration).alias("window_start"))
        .agg(
            F.count("*").alias("message_count"),
            _value_bytes(),
            F.count("reason").alias("invalid_count"),
        )
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Report each partition's load relative to the mean, missing offsets and out-of-order messages."""
    message_sizes = messages.select(
        *POSITION_COLUMNS,
        "msg_time",
        F.octet_length(text_or_empty("msg_value")).alias("bytes")
    )
    with_running_max = with_running_aggregates(
        message_sizes,
        Ordering.by_number(["msg_partition"], "msg_offset"),
        newest_before=max_before(F.col("msg_time")),
    )
    mean_load = (
        messages.groupBy("msg_partition").count().select(F.avg("count")).scalar()
    )
    partition_stats = with_running_max.groupBy("msg_partition").agg(
        F.count("*").alias("message_count"),
        F.sum("bytes").alias("value_bytes"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count("*")).alias(
            "missing_offsets"
        ),
        F.count_if(F.col("msg_time") < F.col("newest_before")).alias("late_count"),
        F.greatest(F.max(millis_between("msg_time", "newest_before")), F.lit(0)).alias(
            "max_late_ms"
        ),
    )
    load_ratio = (F.col("message_count") / mean_load).alias("load_ratio")
    return partition_stats.select(
        *partition_stats.columns[:3], load_ratio, *partition_stats.columns[3:]
    )


def build_redelivery_report(messages: DataFrame) -> DataFrame:
    """Report, per hour, how many valid raw messages duplicate an earlier value, and their maximum delay.

    Duplicates are pre-aggregated to one row per value and hour before comparison, so a heavily
    redelivered value does not cause skew.
    """
    hourly_counts = (
        filter_valid(decode_comments(messages))
        .groupBy(
            text_digest("msg_value").alias("value"),
            floor_time("msg_time", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
        .withColumn("original", F.min("first").over(Window.partitionBy("value")))
    )
    redelivery_count = F.col("copies") - (F.col("first") == F.col("original")).cast(
        "int"
    )
    return hourly_counts.groupBy("hour_start").agg(
        F.sum("copies").alias("message_count"),
        F.sum(redelivery_count).alias("redelivered_count"),
        (F.sum(redelivery_count) / F.sum("copies")).alias("redelivered_share"),
        F.max(F.when(redelivery_count > 0, millis_between("original", "last"))).alias(
            "max_delay_ms"
        ),
    )


def reconcile(comments: DataFrame, messages: DataFrame, since: datetime) -> DataFrame:
    """Return the discrepancies between the raw topic and the comments table.

    `finding` is `missing` for a comment created at or after `since` with no valid message,
    `unknown` for messages with no matching comment, and `differs` if the latest message's text differs.
    Texts are compared by digest to avoid shuffling them on either side.
    """
    digest = text_digest(text_or_empty("text"))
    valid_messages = filter_valid(decode_comments(messages)).select(
        "comment_id", *POSITION_COLUMNS, digest.alias("text")
    )
    delivered = valid_messages.groupBy("comment_id").agg(
        F.count("*").alias("message_count"),
        F.max_by("text", F.struct(*POSITION_COLUMNS)).alias("sent_text"),
    )
    stored = comments.select(
        F.col("id").alias("comment_id"),
        (F.col("created_at") >= F.lit(since)).alias("expected"),
        digest.alias("text"),
    )
    finding = (
        F.when(F.col("text").isNull(), "unknown")
        .when(F.col("sent_text").isNull() & F.col("expected"), "missing")
        .when(F.col("sent_text") != F.col("text"), "differs")
    )
    return (
        stored.join(delivered, "comment_id", "full")
        .select(
            "comment_id",
            finding.alias("finding"),
            F.coalesce("message_count", F.lit(0)).alias("message_count"),
        )
        .filter(F.col("finding").isNotNull())
    )


def compute_trace_latency(
    raw_messages: DataFrame, result_messages: DataFrame
) -> DataFrame:
    """Compute exact latency quantiles from each trace's first raw message to its first result, by start hour."""
    starts = get_traced_messages(raw_messages).select(
        "trace_id", F.col("msg_time").alias("started_at")
    )
    ends = get_traced_messages(result_messages).select(
        "trace_id", F.col("msg_time").alias("ended_at")
    )
    traces = (
        starts.unionByName(ends, allowMissingColumns=True)
        .groupBy("trace_id")
        .agg(
            F.min("started_at").alias("started_at"), F.min("ended_at").alias("ended_at")
        )
        .filter(F.col("started_at").isNotNull())
        .withColumns(
            {
                "hour_start": floor_time("started_at", HOUR),
                "took": micros_between("started_at", "ended_at"),
            }
        )
    )
    counts = (F.count("*").alias("traces"), F.count("took").alias("finished"))
    return (
        build_ranked_histogram(traces, ["hour_start"], "took", *counts)
        .groupBy("hour_start")
        .agg(
            F.sum("traces").alias("traces"),
            F.sum("finished").alias("finished"),
            (exact_quantile("took", 0.5) / 1000).alias("p50_ms"),
            (exact_quantile("took", 0.95) / 1000).alias("p95_ms"),
            (F.max("took") / 1000).alias("max_ms"),
        )
    )


def find_answered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return traced requests with a response between `CLOCK_TOLERANCE` before and `RESULT_DEADLINE` after them."""
    return _match(requests, responses, "left_semi")


def find_unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return traced requests with no response between `CLOCK_TOLERANCE` before and `RESULT_DEADLINE` after them."""
    return _match(requests, responses, "left_anti")


def _match(requests: DataFrame, responses: DataFrame, how: str) -> DataFrame:
    """Range-join requests to responses, comparing each request with at most two rows regardless of trace size.

    Responses are grouped into time buckets as long as the match window. A window spans the end of one
    bucket and the start of the next, so only the first and last response in each bucket are needed.
    """
    window_micros = to_micros(CLOCK_TOLERANCE + RESULT_DEADLINE)
    msg_micros = F.unix_micros("msg_time")
    buckets = (
        responses.groupBy(
            F.col("trace_id").alias("_trace"),
            floor_div(msg_micros, window_micros).alias("_slot"),
        )
        .agg(F.min(msg_micros).alias("_first"), F.max(msg_micros).alias("_last"))
        .withColumn("_slot", F.explode(F.array("_slot", F.col("_slot") - 1)))
    )
    window_start = msg_micros - to_micros(CLOCK_TOLERANCE)
    same_bucket = (F.col("trace_id") == F.col("_trace")) & (
        floor_div(window_start, window_micros) == F.col("_slot")
    )
    return requests.join(
        buckets,
        same_bucket
        & (F.col("_last") >= window_start)
        & (F.col("_first") <= window_start + window_micros),
        how,
    )
