"""Streaming aggregations for live dashboard tables.

There is no watermark, because messages must be counted however late they arrive; the aggregation state is one
small row per window. A window's count increases monotonically, so it also serves as the upsert's ordering column.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.times import utc_date
from threadmill.jobs.upsert import upsert
from threadmill.operators.decoding import filter_valid, decode_results
from threadmill.operators.delivery import drop_redeliveries, ingress
from threadmill.operators.result_reports import hourly_scores
from threadmill.sources.snapshot_table import SnapshotTable
from threadmill.sources.topics import StreamSettings, Topic
from threadmill.streaming.runtime import for_each_batch, start


def _upsert_aggregates(
    metrics_df: DataFrame,
    table: SnapshotTable,
    key_cols: list[str],
    count_col: str,
    settings: StreamSettings,
) -> list[StreamingQuery]:
    writer = for_each_batch(
        metrics_df,
        settings,
        lambda updates_df, _: upsert(table, updates_df, key_cols, [count_col]),
    )
    return start(settings, figures=writer.outputMode("update"))


def track_ingress(
    raw_topic: Topic, table: SnapshotTable, settings: StreamSettings
) -> list[StreamingQuery]:
    """Upsert the raw topic's message, byte and dead-letter counts per window into a `layouts.INGRESS_METRICS` table."""
    metrics_df = ingress(raw_topic.read_stream(table.spark, settings)).withColumn(
        "day", utc_date("window_start")
    )
    return _upsert_aggregates(
        metrics_df, table, ["window_start"], "message_count", settings
    )


def track_hourly_scores(
    results_topic: Topic,
    table: SnapshotTable,
    settings: StreamSettings,
    dedup_window: timedelta | None = None,
) -> list[StreamingQuery]:
    """Deduplicate results and upsert scores per model version and hour into a `layouts.HOURLY_METRICS` table.

    See `drop_redeliveries` for how `dedup_window` is applied.
    """
    valid_df = filter_valid(
        decode_results(results_topic.read_stream(table.spark, settings))
    )
    deduplicated_df = drop_redeliveries(
        valid_df,
        ["model_version", "processed_at", "sentiment", "toxicity"],
        dedup_window,
    )
    metrics_df = hourly_scores(deduplicated_df).withColumn(
        "month", F.trunc(utc_date("hour_start"), "month")
    )
    return _upsert_aggregates(
        metrics_df, table, ["hour_start", "model_version"], "result_count", settings
    )
