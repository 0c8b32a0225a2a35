"""Queries that run each streaming job until it has processed all available rows of its source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import layouts
from threadmill.functions.headers import get_header
from threadmill.models import training
from threadmill.models.learners import BinaryClassifier
from threadmill.models.serving import with_trained_models
from threadmill.models.store import ModelStore
from threadmill.operators.decoding import decode_comments, decode_results
from threadmill.operators.encoding import TASK_FIELDS
from threadmill.operators.scoring import Model
from threadmill.plans.extraction import scan_comments, to_events
from threadmill.plans.workspace import Workspace, get_input_topic
from threadmill.schemas import (
    FEATURE_COLUMNS,
    POSITION_COLUMNS,
    RESULT_COLUMNS,
    RESULT_KEY,
)
from threadmill.sources.tables import read_table, table_path
from threadmill.streaming import (
    alerts,
    bursts,
    figures,
    lake,
    overdue,
    relay,
    replica,
    serving,
)
from threadmill.streaming.runtime import await_queries


def stream_publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change log as raw messages and tombstones, and return the deduplicated, decoded messages."""
    ws = Workspace(spark, "publish-changes")
    raw = ws.topic("raw")
    changes_path = table_path(data_dir, "comment_changes")
    await_queries(
        relay.publish_changes(
            spark, changes_path, raw, ws.topic("dead_letters"), ws.stream
        )
    )
    raw_df = (
        raw.read(spark)
        .select(get_header("lsn").cast("bigint").alias("lsn"), "msg_key", "msg_value")
        .distinct()
    )
    return decode_comments(raw_df).select(
        "lsn",
        F.col("msg_key").cast("bigint").alias("comment_id"),
        "msg_key",
        F.col("msg_value").isNull().alias("tombstone"),
        "user_id",
        "text",
        "language",
        "created_at",
    )


def stream_clean_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and route the raw topic, and return the decoded messages from both output topics."""
    ws = Workspace(spark, "clean-route")
    cleaned = ws.topic("cleaned")
    tasks = ws.topic("tasks")
    await_queries(
        relay.clean_and_route(
            spark, get_input_topic(data_dir, "raw_messages"), cleaned, tasks, ws.stream
        )
    )
    output_df = cleaned.read(spark).withColumn("topic", F.lit("cleaned"))
    output_df = output_df.unionByName(
        tasks.read(spark).withColumn("topic", F.lit("tasks"))
    )
    return decode_comments(output_df, "task_type").select(
        "topic", "msg_key", *TASK_FIELDS
    )


def stream_score_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the task topic, and return the decoded result messages."""
    ws = Workspace(spark, "score-tasks")
    tasks = get_input_topic(data_dir, "task_messages")
    results = ws.topic("results")
    await_queries(
        relay.score_tasks(spark, tasks, results, ws.topic("dead_letters"), ws.stream)
    )
    return decode_results(results.read(spark)).select(
        "comment_id", *FEATURE_COLUMNS, "model_version", "processed_at"
    )


def stream_score_with_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier, score the task topic with it instead of the lexicon, and return the scores."""
    ws = Workspace(spark, "serve-classifier")
    targets_df = training.get_label_targets(
        read_table(spark, data_dir, "comment_labels"), "toxic"
    )
    examples_df = training.build_labelled_examples(
        to_events(spark, data_dir), targets_df
    )
    saved_model = training.train(
        BinaryClassifier(), examples_df, ModelStore(spark, ws.path("model"))
    )
    model = with_trained_models(
        Model(f"classifier-{saved_model.number}"), toxicity=saved_model
    )

    tasks = get_input_topic(data_dir, "task_messages")
    results = ws.topic("results")
    await_queries(
        relay.score_tasks(
            spark, tasks, results, ws.topic("dead_letters"), ws.stream, model
        )
    )
    return decode_results(results.read(spark)).select(
        *POSITION_COLUMNS, *RESULT_KEY, "sentiment", "toxicity"
    )


def stream_monitor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the task topic from the earliest offset, and return each message's id, language and text length."""
    ws = Workspace(spark, "monitor")
    await_queries(
        relay.monitor(
            spark,
            get_input_topic(data_dir, "task_messages"),
            ws.stream,
            ws.path("report"),
        )
    )
    return spark.read.schema(relay.MONITOR_REPORT_SCHEMA).parquet(ws.path("report"))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw topic, and return the remaining messages."""
    ws = Workspace(spark, "deduplicate")
    deduplicated = ws.topic("unique")
    await_queries(
        relay.deduplicate(
            spark, get_input_topic(data_dir, "raw_messages"), deduplicated, ws.stream
        )
    )
    return decode_comments(deduplicated.read(spark)).select("comment_id", "msg_value")


def stream_results_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the result topic into a new lake, and return the lake."""
    ws = Workspace(spark, "store-results")
    results = get_input_topic(data_dir, "result_messages")
    table = ws.table("lake", layouts.RESULT_LAKE)
    dead_letters = ws.topic("dead_letters")
    await_queries(
        lake.store_results(
            results,
            lambda: scan_comments(spark, data_dir),
            table,
            dead_letters,
            ws.stream,
        )
    )
    return table.read().select(*RESULT_COLUMNS, "dt", "language")


def stream_raw_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score the raw topic into a new lake with one result per comment, and return the lake."""
    ws = Workspace(spark, "raw-to-lake")
    raw = get_input_topic(data_dir, "raw_messages")
    table = ws.table("lake", layouts.RESULT_LAKE)
    await_queries(lake.score_into_lake(raw, table, ws.topic("dead_letters"), ws.stream))
    return table.read().select(
        *RESULT_KEY, "language", "task_type", *FEATURE_COLUMNS, "dt"
    )


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a replica from the source table, merge the change log into it, and return non-deleted comments."""
    ws = Workspace(spark, "replicate")
    sink = replica.Replica(ws.table("replica", layouts.REPLICA))
    changes_path = table_path(data_dir, "comment_changes")
    await_queries(
        replica.replicate_changes(
            scan_comments(spark, data_dir), changes_path, sink, ws.stream
        )
    )
    return sink.read()


def stream_topic_ingress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw topic counts over five-minute windows, and return the final metrics."""
    ws = Workspace(spark, "ingress")
    table = ws.table("figures", layouts.INGRESS_METRICS)
    await_queries(
        figures.track_ingress(
            get_input_topic(data_dir, "raw_messages"), table, ws.stream
        )
    )
    return table.read().drop("day")


def stream_hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores from the result topic by model version and hour, and return the final metrics."""
    ws = Workspace(spark, "hourly-scores")
    table = ws.table("figures", layouts.HOURLY_METRICS)
    await_queries(
        figures.track_hourly_scores(
            get_input_topic(data_dir, "result_messages"), table, ws.stream
        )
    )
    return table.read().drop("month")


def stream_overdue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the raw and result topics, and return the raw messages with no result within ten minutes."""
    ws = Workspace(spark, "overdue")
    ledger = overdue.OverdueLedger.at(spark, ws.path("ledger"))
    raw = get_input_topic(data_dir, "raw_messages")
    results = get_input_topic(data_dir, "result_messages")
    await_queries(overdue.watch_overdue(raw, results, ledger, ws.stream))
    return ledger.overdue()


def stream_toxic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize toxic comments by user, and return the sessions with three or more comments."""
    ws = Workspace(spark, "bursts")
    sessions = bursts.ToxicSessions(ws.table("sessions", layouts.TOXIC_SESSIONS))
    await_queries(
        bursts.watch_bursts(
            table_path(data_dir, "source_comments"), sessions, ws.stream
        )
    )
    return sessions.bursts()


def stream_changes_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the source table into a new lake, apply the change log's updates and deletes, and return the lake."""
    ws = Workspace(spark, "changes-to-lake")
    comments_df = scan_comments(spark, data_dir)
    changes_path = table_path(data_dir, "comment_changes")
    table = ws.table("lake", layouts.CHANGE_LAKE)
    await_queries(
        lake.score_changes_into_lake(
            comments_df, changes_path, table, ws.topic("dead_letters"), ws.stream
        )
    )
    return table.read().select(
        *RESULT_KEY, "lsn", "language", "task_type", *FEATURE_COLUMNS, "dt"
    )


def stream_append_serving_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result topic to an append-only serving table, and return its rows with an `is_current` flag."""
    ws = Workspace(spark, "append-results")
    results = get_input_topic(data_dir, "result_messages")
    sink = serving.FolderResultLog(spark, ws.path("serving"))
    await_queries(
        serving.append_results(results, sink, ws.topic("dead_letters"), ws.stream)
    )
    return serving.history(sink)


def _run_alert_stream(
    spark: SparkSession, source: str, rule: alerts.StreamingAlertRule
) -> DataFrame:
    ws = Workspace(spark, "alerts")
    alert_store = alerts.StreamingAlertStore(spark, ws.path("state"), rule)
    await_queries(alerts.start_alert_stream(spark, source, alert_store, ws.stream))
    return alert_store.read()


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the service logs, and return the windows in which a model version's error rate exceeded 1%."""
    return _run_alert_stream(
        spark, table_path(data_dir, "service_logs"), alerts.error_rate_rule()
    )


def stream_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric samples, and return the intervals in which consumer lag persisted for ten minutes."""
    return _run_alert_stream(
        spark, table_path(data_dir, "metric_samples"), alerts.lag_rule()
    )


def stream_batch_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the service logs, and return the batches that took over twice their query's recent mean duration."""
    return _run_alert_stream(
        spark, table_path(data_dir, "service_logs"), alerts.batch_delay_rule()
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the service logs, and return the intervals in which an extractor published nothing for two minutes."""
    return _run_alert_stream(
        spark, table_path(data_dir, "service_logs"), alerts.silence_rule()
    )
