"""Subcommands for the streaming jobs."""

from argparse import Namespace
from datetime import timedelta
from functools import partial

from pyspark.sql import SparkSession

from threadmill import layouts
from threadmill.cli import options
from threadmill.cli.options import (
    COMMENTS,
    DEAD_LETTERS,
    MODEL,
    STREAM,
    CommandRegistry,
    Option,
    path,
    topic,
)
from threadmill.operators.alerts import LAG_THRESHOLD
from threadmill.sources.snapshot_table import SnapshotTable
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

command = CommandRegistry()

_RAW = topic("--raw", "the raw topic")
_TASKS = topic("--tasks", "the task topic")
_RESULTS = topic("--results", "the result topic")
_LAKE = path("--lake", "the result lake")
_CHANGES = path("--changes", "the folder that change records arrive in")
_LOGS = path("--logs", "the folder that service logs arrive in")
_ALERTS = path("--alerts", "where the alerts and their facts are kept")
_RETENTION = Option(
    "--horizon-hours",
    "forget a message this long after it arrived; by default never",
    dest="horizon",
    type=lambda hours: timedelta(hours=float(hours)),
    default=None,
)


@command(
    topic("--records", "the database's change records as JSON"),
    _CHANGES,
    DEAD_LETTERS,
    _RETENTION,
    *STREAM,
)
def land_changes(spark: SparkSession, args: Namespace) -> None:
    """Decode a CDC topic into the change log consumed by downstream jobs."""
    settings = options.stream(args)
    await_queries(
        relay.land_changes(
            spark, args.records, args.changes, args.dead_letters, settings, args.horizon
        )
    )


@command(*COMMENTS, _CHANGES, _LAKE, DEAD_LETTERS, *MODEL, *STREAM)
def changes_to_lake(spark: SparkSession, args: Namespace) -> None:
    """Score existing comments into the lake, then score inserts and updates and apply deletes as they arrive."""
    comments = options.comments(spark, args)
    table = SnapshotTable(spark, args.lake, layouts.CHANGE_LAKE)
    settings = options.stream(args)
    model = options.model(spark, args)
    await_queries(
        lake.score_changes_into_lake(
            comments, args.changes, table, args.dead_letters, settings, model
        )
    )


@command(
    _RESULTS,
    Option("--target", "the serving table: a JDBC URL, or a Parquet folder"),
    Option("--table", "its name in the database", default="comment_result_log"),
    options.JDBC_PROPERTIES,
    DEAD_LETTERS,
    *STREAM,
)
def append_results(spark: SparkSession, args: Namespace) -> None:
    """Stream the result topic into an append-only serving table."""
    if args.target.startswith("jdbc:"):
        result_log = serving.DatabaseResultLog(
            spark, options.database(args.target, args), args.table
        )
    else:
        result_log = serving.FolderResultLog(spark, args.target)
    await_queries(
        serving.append_results(
            args.results, result_log, args.dead_letters, options.stream(args)
        )
    )


@command(_CHANGES, _RAW, DEAD_LETTERS, *STREAM)
def publish_changes(spark: SparkSession, args: Namespace) -> None:
    """Publish the database's CDC stream as raw messages and tombstones."""
    await_queries(
        relay.publish_changes(
            spark, args.changes, args.raw, args.dead_letters, options.stream(args)
        )
    )


@command(
    _RAW,
    topic("--cleaned", "the topic of cleaned comments"),
    _TASKS,
    Option(
        "--collapse-whitespace",
        "turn runs of white space into one space",
        action="store_true",
        default=False,
    ),
    Option(
        "--keep-metadata",
        "pass the metadata on too",
        action="store_true",
        default=False,
    ),
    *STREAM,
)
def clean_route(spark: SparkSession, args: Namespace) -> None:
    """Clean raw messages and route them to the scorers by length."""
    topics = (args.raw, args.cleaned, args.tasks)
    settings = options.stream(args)
    await_queries(
        relay.clean_and_route(
            spark, *topics, settings, args.collapse_whitespace, args.keep_metadata
        )
    )


@command(_TASKS, _RESULTS, DEAD_LETTERS, *MODEL, *STREAM)
def score_tasks(spark: SparkSession, args: Namespace) -> None:
    """Publish sentiment, toxicity and an embedding for each task."""
    settings = options.stream(args)
    model = options.model(spark, args)
    await_queries(
        relay.score_tasks(
            spark, args.tasks, args.results, args.dead_letters, settings, model
        )
    )


@command(_RESULTS, *COMMENTS, _LAKE, DEAD_LETTERS, *STREAM)
def store_results(spark: SparkSession, args: Namespace) -> None:
    """Upsert the result topic into the lake."""
    table = SnapshotTable(spark, args.lake, layouts.RESULT_LAKE)
    settings = options.stream(args)
    read_comments = partial(options.comments, spark, args)
    await_queries(
        lake.store_results(
            args.results, read_comments, table, args.dead_letters, settings
        )
    )


@command(_RAW, _LAKE, DEAD_LETTERS, *MODEL, *STREAM)
def raw_to_lake(spark: SparkSession, args: Namespace) -> None:
    """Validate, clean, route and score raw messages, writing directly to the lake."""
    table = SnapshotTable(spark, args.lake, layouts.RESULT_LAKE)
    await_queries(
        lake.score_into_lake(
            args.raw,
            table,
            args.dead_letters,
            options.stream(args),
            options.model(spark, args),
        )
    )


@command(_RAW, topic("--unique", "where first copies go"), _RETENTION, *STREAM)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate redelivered messages from the raw topic."""
    await_queries(
        relay.deduplicate(
            spark, args.raw, args.unique, options.stream(args), args.horizon
        )
    )


@command(
    topic("--topic", "the topic to follow"),
    Option(
        "--report", "a Parquet folder to write to instead of the console", default=None
    ),
    *STREAM,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Show each message's comment id, language and text length."""
    await_queries(relay.monitor(spark, args.topic, options.stream(args), args.report))


@command(*COMMENTS, _CHANGES, path("--replica", "the replica"), *STREAM)
def replicate(spark: SparkSession, args: Namespace) -> None:
    """Keep a replica of the comments table in sync."""
    target = replica.Replica(SnapshotTable(spark, args.replica, layouts.REPLICA))
    await_queries(
        replica.replicate_changes(
            options.comments(spark, args), args.changes, target, options.stream(args)
        )
    )


@command(_RAW, path("--figures", "the table of figures"), *STREAM)
def track_ingress(spark: SparkSession, args: Namespace) -> None:
    """Maintain running message, byte and dead-letter counts for the raw topic."""
    table = SnapshotTable(spark, args.figures, layouts.INGRESS_METRICS)
    await_queries(figures.track_ingress(args.raw, table, options.stream(args)))


@command(_RESULTS, path("--figures", "the table of figures"), _RETENTION, *STREAM)
def track_scores(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly score metrics per model version."""
    table = SnapshotTable(spark, args.figures, layouts.HOURLY_METRICS)
    await_queries(
        figures.track_hourly_scores(
            args.results, table, options.stream(args), args.horizon
        )
    )


@command(
    _RAW,
    _RESULTS,
    path("--ledger", "where waiting messages and answers are kept"),
    *STREAM,
)
def watch_overdue(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of raw messages whose results are overdue."""
    ledger = overdue.OverdueLedger.at(spark, args.ledger)
    await_queries(
        overdue.watch_overdue(args.raw, args.results, ledger, options.stream(args))
    )


@command(
    path("--comments", "the folder that comments arrive in"),
    path("--sessions", "the table of sessions"),
    *STREAM,
)
def watch_bursts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of toxic comment bursts per user."""
    sessions = bursts.ToxicSessions(
        SnapshotTable(spark, args.sessions, layouts.TOXIC_SESSIONS)
    )
    await_queries(bursts.watch_bursts(args.comments, sessions, options.stream(args)))


def _run_alert_stream(
    spark: SparkSession, source: str, rule: alerts.StreamingAlertRule, args: Namespace
) -> None:
    await_queries(
        alerts.start_alert_stream(
            spark,
            source,
            alerts.StreamingAlertStore(spark, args.alerts, rule),
            options.stream(args),
        )
    )


@command(_LOGS, _ALERTS, *STREAM)
def watch_errors(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert when over 1% of a model version's requests fail within five minutes."""
    _run_alert_stream(spark, args.logs, alerts.error_rate_rule(), args)


@command(
    path("--samples", "the folder that metric samples arrive in"),
    Option(
        "--threshold",
        "the lag in messages that is still fine",
        type=int,
        default=LAG_THRESHOLD,
    ),
    _ALERTS,
    *STREAM,
)
def watch_lag(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert when a consumer's lag stays above the threshold for ten minutes."""
    _run_alert_stream(spark, args.samples, alerts.lag_rule(args.threshold), args)


@command(_LOGS, _ALERTS, *STREAM)
def watch_delays(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert when a batch's duration exceeds twice its query's recent mean."""
    _run_alert_stream(spark, args.logs, alerts.batch_delay_rule(), args)


@command(_LOGS, _ALERTS, *STREAM)
def watch_silence(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert when an extractor has published nothing for two minutes."""
    _run_alert_stream(spark, args.logs, alerts.silence_rule(), args)
