"""Subcommands for batch jobs and predefined queries."""

import logging
import time
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from threadmill import layouts, schemas
from threadmill.cli import options
from threadmill.cli.options import (
    COMMENTS,
    DEAD_LETTERS,
    JDBC_PROPERTIES,
    MODEL,
    RESULTS,
    CommandRegistry,
    Option,
    path,
    topic,
)
from threadmill.jobs import compaction, export, extraction, scoring, storage, topics
from threadmill.jobs.releases import ReleaseManager
from threadmill.jobs.tiers import TieredResults
from threadmill.operators import samples
from threadmill.operators.batching import BATCH_SIZE
from threadmill.operators.encoding import encode_comments
from threadmill.plans.catalog import QUERIES
from threadmill.sources.cursor import CursorStore
from threadmill.sources.database import DatabaseServingTable
from threadmill.sources.snapshot_table import SnapshotTable

logger = logging.getLogger(__name__)
command = CommandRegistry()

_RAW = topic("--raw", "the raw topic")
_CURSOR = path("--cursor", "the folder that keeps the cursor")
_OUTPUT = path("--output", "the table to write")
_STORE = path("--store", "the result store")
_RELEASES = path("--releases", "the table that serves releases")
_COUNT = Option("--count", "how many comments", type=int, default=10_000)


@command(
    Option("name", "one of: %(choices)s", choices=QUERIES, metavar="NAME"),
    path("--data-dir", "a folder of <table>.parquet tables"),
    Option(
        "--output",
        "a new Parquet folder for the result; else its first rows are shown",
        default=None,
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


@command(
    *COMMENTS,
    _RAW,
    _CURSOR,
    Option(
        "--page-size",
        "save the cursor after this many comments; by default after all",
        type=int,
        default=None,
    ),
    Option(
        "--poll-seconds",
        "run on, and wait this long whenever it has caught up",
        type=float,
        default=None,
    ),
)
def extract(spark: SparkSession, args: Namespace) -> None:
    """Publish comments after the saved cursor to the raw topic."""
    cursor = CursorStore(spark, args.cursor)
    while True:
        published_count = extraction.publish_new_comments(
            options.open_comment_source(spark, args), args.raw, cursor, args.page_size
        )
        logger.info(
            "published %d comments; the cursor is at %s",
            published_count,
            cursor.position.to_json(),
        )
        if args.poll_seconds is None:
            return
        time.sleep(args.poll_seconds)


@command(*COMMENTS, _OUTPUT)
def land(spark: SparkSession, args: Namespace) -> None:
    """Append new comments to a landing table that stores its own cursor."""
    landing_table = SnapshotTable(spark, args.output, layouts.LANDED_COMMENTS)
    logger.info(
        "landed %d comments",
        extraction.land_new_comments(
            options.open_comment_source(spark, args), landing_table
        ),
    )


@command(*COMMENTS, _OUTPUT, _CURSOR, *MODEL)
def extract_and_score(spark: SparkSession, args: Namespace) -> None:
    """Extract, clean, route and score the comments after the saved cursor in one job."""
    output_table = SnapshotTable(spark, args.output, layouts.SCORED_COMMENTS)
    cursor = CursorStore(spark, args.cursor)
    count = extraction.score_new_comments(
        options.open_comment_source(spark, args),
        output_table,
        cursor,
        options.model(spark, args),
    )
    logger.info("extracted %d comments", count)


@command(
    *COMMENTS,
    _OUTPUT,
    Option(
        "--dates",
        "only the shards of these UTC dates",
        type=date.fromisoformat,
        nargs="+",
        default=(),
    ),
    Option(
        "--id-windows",
        "only the shards of these millions of ids",
        type=int,
        nargs="+",
        default=(),
    ),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill or reload shards of historical comments."""
    output_table = SnapshotTable(spark, args.output, layouts.BACKFILL)
    extraction.backfill(
        options.comments(spark, args), output_table, args.dates, args.id_windows
    )


@command(_COUNT, path("--output", "a new Parquet folder"))
def seed(spark: SparkSession, args: Namespace) -> None:
    """Write a table of sample comments."""
    samples.generate_sample_comments(spark, args.count).write.parquet(args.output)


@command(_COUNT, _RAW)
def load_test(spark: SparkSession, args: Namespace) -> None:
    """Publish synthetic raw messages without rate limiting."""
    args.raw.write(
        encode_comments(
            samples.generate_sample_comments(
                spark, args.count, samples.LOAD_TEST_TEMPLATE
            )
        )
    )


@command(_RAW, topic("--valid", "where valid messages go"), DEAD_LETTERS)
def split_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Split the raw topic into valid messages and dead letters."""
    topics.split_dead_letters(args.raw.read(spark), args.valid, args.dead_letters)


@command(topic("--dead-letters", "the raw topic's dead letters"), _RAW)
def redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable dead letters and republish them to the raw topic."""
    topics.redrive(args.dead_letters.read(spark), args.raw)


@command(
    topic("--tasks", "the task topic"),
    _OUTPUT,
    Option("--size", "tasks per batch", type=int, default=BATCH_SIZE),
)
def pack_batches(spark: SparkSession, args: Namespace) -> None:
    """Group messages from the task topic into inference batches."""
    topics.write_batches(
        args.tasks.read(spark),
        SnapshotTable(spark, args.output, layouts.TASK_BATCHES),
        args.size,
    )


@command(
    path("--batches", "a Parquet table of submitted batches"),
    path("--output", "a new Parquet folder for the results"),
    path("--rejected", "the table of rejected batches"),
    *MODEL,
)
def predict(spark: SparkSession, args: Namespace) -> None:
    """Score submitted batches, rejecting invalid batches in full."""
    batches_df = spark.read.schema(schemas.PREDICT_BATCH_SCHEMA).parquet(args.batches)
    rejected_table = SnapshotTable(spark, args.rejected, layouts.REJECTED_BATCHES)
    scoring.predict(
        batches_df, rejected_table, options.model(spark, args)
    ).write.parquet(args.output)


@command(RESULTS, _STORE)
def merge_results(spark: SparkSession, args: Namespace) -> None:
    """Upsert a table of results into the store."""
    storage.merge_results(
        options.results(spark, args),
        SnapshotTable(spark, args.store, layouts.RESULT_STORE),
    )


@command(
    _RAW,
    _STORE,
    Option(
        "--start-offsets",
        "first offsets, as 0:1200,1:980; by default all",
        type=options.offsets,
        default=None,
    ),
    Option(
        "--end-offsets",
        "offsets to stop before; by default the end",
        type=options.offsets,
        default=None,
    ),
    *MODEL,
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Score an offset range of the raw topic with the given model version."""
    store = SnapshotTable(spark, args.store, layouts.RESULT_STORE)
    added_df = scoring.replay(
        args.raw,
        store,
        options.model(spark, args),
        args.start_offsets,
        args.end_offsets,
    )
    logger.info("added %d results", added_df.count())


@command(
    *COMMENTS,
    _STORE,
    Option("--commits", "in how many steps to commit", type=int, default=1),
    *MODEL,
)
def score_missing(spark: SparkSession, args: Namespace) -> None:
    """Score comments that have no result for the given model version."""
    store = SnapshotTable(spark, args.store, layouts.RESULT_STORE)
    added_df = scoring.score_missing(
        options.comments(spark, args), store, options.model(spark, args), args.commits
    )
    logger.info("added %d results", added_df.count())


@command(RESULTS, *COMMENTS, path("--lake", "the result lake"))
def write_lake(spark: SparkSession, args: Namespace) -> None:
    """Write the current results to the lake, partitioned by date and language."""
    lake = SnapshotTable(spark, args.lake, layouts.RESULT_LAKE)
    storage.write_lake(
        options.results(spark, args), options.comments(spark, args), lake
    )


@command(path("--table", "any table that the jobs wrote"))
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files into larger ones."""
    compaction.compact(SnapshotTable.open(spark, args.table))


@command(path("--table", "any table that the jobs wrote"))
def list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the files and directories that a table no longer references."""
    for unused_path in SnapshotTable.open(spark, args.table).unused_paths():
        print(unused_path)


@command(
    path("--hot", "a store or lake"),
    path("--cold", "its cold tier"),
    Option("--cutoff", "the first date that stays hot", type=date.fromisoformat),
)
def cool(spark: SparkSession, args: Namespace) -> None:
    """Move results older than the cutoff date to the cold tier."""
    hot_table = SnapshotTable.open(spark, args.hot)
    TieredResults(hot_table, SnapshotTable(spark, args.cold, hot_table.layout)).cool(
        args.cutoff
    )


@command(
    path("--changes", "the change log"),
    path("--store", "a store or lake"),
    path("--audit", "its audit list"),
)
def purge(spark: SparkSession, args: Namespace) -> None:
    """Remove the results of deleted comments."""
    changes_df = spark.read.schema(schemas.CHANGE_SCHEMA).parquet(args.changes)
    audit_table = SnapshotTable(spark, args.audit, layouts.PURGE_AUDIT)
    storage.purge_deleted(
        changes_df, SnapshotTable.open(spark, args.store), audit_table
    )


@command(
    RESULTS,
    Option("--target", "the serving table: a JDBC URL, or a path"),
    Option("--table", "its name in the database", default="comment_results"),
    JDBC_PROPERTIES,
)
def export_results(spark: SparkSession, args: Namespace) -> None:
    """Load the current results into a serving table."""
    if args.target.startswith("jdbc:"):
        target = DatabaseServingTable(
            spark, options.database(args.target, args), args.table
        )
    else:
        target = export.FileServingTable(
            SnapshotTable(spark, args.target, layouts.SERVING)
        )
    logger.info(
        "the serving table holds all %d results",
        export.export_results(options.results(spark, args), target),
    )


@command(RESULTS, *COMMENTS, _OUTPUT)
def export_search(spark: SparkSession, args: Namespace) -> None:
    """Export search index documents as JSON Lines and print the file paths."""
    documents_table = SnapshotTable(spark, args.output, layouts.SEARCH_DOCUMENTS)
    for file in export.export_search_documents(
        options.results(spark, args), options.comments(spark, args), documents_table
    ):
        print(file)


@command(
    RESULTS,
    _RELEASES,
    Option(
        "--versions", "the model versions to serve, the preferred one first", nargs="+"
    ),
)
def release(spark: SparkSession, args: Namespace) -> None:
    """Atomically publish a release with one result per comment from the given model versions."""
    ReleaseManager(SnapshotTable(spark, args.releases, layouts.RELEASES)).publish(
        options.results(spark, args), args.versions
    )


@command(_RELEASES)
def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back to the previous release."""
    ReleaseManager(SnapshotTable(spark, args.releases, layouts.RELEASES)).roll_back()
