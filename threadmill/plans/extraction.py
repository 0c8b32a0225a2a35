"""Comment extraction from the source table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import layouts
from threadmill.functions.times import utc_date
from threadmill.jobs import extraction as jobs
from threadmill.operators import extraction
from threadmill.operators.decoding import decode_events
from threadmill.operators.samples import generate_sample_comments
from threadmill.plans.workspace import Workspace
from threadmill.schemas import FEATURE_COLUMNS
from threadmill.sources.cursor import Cursor, CursorStore
from threadmill.sources.tables import read_table

# A cursor in the middle of a bulk import, where comments share a timestamp and the id is the tiebreaker.
MID_IMPORT = Cursor(datetime(2026, 5, 2, 12, tzinfo=UTC), 3_001_000_000)


def scan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comments table with its declared six-column schema."""
    return read_table(spark, data_dir, "source_comments")


def after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments after the initial cursor, which an extractor reads on its first run."""
    return extraction.filter_after_cursor(scan_comments(spark, data_dir))


def to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each comment to an event for publishing, filling missing values with defaults."""
    return extraction.to_events(scan_comments(spark, data_dir))


def keyset_page(
    spark: SparkSession, data_dir: str, cursor: Cursor = MID_IMPORT
) -> DataFrame:
    """Return the next page of comments after `cursor`."""
    return extraction.get_keyset_page(scan_comments(spark, data_dir), cursor)


def keyset_page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last cursor of each page, for planning a parallel bootstrap."""
    return extraction.page_cursors(scan_comments(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the table's high-water mark, for recovering a lost cursor."""
    return extraction.compute_high_water_mark(scan_comments(spark, data_dir))


def extract_publish_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extractor on the table, then decode and return the published messages."""
    workspace = Workspace(spark, "extract")
    comments = scan_comments(spark, data_dir)
    raw_topic = workspace.topic("raw")
    jobs.publish_new_comments(
        comments, raw_topic, CursorStore(spark, workspace.path("cursor"))
    )
    published_events = decode_events(
        raw_topic.read(spark).select("msg_key", "msg_value").distinct()
    )
    columns = (
        "comment_id",
        "msg_key",
        "user_id",
        "text",
        "language",
        "created_at",
        "metadata",
    )
    return published_events.select(
        *columns, (F.col("metadata") == "{}").alias("metadata_empty")
    )


def resume_extraction(
    spark: SparkSession, data_dir: str, stop: Cursor = MID_IMPORT
) -> DataFrame:
    """Return the landing table after three incremental loads: one up to `stop`, one that resumes, and a no-op."""
    comments = scan_comments(spark, data_dir)
    landing_table = Workspace(spark, "land").table("comments", layouts.LANDED_COMMENTS)
    for run_no, snapshot in enumerate(
        [extraction.filter_after_cursor(comments, until=stop), comments, comments],
        start=1,
    ):
        jobs.land_new_comments(snapshot, landing_table, run_no)
    return landing_table.read().drop("metadata")


def comments_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean, route and score the comments in one job, and return the written results."""
    workspace = Workspace(spark, "extract-and-score")
    results_table = workspace.table("results", layouts.SCORED_COMMENTS)
    comments = scan_comments(spark, data_dir)
    jobs.score_new_comments(
        comments, results_table, CursorStore(spark, workspace.path("cursor"))
    )
    return results_table.read().select(
        "comment_id",
        "language",
        "task_type",
        *FEATURE_COLUMNS,
        "model_version",
        "processed_at",
    )


def backfill_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all history in shards, reload the latest date, and summarize each written shard."""
    comments = scan_comments(spark, data_dir)
    landing_table = Workspace(spark, "backfill").table("comments", layouts.BACKFILL)
    jobs.backfill(comments, landing_table)
    latest_date = comments.select(utc_date(F.max("created_at"))).first()[0]
    if latest_date is not None:
        jobs.backfill(comments, landing_table, dates=[latest_date])
    return extraction.summarize_shards(landing_table.read())


def build_sample_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of sample comments with the same row count as the source table."""
    table = Workspace(spark, "samples").table("comments", layouts.COMMENTS)
    return table.append(
        generate_sample_comments(spark, scan_comments(spark, data_dir).count())
    )
