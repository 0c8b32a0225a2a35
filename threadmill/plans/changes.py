"""Queries over the database's change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import changes
from threadmill.operators.scoring import with_word_scores
from threadmill.sources.tables import read_table, read_tables


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every comment in the change log."""
    return changes.apply_changes(read_table(spark, data_dir, "comment_changes"))


def comment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each changed comment's version history with validity intervals (SCD Type 2)."""
    return changes.build_version_history(read_table(spark, data_dir, "comment_changes"))


def rescore_changed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore only the comments whose cleaned text is new or has changed since the snapshot."""
    changed = changes.find_changed_texts(
        *read_tables(spark, data_dir, "comment_changes", "source_comments")
    )
    return with_word_scores(changed).drop("text")


def cursor_missed_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts that are never extracted because they committed after the polling cursor had passed them."""
    return changes.find_missed_inserts(
        *read_tables(spark, data_dir, "comment_changes", "source_comments")
    )
