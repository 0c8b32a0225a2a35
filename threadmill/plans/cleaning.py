"""Queries that clean and route source comments."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import cleaning, language
from threadmill.operators.encoding import TASK_FIELDS
from threadmill.plans.extraction import to_events
from threadmill.sources.tables import read_table


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and route all scorable comments using the streaming job's rules."""
    return cleaning.route(cleaning.clean(to_events(spark, data_dir))).select(
        *TASK_FIELDS
    )


def clean_collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and route comments with whitespace collapsed, flagging text that differs from the default cleaning."""
    comparison = cleaning.compare_cleaning_rules(to_events(spark, data_dir))
    return comparison.select("comment_id", "text", "task_type", "differs")


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's language, inferring undetermined ones from stop word counts."""
    return language.detect_language(
        to_events(spark, data_dir), read_table(spark, data_dir, "language_profiles")
    )
