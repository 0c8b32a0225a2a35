"""Reports on comments and their scores."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators import comment_reports, result_reports
from threadmill.plans.cleaning import clean_comments
from threadmill.plans.extraction import scan_comments
from threadmill.plans.workspace import MAIN_VERSION
from threadmill.sources.tables import read_tables


def language_task_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment count, mean sentiment and mean toxicity by language and task type."""
    return comment_reports.language_task_scores(clean_comments(spark, data_dir))


def scores_by_metadata_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, sentiment and toxicity by the source client in the metadata."""
    return comment_reports.aggregate_scores_by_source(scan_comments(spark, data_dir))


def metadata_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the free-form metadata, to inform schema changes."""
    return comment_reports.profile_metadata(scan_comments(spark, data_dir))


def user_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity, sentiment and toxicity for moderators."""
    return comment_reports.build_user_profiles(scan_comments(spark, data_dir))


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct commenters per language."""
    return comment_reports.estimate_distinct_commenters(scan_comments(spark, data_dir))


def approx_frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned texts that account for at least 0.1% of all comments, for warming the feature cache."""
    frequent_texts = comment_reports.find_frequent_texts(
        clean_comments(spark, data_dir)
    )
    return frequent_texts.withColumnRenamed("text_count", "estimated_count")


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of cleaned text length per language, for tuning the routing thresholds."""
    return comment_reports.estimate_text_length_quantiles(
        clean_comments(spark, data_dir)
    )


def daily_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each model version's latest scores by day and language, with subtotals and totals."""
    return result_reports.build_daily_rollup(
        *read_tables(spark, data_dir, "stored_results", "source_comments")
    )


def top_toxic_comments(
    spark: SparkSession, data_dir: str, model_version: str = MAIN_VERSION
) -> DataFrame:
    """Return the ten most toxic comments per day and language, with their text, for the moderation queue."""
    return result_reports.get_top_toxic(
        *read_tables(spark, data_dir, "stored_results", "source_comments"),
        model_version
    )


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each day's comments scored by each model version."""
    return result_reports.coverage(
        *read_tables(spark, data_dir, "source_comments", "stored_results")
    )
