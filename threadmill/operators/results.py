"""Stored scoring results, and what the lake and its consumers need of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import has_text, language_code
from threadmill.functions.times import utc_date
from threadmill.schemas import FEATURE_COLUMNS, RESULT_KEY


def get_latest_results(
    results: DataFrame, model_version: str | None = None
) -> DataFrame:
    """The latest result of each comment and model version, or of one version only.

    Rows that tie are copies, so each column can be picked on its own. Columns that the caller
    doesn't use, above all the embedding, are then neither read nor shuffled.
    """
    if model_version is not None:
        results = results.filter(F.col("model_version") == model_version)
    return results.groupBy(*RESULT_KEY).agg(
        *(F.max_by(name, "processed_at").alias(name) for name in FEATURE_COLUMNS),
        F.max("processed_at").alias("processed_at"),
    )


def with_processing_date(results: DataFrame) -> DataFrame:
    """Add `dt`, the UTC date of scoring."""
    return results.withColumn("dt", utc_date("processed_at"))


def enrich(results: DataFrame, comments: DataFrame, *comment_columns: str) -> DataFrame:
    """Add `dt`, the comment's `language` and `comment_columns`, and whether the comment was found at all."""
    known = comments.select(
        F.col("id").alias("comment_id"),
        "language",
        *comment_columns,
        F.lit(True).alias("comment_found"),
    )
    joined = with_processing_date(results).join(known, "comment_id", "left")
    return joined.withColumns(
        {
            "language": language_code(F.col("language")),
            "comment_found": F.col("comment_found").isNotNull(),
        }
    )


def filter_unscored(
    rows: DataFrame, results: DataFrame, model_version: str
) -> DataFrame:
    """The rows whose comment has no result of `model_version`."""
    scored = (
        results.filter(F.col("model_version") == model_version)
        .select("comment_id")
        .distinct()
    )
    return rows.join(scored, "comment_id", "left_anti")


def build_search_documents(results: DataFrame, comments: DataFrame) -> DataFrame:
    """One document per current result whose comment has text. Its id makes a second load replace it."""
    texts = comments.filter(has_text("text")).withColumnRenamed("id", "comment_id")
    return (
        get_latest_results(results)
        .join(texts, "comment_id")
        .select(
            F.concat_ws(":", *RESULT_KEY).alias("document_id"),
            *RESULT_KEY,
            "user_id",
            "text",
            language_code(F.col("language")).alias("language"),
            "sentiment",
            "toxicity",
        )
    )


def summarize_partitions(lake: DataFrame) -> DataFrame:
    """Counts, id range and score sums for each `dt` and `language`, to check a lake after writing it."""
    return lake.groupBy("dt", "language").agg(
        F.count("*").alias("result_count"),
        F.count("embedding").alias("embedded_count"),
        F.min("comment_id").alias("min_comment_id"),
        F.max("comment_id").alias("max_comment_id"),
        F.sum("sentiment").alias("sentiment_sum"),
        F.sum("toxicity").alias("toxicity_sum"),
    )
