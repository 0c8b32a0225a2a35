"""Cleaning and routing. Every transformation is row-wise and supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions import text as rules


def drop_blank(events: DataFrame) -> DataFrame:
    """Drop events whose text is null, empty or only spaces (U+0020)."""
    return events.filter(rules.has_text("text"))


def normalize_text(events: DataFrame, collapse_whitespace: bool = False) -> DataFrame:
    """Drop blank texts and normalize the rest, using either the default or the whitespace-collapsing rule."""
    if collapse_whitespace:
        return events.filter(F.col("text").rlike(r"\S")).withColumn(
            "text", rules.normalize_case_and_whitespace(F.col("text"))
        )
    return drop_blank(events).withColumn("text", rules.normalized_text(F.col("text")))


def normalize_language(events: DataFrame) -> DataFrame:
    """Lowercase the language and replace null with `und`. Empty strings are kept: extraction already replaces them."""
    return events.withColumn(
        "language", F.coalesce(F.lower("language"), F.lit(rules.UNDETERMINED_LANGUAGE))
    )


def clean(events: DataFrame, collapse_whitespace: bool = False) -> DataFrame:
    """Return the non-blank events with text and language normalized."""
    return normalize_language(normalize_text(events, collapse_whitespace))


def route(cleaned: DataFrame) -> DataFrame:
    """Add `task_type` (`light`, `standard` or `heavy`) based on the length of the cleaned text."""
    return cleaned.withColumn("task_type", rules.task_type("text"))


def compare_cleaning_rules(events: DataFrame) -> DataFrame:
    """Clean and route with whitespace collapsed; `differs` flags texts that the default rule normalizes differently."""
    with_default = events.withColumn(
        "_by_default", rules.normalized_text(F.col("text"))
    )
    routed = route(clean(with_default, collapse_whitespace=True))
    return routed.withColumn("differs", F.col("text") != F.col("_by_default")).drop(
        "_by_default"
    )
