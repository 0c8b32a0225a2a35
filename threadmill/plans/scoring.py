"""Batch scoring of comments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import layouts
from threadmill.jobs import scoring as jobs
from threadmill.operators import scoring
from threadmill.operators.delivery import get_offsets_for_time
from threadmill.plans.cleaning import clean_comments
from threadmill.plans.extraction import scan_comments, to_events
from threadmill.plans.workspace import (
    CANARY_VERSION,
    Workspace,
    copy_result_store,
    get_input_topic,
)
from threadmill.schemas import FEATURE_COLUMNS, POSITION_COLUMNS, RESULT_KEY
from threadmill.sources.tables import read_table

SECOND_RUN_FROM = datetime(2026, 5, 15, tzinfo=UTC)
REPLAY_FROM = datetime(2026, 5, 20, tzinfo=UTC)


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment's raw text for sentiment and toxicity."""
    return scoring.with_word_scores(to_events(spark, data_dir)).select(
        "comment_id", "sentiment", "toxicity"
    )


def embed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the byte-fold embedding of each comment's full text."""
    return scoring.with_embedding(to_events(spark, data_dir)).select(
        "comment_id", "embedding"
    )


def selective_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all comments, but embed only the toxic ones and a deterministic 10% sample of the rest."""
    scored = scoring.score_selectively(to_events(spark, data_dir))
    return scored.select(
        "comment_id", "sentiment", "toxicity", "priority", "embedded", "embedding"
    )


def score_predict_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each item in the submitted batches. Invalid batches yield no results and are recorded as rejected."""
    rejected_table = Workspace(spark, "predict").table(
        "rejected", layouts.REJECTED_BATCHES
    )
    return jobs.predict(read_table(spark, data_dir, "predict_batches"), rejected_table)


def cached_features(
    spark: SparkSession, data_dir: str, second_run_from: datetime = SECOND_RUN_FROM
) -> DataFrame:
    """Return each cleaned comment's features and cache-hit flag from two runs that share a cache."""
    cleaned = clean_comments(spark, data_dir)
    cache_table = Workspace(spark, "features").table("cache", layouts.FEATURE_CACHE)
    in_first_run = F.col("created_at") < second_run_from
    first_run_features = jobs.get_or_compute_features(
        cleaned.filter(in_first_run), cache_table
    )
    return first_run_features.unionByName(
        jobs.get_or_compute_features(cleaned.filter(~in_first_run), cache_table)
    )


def replay_offsets(
    spark: SparkSession,
    data_dir: str,
    since: datetime = REPLAY_FROM,
    model_version: str = CANARY_VERSION,
) -> DataFrame:
    """Replay the raw topic from `since` into a copy of the result store, and return the new results."""
    raw_topic = get_input_topic(data_dir, "raw_messages")
    start_offsets = get_offsets_for_time(raw_topic.read(spark), since)
    new_results = jobs.replay(
        raw_topic,
        copy_result_store(spark, data_dir),
        scoring.Model(model_version),
        start_offsets,
    )
    return new_results.select(*RESULT_KEY, *POSITION_COLUMNS, *FEATURE_COLUMNS)


def score_missing_comments(
    spark: SparkSession, data_dir: str, model_version: str = CANARY_VERSION
) -> DataFrame:
    """Backfill a model version's missing results in a copy of the result store, and return the new results."""
    comments = scan_comments(spark, data_dir)
    new_results = jobs.score_missing(
        comments, copy_result_store(spark, data_dir), scoring.Model(model_version)
    )
    return new_results.select(*RESULT_KEY, *FEATURE_COLUMNS)
