"""Text scoring operators. All are shuffle-free and support both batch and streaming DataFrames."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.embedding import EMBEDDING_SIZE, byte_embedding
from threadmill.functions.text import text_or_empty
from threadmill.functions.word_lists import SENTIMENT, TOXICITY, LexiconModel, is_toxic
from threadmill.operators.relational import with_column_no_pushdown


@dataclass(frozen=True)
class Model:
    """The embedding, sentiment and toxicity scorers, and the model version recorded on their results.

    `overrides` replace feature columns with learned values, and Spark prunes the default expressions.
    """

    version: str = "v1.0.0"
    embedding_size: int = EMBEDDING_SIZE
    sentiment: LexiconModel = SENTIMENT
    toxicity: LexiconModel = TOXICITY
    overrides: tuple[Callable[[DataFrame], DataFrame], ...] = ()


DEFAULT_MODEL = Model()


def with_word_scores(df: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Add `sentiment` and `toxicity` scores for the `text` column. Null text is treated as empty."""
    lowercase_text = F.col("_lowered")
    return (
        with_column_no_pushdown(df, "_lowered", F.lower(text_or_empty("text")))
        .withColumns(
            {
                "sentiment": model.sentiment.score(lowercase_text),
                "toxicity": model.toxicity.score(lowercase_text),
            }
        )
        .drop("_lowered")
    )


def with_embedding(
    df: DataFrame, model: Model = DEFAULT_MODEL, only: Column | None = None
) -> DataFrame:
    """Add the `embedding` of `text`. Rows that don't match the `only` condition skip the computation and get null."""
    text = text_or_empty("text")
    return df.withColumn(
        "embedding",
        byte_embedding(
            text if only is None else F.when(only, text), model.embedding_size
        ),
    )


def with_features(df: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Add `sentiment`, `toxicity` and `embedding`."""
    features = with_embedding(with_word_scores(df, model), model)
    for override in model.overrides:
        features = override(features)
    return features


def with_scoring_metadata(df: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Add `model_version` and `processed_at`, the query or micro-batch timestamp."""
    return df.withColumns(
        {"model_version": F.lit(model.version), "processed_at": F.current_timestamp()}
    )


def score(df: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Add all result columns: the features and the scoring metadata."""
    return with_scoring_metadata(with_features(df, model), model)


def score_selectively(
    df: DataFrame, sample_rate: float = 0.1, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute lexicon scores for every row, but embed only `priority` (toxic) rows and a sample.

    Sampling hashes only `comment_id`, so it is deterministic across runs.
    """
    num_buckets = 1_000_000
    is_sampled = (
        F.pmod(F.xxhash64("comment_id"), F.lit(num_buckets)) < sample_rate * num_buckets
    )
    flagged = with_word_scores(df, model).withColumns(
        {"priority": is_toxic(), "embedded": is_toxic() | is_sampled}
    )
    return with_embedding(flagged, model, only=F.col("embedded"))


def _batch_rejection_reason() -> Column:
    items = F.col("batch_items")
    return (
        F.when(items.isNull(), "missing_items")
        .when(F.exists(items, lambda item: item.isNull()), "null_item")
        .when(
            F.exists(items, lambda item: item["comment_id"].isNull()),
            "missing_comment_id",
        )
        .when(F.exists(items, lambda item: item["text"].isNull()), "missing_text")
    )


def find_rejected_batches(batches: DataFrame) -> DataFrame:
    """Return the submitted batches that fail validation, with the first failed check as `reason`."""
    return batches.select(
        "batch_id", "received_at", _batch_rejection_reason().alias("reason")
    ).dropna(subset="reason")


def score_batches(batches: DataFrame, model: Model = DEFAULT_MODEL) -> DataFrame:
    """Score each item of every valid batch, with its 1-based position as `item_no`."""
    items = batches.filter(_batch_rejection_reason().isNull()).select(
        "batch_id", F.posexplode("batch_items")
    )
    return score(
        items.select("batch_id", (F.col("pos") + 1).alias("item_no"), "col.*"), model
    ).drop("text")
