"""Batch scoring: submitted batches, rollouts of a new model version, and the feature cache."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import text_digest
from threadmill.operators.cleaning import normalize_text
from threadmill.operators.decoding import filter_valid, decode_comments
from threadmill.operators.extraction import to_events
from threadmill.operators.relational import latest
from threadmill.operators.results import filter_unscored, with_processing_date
from threadmill.operators.scoring import (
    DEFAULT_MODEL,
    Model,
    find_rejected_batches,
    score,
    score_batches,
    with_features,
)
from threadmill.schemas import FEATURE_COLUMNS, POSITION_COLUMNS
from threadmill.sources.scratch import materialize
from threadmill.sources.snapshot_table import SnapshotTable
from threadmill.sources.topics import Offsets, Topic


def predict(
    batches: DataFrame, rejections: SnapshotTable, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Score submitted batches and overwrite a `layouts.REJECTED_BATCHES` table with the rejected ones."""
    rejections.replace(find_rejected_batches(batches))
    return score_batches(batches, model)


def _append_missing_scores(
    cleaned: DataFrame, existing: DataFrame, store: SnapshotTable, model: Model
) -> DataFrame:
    return store.append(
        with_processing_date(
            score(filter_unscored(cleaned, existing, model.version), model)
        )
    )


def score_missing(
    comments: DataFrame, store: SnapshotTable, model: Model, commits: int = 1
) -> DataFrame:
    """Append a result for each comment not yet scored by this model version, and return the appended rows.

    Ids are processed in `commits` ranges of similar row count, so an interruption loses only the current range.
    """
    cleaned = normalize_text(to_events(comments)).select("comment_id", "text")
    bounds = []
    if commits > 1:
        quantiles = [i / commits for i in range(1, commits)]
        bounds = comments.select(F.percentile_approx("id", quantiles)).first()[0] or []
    id_filters = [
        F.col("comment_id").between(low, high - 1)
        for low, high in pairwise([-(2**63), *bounds, 2**63])
    ]
    added = [
        _append_missing_scores(
            cleaned.filter(cond), store.read().filter(cond), store, model
        )
        for cond in id_filters
    ]
    return reduce(DataFrame.unionByName, added)


def replay(
    topic: Topic,
    store: SnapshotTable,
    model: Model,
    start: Offsets | None = None,
    end: Offsets | None = None,
) -> DataFrame:
    """Score each comment's latest message in an offset range, and return the appended rows.

    Comments already scored by this model version are skipped.
    """
    cleaned = normalize_text(
        filter_valid(decode_comments(topic.read(store.spark, start, end)))
    )
    latest_messages = latest(
        cleaned.select("comment_id", *POSITION_COLUMNS, "text"),
        ["comment_id"],
        POSITION_COLUMNS,
    )
    return _append_missing_scores(latest_messages, store.read(), store, model)


def get_or_compute_features(
    cleaned: DataFrame, cache: SnapshotTable, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Return features for cleaned comments, using a `layouts.FEATURE_CACHE` table as a read-through cache.

    Each distinct text not yet cached for this model version is scored once and added to the cache.
    `cache_hit` marks comments whose text was cached before the call. `cleaned` is evaluated only once.
    """
    hashed = materialize(
        cleaned.select("comment_id", "text", text_digest("text").alias("text_digest"))
    )
    version_filter = F.col("model_version") == model.version
    existing = cache.read().filter(version_filter)
    distinct_texts = hashed.select("text_digest", "text").dropDuplicates(
        ["text_digest"]
    )
    new_features = with_features(
        distinct_texts.join(existing, "text_digest", "left_anti"), model
    )
    added = cache.append(new_features.withColumn("model_version", F.lit(model.version)))

    def join_features(entries: DataFrame, hit: bool) -> DataFrame:
        # Both sides are plain scans, so AQE can split partitions skewed by very common texts.
        return hashed.join(entries, "text_digest").select(
            "comment_id", F.lit(hit).alias("cache_hit"), *FEATURE_COLUMNS
        )

    # Use the same filter and separate joins, so that the entries one call adds and the next reads can share a shuffle.
    return join_features(existing, hit=True).unionByName(
        join_features(added.filter(version_filter), hit=False)
    )
