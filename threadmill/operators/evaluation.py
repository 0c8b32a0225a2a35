"""Evaluate models against moderator labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import text_or_empty
from threadmill.operators.results import get_latest_results
from threadmill.operators.scoring import DEFAULT_MODEL, Model
from threadmill.operators.sequences import Ordering, sum_before, with_running_aggregates

# Number of blocks used to rank scores in [0, 1].
SCORE_BLOCKS = 65_536


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each comment's latest non-null `toxic` and `positive` labels, or null where there is none."""

    def latest_non_null(label_col: str) -> Column:
        return F.max_by(
            label_col, F.when(F.col(label_col).isNotNull(), F.col("label_id"))
        ).alias(label_col)

    return labels.groupBy("comment_id").agg(
        latest_non_null("toxic"), latest_non_null("positive")
    )


def compute_auc_and_brier(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute `labelled_count`, `positive_count` and the exact `auc` and `brier` per key, for scores in [0, 1].

    ROC AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.
    Pairs are never materialized: each distinct score only needs the count of lower-scored negatives.
    """
    score = F.col(score_col)
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(*keys, score_col)
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
    )
    ranked = with_running_aggregates(
        counts_by_score,
        Ordering(keys, [score_col], F.floor(score * SCORE_BLOCKS)),
        below=sum_before(negatives),
    )
    concordant_pairs = F.sum(positives * (F.col("below") + negatives / 2))
    squared_error = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return ranked.groupBy(*keys).agg(
        F.sum(positives + negatives).alias("labelled_count"),
        F.sum(positives).alias("positive_count"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        (squared_error / F.sum(positives + negatives)).alias("brier"),
    )


def evaluate_versions(results: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate each model version's latest toxicity scores against moderator labels."""
    labelled = get_latest_results(results).join(get_latest_labels(labels), "comment_id")
    metrics = compute_auc_and_brier(labelled, ["model_version"], "toxicity", "toxic")
    return metrics.withColumnRenamed("positive_count", "toxic_count")


def evaluate_word_lists(
    comments: DataFrame, labels: DataFrame, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of both word lists at each hit-count threshold."""
    word_lists = {
        "sentiment": (model.sentiment, "positive"),
        "toxicity": (model.toxicity, "toxic"),
    }
    labelled = (
        comments.join(get_latest_labels(labels), F.col("id") == F.col("comment_id"))
        .withColumn("lowered", F.lower(text_or_empty("text")))
        .withColumns(
            {
                name: word_list.hits(F.col("lowered"))
                for name, (word_list, _) in word_lists.items()
            }
        )
    )

    def build_confusion_matrix(name: str, label_col: str, min_hits: int) -> Column:
        predicted = F.col(name) >= min_hits
        actual = F.col(label_col)
        return F.struct(
            F.lit(name).alias("model"),
            F.lit(min_hits).alias("min_hits"),
            F.count_if(predicted & actual).alias("true_pos"),
            F.count_if(predicted & ~actual).alias("false_pos"),
            F.count_if(~predicted & actual).alias("false_neg"),
            F.count_if(~predicted & ~actual).alias("true_neg"),
        )

    matrices = [
        build_confusion_matrix(name, label_col, min_hits)
        for name, (word_list, label_col) in word_lists.items()
        for min_hits in range(1, word_list.saturation + 1)
    ]
    true_pos = F.col("true_pos")
    return (
        labelled.agg(F.array(*matrices).alias("matrices"))
        .select(F.inline("matrices"))
        .withColumn("precision", F.try_divide(true_pos, true_pos + F.col("false_pos")))
        .withColumn("recall", F.try_divide(true_pos, true_pos + F.col("false_neg")))
    )
