"""Train text models on `(comment_id, words, target)` examples and apply the saved versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import has_text, primary_language, words
from threadmill.models.learners import LEARNERS, Learner
from threadmill.models.store import ModelStore, ModelVersion
from threadmill.operators.evaluation import get_latest_labels
from threadmill.operators.results import get_latest_results
from threadmill.sources.scratch import cached, materialize

# Comments whose id is a multiple of this are held out, so every version is evaluated on the same split.
HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a comment belongs to the holdout set."""
    return F.col("comment_id") % HOLDOUT_MODULUS == 0


def role() -> Column:
    """Return an example's dataset split: `train`, `test`, or `unlabelled` if it has no target."""
    return (
        F.when(F.col("target").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )


def get_label_targets(labels: DataFrame, label_column: str) -> DataFrame:
    """Return each comment's latest `toxic` or `positive` label as `target`, dropping nulls."""
    return (
        get_latest_labels(labels)
        .select("comment_id", F.col(label_column).alias("target"))
        .dropna()
    )


def get_teacher_targets(results: DataFrame, model_version: str) -> DataFrame:
    """Return each scored comment's latest toxicity from `model_version` as `target`."""
    return get_latest_results(results, model_version).select(
        "comment_id", F.col("toxicity").alias("target")
    )


def build_labelled_examples(events: DataFrame, targets: DataFrame) -> DataFrame:
    """Tokenize the comments that have a target. The result is materialized because training reads it many times."""
    labelled = events.select("comment_id", "text").join(targets, "comment_id")
    return materialize(
        labelled.select("comment_id", words("text").alias("words"), "target")
    )


def get_language_targets(events: DataFrame) -> DataFrame:
    """Return every non-blank comment with its declared language, if any, as `target`."""
    target = primary_language(F.col("language")).alias("target")
    return events.filter(has_text("text")).select("comment_id", "text", target)


def build_language_examples(events: DataFrame) -> DataFrame:
    """Tokenize the comments that declare a language. Each is tokenized only once, so they aren't materialized."""
    labelled = get_language_targets(events).filter(F.col("target").isNotNull())
    return labelled.select("comment_id", words("text").alias("words"), "target")


def train(learner: Learner, examples: DataFrame, store: ModelStore) -> ModelVersion:
    """Fit on the `train` split, evaluate on the `test` split, and save the model and metrics as a new version."""
    path = store.new_path()
    fit_summary = learner.fit(examples.filter(~is_held_out()), path)
    with cached(
        learner.with_estimate(examples.filter(is_held_out()), path).select(
            "target", "estimate"
        )
    ) as predictions:
        return store.publish(
            learner.kind,
            path,
            fit_summary | learner.quality(predictions).first().asDict(),
        )


def with_estimate(rows: DataFrame, version: ModelVersion) -> DataFrame:
    """Add a saved version's prediction for `text` as `estimate`. All but language classifiers support streaming."""
    return (
        LEARNERS[version.kind]
        .with_estimate(rows.withColumn("words", words("text")), version.path)
        .drop("words")
    )
