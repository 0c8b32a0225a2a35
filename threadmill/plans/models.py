"""Model evaluation, embedding similarity search and model training."""

from pyspark.sql import DataFrame, SparkSession

from threadmill import layouts
from threadmill.models import clustering, text_embeddings, training
from threadmill.models.learners import (
    LanguageClassifier,
    Learner,
    ScoreRegressor,
    BinaryClassifier,
)
from threadmill.models.store import ModelStore
from threadmill.operators import evaluation, result_reports, similarity
from threadmill.plans.extraction import to_events
from threadmill.plans.workspace import CANARY_VERSION, MAIN_VERSION, Workspace
from threadmill.sources.tables import read_table, read_tables


def compare_model_versions(
    spark: SparkSession,
    data_dir: str,
    main: str = MAIN_VERSION,
    canary: str = CANARY_VERSION,
) -> DataFrame:
    """Compare the canary and main models per language, using the comments scored by both."""
    results, comments = read_tables(
        spark, data_dir, "stored_results", "source_comments"
    )
    return result_reports.compare_versions(results, comments, main, canary)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's toxicity distribution from the model version's overall distribution."""
    return result_reports.drift(read_table(spark, data_dir, "stored_results"))


def evaluate_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the word lists against moderator labels at each threshold."""
    return evaluation.evaluate_word_lists(
        *read_tables(spark, data_dir, "source_comments", "comment_labels")
    )


def evaluate_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's toxicity scores against moderator labels, to select one for rollout."""
    return evaluation.evaluate_versions(
        *read_tables(spark, data_dir, "stored_results", "comment_labels")
    )


def similar_to_toxic(
    spark: SparkSession, data_dir: str, model_version: str = MAIN_VERSION
) -> DataFrame:
    """Find the ten exact nearest neighbours, by embedding, of each of the twenty most toxic comments."""
    return similarity.find_similar_to_toxic(
        read_table(spark, data_dir, "stored_results"), model_version
    )


def approx_nearest_comments(
    spark: SparkSession, data_dir: str, model_version: str = MAIN_VERSION
) -> DataFrame:
    """Find five approximate nearest neighbours per embedded comment, avoiding an all-pairs comparison."""
    vectors = similarity.get_results_with_embeddings(
        read_table(spark, data_dir, "stored_results"), model_version
    )
    return similarity.find_approximate_neighbours(vectors)


def cluster_embeddings(
    spark: SparkSession, data_dir: str, model_version: str = MAIN_VERSION
) -> DataFrame:
    """Group the embeddings into sixteen clusters, write the centroids, and return each comment's cluster."""
    vectors = similarity.get_results_with_embeddings(
        read_table(spark, data_dir, "stored_results"), model_version
    )
    return clustering.cluster(
        vectors, Workspace(spark, "themes").table("centres", layouts.CLUSTER_CENTROIDS)
    )


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, Workspace(spark, "train").path("model"))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_events(spark, data_dir).select("comment_id", "text")


def _train_and_apply(
    learner: Learner, texts: DataFrame, targets: DataFrame
) -> DataFrame:
    """Train a model and return each comment's `comment_id`, role, target and estimate.

    Text is scored and dropped before the join so that it is not shuffled.
    """
    version = training.train(
        learner,
        training.build_labelled_examples(texts, targets),
        _create_model_store(texts.sparkSession),
    )
    predictions = training.with_estimate(texts, version).drop("text")
    return predictions.join(targets, "comment_id", "left").select(
        "comment_id", training.role(), "target", "estimate"
    )


def _classify(spark: SparkSession, data_dir: str, question: str) -> DataFrame:
    targets = training.get_label_targets(
        read_table(spark, data_dir, "comment_labels"), question
    )
    predictions = _train_and_apply(
        BinaryClassifier(), _load_texts(spark, data_dir), targets
    )
    return predictions.toDF("comment_id", "role", "label", "probability")


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a toxicity classifier on moderator labels, and predict a probability for each comment."""
    return _classify(spark, data_dir, "toxic")


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment classifier on moderator labels, and predict a probability for each comment."""
    return _classify(spark, data_dir, "positive")


def train_language_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on comments with a declared language, and predict the language of each comment with text."""
    events = to_events(spark, data_dir)
    version = training.train(
        LanguageClassifier(),
        training.build_language_examples(events),
        _create_model_store(spark),
    )
    predictions = training.with_estimate(training.get_language_targets(events), version)
    output = predictions.select("comment_id", training.role(), "target", "estimate")
    return output.toDF("comment_id", "role", "declared", "predicted")


def distill_toxicity_model(
    spark: SparkSession, data_dir: str, teacher: str = MAIN_VERSION
) -> DataFrame:
    """Fit a lightweight text model to the teacher's stored toxicity scores, and apply it to every comment."""
    targets = training.get_teacher_targets(
        read_table(spark, data_dir, "stored_results"), teacher
    )
    predictions = _train_and_apply(
        ScoreRegressor(), _load_texts(spark, data_dir), targets
    )
    return predictions.toDF("comment_id", "role", "teacher", "student")


def train_text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings on word co-occurrence, and embed every comment with the saved model."""
    texts = _load_texts(spark, data_dir)
    version = text_embeddings.train_embeddings(texts, _create_model_store(spark))
    return text_embeddings.with_learned_embedding(texts, version).drop("text")
