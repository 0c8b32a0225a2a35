"""Subcommands for training models and running inference with saved model versions."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from threadmill import schemas
from threadmill.cli import options
from threadmill.cli.options import COMMENTS, RESULTS, CommandRegistry, Option, path
from threadmill.functions.embedding import EMBEDDING_SIZE
from threadmill.models import text_embeddings, training
from threadmill.models.learners import (
    LanguageClassifier,
    ScoreRegressor,
    BinaryClassifier,
)
from threadmill.models.store import ModelStore
from threadmill.operators.extraction import to_events

command = CommandRegistry()

_MODEL = path("--model", "the folder that keeps the model's versions")


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return to_events(options.comments(spark, args))


@command(
    *COMMENTS,
    path("--labels", "a Parquet table of moderators' verdicts"),
    Option("--question", "the verdict to learn", choices=("toxic", "positive")),
    _MODEL,
)
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train a toxicity or sentiment classifier on moderator labels."""
    targets_df = training.get_label_targets(
        spark.read.schema(schemas.LABEL_SCHEMA).parquet(args.labels), args.question
    )
    examples_df = training.build_labelled_examples(
        _read_events(spark, args), targets_df
    )
    training.train(BinaryClassifier(), examples_df, ModelStore(spark, args.model))


@command(
    *COMMENTS, RESULTS, Option("--teacher", "the model version to imitate"), _MODEL
)
def distill(spark: SparkSession, args: Namespace) -> None:
    """Train a lightweight text model on a teacher model's stored toxicity scores."""
    targets_df = training.get_teacher_targets(
        options.results(spark, args), args.teacher
    )
    examples_df = training.build_labelled_examples(
        _read_events(spark, args), targets_df
    )
    training.train(ScoreRegressor(), examples_df, ModelStore(spark, args.model))


@command(*COMMENTS, _MODEL)
def train_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language classifier on comments with a declared language."""
    examples_df = training.build_language_examples(_read_events(spark, args))
    training.train(LanguageClassifier(), examples_df, ModelStore(spark, args.model))


@command(
    *COMMENTS,
    Option("--size", "elements per embedding", type=int, default=EMBEDDING_SIZE),
    _MODEL,
)
def train_embeddings(spark: SparkSession, args: Namespace) -> None:
    """Train text embeddings from word co-occurrence."""
    text_embeddings.train_embeddings(
        _read_events(spark, args), ModelStore(spark, args.model), args.size
    )


@command(
    *COMMENTS,
    _MODEL,
    Option("--version", "its number; by default the latest", type=int, default=None),
    path("--output", "a new Parquet folder"),
)
def apply_model(spark: SparkSession, args: Namespace) -> None:
    """Compute a prediction or embedding for each comment using a saved model."""
    version = ModelStore(spark, args.model).version(args.version)
    transform = (
        text_embeddings.with_learned_embedding
        if version.kind == text_embeddings.KIND
        else training.with_estimate
    )
    transform(_read_events(spark, args).select("comment_id", "text"), version).drop(
        "text"
    ).write.parquet(args.output)
