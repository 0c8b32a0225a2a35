"""Shared subcommand options and helpers that convert them to job arguments."""

import json
from argparse import Namespace
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threadmill import schemas
from threadmill.models.serving import with_trained_models
from threadmill.models.store import ModelStore
from threadmill.operators.scoring import DEFAULT_MODEL, Model
from threadmill.sources.database import Database, DatabaseComments
from threadmill.sources.snapshot_table import SnapshotTable
from threadmill.sources.topics import StreamSettings, open_topic

CommandHandler = Callable[[SparkSession, Namespace], None]


class Option:
    """A CLI flag and its `argparse` settings. Required unless it has a default."""

    def __init__(self, flag: str, description: str, **settings: Any):
        self.flag = flag
        self.settings = {"help": description, **settings}
        if flag.startswith("--"):
            self.settings["required"] = "default" not in settings


class CommandRegistry:
    """A decorator that registers a function, with its options, as the subcommand of the same name."""

    def __init__(self) -> None:
        self.registered: list[tuple[CommandHandler, tuple[Option, ...]]] = []

    def __call__(self, *options: Option) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self.registered.append((handler, options))
            return handler

        return register


def topic(flag: str, description: str) -> Option:
    """Create an option that takes a topic."""
    return Option(
        flag,
        f"{description}: kafka://<servers>/<name>, or a folder",
        type=open_topic,
        metavar="TOPIC",
    )


def path(flag: str, description: str) -> Option:
    """Create an option that takes a path on shared storage."""
    return Option(flag, description, metavar="PATH")


def offsets(text: str) -> dict[int, int]:
    """Parse per-partition offsets, such as `0:1200,1:980`."""
    pairs = (pair.split(":") for pair in text.split(","))
    return {int(partition): int(offset) for partition, offset in pairs}


DEAD_LETTERS = topic("--dead-letters", "where invalid input goes")

JDBC_PROPERTIES = Option(
    "--jdbc-properties", "a JSON file of connection properties", type=Path, default=None
)

COMMENTS = (
    Option(
        "--comments",
        "the comments table: a JDBC URL, or a Parquet path",
        metavar="SOURCE",
    ),
    Option("--table", "its name in the database", default="comments"),
    JDBC_PROPERTIES,
)

RESULTS = path("--results", "results: plain Parquet, or a store or lake")

MODEL = (
    Option(
        "--model-version",
        "the version that results carry",
        default=DEFAULT_MODEL.version,
    ),
    Option(
        "--embedding-size",
        "elements per embedding",
        type=int,
        default=DEFAULT_MODEL.embedding_size,
    ),
    *(
        Option(
            f"--learned-{feature}",
            f"a trained model to take the {feature} from",
            metavar="PATH",
            default=None,
        )
        for feature in schemas.FEATURE_COLUMNS
    ),
)

STREAM = (
    path("--checkpoint", "where the job records its progress"),
    Option(
        "--start",
        "where the first run begins",
        choices=("earliest", "latest"),
        default="earliest",
    ),
    Option(
        "--limit",
        "the most offsets, or files of a folder, in one trigger",
        type=int,
        default=None,
    ),
    Option(
        "--interval",
        "run on with this trigger, e.g. '10 seconds'; else stop when caught up",
        default=None,
    ),
)


def database(url: str, args: Namespace) -> Database:
    """Return the database at `url`, configured with the `JDBC_PROPERTIES` option."""
    return Database(
        url,
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {},
    )


def open_comment_source(
    spark: SparkSession, args: Namespace
) -> DatabaseComments | DataFrame:
    """Open the table specified by the `COMMENTS` options for cursor-based reads."""
    if args.comments.startswith("jdbc:"):
        return DatabaseComments(spark, database(args.comments, args), args.table)
    return spark.read.schema(schemas.COMMENT_SCHEMA).parquet(args.comments)


def comments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the full table specified by the `COMMENTS` options."""
    source = open_comment_source(spark, args)
    return source if isinstance(source, DataFrame) else source.read()


def results(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the table specified by the `RESULTS` option: plain Parquet, or a result store or lake."""
    if SnapshotTable.exists(spark, args.results):
        return (
            SnapshotTable.open(spark, args.results)
            .read()
            .select(*schemas.RESULT_COLUMNS)
        )
    return spark.read.schema(schemas.RESULT_SCHEMA).parquet(args.results)


def model(spark: SparkSession, args: Namespace) -> Model:
    """Build the model from the `MODEL` options."""
    store_paths = {
        feature: getattr(args, f"learned_{feature}")
        for feature in schemas.FEATURE_COLUMNS
    }
    versions = {
        feature: ModelStore(spark, store_path).version()
        for feature, store_path in store_paths.items()
        if store_path
    }
    return with_trained_models(
        Model(args.model_version, args.embedding_size), **versions
    )


def stream(args: Namespace) -> StreamSettings:
    """Build the stream settings from the `STREAM` options."""
    return StreamSettings(args.checkpoint, args.start, args.limit, args.interval)
