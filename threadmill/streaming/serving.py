"""Stream results to an append-only analytics database, such as a column store.

Every valid result is appended with its message's partition and offset, and readers select the latest row per key.
This makes duplicate or partial appends harmless without requiring updates, deletes or transactions.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill import schemas
from threadmill.jobs.storage import RESULT_ORDER
from threadmill.operators.decoding import filter_valid, decode_results
from threadmill.operators.encoding import encode_dead_letters
from threadmill.operators.relational import latest
from threadmill.schemas import POSITION_COLUMNS, RESULT_COLUMNS, RESULT_KEY
from threadmill.sources.database import Database
from threadmill.sources.files import Folder
from threadmill.sources.topics import StreamSettings, Topic
from threadmill.streaming.runtime import for_each_batch, start

_COLUMNS = (*POSITION_COLUMNS, *RESULT_COLUMNS)


class ResultLog(Protocol):
    """An append-only table of results with each message's partition and offset."""

    spark: SparkSession

    def append(self, results_df: DataFrame) -> None:
        """Append rows with at-least-once semantics."""

    def read(self) -> DataFrame:
        """Return all rows, including duplicates."""


@dataclass(frozen=True)
class FolderResultLog:
    """A result log stored as plain Parquet files."""

    spark: SparkSession
    path: str

    def append(self, results_df: DataFrame) -> None:
        results_df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        existing_paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return self.spark.read.schema(
            f"msg_partition bigint, msg_offset bigint, {schemas.RESULT_SCHEMA}"
        ).parquet(*existing_paths)


@dataclass(frozen=True)
class DatabaseResultLog:
    """A result log in an existing database table with matching columns. Embeddings are stored as JSON text."""

    spark: SparkSession
    database: Database
    name: str

    def append(self, results_df: DataFrame) -> None:
        embedding_json = F.coalesce(F.to_json("embedding"), F.lit("null"))
        self.database.append(
            results_df.withColumn("embedding", embedding_json), self.name
        )

    def read(self) -> DataFrame:
        results_df = self.database.read(
            self.spark, self.name, split_by="comment_id"
        ).select(*_COLUMNS)
        return results_df.withColumn(
            "embedding", F.from_json("embedding", "array<float>")
        )


def append_results(
    results_topic: Topic,
    result_log: ResultLog,
    dead_letter_topic: Topic,
    settings: StreamSettings,
) -> list[StreamingQuery]:
    """Append valid result messages to the log without a shuffle, and dead-letter invalid ones."""
    decoded_df = decode_results(results_topic.read_stream(result_log.spark, settings))
    return start(
        settings,
        log=for_each_batch(
            filter_valid(decoded_df).select(*_COLUMNS),
            settings,
            lambda batch_df, _: result_log.append(batch_df),
        ),
        dead_letters=dead_letter_topic.stream_writer(encode_dead_letters(decoded_df)),
    )


def get_latest_results(result_log: ResultLog) -> DataFrame:
    """Return the latest result per comment and model version for dashboards, breaking ties by last message."""
    return latest(result_log.read(), RESULT_KEY, RESULT_ORDER)


def history(result_log: ResultLog) -> DataFrame:
    """Return all results deduplicated by partition and offset, with `is_current` flagging the latest per key."""
    results_df = result_log.read()
    sort_key = F.struct(*RESULT_ORDER)
    latest_df = results_df.groupBy(*RESULT_KEY).agg(F.max(sort_key).alias("winner"))
    joined_df = results_df.dropDuplicates(list(POSITION_COLUMNS)).join(
        latest_df, list(RESULT_KEY)
    )
    return joined_df.select(
        *_COLUMNS, (sort_key == F.col("winner")).alias("is_current")
    )
