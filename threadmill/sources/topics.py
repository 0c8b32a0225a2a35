"""Message topics backed by Kafka or a Parquet directory. Both use `schemas.MESSAGE_SCHEMA`."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threadmill import schemas
from threadmill.sources.files import Folder, CommitLog
from threadmill.sources.tables import stream_files

Offsets = Mapping[int, int]

OFFSETS_PER_TRIGGER = 500_000

# Producer settings: acks from all in-sync replicas, idempotent retries and large, compressed batches.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "zstd",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "512000",
}


@dataclass(frozen=True)
class StreamSettings:
    """Source, checkpoint and trigger settings for a streaming job.

    `start` is the first run's starting position, `earliest` or `latest`; later runs resume from
    `checkpoint`. `limit` is the maximum offsets (Kafka) or files (directory) per trigger. With a trigger
    `interval` such as `10 seconds` the job runs indefinitely; without one it stops once it has caught up.
    """

    checkpoint: str
    start: str = "earliest"
    limit: int | None = None
    interval: str | None = None

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(f"start is 'earliest' or 'latest', not {self.start!r}")


class Topic(Protocol):
    """A message source and sink."""

    def read(
        self,
        spark: SparkSession,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        """Read messages between the per-partition offsets `start` (inclusive) and `end` (exclusive)."""

    def read_stream(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        """Read messages as a streaming DataFrame."""

    def write(self, messages_df: DataFrame) -> None:
        """Append messages. Retrying a failed job may produce duplicates."""

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Streaming writes are exactly-once, but the stream must be the only writer.

    There is no broker to assign offsets, so each message keeps the partition and offset of its source record.
    """

    path: str

    def read(
        self,
        spark: SparkSession,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        """Read an offset range. Partitions missing from `start` are skipped; those missing from `end` have no upper bound."""
        existing_paths = [self.path] if Folder(spark, self.path).exists() else []
        messages_df = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(*existing_paths)
        if start is not None:
            messages_df = messages_df.filter(
                F.col("msg_offset") >= _lookup_partition_offset(start)
            )
        if end is not None:
            messages_df = messages_df.filter(
                F.coalesce(
                    F.col("msg_offset") < _lookup_partition_offset(end), F.lit(True)
                )
            )
        return messages_df

    def read_stream(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        return read_folder_stream(spark, self.path, schemas.MESSAGE_SCHEMA, settings)

    def write(self, messages_df: DataFrame) -> None:
        if Folder(messages_df.sparkSession, self.path).exists("_spark_metadata"):
            raise ValueError(
                f"a stream writes to {self.path}, so its readers would never see these messages"
            )
        messages_df.select(*schemas.MESSAGE_COLUMNS).write.mode("append").parquet(
            self.path
        )

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        if Folder(messages_df.sparkSession, self.path).exists("_SUCCESS"):
            raise ValueError(
                f"a batch job writes to {self.path}, and a stream would hide its messages"
            )
        return (
            messages_df.select(*schemas.MESSAGE_COLUMNS)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's `spark-sql-kafka-0-10` package."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        """Return the Kafka connector's read options."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
        }
        return {**defaults, **self.options}

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka connector's write options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **KAFKA_PRODUCER_OPTIONS,
            **self.options,
        }

    def range_options(
        self, start: Offsets | None, end: Offsets | None
    ) -> dict[str, str]:
        """Return the Kafka connector's options for an offset range. Explicit offsets must cover every partition."""
        return {
            "startingOffsets": (
                "earliest" if start is None else json.dumps({self.name: dict(start)})
            ),
            "endingOffsets": (
                "latest" if end is None else json.dumps({self.name: dict(end)})
            ),
        }

    def read(
        self,
        spark: SparkSession,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.range_options(start, end))
        return from_kafka_records(reader.options(**self.source_options()).load())

    def read_stream(self, spark: SparkSession, settings: StreamSettings) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            startingOffsets=settings.start,
            maxOffsetsPerTrigger=settings.limit or OFFSETS_PER_TRIGGER,
        )
        return from_kafka_records(reader.options(**self.source_options()).load())

    def write(self, messages_df: DataFrame) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages_df)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )


def open_topic(location: str) -> Topic:
    """Return a `KafkaTopic` for a `kafka://<servers>/<name>` URI, or a `FolderTopic` for any other location."""
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not (servers and name):
        raise ValueError(f"expected kafka://<servers>/<topic>, not {location!r}")
    return KafkaTopic(servers, name)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the message schema."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        "headers",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink columns. Kafka partitions them by key and assigns new offsets."""
    return messages_df.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "headers"
    )


def read_folder_stream(
    spark: SparkSession, path: str, schema: str, settings: StreamSettings
) -> DataFrame:
    """Stream a Parquet directory. Starting at `latest` permanently skips the files present when the first run starts."""
    stream_df = stream_files(spark, path, schema, settings.limit)
    if settings.start == "earliest":
        return stream_df
    mtime = F.unix_micros("_metadata.file_modification_time")
    commit_log = CommitLog(spark, f"{settings.checkpoint}/skipped")
    version, cutoffs = commit_log.latest()
    if path not in (cutoffs or {}):
        max_mtime = (
            spark.read.schema(schema).parquet(path).select(F.max(mtime)).first()[0]
        )
        cutoffs = {**(cutoffs or {}), path: max_mtime or 0}
        commit_log.append(cutoffs, after=version)
    return stream_df.filter(mtime > cutoffs[path])


def _lookup_partition_offset(offsets: Offsets) -> Column:
    offset_map = F.from_json(F.lit(json.dumps(dict(offsets))), "map<string, bigint>")
    return F.try_element_at(offset_map, F.col("msg_partition").cast("string"))
