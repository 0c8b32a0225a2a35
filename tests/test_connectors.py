"""Tests for the topic and JDBC connectors and the shared scratch directory.

JDBC tests use the embedded, in-memory Derby database bundled with Spark. No Kafka broker is
available, so Kafka tests cover only the connector options and column mapping.
"""

import json
import uuid
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    NOON,
    at,
    make_message,
    make_messages_df,
    result,
    results,
    table,
)
from tests.compare import assert_same_rows, sorted_rows, sorted_values
from tests.faults import stopped_at
from threadmill import schemas
from threadmill.jobs.export import export_results
from threadmill.jobs.extraction import publish_new_comments
from threadmill.operators.extraction import filter_after_cursor
from threadmill.sources import topics
from threadmill.sources.cursor import Cursor, CursorStore
from threadmill.sources.database import Database, DatabaseComments, DatabaseServingTable
from threadmill.sources.scratch import get_scratch_dir
from threadmill.streaming import serving
from threadmill.streaming.runtime import start, await_queries


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)


def test_jdbc_reads_in_parallel_and_pushes_down_cursor_filter(spark, database):
    columns = "id BIGINT, user_id INT, text VARCHAR(99), created_at TIMESTAMP, language VARCHAR(16), metadata CLOB"
    database.execute(spark, f"CREATE TABLE comments ({columns}, extra INT)")
    assert DatabaseComments(spark, database).read().isEmpty()

    values_sql = ", ".join(
        f"({key}, 1, 'hi', '2026-0{key}-10 12:00:00', NULL, '{{}}', 0)"
        for key in range(1, 9)
    )
    database.execute(spark, f"INSERT INTO comments VALUES {values_sql}")
    comments_df = DatabaseComments(spark, database).read()
    assert (
        comments_df.schema.simpleString()
        == StructType.fromDDL(schemas.COMMENT_SCHEMA).simpleString()
    )
    assert comments_df.rdd.getNumPartitions() == 2
    pending_df = filter_after_cursor(comments_df, Cursor(NOON, 0))
    assert sorted_values(pending_df, "id") == [6, 7, 8]
    assert (
        "*GreaterThanOrEqual(CREATED_AT"
        in pending_df._jdf.queryExecution().executedPlan().toString()
    )


def test_jdbc_paginates_in_database_and_partitions_increment_evenly(
    spark, database, new_topic, tmp_path
):
    columns = "id BIGINT, user_id INT, text VARCHAR(9), created_at TIMESTAMP, language VARCHAR(9), metadata VARCHAR(9)"
    values_sql = ", ".join(
        f"({key}, 1, 'hi', '2026-05-10 12:00:00.{key // 7:06}', 'en', '{{}}')"
        for key in range(1, 101)
    )
    database.execute(
        spark,
        f"CREATE TABLE comments ({columns})",
        f"INSERT INTO comments VALUES {values_sql}",
    )
    source = DatabaseComments(spark, database)
    assert "ORDER BY created_at, id FETCH FIRST 40 ROWS ONLY" in source.page_query(
        Cursor(), 40
    )
    pages = list(source.pages(Cursor(), 40))
    assert [(end.id, count) for end, count in pages] == [(40, 40), (80, 40), (100, 20)]
    partition_sizes = (
        source.between(pages[1][0], pages[2][0]).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 20 and max(partition_sizes) <= 11

    raw_topic = new_topic()
    cursor_store = CursorStore(spark, str(tmp_path / "cursor"))
    assert [
        publish_new_comments(source, raw_topic, cursor_store, page_size)
        for page_size in (50, None)
    ] == [100, 0]
    assert sorted_values(raw_topic.read(spark), "msg_offset") == list(range(1, 101))


def test_append_only_table_serves_latest_result_per_key(spark, database):
    columns = "comment_id BIGINT, model_version VARCHAR(9), sentiment DOUBLE, toxicity DOUBLE, embedding VARCHAR(99)"
    database.execute(
        spark,
        f"CREATE TABLE log ({columns}, processed_at TIMESTAMP, msg_partition INT, msg_offset INT)",
    )
    log = serving.DatabaseResultLog(spark, database, "log")
    latest_rows = [result(1, embedding=[0.5]), result(2)]
    for batch in (latest_rows, [result(1, 0.9, at(-1)), *latest_rows]):
        log.append(
            results(spark, *batch).selectExpr(
                "*", "0 AS msg_partition", "0 AS msg_offset"
            )
        )
    assert_same_rows(
        serving.get_latest_results(log).drop(*schemas.POSITION_COLUMNS),
        results(spark, *latest_rows),
    )


def test_jdbc_export_is_idempotent_across_retries(spark, database, monkeypatch):
    target = DatabaseServingTable(spark, database, text_type="VARCHAR(4000)")
    export_results(results(spark, result(1, 0.1), result(2, 0.2, at(5))), target)
    newer_result = result(1, 0.3, at(0.000001), embedding=[0.1, -1e-9, 3.0])
    updates_df = results(spark, newer_result, result(2, 0.4), result(3, embedding=[]))

    with stopped_at(Database, "append", after=True):
        export_results(updates_df, target)
    assert sorted_rows(target.read(), "comment_id", "toxicity") == [(1, 0.1), (2, 0.2)]

    # Simulate task retries by inserting every row twice.
    original_append = Database.append
    monkeypatch.setattr(
        Database,
        "append",
        lambda self, df, name: original_append(self, df.union(df), name),
    )
    assert [export_results(updates_df, target) for _ in range(2)] == [3, 3]
    assert_same_rows(
        target.read(),
        results(spark, newer_result, result(2, 0.2, at(5)), result(3, embedding=[])),
    )


def test_parses_topic_locations_and_rejects_invalid_settings():
    assert topics.open_topic("kafka://a:9092,b:9092/comments.raw") == topics.KafkaTopic(
        "a:9092,b:9092", "comments.raw"
    )
    assert topics.open_topic("hdfs://name-node/raw") == topics.FolderTopic(
        "hdfs://name-node/raw"
    )
    with pytest.raises(ValueError, match="kafka://<servers>/<topic>"):
        topics.open_topic("kafka://a:9092")
    with pytest.raises(ValueError, match="earliest"):
        topics.StreamSettings("checkpoint", start="yesterday")


def test_kafka_options():
    topic = topics.KafkaTopic("a:9092", "raw", {"kafka.compression.type": "lz4"})
    assert (
        topic.source_options().items()
        >= {"subscribe": "raw", "includeHeaders": "true"}.items()
    )
    producer_options = {
        "topic": "raw",
        "kafka.acks": "all",
        "kafka.compression.type": "lz4",
    }
    assert topic.sink_options().items() >= producer_options.items()
    offsets = topic.range_options({0: 5, 1: 2**40}, None)
    assert json.loads(offsets["startingOffsets"]) == {"raw": {"0": 5, "1": 2**40}}
    assert offsets["endingOffsets"] == "latest"


def test_kafka_records_round_trip_through_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
        f"headers array<{schemas.HEADER_SCHEMA}>"
    )
    headers = [{"key": "trace_id", "value": b"t"}]
    messages_df = topics.from_kafka_records(
        table(spark, schema, [(b"1", "é".encode(), 3, 9, NOON, headers)])
    )
    assert (
        messages_df.schema.simpleString()
        == StructType.fromDDL(schemas.MESSAGE_SCHEMA).simpleString()
    )
    assert sorted_rows(messages_df) == [(3, 9, NOON, "1", "é", headers)]
    assert sorted_rows(
        topics.to_kafka_records(messages_df), "key", "value", "headers"
    ) == [("1", "é", headers)]


def test_folder_topic_rejects_mixed_batch_and_streaming_writes(
    spark, new_topic, tmp_path
):
    batch_topic = new_topic()
    stream_topic = new_topic()
    settings = topics.StreamSettings(str(tmp_path / "checkpoint"))
    batch_topic.write(make_messages_df(spark, make_message(0)))
    await_queries(
        start(
            settings,
            copy=stream_topic.stream_writer(batch_topic.read_stream(spark, settings)),
        )
    )
    with pytest.raises(ValueError, match="a stream writes"):
        stream_topic.write(make_messages_df(spark, make_message(1)))
    with pytest.raises(ValueError, match="a batch job writes"):
        batch_topic.stream_writer(stream_topic.read_stream(spark, settings))


def test_readers_skip_uncommitted_stream_output(spark, new_topic, tmp_path):
    def copy_topic(source, checkpoint):
        settings = topics.StreamSettings(str(tmp_path / checkpoint))
        target = new_topic()
        await_queries(
            start(
                settings, copy=target.stream_writer(source.read_stream(spark, settings))
            )
        )
        return target

    source_topic = new_topic()
    source_topic.write(make_messages_df(spark, make_message(0)))
    stream_topic = copy_topic(source_topic, "first")
    # Simulate an orphan file left by a task in a failed micro-batch.
    pq.write_table(
        make_messages_df(spark, make_message(1)).toArrow(),
        f"{stream_topic.path}/part-left-over.parquet",
    )
    assert sorted_values(stream_topic.read(spark), "msg_offset") == [0]
    assert sorted_values(
        copy_topic(stream_topic, "second").read(spark), "msg_offset"
    ) == [0]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
