"""Builders for test rows and DataFrames. All texts and messages here and in the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill import schemas

NOON = datetime(2026, 5, 20, 12, tzinfo=UTC)


def at(seconds=0, **more):
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(seconds=seconds, **more)


def table(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def comment(comment_id, text="some text", created_at=NOON, user_id=1, **more):
    return {
        "id": comment_id,
        "user_id": user_id,
        "text": text,
        "created_at": created_at,
        **more,
    }


def comments(spark, *rows):
    return table(spark, schemas.COMMENT_SCHEMA, rows)


def change(lsn, comment_id, op, text="some text", committed_at=NOON, **comment_fields):
    after_row = None if op == "d" else comment(comment_id, text, **comment_fields)
    return {
        "lsn": lsn,
        "comment_id": comment_id,
        "op": op,
        "committed_at": committed_at,
        "after_row": after_row,
    }


def changes(spark, *rows):
    return table(spark, schemas.CHANGE_SCHEMA, rows)


def make_message(offset, value=None, time=NOON, partition=0, headers=None):
    """Build a message row. A dict `value` is serialized as JSON, and `headers` are (key, value) string pairs."""
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": time,
        "msg_value": json.dumps(value) if isinstance(value, dict) else value,
        "headers": headers
        and [{"key": key, "value": text and text.encode()} for key, text in headers],
    }


def make_messages_df(spark, *rows):
    return table(spark, schemas.MESSAGE_SCHEMA, rows)


def make_sequential_messages_df(spark, values):
    """Create a DataFrame with one message per value and sequential offsets starting at 0."""
    return make_messages_df(
        spark, *(make_message(offset, value) for offset, value in enumerate(values))
    )


def result(comment_id, toxicity=0.0, processed_at=NOON, model_version="v1", **more):
    fields = {
        "comment_id": comment_id,
        "model_version": model_version,
        "sentiment": 0.0,
        "toxicity": toxicity,
    }
    return {**fields, "processed_at": processed_at, **more}


def results(spark, *rows):
    return table(spark, schemas.RESULT_SCHEMA, rows)


def make_result_payload(*args, **kwargs):
    """Build the payload of a result message."""
    fields = result(*args, **kwargs)
    return {**fields, "processed_at": fields["processed_at"].isoformat()}
