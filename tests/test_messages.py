"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import json

from pyspark.sql import functions as F

from tests.builders import (
    NOON,
    at,
    comment,
    comments,
    make_message,
    make_messages_df,
    make_sequential_messages_df,
    make_result_payload,
)
from tests.compare import assert_same_rows, sorted_rows, sorted_values
from threadmill.functions.headers import get_header
from threadmill.jobs import topics as jobs
from threadmill.operators import decoding, encoding


def index_by_message_value(decoded_df, *columns):
    return {
        value: tuple(rest)
        for value, *rest in sorted_rows(decoded_df, "msg_value", *columns)
    }


def test_raw_messages_are_parsed_as_strict_json(spark):
    malformed_payloads = [
        "{oops",
        '{"comment_id": 1, "text": "cut o',
        '[{"comment_id": 1}]',
        '"{\\"comment_id\\": 1}"',
        "null",
        "17",
        "\xa0",
        "{'comment_id': 1}",
        '{"comment_id": 1,}',
        '{"comment_id": 1, "text": NaN}',
        '{"comment_id": 1} trailing',
        '{"comment_id": 1}}',
        '{"comment_id": 1}]',
        '{"comment_id": 1}, {"comment_id": 2}',
        '{"comment_id": 1}, {"_seal": "0"}]',
    ]
    expected = {
        **dict.fromkeys([None, "", " \t\r\n"], (None, None, "empty_payload")),
        **dict.fromkeys(malformed_payloads, (None, None, "malformed")),
        '{"comment_id": "7", "text": "hi"}': (None, "hi", "malformed"),
        '{"comment_id": 7.0, "text": "hi"}': (None, "hi", "malformed"),
        '{"comment_id": 7e0}': (None, None, "malformed"),
        '{"comment_id": 9223372036854775808}': (None, None, "malformed"),
        '{"comment_id": {"a": [7]}, "text": "hi"}': (None, "hi", "malformed"),
        '{"comment_id": 7, "user_id": "u1"}': (7, None, "malformed"),
        '{"Comment_Id": 7, "text": "hi"}': (None, "hi", "missing_comment_id"),
        '{"comment_id": null}': (None, None, "missing_comment_id"),
        "{}": (None, None, "missing_comment_id"),
        ' {"comment_id": -9223372036854775808, "user_id": null}\n': (
            -(2**63),
            None,
            None,
        ),
        '{"comment_id": 7, "text": 42, "client": {"text": "draft"}}': (7, "42", None),
        '{"comment_id": 7, "text": ["\\u00e9", true], "_seal": {}}': (
            7,
            '["é",true]',
            None,
        ),
    }
    decoded_df = decoding.decode_comments(make_sequential_messages_df(spark, expected))
    assert (
        index_by_message_value(decoded_df, "comment_id", "text", "reason") == expected
    )


def test_decodes_very_long_text(spark):
    value = F.concat(
        F.lit('{"comment_id": 1, "text": "'),
        F.repeat("msg_value", 21_000_000),
        F.lit('"}'),
    )
    large_message_df = (
        make_sequential_messages_df(spark, ["x"])
        .repartition(1)
        .withColumn("msg_value", value)
    )
    assert sorted_values(decoding.build_monitor_view(large_message_df), "text_len") == [
        21_000_000
    ]


def test_preserves_metadata_types(spark):
    expected = {
        '{"comment_id": 1, "metadata": {"source": "web", "n": 1}}': (
            {"source": "web", "n": 1},
            "web",
        ),
        '{"comment_id": 1, "metadata": {"source": 7}}': ({"source": 7}, None),
        '{"comment_id": 1, "metadata": "{\\"source\\": \\"web\\"}"}': (
            '{"source": "web"}',
            None,
        ),
        '{"metadata": {"a": {"b": 1, "b": 2}, "source": "ios"}, "comment_id": 1}': (
            {"a": {"b": 2}, "source": "ios"},
            "ios",
        ),
        '{"comment_id": 1, "metadata": null}': (None, None),
    }
    decoded = index_by_message_value(
        decoding.decode_events(make_sequential_messages_df(spark, expected)),
        "comment_id",
        "metadata",
        "metadata_source",
    )
    assert {
        value: (text and json.loads(text), source)
        for value, (_, text, source) in decoded.items()
    } == expected
    assert {comment_id for comment_id, _, _ in decoded.values()} == {1}


def test_task_requires_integer_id_and_string_text(spark):
    expected = {
        '{"comment_id": 1, "text": "", "user_id": "any", "task_type": 3}': (
            "unknown",
            None,
        ),
        '{"comment_id": 1, "text": 10, "task_type": "light"}': ("light", "bad_text"),
        '{"comment_id": 1}': ("unknown", "bad_text"),
        '{"text": "hi"}': ("unknown", "bad_comment_id"),
    }
    assert (
        index_by_message_value(
            decoding.decode_tasks(make_sequential_messages_df(spark, expected)),
            "task_type",
            "reason",
        )
        == expected
    )


def test_decode_results_reports_first_validation_error(spark):
    cases = [
        ({}, None),
        ({"toxicity": 1, "sentiment": 1e-9, "embedding": None}, None),
        ({"embedding": []}, None),
        ({"embedding": [1, -0.5, 1e-30, 10**30]}, None),
        ({"comment_id": "1", "model_version": ""}, "bad_comment_id"),
        ({"model_version": "", "toxicity": 2}, "bad_model_version"),
        ({"model_version": 1}, "bad_model_version"),
        ({"toxicity": 1.01, "processed_at": None}, "bad_score"),
        ({"sentiment": "0.5"}, "bad_score"),
        ({"sentiment": True}, "bad_score"),
        ({"processed_at": "2026-05-20", "embedding": 1}, "bad_processed_at"),
        *(
            ({"embedding": invalid_embedding}, "bad_embedding")
            for invalid_embedding in (
                [0.5, None],
                [None],
                [[0.5]],
                ["0.5"],
                [1, True],
                "[1]",
            )
        ),
    ]
    decoded_df = decoding.decode_results(
        make_sequential_messages_df(
            spark, [make_result_payload(1) | overrides for overrides, _ in cases]
        )
    )
    assert sorted_rows(decoded_df, "msg_offset", "reason") == [
        (offset, reason) for offset, (_, reason) in enumerate(cases)
    ]


def test_upgrades_schema_versions_to_common_schema(spark, new_topic):
    v1_payload = {
        "id": 1,
        "user_id": 5,
        "body": "old",
        "lang": "en",
        "created_ms": int(at(0.5).timestamp() * 1000),
    }
    v2_payload = {
        "comment_id": 2,
        "user_id": "u",
        "text": "new",
        "created_at": "2026-05-20T12:00:00",
    }
    raw_df = make_messages_df(
        spark,
        make_message(
            0, v1_payload, headers=[("schema_version", "2"), ("schema_version", "1")]
        ),
        make_message(1, v2_payload, headers=[("schema_version", None)]),
        make_message(2, v2_payload | {"created_at": "9999-12-31T23:00:00-05:00"}),
        make_message(3, v1_payload),
        make_message(4, v2_payload, headers=[("schema_version", "3")]),
    )
    dead_letter_topic = new_topic()
    assert sorted_rows(jobs.upgrade_messages(raw_df, dead_letter_topic)) == [
        (0, 0, "1", 1, 5, "old", "en", at(0.5)),
        (0, 1, "2", 2, None, "new", None, NOON),
        (0, 2, "2", 2, None, "new", None, None),
    ]
    report_df = encoding.build_dead_letter_report(dead_letter_topic.read(spark))
    assert sorted_rows(report_df, "msg_offset", "reason") == [
        (3, "bad_comment_id"),
        (4, "unknown_version"),
    ]


def test_split_dead_letters_preserves_all_input_messages(spark, new_topic):
    raw_df = make_sequential_messages_df(
        spark, [{"comment_id": 1}, {"comment_id": 1}, None, "{", {}]
    )
    valid_topic = new_topic()
    dead_letter_topic = new_topic()
    jobs.split_dead_letters(raw_df, valid_topic, dead_letter_topic)
    assert sorted_values(valid_topic.read(spark), "msg_offset") == [0, 1]
    assert_same_rows(
        valid_topic.read(spark).union(dead_letter_topic.read(spark)).drop("headers"),
        raw_df.drop("headers"),
    )


def test_redrive_republishes_only_unambiguous_repairs(spark, new_topic):
    event = {
        "comment_id": 1,
        "user_id": 2,
        "text": "hi",
        "language": "en",
        "created_at": "2026-05-20T12:00:00",
        "metadata": [1],
    }
    v1_payload = {
        "id": 1,
        "user_id": 2,
        "body": "hi",
        "lang": "en",
        "created_ms": int(NOON.timestamp() * 1000),
    }
    repairable = [
        json.dumps(json.dumps(event)),
        json.dumps([event]),
        event | {"comment_id": "1", "user_id": "2"},
    ]
    unrepairable = [
        None,
        json.dumps(event)[:-1],
        json.dumps([event] * 2),
        event | {"user_id": "u2"},
        event | {"comment_id": "1.5"},
    ]
    dead_letters = [
        make_message(offset, value)
        for offset, value in enumerate(repairable + unrepairable)
    ]
    dead_letters.append(
        make_message(8, event | {"comment_id": "1"}, headers=[("schema_version", "1")])
    )
    raw_topic = new_topic()
    jobs.redrive(
        make_messages_df(
            spark,
            *dead_letters,
            make_message(
                9, v1_payload, headers=[("schema_version", "1"), ("trace_id", "t")]
            ),
        ),
        raw_topic,
    )

    redriven_df = raw_topic.read(spark).withColumns(
        {"repair": get_header("repair"), "trace_id": get_header("trace_id")}
    )
    redriven_rows = sorted_rows(
        redriven_df, "msg_offset", "msg_value", "repair", "trace_id"
    )
    assert [(json.loads(value), *rest) for _, value, *rest in redriven_rows] == [
        (event, "encoded_twice", None),
        (event, "in_a_list", None),
        (event, "quoted_id", None),
        (event | {"metadata": {}}, "old_schema", "t"),
    ]


def test_repair_does_not_require_user_id(spark, new_topic):
    raw_topic = new_topic()
    jobs.redrive(
        make_sequential_messages_df(
            spark, [{"comment_id": "1"}, {"comment_id": "2", "user_id": None}]
        ),
        raw_topic,
    )
    assert sorted_values(raw_topic.read(spark), "msg_key") == ["1", "2"]


def test_forward_tasks_propagates_only_last_trace_id_header(spark, new_topic):
    header_lists = [
        [("trace_id", "first"), ("attempt", "2"), ("trace_id", "läst")],
        [("trace_id", "first"), ("trace_id", None)],
        [("Trace_Id", "other")],
        [],
        None,
    ]
    raw_df = make_messages_df(
        spark,
        *(
            make_message(offset, {"comment_id": 1, "text": "Hi"}, headers=headers)
            for offset, headers in enumerate(header_lists)
        ),
    )
    tasks_topic = new_topic()
    jobs.forward_tasks(raw_df, tasks_topic)
    tasks_df = tasks_topic.read(spark)
    traces_df = tasks_df.select(
        "msg_offset",
        get_header("trace_id").alias("id"),
        F.size("headers").alias("headers"),
    )
    assert sorted_rows(traces_df) == [
        (0, "läst", 1),
        (1, None, 0),
        (2, None, 0),
        (3, None, 0),
        (4, None, 0),
    ]
    assert set(sorted_rows(tasks_df, "msg_key", "msg_value")) == {
        ("1", '{"comment_id":1,"text":"hi","language":"und","task_type":"light"}')
    }


def test_encodes_metadata_as_nested_json_or_empty_object(spark):
    preserved = [
        '{"a": {"b": [1, 2.50, null]}, "c": "}"}',
        '"web"',
        "true",
        "0.5",
        "[0]",
        '"0"',
    ]
    defaulted = [
        None,
        "",
        "null",
        "false",
        "0",
        "-0.0",
        "0e5",
        '""',
        " [ ] ",
        "{ }",
        "{broken",
        "1, 2",
        '{"a": 1}]',
    ]
    comments_df = comments(
        spark,
        *(
            comment(comment_id, None, metadata=text)
            for comment_id, text in enumerate(preserved + defaulted)
        ),
    )
    published = [
        json.loads(value)
        for _, value in sorted_rows(
            encoding.encode_comments(comments_df), "msg_offset", "msg_value"
        )
    ]
    assert [event.pop("metadata") for event in published] == [
        *map(json.loads, preserved),
        *[{}] * len(defaulted),
    ]
    assert published[0] == {
        "comment_id": 0,
        "user_id": 1,
        "text": "",
        "language": "und",
        "created_at": "2026-05-20T12:00:00",
    }
