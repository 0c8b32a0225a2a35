"""Tests that decoding preserves numeric literals in a message's text and metadata fields verbatim."""

import json

from threadmill.operators.decoding import decode_events

NUMBERS = [
    "0.0001",
    "1e400",
    "-2.50E-3",
    "0." + "1234567890" * 6,
    "12345678901234567890123",
    "7",
]


def decode_values(spark, values):
    messages_df = spark.createDataFrame(
        list(enumerate(values)), "msg_offset long, msg_value string"
    )
    rows = decode_events(messages_df).orderBy("msg_offset").collect()
    assert [row.msg_value for row in rows] == values
    return rows


def test_preserves_numeric_literals(spark):
    rows = decode_values(
        spark,
        [
            f'{{"comment_id": 1, "text": {number} , "metadata": {number}}}'
            for number in NUMBERS
        ],
    )
    assert [(row.text, row.metadata, row.reason) for row in rows] == [
        (number, number, None) for number in NUMBERS
    ]


def test_preserves_nested_numeric_literals_and_strings(spark):
    metadata = f'{{"source":"v1.5,","a\\\\":[{",".join(NUMBERS)}],"b":"\\" 2.50]","c":{{"d":true,"e":1.10}}}}'
    [row] = decode_values(
        spark, [f'{{"comment_id": -1, "text": "1.50, 2e3}}", "metadata": {metadata}}}']
    )
    assert (row.comment_id, row.text, row.metadata, row.metadata_source) == (
        -1,
        "1.50, 2e3}",
        metadata,
        "v1.5,",
    )


def test_misplaced_or_invalid_number_marks_message_malformed(spark):
    fields = [
        '1.5: "x"',
        '"text": 01.5',
        '"text": 1.',
        '"text": 1.5.5',
        '"text": 1.5 2.5',
        '"user_id": 1.0',
    ]
    rows = decode_values(spark, [f'{{"comment_id": 1, {field}}}' for field in fields])
    assert {row.reason for row in rows} == {"malformed"}


def test_decodes_large_message_without_truncation(spark):
    text = 'a "1.5", ' * 50_000
    metadata = "[" + "1,0.10," * 50_000 + "2]"
    [row] = decode_values(
        spark,
        [f'{{"comment_id": 1, "text": {json.dumps(text)}, "metadata": {metadata}}}'],
    )
    assert (row.text, row.metadata) == (text, metadata)
