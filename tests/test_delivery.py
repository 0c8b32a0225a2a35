"""Tests for topic delivery audits. The malformed messages are synthetic."""

import random
from datetime import timedelta

from tests.builders import (
    NOON,
    at,
    comment,
    comments,
    make_message,
    make_messages_df,
    table,
)
from tests.compare import sorted_rows
from threadmill.operators import delivery


def test_lateness_is_measured_against_all_lower_offsets(spark):
    messages_df = make_messages_df(
        spark,
        make_message(10, "é", at(5)),
        make_message(12, None, at(5)),
        make_message(1_000_010, "ab", at(2.5)),
        make_message(3, "", partition=1),
    )
    assert sorted_rows(delivery.compute_partition_health(messages_df)) == [
        (0, 3, 4, 1.5, 999_998, 1, 2500),
        (1, 1, 0, 0.5, 0, 0, 0),
    ]


def test_redeliveries_are_counted_by_redelivery_hour(spark):
    first = {"comment_id": 1}
    second = {"comment_id": 2}
    deliveries = [
        (first, 7200),
        (first, 0),
        (first, 0),
        (second, 3600),
        ("{", 0),
        ("{", 1),
    ]
    messages_df = make_messages_df(
        spark,
        *(
            make_message(offset, value, at(seconds))
            for offset, (value, seconds) in enumerate(deliveries)
        ),
    )
    assert sorted_rows(delivery.build_redelivery_report(messages_df)) == [
        (NOON, 2, 1, 0.5, 0),
        (at(3600), 1, 0, 0.0, None),
        (at(7200), 1, 1, 1.0, 7_200_000),
    ]


def test_reconcile_reports_mismatched_missing_and_unknown_comments(spark):
    source_df = comments(
        spark,
        comment(1, None),
        comment(2, "new", at(-1)),
        comment(3),
        comment(4, created_at=at(-1)),
    )
    messages_df = make_messages_df(
        spark,
        make_message(0, {"comment_id": 1, "text": ""}),
        make_message(9, {"comment_id": 2, "text": "new"}),
        make_message(1, {"comment_id": 2, "text": "old"}, partition=1),
        make_message(2, {"comment_id": 3, "user_id": "invalid", "text": "some text"}),
        make_message(3, {"comment_id": 5}),
    )
    assert sorted_rows(delivery.reconcile(source_df, messages_df, NOON)) == [
        (2, "differs", 2),
        (3, "missing", 0),
        (5, "unknown", 1),
    ]


def test_latency_is_measured_from_first_message_to_first_result(spark):
    def make_traced_df(*events):
        return make_messages_df(
            spark,
            *(
                make_message(offset, time=at(seconds), headers=[("trace_id", trace_id)])
                for offset, (trace_id, seconds) in enumerate(events)
            ),
        )

    raw_df = make_traced_df(("a", 0), ("a", 4000), ("b", 1), ("lost", 3600), (None, 0))
    results_df = make_traced_df(("a", 3), ("a", 9), ("b", 0), ("stray", 0), (None, 0))
    assert sorted_rows(delivery.compute_trace_latency(raw_df, results_df)) == [
        (NOON, 2, 2, 1000.0, 2800.0, 3000.0),
        (at(3600), 1, 0, None, None, None),
    ]


def test_offsets_for_time_ignore_subsequent_out_of_order_timestamps(spark):
    messages_df = make_messages_df(
        spark,
        make_message(1, time=at(-1)),
        make_message(2),
        make_message(3, time=at(-1)),
        make_message(1, time=at(-1), partition=1),
    )
    assert delivery.get_offsets_for_time(messages_df, NOON) == {0: 2}


def test_time_bucketed_join_matches_brute_force(spark):
    rng = random.Random(7)

    def generate_events(count):
        return [
            (
                rng.choice("ab"),
                at(minutes=rng.randrange(600), microseconds=rng.choice([-1, 0, 1])),
            )
            for _ in range(count)
        ]

    requests = generate_events(800)
    responses = generate_events(60)
    match_window = (timedelta(minutes=-1), timedelta(minutes=10))
    matched = {
        (trace_id, request_time)
        for trace_id, request_time in requests
        if any(
            trace_id == response_trace_id
            and match_window[0] <= response_time - request_time <= match_window[1]
            for response_trace_id, response_time in responses
        )
    }
    input_dfs = [
        table(spark, "trace_id string, msg_time timestamp", rows)
        for rows in (requests, responses)
    ]
    assert sorted_rows(delivery.find_answered_requests(*input_dfs)) == sorted(
        row for row in requests if row in matched
    )
    assert sorted_rows(delivery.find_unanswered_requests(*input_dfs)) == sorted(
        row for row in requests if row not in matched
    )
