"""Tests for inference batching."""

import random

from tests.builders import NOON, at, make_message, make_messages_df
from tests.compare import sorted_rows
from threadmill.operators.batching import batch_by_idle_gap, pack_batches
from threadmill.operators.decoding import filter_valid, decode_tasks


def test_batches_fill_in_arrival_order(spark):
    def make_task(comment_id, seconds, partition=0, task_type="light"):
        return make_message(
            comment_id,
            {"comment_id": comment_id, "text": "é🙂", "task_type": task_type},
            at(seconds),
            partition,
        )

    messages_df = make_messages_df(
        spark,
        make_task(1, 9.999),
        make_task(2, 0, partition=1),
        make_task(3, 0),
        make_task(4, 10),
        make_task(5, 0, task_type=None),
    )
    batches_df = pack_batches(filter_valid(decode_tasks(messages_df)), size=2)
    assert sorted_rows(
        batches_df.withColumn("batch_items", batches_df["batch_items.comment_id"])
    ) == [
        ("light", NOON, 1, [3, 2], 4),
        ("light", NOON, 2, [1], 2),
        ("light", at(10), 1, [4], 2),
        ("unknown", NOON, 1, [5], 2),
    ]


def test_idle_gap_batches_match_sequential_consumer(spark):
    rng, messages, batches = random.Random(4), [], []
    for partition in range(2):
        offset, time_ms = 0, 0
        for i in range(500):
            gap_ms = rng.choices([0, -30, 15, 200, 201], weights=[10, 5, 20, 3, 2])[0]
            offset = offset + rng.choice([1, 2, 30_000])
            time_ms = time_ms + gap_ms
            messages.append(
                make_message(offset, time=at(milliseconds=time_ms), partition=partition)
            )
            if i == 0 or gap_ms > 200 or len(batches[-1][1]) == 8:
                batches.append((partition, {}))
            batches[-1][1][offset] = time_ms

    assert sorted_rows(
        batch_by_idle_gap(make_messages_df(spark, *messages), size=8)
    ) == [
        (
            partition,
            min(times),
            max(times),
            len(times),
            max(times.values()) - min(times.values()),
        )
        for partition, times in batches
    ]
