"""Tests that streaming alerts match the batch rules despite late data, duplicates, failures and restarts."""

import random

import pytest

from tests.builders import at, table
from tests.compare import assert_same_rows, sorted_rows
from tests.faults import stopped_at
from threadmill.operators import alerts as batch_rules
from threadmill.sources.topics import StreamSettings
from threadmill.streaming import alerts
from threadmill.streaming.runtime import await_queries

RULES = {
    "errors": (alerts.error_rate_rule(), batch_rules.error_rate_alerts),
    "lag": (alerts.lag_rule(), batch_rules.lag_alerts),
    "delays": (alerts.batch_delay_rule(), batch_rules.batch_delay_alerts),
    "silence": (alerts.silence_rule(), batch_rules.silence_alerts),
}


def history():
    """Generate six hours of time-ordered synthetic rows, each with both log and metric sample columns."""
    rng = random.Random(3)
    return [
        {
            "log_id": i,
            "logged_at": at(18 * i),
            "sampled_at": at(18 * i),
            "stage": rng.choice(["extractor", "processor", "inference"]),
            "metric": "consumer_lag",
            "instance_name": rng.choice("ab" if i > 900 else "abc"),
            "model_version": rng.choice(["v1", None]),
            "status": "error" if rng.random() < 0.05 else "ok",
            "records": rng.choice([None, 0, 5, 5]),
            "latency_ms": rng.choice([None, 10, 10, 10, 10, 15, 90]),
            "reading": (
                0 if rng.random() < 0.05 else rng.choice([None, 20_000, 10_001 + i])
            ),
        }
        for i in range(1200)
    ]


@pytest.fixture
def feed(spark, tmp_path, set_conf):
    """Return a function that appends rows as one micro-batch and runs the stream until it catches up."""
    set_conf("spark.sql.shuffle.partitions", "2")

    def run(store, rows):
        table(spark, store.rule.source, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "source")
        )
        await_queries(
            alerts.start_alert_stream(
                spark,
                str(tmp_path / "source"),
                store,
                StreamSettings(str(tmp_path / "at"), limit=1),
            )
        )

    return run


@pytest.mark.parametrize("name", RULES)
def test_late_rows_update_and_retract_alerts(spark, tmp_path, feed, name):
    rule, batch_rule = RULES[name]
    rows = history()
    store = alerts.StreamingAlertStore(spark, str(tmp_path / "state"), rule)
    late_rows = rows[601:1000:2]
    on_time_rows = [row for row in rows[:1100] if row not in late_rows]
    with stopped_at(store.table.journal, "append", after=name in ("lag", "errors")):
        feed(store, on_time_rows)
    feed(store, [*late_rows, *rows[1050:]])

    before, after = (
        batch_rule(table(spark, rule.source, input_rows)).toArrow()
        for input_rows in (on_time_rows, rows)
    )
    assert set(sorted_rows(before)) - set(sorted_rows(after)) and set(
        sorted_rows(before)
    ) & set(sorted_rows(after))
    assert_same_rows(store.read(), after)


def test_log_from_other_service_triggers_silence_alert_without_scanning_old_facts(
    spark, tmp_path, feed
):
    store = alerts.StreamingAlertStore(
        spark, str(tmp_path / "state"), alerts.silence_rule()
    )
    extractor_log = {"stage": "extractor", "instance_name": "a", "records": 1}
    feed(
        store,
        [
            extractor_log | {"logged_at": at(minutes=minute)}
            for minute in range(-120, 1)
        ],
    )
    assert sorted_rows(store.read()) == []

    # Corrupt the oldest hour's facts so that any attempt to read them fails.
    min(tmp_path.glob("state/facts/data/*/*/*.parquet")).write_bytes(b"not parquet")
    feed(store, [{"stage": "inference", "instance_name": "b", "logged_at": at(150)}])
    assert sorted_rows(store.read()) == [("a", at(0), None, 150)]
    feed(store, [extractor_log | {"logged_at": at(130)}])
    assert sorted_rows(store.read()) == [("a", at(0), at(130), 130)]
