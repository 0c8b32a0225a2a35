"""Tests for streaming jobs across micro-batches, restarts and replays. Runs within a test share one checkpoint.

The toxic comments and malformed messages are synthetic test data.
"""

import json
import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    NOON,
    at,
    change,
    changes,
    comment,
    comments,
    make_message,
    make_messages_df,
    make_result_payload,
)
from tests.compare import read_data_files, sorted_rows, sorted_values
from tests.faults import stopped_at
from threadmill import layouts
from threadmill.functions.headers import get_header
from threadmill.operators.decoding import decode_results
from threadmill.operators.encoding import build_dead_letter_report
from threadmill.operators.scoring import Model
from threadmill.sources.files import ConcurrentWriteError
from threadmill.sources.topics import StreamSettings
from threadmill.streaming import bursts, figures, lake, overdue, relay, replica, serving
from threadmill.streaming.runtime import for_each_batch, start, await_queries


@pytest.fixture
def settings(tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")
    return StreamSettings(str(tmp_path / "checkpoint"), limit=1)


@pytest.fixture
def send(spark):
    """Return a function that writes messages to a topic as one file, which jobs read as one micro-batch."""
    return lambda topic, *rows: topic.write(make_messages_df(spark, *rows).coalesce(1))


def append_stream_input(df, input_dir):
    df.coalesce(1).write.mode("append").parquet(str(input_dir))


def make_comment_payload(comment_id, text, **extra_fields):
    return {"comment_id": comment_id, "text": text, **extra_fields}


def read_dead_letter_reasons(spark, dead_letters):
    return sorted_rows(
        build_dead_letter_report(dead_letters.read(spark)), "msg_offset", "reason"
    )


def test_clean_and_route_resumes_without_loss_or_duplicates(
    spark, new_topic, settings, send
):
    raw = new_topic()
    cleaned = new_topic()
    tasks = new_topic()
    send(
        raw,
        make_message(0, make_comment_payload(1, " Hi ", language="", created_at="n/a")),
        make_message(1, make_comment_payload(2, " ")),
        make_message(2, "{"),
    )
    send(raw, make_message(3, make_comment_payload("3", "x" * 32)))
    await_queries(relay.clean_and_route(spark, raw, cleaned, tasks, settings))
    send(raw, make_message(4, make_comment_payload(4, 404)))
    for _ in range(2):
        await_queries(relay.clean_and_route(spark, raw, cleaned, tasks, settings))

    expected = [
        (
            "1",
            {"comment_id": 1, "text": "hi", "language": "", "created_at": "n/a"},
            "light",
        ),
        (None, {"text": "x" * 32, "language": "und"}, "standard"),
        ("4", {"comment_id": 4, "text": "404", "language": "und"}, "light"),
    ]

    def read_messages(topic):
        return [
            (key, json.loads(value))
            for _, key, value in sorted_rows(
                topic.read(spark), "msg_offset", "msg_key", "msg_value"
            )
        ]

    assert read_messages(cleaned) == [(key, value) for key, value, _ in expected]
    assert read_messages(tasks) == [
        (key, value | {"task_type": route}) for key, value, route in expected
    ]


def test_failed_query_stops_all_queries_in_job(spark, new_topic, settings, send):
    raw = new_topic()
    send(raw, make_message(0))
    stream_df = raw.read_stream(spark, settings)
    failing_df = stream_df.withColumn(
        "msg_key", F.raise_error(F.lit("broken output")).cast("string")
    )
    interval_settings = replace(settings, interval="1 second")
    queries = start(
        interval_settings,
        healthy=new_topic().stream_writer(stream_df),
        broken=new_topic().stream_writer(failing_df),
    )
    with pytest.raises(StreamingQueryException, match="broken output"):
        await_queries(queries)
    assert not any(query.isActive for query in queries)


def test_batch_is_retried_after_concurrent_commit(spark, new_topic, settings, send):
    raw, attempts = new_topic(), []

    def process_batch(batch_df, batch_marker):
        attempts.append((batch_marker.batch_id, batch_df.count()))
        if len(attempts) == 1:
            raise ConcurrentWriteError

    send(raw, make_message(0))
    await_queries(
        start(
            settings,
            output=for_each_batch(
                raw.read_stream(spark, settings), settings, process_batch
            ),
        )
    )
    assert attempts == [(0, 1), (0, 1)]


def test_starting_at_latest_skips_only_initial_backlog(
    spark, new_topic, settings, send, tmp_path
):
    topic = new_topic()
    report_dir = str(tmp_path / "report")
    for offset in range(3):
        send(topic, make_message(offset, make_comment_payload(offset, "é🙂")))
        await_queries(
            relay.monitor(spark, topic, replace(settings, start="latest"), report_dir)
        )
    assert sorted_rows(spark.read.parquet(report_dir)) == [
        (0, 1, 1, "und", 2),
        (0, 2, 2, "und", 2),
    ]


def test_console_monitor_resumes_from_checkpoint(spark, new_topic, settings, send):
    topic = new_topic()
    for offset in range(2):
        send(topic, make_message(offset, make_comment_payload(offset, "hi")))
        queries = relay.monitor(spark, topic, settings)
        await_queries(queries)
        assert [progress["numInputRows"] for progress in queries[0].recentProgress] == [
            1
        ]


def test_scorer_dead_letters_invalid_tasks_and_continues(
    spark, new_topic, settings, send
):
    tasks = new_topic()
    results = new_topic()
    dead_letters = new_topic()
    for offset in (0, 2):
        send(
            tasks,
            make_message(
                offset, make_comment_payload(1, "GOOD "), headers=[("trace_id", "t")]
            ),
            make_message(offset + 1, make_comment_payload(2, None)),
        )
        await_queries(
            relay.score_tasks(
                spark,
                tasks,
                results,
                dead_letters,
                settings,
                Model("v7", embedding_size=4),
            )
        )

    output_df = decode_results(results.read(spark)).withColumn(
        "trace_id", get_header("trace_id")
    )
    expected = (
        "1",
        "t",
        "v7",
        1 / 3,
        pytest.approx(brute_force.byte_embedding("GOOD ", 4)),
        None,
    )
    columns = (
        "msg_key",
        "trace_id",
        "model_version",
        "sentiment",
        "embedding",
        "reason",
    )
    assert sorted_rows(output_df, *columns) == [expected] * 2
    assert read_dead_letter_reasons(spark, dead_letters) == [
        (1, "bad_text"),
        (3, "bad_text"),
    ]


def test_changes_are_published_as_messages_and_tombstones(
    spark, new_topic, settings, tmp_path
):
    raw = new_topic()
    dead_letters = new_topic()
    cdc_dir = tmp_path / "log"
    for batch in (
        [change(2, 1, "d"), change(3, 1, "t")],
        [change(1, 1, "c", None, metadata='{"n": 1}')],
    ):
        append_stream_input(changes(spark, *batch), cdc_dir)
        await_queries(
            relay.publish_changes(spark, str(cdc_dir), raw, dead_letters, settings)
        )

    inserted, deleted = sorted_rows(
        raw.read(spark).select(get_header("lsn").alias("lsn"), "msg_key", "msg_value")
    )
    assert deleted == ("2", "1", None)
    assert json.loads(inserted[2]) == make_comment_payload(
        1,
        "",
        user_id=1,
        language="und",
        created_at="2026-05-20T12:00:00",
        metadata={"n": 1},
    )
    assert read_dead_letter_reasons(spark, dead_letters) == [(3, "unknown_op")]


@pytest.mark.parametrize("horizon", [None, timedelta(hours=1)])
def test_deduplication_state_persists_across_restart(
    spark, new_topic, settings, send, horizon
):
    raw, deduplicated = new_topic(), new_topic()
    send(
        raw,
        make_message(0, make_comment_payload(1, "a")),
        make_message(1, make_comment_payload(1, "a"), partition=1),
        make_message(2, "{"),
    )
    await_queries(relay.deduplicate(spark, raw, deduplicated, settings, horizon))
    send(
        raw,
        make_message(3, make_comment_payload(1, "a"), at(days=400)),
        make_message(4, make_comment_payload(1, "b"), at(days=-400)),
    )
    await_queries(relay.deduplicate(spark, raw, deduplicated, settings, horizon))
    assert [
        json.loads(value)["text"]
        for value in sorted_values(deduplicated.read(spark), "msg_value")
    ] == ["a", "b"]


def test_upsert_across_date_partitions_removes_stale_row(
    spark, new_topic, new_table, settings, send
):
    results = new_topic()
    dead_letters = new_topic()
    table = new_table(layouts.RESULT_LAKE)

    def run_job():
        await_queries(
            lake.store_results(
                results,
                lambda: comments(spark, comment(1, language=" EN")),
                table,
                dead_letters,
                settings,
            )
        )

    send(
        results,
        make_message(0, make_result_payload(1, 0.1)),
        make_message(5, make_result_payload(2, 0.2)),
        make_message(2, "[]"),
    )
    run_job()
    send(
        results,
        make_message(3, make_result_payload(1, 0.3, at(days=1))),
        make_message(4, make_result_payload(2, 0.4)),
    )
    with stopped_at(table.journal, "append", after=True):
        run_job()
    version = table.snapshot().version
    run_job()
    assert table.snapshot().version == version
    assert sorted_rows(table.read(), "comment_id", "toxicity", "dt", "language") == [
        (1, 0.3, date(2026, 5, 21), " en"),
        (2, 0.2, date(2026, 5, 20), "und"),
    ]
    assert read_dead_letter_reasons(spark, dead_letters) == [(2, "malformed")]


def test_lake_keeps_latest_message_with_nonblank_text(
    spark, new_topic, new_table, settings, send
):
    raw = new_topic()
    dead_letters = new_topic()
    table = new_table(layouts.RESULT_LAKE)
    send(
        raw,
        make_message(5, make_comment_payload(1, "good", language="")),
        make_message(1, make_comment_payload(2, "hate", language="de")),
        make_message(2, {}),
    )
    with stopped_at(table.journal, "append", after=True):
        await_queries(lake.score_into_lake(raw, table, dead_letters, settings))
    send(
        raw,
        make_message(4, make_comment_payload(1, "older")),
        make_message(6, make_comment_payload(1, " ")),
        make_message(0, make_comment_payload(2, "Love", language="FR"), partition=1),
    )
    await_queries(lake.score_into_lake(raw, table, dead_letters, settings))
    assert sorted_rows(
        table.read(), "comment_id", "language", "sentiment", "toxicity", "embedding"
    ) == [
        (1, "und", 1 / 3, 0, pytest.approx(brute_force.byte_embedding("good"))),
        (2, "fr", 1 / 3, 0, pytest.approx(brute_force.byte_embedding("love"))),
    ]
    assert read_dead_letter_reasons(spark, dead_letters) == [(2, "missing_comment_id")]


@pytest.mark.parametrize("fold_every", [1, 100])
def test_stale_changes_do_not_overwrite_newer_or_restore_deleted_rows(
    spark, new_table, settings, tmp_path, fold_every
):
    snapshot_df = comments(spark, *(comment(key, "first") for key in (1, 2, 3, 4)))
    cdc_dir = tmp_path / "log"
    target = replica.Replica(new_table(layouts.REPLICA), fold_every)
    target.bootstrap(snapshot_df)
    append_stream_input(
        changes(
            spark,
            change(5, 1, "u", None),
            change(6, 2, "d"),
            change(7, 3, "d"),
            change(8, 9, "d"),
        ),
        cdc_dir,
    )
    with stopped_at(replica.Replica, "merge", after=True):
        await_queries(
            replica.replicate_changes(snapshot_df, str(cdc_dir), target, settings)
        )
    late_changes = [
        change(1, 1, "u", "stale"),
        change(5, 1, "u", None),
        change(2, 2, "u", "stale"),
        change(3, 9, "c", "stale"),
    ]
    append_stream_input(
        changes(
            spark, *late_changes, change(10, 3, "c", "back"), change(11, 5, "c", "new")
        ),
        cdc_dir,
    )
    await_queries(
        replica.replicate_changes(snapshot_df, str(cdc_dir), target, settings)
    )
    assert sorted_rows(target.read(), "id", "text", "lsn") == [
        (1, None, 5),
        (3, "back", 10),
        (4, "first", None),
        (5, "new", 11),
    ]


def test_ingress_counts_late_messages_and_replayed_batches_once(
    spark, new_topic, new_table, settings, send
):
    raw = new_topic()
    table = new_table(layouts.INGRESS_METRICS)
    send(
        raw,
        make_message(0, '{"comment_id":1}', at(299.999)),
        make_message(1, "é", at(days=9)),
    )
    with stopped_at(table.journal, "append", after=True):
        await_queries(figures.track_ingress(raw, table, settings))
    send(raw, make_message(2, None, NOON))
    await_queries(figures.track_ingress(raw, table, settings))
    assert sorted_rows(
        table.read(), "window_start", "message_count", "value_bytes", "invalid_count"
    ) == [
        (NOON, 2, 16, 1),
        (at(days=9), 1, 2, 1),
    ]


@pytest.mark.parametrize("horizon", [None, timedelta(hours=1)])
def test_hourly_scores_include_late_results_and_exclude_duplicates(
    spark, new_topic, new_table, settings, send, horizon
):
    results = new_topic()
    table = new_table(layouts.HOURLY_METRICS)
    send(
        results,
        make_message(0, make_result_payload(1, 1.0)),
        make_message(1, make_result_payload(2, 0.25, at(days=9))),
    )
    await_queries(figures.track_hourly_scores(results, table, settings, horizon))
    send(
        results,
        make_message(2, make_result_payload(1, 1.0)),
        make_message(3, make_result_payload(1, 0.0, at(1))),
        make_message(4, make_result_payload(3, 9)),
    )
    await_queries(figures.track_hourly_scores(results, table, settings, horizon))
    assert sorted_rows(
        table.read(), "hour_start", "result_count", "toxic_count", "mean_toxicity"
    ) == [
        (NOON, 2, 1, 0.5),
        (at(days=9), 1, 0, 0.25),
    ]


def test_messages_match_results_regardless_of_arrival_order(
    spark, new_topic, settings, send, tmp_path
):
    def make_traced_message(offset, trace_id, timestamp=NOON):
        return make_message(offset, time=timestamp, headers=[("trace_id", trace_id)])

    raw = new_topic()
    results = new_topic()
    ledger = overdue.OverdueLedger.at(spark, str(tmp_path / "ledger"))
    before_midnight = at(hours=12, minutes=-1)
    send(
        raw,
        make_traced_message(0, "waits", before_midnight),
        make_traced_message(1, "never"),
        make_traced_message(2, None),
    )
    send(results, make_traced_message(0, "early"))
    with stopped_at(ledger.waiting.journal, "append"):
        await_queries(overdue.watch_overdue(raw, results, ledger, settings))
    await_queries(overdue.watch_overdue(raw, results, ledger, settings))
    assert sorted_values(ledger.overdue(), "trace_id") == ["never", "waits"]
    assert sorted_values(ledger.overdue(as_of=at(hours=12)), "trace_id") == ["never"]

    send(
        results,
        make_traced_message(1, "waits", before_midnight + timedelta(minutes=10)),
    )
    await_queries(overdue.watch_overdue(raw, results, ledger, settings))
    send(
        raw,
        make_traced_message(3, "early", at(60)),
        make_traced_message(4, "early", at(60.001)),
    )
    await_queries(overdue.watch_overdue(raw, results, ledger, settings))
    assert sorted_values(ledger.overdue(), "msg_offset") == [1, 4]
    assert ledger.answers.read().count() == 2


def test_burst_detection_is_independent_of_arrival_order(
    spark, new_table, settings, tmp_path
):
    rng = random.Random(6)
    toxic_rows = [
        comment(key, "WORST", at(minutes=10 * rng.randrange(150)), user_id=key % 3)
        for key in range(150)
    ]
    non_toxic_rows = [
        comment(1000 + key, text, at(minutes=key))
        for key, text in enumerate([None, "worst!", "fine"])
    ]

    sessions = bursts.ToxicSessions(new_table(layouts.TOXIC_SESSIONS))
    input_dir = tmp_path / "comments"
    append_stream_input(comments(spark, *toxic_rows[:70]), input_dir)
    with stopped_at(sessions.table.journal, "append", after=True):
        await_queries(bursts.watch_bursts(str(input_dir), sessions, settings))
    for batch in (non_toxic_rows, toxic_rows[70:148], toxic_rows[148:]):
        append_stream_input(comments(spark, *batch), input_dir)
    await_queries(bursts.watch_bursts(str(input_dir), sessions, settings))

    user_sessions = []
    for user_id, timestamp in sorted(
        (row["user_id"], row["created_at"]) for row in toxic_rows
    ):
        if (
            not user_sessions
            or user_sessions[-1][0] != user_id
            or timestamp - user_sessions[-1][1][-1] > timedelta(minutes=30)
        ):
            user_sessions.append((user_id, []))
        user_sessions[-1][1].append(timestamp)
    expected = [
        (user_id, times[0], times[-1], len(times))
        for user_id, times in user_sessions
        if len(times) >= 3
    ]
    assert sorted_rows(sessions.bursts()) == expected


def test_cdc_ingestion_deduplicates_skips_tombstones_and_rejects_invalid(
    spark, new_topic, settings, send, tmp_path
):
    def make_record(offset, value, key='{"id":7}'):
        return make_message(offset, value) | {"msg_key": key}

    def make_envelope(op, lsn, **row_images):
        return {
            "op": op,
            "source": {"lsn": lsn, "ts_us": 1_779_278_400_000_001},
            **row_images,
        }

    cdc_topic = new_topic()
    dead_letters = new_topic()
    cdc_dir = str(tmp_path / "log")
    insert = make_envelope(
        "c",
        1,
        after={
            "id": 7,
            "text": " é\n",
            "language": "",
            "created_at": 1_779_278_400_000_000,
        },
    )
    invalid_records = [
        make_record(5, "{"),
        make_record(6, insert, "7"),
        make_record(7, make_envelope("c", None)),
        make_record(8, make_envelope("u", 3)),
    ]
    for batch in (
        [
            make_record(0, insert),
            make_record(1, make_envelope("d", 2)),
            make_record(2, None),
        ],
        [make_record(3, insert), *invalid_records],
    ):
        send(cdc_topic, *batch)
        await_queries(
            relay.land_changes(spark, cdc_topic, cdc_dir, dead_letters, settings)
        )

    after = {
        "id": 7,
        "user_id": None,
        "text": " é\n",
        "created_at": NOON,
        "language": "",
        "metadata": None,
    }
    timestamp = at(microseconds=1)
    assert sorted_rows(spark.read.parquet(cdc_dir)) == [
        (1, 7, "c", timestamp, None, after),
        (2, 7, "d", timestamp, None, None),
    ]
    assert read_dead_letter_reasons(spark, dead_letters) == [
        (5, "malformed"),
        (6, "bad_key"),
        (7, "bad_source"),
        (8, "missing_after_row"),
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_lake_applies_updates_and_deletes_in_any_order(
    spark, new_topic, new_table, settings, tmp_path, order
):
    snapshot_df = comments(
        spark, *(comment(key, "good") for key in (1, 2, 3, 4, 5)), comment(6, None)
    )
    older_changes = [
        change(1, 1, "u", "hate"),
        change(2, 2, "u", "hate"),
        change(3, 3, "d"),
        change(4, 9, "c", "hate"),
    ]
    newer_changes = [
        change(5, 1, "d"),
        change(6, 2, "u", " "),
        change(7, 3, "c", "Love", language="X" * 300),
    ]
    newer_changes += [
        change(8, 9, "d"),
        change(9, 4, "t"),
        change(10, 5, "u", "worst", language="DE"),
    ]
    first_batch, second_batch = [older_changes, newer_changes][::order]
    table = new_table(layouts.CHANGE_LAKE)
    dead_letters = new_topic()
    cdc_dir = tmp_path / "log"

    append_stream_input(changes(spark, *first_batch), cdc_dir)
    with stopped_at(lake, "upsert", after=order == 1):
        await_queries(
            lake.score_changes_into_lake(
                snapshot_df, str(cdc_dir), table, dead_letters, settings
            )
        )
    append_stream_input(changes(spark, *second_batch), cdc_dir)
    await_queries(
        lake.score_changes_into_lake(
            comments(spark, comment(99)), str(cdc_dir), table, dead_letters, settings
        )
    )

    assert sorted_rows(
        table.read(), "comment_id", "lsn", "language", "sentiment", "toxicity"
    ) == [
        (3, 7, "x" * 300, 1 / 3, 0),
        (4, None, "und", 1 / 3, 0),
        (5, 10, "de", 0, 0.5),
    ]
    assert sorted_values(read_data_files(table), "comment_id") == [3, 4, 5]
    assert read_dead_letter_reasons(spark, dead_letters) == [(9, "unknown_op")]


def test_append_only_log_serves_latest_result_per_key(
    spark, new_topic, settings, send, tmp_path
):
    results = new_topic()
    dead_letters = new_topic()
    result_log = serving.FolderResultLog(spark, str(tmp_path / "serving"))
    assert serving.get_latest_results(result_log).isEmpty()
    send(
        results,
        make_message(0, make_result_payload(1, 0.1)),
        make_message(5, make_result_payload(2, 0.2)),
        make_message(2, "[]"),
    )
    with stopped_at(serving.FolderResultLog, "append", after=True):
        await_queries(
            serving.append_results(results, result_log, dead_letters, settings)
        )
    send(
        results,
        make_message(6, make_result_payload(1, 0.3, at(-1))),
        make_message(1, make_result_payload(2, 0.4), partition=1),
    )
    await_queries(serving.append_results(results, result_log, dead_letters, settings))

    assert result_log.read().count() == 6 and sorted_values(
        serving.get_latest_results(result_log), "toxicity"
    ) == [0.1, 0.4]
    history_rows = sorted_rows(serving.history(result_log), "toxicity", "is_current")
    assert history_rows == [(0.1, True), (0.2, False), (0.3, False), (0.4, True)]
    assert read_dead_letter_reasons(spark, dead_letters) == [(2, "malformed")]
