"""Tests for cursors, keyset pagination, incremental extraction and backfills."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.builders import NOON, at, comment, comments
from tests.compare import sorted_rows, sorted_values
from tests.faults import stopped_at
from threadmill import layouts
from threadmill.jobs import extraction as jobs
from threadmill.operators import extraction, samples
from threadmill.plans.extraction import build_sample_comments, scan_comments
from threadmill.sources.cursor import Cursor, CursorStore
from threadmill.sources.files import ConcurrentWriteError
from threadmill.sources.snapshot_table import Snapshot
from threadmill.sources.topics import FolderTopic

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture
def source(spark):
    """Three comments with equal timestamps, a later one with a lower ID, and two at or before the initial cursor."""
    too_early = [
        comment(0, created_at=EPOCH),
        comment(99, created_at=EPOCH - timedelta(microseconds=1)),
    ]
    return comments(
        spark,
        comment(5),
        comment(7),
        comment(9),
        comment(2, created_at=at(60.000001)),
        *too_early,
    )


@pytest.fixture
def load_cursor(spark, tmp_path):
    return lambda: CursorStore(spark, str(tmp_path / "cursor"))


def test_pages_are_ordered_by_timestamp_then_id(source):
    assert sorted_rows(
        extraction.get_keyset_page(source, Cursor(), 2), "row_no", "id"
    ) == [(1, 5), (2, 7)]
    assert sorted_rows(
        extraction.get_keyset_page(source, Cursor(NOON, 7), 2), "row_no", "id"
    ) == [(1, 9), (2, 2)]
    assert sorted_rows(
        extraction.page_cursors(source, size=3),
        "page_no",
        "comment_count",
        "first_id",
        "last_id",
    ) == [
        (1, 3, 5, 9),
        (2, 1, 2, 2),
    ]


def test_high_water_mark_uses_latest_row_not_max_id(source):
    assert sorted_rows(extraction.compute_high_water_mark(source)) == [
        (at(60.000001), 2, 4)
    ]
    assert sorted_rows(extraction.compute_high_water_mark(source.where("id = 99"))) == [
        (EPOCH, 0, 0)
    ]


def test_extractor_resumes_from_cursor_and_is_noop_when_caught_up(
    spark, source, new_topic, load_cursor
):
    raw_topic = new_topic()
    assert (
        jobs.publish_new_comments(
            source.where("id in (5, 7)"), raw_topic, load_cursor()
        )
        == 2
    )
    assert jobs.publish_new_comments(source, raw_topic, load_cursor()) == 2
    files = set(raw_topic.read(spark).inputFiles())
    assert jobs.publish_new_comments(source, raw_topic, load_cursor()) == 0
    assert set(raw_topic.read(spark).inputFiles()) == files
    assert sorted_values(raw_topic.read(spark), "msg_key") == ["2", "5", "7", "9"]
    assert load_cursor().position == Cursor(at(60.000001), 2)


def test_interrupted_extractor_delivers_at_least_once(
    spark, source, new_topic, load_cursor
):
    raw_topic = new_topic()
    for after_publishing in (False, True):
        with stopped_at(FolderTopic, "write", after=after_publishing):
            jobs.publish_new_comments(source, raw_topic, load_cursor())
        assert load_cursor().position == Cursor()
    jobs.publish_new_comments(source, raw_topic, load_cursor())
    assert sorted_values(
        raw_topic.read(spark).select("msg_key", "msg_value").distinct(), "msg_key"
    ) == ["2", "5", "7", "9"]


def test_page_cursors_are_computed_once_for_file_backlog(
    spark, source, new_topic, load_cursor, monkeypatch
):
    raw_topic, calls, saved_ids = new_topic(), [], []
    monkeypatch.setattr(
        jobs,
        "page_cursors",
        lambda *args: calls.append(args) or extraction.page_cursors(*args),
    )
    monkeypatch.setattr(
        CursorStore, "advance", lambda _, position: saved_ids.append(position.id)
    )
    assert jobs.publish_new_comments(source, raw_topic, load_cursor(), page_size=1) == 4
    assert (
        len(calls) == 1
        and saved_ids == [5, 7, 9, 2]
        and raw_topic.read(spark).count() == 4
    )


def test_concurrent_cursor_update_is_rejected(load_cursor):
    first_store = load_cursor()
    second_store = load_cursor()
    first_store.advance(Cursor(NOON, 1))
    with pytest.raises(ConcurrentWriteError):
        second_store.advance(Cursor(NOON, 2))


def test_interrupted_landing_run_commits_no_rows(source, new_table):
    landing_table = new_table(layouts.LANDED_COMMENTS)
    jobs.land_new_comments(source.where("id = 5"), landing_table)
    with stopped_at(Snapshot, "commit"):
        jobs.land_new_comments(source, landing_table)
    assert sorted_values(landing_table.read(), "comment_id") == [5]
    assert [jobs.land_new_comments(source, landing_table) for _ in range(2)] == [3, 0]
    assert sorted_rows(landing_table.read(), "comment_id", "run_no") == [
        (2, 2),
        (5, 1),
        (7, 2),
        (9, 2),
    ]
    assert landing_table.snapshot().version == 2


def test_failure_before_cursor_save_does_not_duplicate_scores(
    source, new_table, load_cursor
):
    output_table = new_table(layouts.SCORED_COMMENTS)
    with stopped_at(CursorStore, "advance"):
        jobs.score_new_comments(source.where("id <> 2"), output_table, load_cursor())
    assert [
        jobs.score_new_comments(source, output_table, load_cursor()) for _ in range(2)
    ] == [1, 0]
    assert sorted_values(output_table.read(), "comment_id") == [2, 5, 7, 9]


def test_backfill_overwrites_only_selected_shards(spark, new_table):
    def make_history_df(text, *ids):
        created_at_by_id = {
            1: NOON,
            2: at(hours=12, microseconds=-1),
            3: at(hours=12),
            1_000_000: NOON,
            -1: NOON,
        }
        return comments(
            spark,
            *(
                comment(comment_id, text, created_at_by_id[comment_id])
                for comment_id in ids
            ),
        )

    backfill_table = new_table(layouts.BACKFILL)
    day = date(2026, 5, 20)
    jobs.backfill(make_history_df(None, 1, 2, 3, 1_000_000, -1), backfill_table)
    with stopped_at(Snapshot, "commit"):
        jobs.backfill(make_history_df("lost", 1, 2, 3), backfill_table)
    jobs.backfill(
        make_history_df("new", 1, 2, 3, 1_000_000),
        backfill_table,
        dates=[day],
        id_windows=[-1, 0],
    )
    assert sorted_rows(
        backfill_table.read(), "id", "text", "shard_date", "id_window"
    ) == [
        (1, "new", day, 0),
        (2, "new", day, 0),
        (3, "", date(2026, 5, 21), 0),
        (1_000_000, "", day, 1),
    ]


def test_sample_comments_span_expected_ranges(spark, data_dir):
    started_at = datetime.now(UTC)
    sample = (
        build_sample_comments(spark, data_dir).toArrow().to_pandas().sort_values("id")
    )
    assert sample["id"].tolist() == list(
        range(1, scan_comments(spark, data_dir).count() + 1)
    )
    assert (sample["text"] == "Sample comment #" + sample["id"].astype(str)).all()
    assert set(zip(sample["language"], sample["metadata"])) == {
        ("en", '{"source":"seed"}')
    }
    assert sample["user_id"].between(0, 100_000).all()
    assert sample["user_id"].quantile([0.25, 0.75]).tolist() == pytest.approx(
        [25_000, 75_000], abs=5000
    )
    assert (
        sample["created_at"]
        .between(started_at - timedelta(hours=1), datetime.now(UTC))
        .all()
    )
    assert sample["created_at"].max() - sample["created_at"].min() > timedelta(
        minutes=55
    )


def test_load_test_comments(spark):
    assert sorted_rows(
        samples.generate_sample_comments(spark, 1, samples.LOAD_TEST_TEMPLATE),
        "id",
        "text",
        "metadata",
    ) == [(1, "Synthetic comment number 1", '{"source":"load-test"}')]
