"""Tests for batch processing of the change data capture (CDC) log."""

from tests.builders import NOON, at, change, changes, comment, comments
from tests.compare import sorted_rows
from threadmill.operators.changes import (
    apply_changes,
    find_changed_texts,
    find_missed_inserts,
    build_version_history,
)


def test_applies_valid_change_with_highest_lsn(spark):
    changes_df = changes(
        spark,
        change(3, 1, "u", None, committed_at=at(-99)),
        change(1, 1, "c", "older"),
        change(4, 1, "u") | {"after_row": None},
        change(5, 1, "t", "unknown operation"),
        change(2, 2, "d"),
        change(1, 2, "r"),
        change(2, 3, "d"),
        change(3, 3, "c", "back"),
        change(3, 3, "c", "back"),
    )
    assert sorted_rows(apply_changes(changes_df), "comment_id", "lsn", "text") == [
        (1, 3, None),
        (3, 3, "back"),
    ]


def test_versions_end_at_next_change_across_large_lsn_gaps(spark):
    large_lsn = 1 << 40
    changes_df = changes(
        spark,
        change(1, 1, "c", "one", at(1)),
        change(1, 1, "c", "one", at(1)),
        change(2, 1, "u", "two", at(1)),
        change(large_lsn, 1, "d", committed_at=at(3)),
        change(2 * large_lsn, 1, "c", "three", at(4)),
        change(7, 2, "d"),
    )
    assert sorted_rows(
        build_version_history(changes_df),
        "version_no",
        "text",
        "valid_from",
        "valid_to",
        "ended_by_delete",
    ) == [
        (1, "one", at(1), at(1), False),
        (2, "two", at(1), at(3), True),
        (3, "three", at(4), None, False),
    ]


def test_only_new_or_changed_cleaned_text_needs_scoring(spark):
    snapshot_df = comments(
        spark,
        comment(1, "same"),
        comment(2, "old"),
        comment(3, " "),
        comment(5),
        comment(6),
    )
    edits = {1: " SAME ", 2: "New", 3: "now filled", 4: "unseen", 5: ""}
    changes_df = changes(
        spark,
        *(change(1, key, "u", text) for key, text in edits.items()),
        change(2, 6, "d")
    )
    assert sorted_rows(find_changed_texts(changes_df, snapshot_df)) == [
        (2, "edited", "new"),
        (3, "new", "now filled"),
        (4, "new", "unseen"),
    ]


def test_insert_is_missed_only_if_earlier_commit_advanced_cursor_past_it(spark):
    changes_df = changes(
        spark,
        change(1, 9, "c", committed_at=at(1), created_at=NOON),
        change(2, 12, "c", committed_at=at(60), created_at=at(50)),
        change(3, 11, "c", committed_at=at(60), created_at=at(40)),
        change(4, 13, "c", committed_at=at(hours=3), created_at=at(45)),
        change(4, 13, "c", committed_at=at(hours=3), created_at=at(45)),
        change(5, 14, "c", committed_at=at(hours=4), created_at=at(50)),
        change(6, 1, "u", committed_at=at(hours=5), created_at=at(-5)),
        change(7, 2, "c", committed_at=at(hours=5), created_at=None),
    )
    missed_df = find_missed_inserts(changes_df, comments(spark, comment(10)))
    assert sorted_rows(missed_df, "comment_id", "cursor_created_at", "cursor_id") == [
        (9, NOON, 10),
        (13, at(50), 12),
    ]
