"""Extract comments from the source table, incrementally or as a backfill.

An incremental run processes everything after its cursor in one parallel read. Cursor-based extraction
misses updates, deletes, and late inserts committed behind the cursor; the CDC stream covers those.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import text_or_empty
from threadmill.operators.cleaning import clean, route
from threadmill.operators.encoding import encode_comments
from threadmill.operators.extraction import (
    ID_WINDOW,
    filter_after_cursor,
    compute_high_water_mark,
    page_cursors,
    to_events,
    with_shard,
)
from threadmill.operators.scoring import DEFAULT_MODEL, Model, score
from threadmill.sources.cursor import Cursor, CursorStore
from threadmill.sources.snapshot_table import SnapshotTable
from threadmill.sources.topics import Topic


class PagedCommentSource(Protocol):
    """A comments table that supports cursor-based pagination; see also `DatabaseComments`."""

    def pages(self, start: Cursor, size: int | None) -> Iterator[tuple[Cursor, int]]:
        """Yield the end cursor and row count of each page after `start`. If `size` is None, use a single page."""

    def between(self, start: Cursor, end: Cursor) -> DataFrame:
        """Return the rows from `start` (exclusive) to `end` (inclusive)."""


@dataclass(frozen=True)
class _FileCommentSource:
    """A file-backed comment source. Files have no index, so all page boundaries are computed in one key scan."""

    comments: DataFrame

    def pages(self, start: Cursor, size: int | None) -> Iterator[tuple[Cursor, int]]:
        if size is None:
            end_cursors = compute_high_water_mark(self.comments, start).filter(
                "comment_count > 0"
            )
        else:
            end_cursors = page_cursors(self.comments, start, size).orderBy("page_no")
        for *last_key, count in end_cursors.select(
            F.unix_micros("last_created_at"), "last_id", "comment_count"
        ).toLocalIterator():
            yield Cursor.from_micros(*last_key), count

    def between(self, start: Cursor, end: Cursor) -> DataFrame:
        return filter_after_cursor(self.comments, start, until=end)


CommentSource = DataFrame | PagedCommentSource


def _extract_pages(
    comments: CommentSource,
    start: Cursor,
    process_page: Callable[[DataFrame, Cursor], None],
    page_size: int | None = None,
) -> int:
    """Call `process_page` with each page after `start` and its end cursor. Returns the total comment count.

    A page's end cursor is fixed before it is read, so concurrently appended rows are deferred to the next page.
    """
    source = (
        _FileCommentSource(comments) if isinstance(comments, DataFrame) else comments
    )
    total = 0
    for end, count in source.pages(start, page_size):
        process_page(source.between(start, end), end)
        start, total = end, total + count
    return total


def publish_new_comments(
    comments: CommentSource,
    topic: Topic,
    cursor: CursorStore,
    page_size: int | None = None,
) -> int:
    """Publish the comments after the cursor as raw messages, then advance it. Returns the comment count.

    Delivery is at-least-once: a failure between the two steps causes the messages to be resent. With a
    `page_size`, the cursor advances after each page, so at most one page is resent.
    """

    def publish_page(new_comments: DataFrame, end: Cursor) -> None:
        topic.write(encode_comments(new_comments))
        cursor.advance(end)

    return _extract_pages(comments, cursor.position, publish_page, page_size)


def land_new_comments(
    comments: CommentSource, landing_table: SnapshotTable, run_no: int | None = None
) -> int:
    """Append new comments to a `layouts.LANDED_COMMENTS` table. Returns the comment count.

    The cursor is committed atomically with the rows, so each comment is written exactly once. Rows are
    tagged with the scheduler's `run_no`, which defaults to one more than the last run that wrote rows.
    """
    snapshot = landing_table.snapshot()
    if run_no is None:
        run_no = snapshot.properties.get("run_no", 0) + 1

    def commit_page(new_comments: DataFrame, end: Cursor) -> None:
        staged_paths = landing_table.stage(
            to_events(new_comments).withColumn("run_no", F.lit(run_no))
        )
        snapshot.commit(
            add=staged_paths, properties={"cursor": end.to_json(), "run_no": run_no}
        )

    return _extract_pages(
        comments, Cursor.from_json(snapshot.properties.get("cursor")), commit_page
    )


def score_new_comments(
    comments: CommentSource,
    output: SnapshotTable,
    cursor: CursorStore,
    model: Model = DEFAULT_MODEL,
) -> int:
    """Extract, clean, route and score into a `layouts.SCORED_COMMENTS` table, without topics or a shuffle.

    The table also stores a high-water mark per model version. If a run fails between writing and
    saving the cursor, the next run advances the cursor to that mark instead of rescoring those comments.
    """
    cursor_key = f"cursor of {model.version}"
    committed_cursor = output.snapshot().properties.get(cursor_key)
    if committed_cursor and Cursor.from_json(committed_cursor) > cursor.position:
        cursor.advance(Cursor.from_json(committed_cursor))

    def score_page(new_comments: DataFrame, end: Cursor) -> None:
        output.append(
            score(route(clean(to_events(new_comments))), model),
            {cursor_key: end.to_json()},
        )
        cursor.advance(end)

    return _extract_pages(comments, cursor.position, score_page)


def backfill(
    comments: DataFrame,
    landing_table: SnapshotTable,
    dates: Collection[date] = (),
    id_windows: Collection[int] = (),
) -> None:
    """Load historical shards into a `layouts.BACKFILL` table, overwriting any previous load of those shards.

    Shards are selected by `dates` and `id_windows`; an omitted filter matches everything. Other
    shards are unchanged, so a large backfill can be run in idempotent chunks.
    """
    shard_filter = F.lit(True)
    # The redundant range filters enable predicate pushdown to the source.
    if dates:
        shard_filter &= F.col("shard_date").isin(*dates)
        start_time = datetime.combine(min(dates), time.min, UTC)
        end_time = datetime.combine(max(dates), time.max, UTC)
        comments = comments.filter(F.col("created_at").between(start_time, end_time))
    if id_windows:
        shard_filter &= F.col("id_window").isin(*id_windows)
        comments = comments.filter(
            F.col("id").between(
                min(id_windows) * ID_WINDOW, (max(id_windows) + 1) * ID_WINDOW
            )
        )

    shards = (
        with_shard(comments)
        .filter(shard_filter)
        .withColumn("text", text_or_empty("text"))
    )
    snapshot = landing_table.snapshot()
    replaced_paths = (
        snapshot.folders_of(snapshot.read_located().filter(shard_filter))
        if snapshot.paths
        else []
    )
    snapshot.commit(
        add=landing_table.stage(landing_table.gather(shards)), retire=replaced_paths
    )
