"""Detect users who post several toxic comments in quick succession.

Spark finalizes session windows at the watermark. Here an arbitrarily late comment may extend a session
or merge two, so sessions are stored in a table and each micro-batch rewrites only the affected files.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill import schemas
from threadmill.functions.times import to_micros, utc_date
from threadmill.operators.sessions import (
    SESSION_COLUMNS,
    SESSION_GAP,
    merge_spans,
    build_toxic_spans,
)
from threadmill.sources.scratch import cached
from threadmill.sources.snapshot_table import Snapshot, SnapshotTable
from threadmill.sources.topics import StreamSettings, read_folder_stream
from threadmill.streaming.runtime import BatchCommitMarker, for_each_batch, start


@dataclass(frozen=True)
class ToxicSessions:
    """Sessions stored in a `layouts.TOXIC_SESSIONS` table. A burst is a session with at least `min_comments` toxic comments."""

    table: SnapshotTable
    gap: timedelta = SESSION_GAP
    min_comments: int = 3

    def bursts(self) -> DataFrame:
        """Return the bursts detected so far, including open sessions."""
        return self.table.read().filter("is_burst").select(*SESSION_COLUMNS)

    def record(self, comments_df: DataFrame, marker: BatchCommitMarker) -> None:
        """Merge a micro-batch of comments into the stored sessions."""
        snapshot = self.table.snapshot()
        if marker.is_in(snapshot):
            return
        with cached(build_toxic_spans(comments_df, self.gap)) as spans_df:
            affected_files = (
                self._files_in_reach(snapshot, spans_df) if snapshot.paths else []
            )
            sessions_df = merge_spans(
                spans_df.unionByName(
                    self.table.read_paths(affected_files).select(*SESSION_COLUMNS)
                ),
                self.gap,
            )
            is_burst = F.col("toxic_count") >= self.min_comments
            output_df = sessions_df.withColumns(
                {"is_burst": is_burst, "day": utc_date("ended_at")}
            )
            staged_paths = self.table.stage(self.table.gather(output_df))
        snapshot.commit(
            add=staged_paths, retire=affected_files, properties=marker.as_properties()
        )

    def _files_in_reach(self, snapshot: Snapshot, spans_df: DataFrame) -> list[str]:
        """Return the files containing sessions that might merge with any of the spans."""
        lower_bound = F.timestamp_micros(
            F.unix_micros(F.min("started_at")) - to_micros(self.gap)
        )
        upper_bound = F.timestamp_micros(
            F.unix_micros(F.max("ended_at")) + to_micros(self.gap)
        )
        recent_df = snapshot.read_located().filter(
            F.col("day") >= spans_df.select(utc_date(lower_bound)).scalar()
        )
        candidates_df = recent_df.join(
            spans_df.groupBy("user_id").agg(
                lower_bound.alias("since"), upper_bound.alias("until")
            ),
            "user_id",
        )
        overlaps = (F.col("ended_at") >= F.col("since")) & (
            F.col("started_at") <= F.col("until")
        )
        return snapshot.files_of(candidates_df.filter(overlaps))


def watch_bursts(
    comments_dir: str, sessions: ToxicSessions, settings: StreamSettings
) -> list[StreamingQuery]:
    """Start a stream that updates the sessions from the comments arriving in `comments_dir`."""
    stream_df = read_folder_stream(
        sessions.table.spark, comments_dir, schemas.COMMENT_SCHEMA, settings
    )
    comments_df = stream_df.select("user_id", "created_at", "text")
    return start(
        settings, sessions=for_each_batch(comments_df, settings, sessions.record)
    )
