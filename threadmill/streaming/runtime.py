"""Helpers for starting and supervising the queries of a streaming job."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadmill.sources.files import ConcurrentWriteError
from threadmill.sources.snapshot_table import Snapshot
from threadmill.sources.topics import StreamSettings

_POLL_SECONDS = 0.5
_COMMIT_RETRIES = 3


def start(
    settings: StreamSettings, **writers: DataStreamWriter
) -> list[StreamingQuery]:
    """Start one query per writer, checkpointed under the writer's name. If one fails to start, stop the others."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{settings.checkpoint}/{name}"
                )
            )
    except BaseException:
        _stop_queries(queries)
        raise
    return queries


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        _stop_queries(running)


def _stop_queries(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


@dataclass(frozen=True)
class BatchCommitMarker:
    """A micro-batch identifier, committed with the batch's rows to make replays idempotent."""

    settings: StreamSettings
    batch_id: int

    @property
    def _key(self) -> str:
        return f"last batch of {self.settings.checkpoint}"

    def is_in(self, snapshot: Snapshot) -> bool:
        """Return whether the snapshot records this batch as the last one committed."""
        return snapshot.properties.get(self._key) == self.batch_id

    def as_properties(self) -> dict[str, int]:
        """Return the table properties to commit with the batch."""
        return {self._key: self.batch_id}


def for_each_batch(
    stream_df: DataFrame,
    settings: StreamSettings,
    handler: Callable[[DataFrame, BatchCommitMarker], None],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to `handler`, which must be idempotent.

    A batch may be replayed after a restart, or retried after a write conflict with a compaction or purge.
    """

    def process_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        marker = BatchCommitMarker(settings, batch_id)
        for _ in range(_COMMIT_RETRIES):
            with suppress(ConcurrentWriteError):
                return handler(batch_df, marker)
        return handler(batch_df, marker)

    return stream_df.writeStream.foreachBatch(process_with_retries)
