"""Track raw messages that received no result before their deadline.

A stream-stream outer join requires a watermark, and would falsely report a message whose result is merely
read late. Instead, pending requests and results are stored in tables partitioned by day, so they match
regardless of arrival order, and each micro-batch reads only the time range around its own messages.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill import layouts
from threadmill.functions.times import to_micros, utc_date
from threadmill.operators.delivery import (
    CLOCK_TOLERANCE,
    RESULT_DEADLINE,
    find_answered_requests,
    get_traced_messages,
    find_unanswered_requests,
)
from threadmill.sources.scratch import cached
from threadmill.sources.snapshot_table import Snapshot, SnapshotTable
from threadmill.sources.topics import StreamSettings, Topic
from threadmill.streaming.runtime import BatchCommitMarker, for_each_batch, start


@dataclass(frozen=True)
class OverdueLedger:
    """Join state in two `layouts.TRACED_MESSAGES` tables: pending requests (`waiting`) and all results (`answers`)."""

    waiting: SnapshotTable
    answers: SnapshotTable

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "OverdueLedger":
        """Open the ledger stored under `path`."""
        return cls(
            waiting=SnapshotTable(spark, f"{path}/waiting", layouts.TRACED_MESSAGES),
            answers=SnapshotTable(spark, f"{path}/answers", layouts.TRACED_MESSAGES),
        )

    def overdue(self, as_of: datetime | None = None) -> DataFrame:
        """Return pending requests past their deadline at `as_of`. Omit `as_of` after the streams end to get all of them."""
        pending_df = self.waiting.read().drop("day")
        return (
            pending_df
            if as_of is None
            else pending_df.filter(F.col("msg_time") < as_of - RESULT_DEADLINE)
        )

    def record(self, batch_df: DataFrame, marker: BatchCommitMarker) -> None:
        """Process a micro-batch of traced messages from both topics, distinguished by `is_answer`."""
        snapshot = self.waiting.snapshot()
        if not marker.is_in(snapshot):
            with cached(
                batch_df.withColumn("day", utc_date("msg_time"))
            ) as batch_with_day_df:
                self._match(batch_with_day_df, snapshot, marker)

    def _match(
        self, batch_df: DataFrame, snapshot: Snapshot, marker: BatchCommitMarker
    ) -> None:
        new_results_df = batch_df.filter("is_answer")
        requests_df = batch_df.filter(~F.col("is_answer")).drop("is_answer")
        if not marker.is_in(self.answers.snapshot()):
            self.answers.append(new_results_df, marker.as_properties())

        in_time_range = _in_batch_time_range(batch_df)
        affected_files = []
        if snapshot.paths:
            affected_files = snapshot.files_of(
                find_answered_requests(
                    snapshot.read_located().filter(in_time_range), new_results_df
                )
            )
        pending_df = requests_df.unionByName(self.waiting.read_paths(affected_files))
        staged_paths = self.waiting.stage(
            find_unanswered_requests(
                pending_df, self.answers.read().filter(in_time_range)
            )
        )
        snapshot.commit(
            add=staged_paths, retire=affected_files, properties=marker.as_properties()
        )


def _in_batch_time_range(batch_df: DataFrame) -> Column:
    """Build a predicate for stored messages close enough in time to match a message in the batch."""
    margin_micros = to_micros(max(CLOCK_TOLERANCE, RESULT_DEADLINE))
    event_time = F.unix_micros("msg_time")
    bounds = batch_df.select(
        F.min(event_time) - margin_micros, F.max(event_time) + margin_micros
    ).first()
    lower_bound, upper_bound = (
        F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds
    )
    return F.col("day").between(utc_date(lower_bound), utc_date(upper_bound)) & F.col(
        "msg_time"
    ).between(lower_bound, upper_bound)


def watch_overdue(
    raw_topic: Topic,
    results_topic: Topic,
    ledger: OverdueLedger,
    settings: StreamSettings,
) -> list[StreamingQuery]:
    """Start a stream that joins the two topics on trace ID and stores unmatched raw messages in the ledger."""
    spark = ledger.waiting.spark
    requests_df = get_traced_messages(
        raw_topic.read_stream(spark, settings)
    ).withColumn("is_answer", F.lit(False))
    results_df = get_traced_messages(
        results_topic.read_stream(spark, settings)
    ).withColumn("is_answer", F.lit(True))
    return start(
        settings,
        ledger=for_each_batch(
            requests_df.unionByName(results_df), settings, ledger.record
        ),
    )
