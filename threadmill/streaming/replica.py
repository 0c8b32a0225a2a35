"""A replica of the comments table, kept up to date from the CDC stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill import schemas
from threadmill.operators.changes import ROW_FIELDS, get_latest_changes
from threadmill.operators.relational import broadcast_if_small, latest
from threadmill.sources.snapshot_table import Snapshot, SnapshotTable
from threadmill.sources.topics import StreamSettings, read_folder_stream
from threadmill.streaming.runtime import BatchCommitMarker, for_each_batch, start

_UNCOMPACTED_BATCHES_KEY = "unfolded_batches"


@dataclass(frozen=True)
class Replica:
    """A merge-on-read replica stored in a `layouts.REPLICA` table.

    Updates are scattered across the table, so applying each batch in place would rewrite nearly all of it.
    Instead, batches are appended to a small `recent` layer that is merged with `base` on read. Every
    `fold_every` batches, both layers are compacted into a new base. Deleted comments are kept as
    tombstones so that an older, late-arriving change can't restore them.
    """

    table: SnapshotTable
    fold_every: int = 1000

    def bootstrap(self, comments_df: DataFrame) -> None:
        """Initialize the replica from a snapshot of the comments table, unless it already exists."""
        if self.table.snapshot().version == 0:
            initial_metadata = {
                "lsn": F.lit(None).cast("bigint"),
                "deleted": F.lit(False),
                "layer": F.lit("base"),
            }
            self.table.append(
                comments_df.withColumns(initial_metadata), {_UNCOMPACTED_BATCHES_KEY: 0}
            )

    def merge(self, changes_df: DataFrame, marker: BatchCommitMarker) -> None:
        """Apply a batch of change records in one commit."""
        snapshot = self.table.snapshot()
        if marker.is_in(snapshot):
            return
        latest_df = get_latest_changes(changes_df, *ROW_FIELDS).withColumnRenamed(
            "comment_id", "id"
        )
        uncompacted_batches = snapshot.properties.get(_UNCOMPACTED_BATCHES_KEY, 0) + 1
        self.table.append(
            latest_df.withColumn("layer", F.lit("recent")),
            {**marker.as_properties(), _UNCOMPACTED_BATCHES_KEY: uncompacted_batches},
        )
        if uncompacted_batches >= self.fold_every:
            self.fold()

    def fold(self) -> None:
        """Compact both layers into a new base. Readers see the same rows before and after."""
        snapshot = self.table.snapshot()
        staged = self.table.stage(
            _merge_on_read(snapshot).withColumn("layer", F.lit("base"))
        )
        snapshot.commit(
            add=staged, retire=snapshot.paths, properties={_UNCOMPACTED_BATCHES_KEY: 0}
        )

    def read(self) -> DataFrame:
        """Return non-deleted comments, each with the `lsn` of its latest change (null if never changed)."""
        return (
            _merge_on_read(self.table.snapshot())
            .filter(~F.col("deleted"))
            .drop("deleted", "layer")
        )


def _merge_on_read(snapshot: Snapshot) -> DataFrame:
    """Return the row with the highest LSN per id. A small recent layer is broadcast to filter the base."""
    df = snapshot.read()
    base_df, recent_df = (
        df.filter(F.col("layer") == layer) for layer in ("base", "recent")
    )

    def select_id_and_lsn(layer_df: DataFrame) -> DataFrame:
        return layer_df.select(
            F.col("id").alias("other_id"), F.col("lsn").alias("other_lsn")
        )

    same_id = F.col("id") == F.col("other_id")
    lsn = F.col("lsn")
    other_lsn = F.col("other_lsn")
    is_older = lsn.isNull() | (lsn < other_lsn)
    unchanged_df = base_df.join(
        broadcast_if_small(select_id_and_lsn(recent_df)),
        same_id & is_older,
        "left_anti",
    )
    changed_df = latest(recent_df, ["id"], ["lsn"]).join(
        select_id_and_lsn(base_df), same_id & (lsn <= other_lsn), "left_anti"
    )
    return unchanged_df.unionByName(changed_df)


def replicate_changes(
    comments_df: DataFrame,
    change_log_path: str,
    replica: Replica,
    settings: StreamSettings,
) -> list[StreamingQuery]:
    """Bootstrap the replica from `comments_df`, then merge change records streamed from `change_log_path`."""
    replica.bootstrap(comments_df)
    changes_df = read_folder_stream(
        comments_df.sparkSession, change_log_path, schemas.CHANGE_SCHEMA, settings
    ).drop("before_row")
    return start(settings, replica=for_each_batch(changes_df, settings, replica.merge))
