"""Copy-on-write upserts that keep one row per key in a snapshot table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from threadmill.jobs.key_index import KeyIndex
from threadmill.operators.relational import broadcast_if_small, latest, semi_join
from threadmill.sources.scratch import cached
from threadmill.sources.snapshot_table import FILE, Snapshot, SnapshotTable


def upsert(
    table: SnapshotTable,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge `updates` into a table that is unique by `keys`, keeping each key's row with the greatest `order_by`.

    The merge is idempotent, and the result doesn't depend on how rows are split across calls.
    Only files that contain an incoming key or that no upsert has scanned yet are read, and only those
    with a superseded row are rewritten.

    `complete` adds expensive columns to the inserted and updated rows after the last shuffle. If it drops
    a row, the existing row that it supersedes is still deleted.
    """
    keys = list(keys)
    snapshot = table.snapshot()
    if not snapshot.paths:
        snapshot.commit(
            add=table.stage(complete(table.cluster(latest(updates, keys, order_by))))
        )
        return

    index = (
        KeyIndex(table, keys)
        if updates.schema[keys[0]].dataType == LongType()
        else None
    )
    with cached(latest(updates, keys, order_by)) as incoming:
        versions = incoming.select(*keys, F.struct(*order_by).alias("offered"))
        is_superseded = (F.col("offered") > F.struct(*order_by)).alias("superseded")
        matched = _find_candidate_rows(snapshot, incoming.select(*keys), index).join(
            broadcast_if_small(versions), keys
        )
        with cached(matched.select(*keys, FILE, is_superseded)) as matched_keys:
            stale_files = snapshot.files_of(matched_keys.filter("superseded"))
            match_lookup = broadcast_if_small(matched_keys)
            new_rows = incoming.join(
                match_lookup.filter(~F.col("superseded")), keys, "left_anti"
            )
            retained_rows = table.read_paths(stale_files).join(
                match_lookup.filter("superseded"), keys, "left_anti"
            )
            merged = retained_rows.unionByName(
                complete(table.cluster(new_rows)), allowMissingColumns=True
            )
            snapshot.commit(add=table.stage(merged), retire=stale_files)
    if index:
        index.catch_up(snapshot)


def _find_candidate_rows(
    snapshot: Snapshot, keys_df: DataFrame, index: KeyIndex | None
) -> DataFrame:
    """Return a superset of the rows that match `keys_df`, with their source files.

    Id keys use an index lookup; time keys use a range scan.
    """
    return (
        index.rows_near(snapshot, keys_df)
        if index
        else semi_join(snapshot.read_located(), keys_df)
    )
