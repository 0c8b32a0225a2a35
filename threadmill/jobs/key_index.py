"""Key-to-file index that lets upserts skip files without matching keys.

A lake is partitioned by date and language, but upserts match on id, so a narrow side table maps each key
to its file, partitioned by id window. The index is derived only from the table's files, and unindexed files
are scanned directly, so other writers don't need to maintain it and a failure cannot make it incorrect.
A file is indexed only after it survives an upsert; files that are rewritten immediately are never indexed.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators.relational import broadcast_if_small, latest
from threadmill.sources.snapshot_table import (
    FILE,
    TableLayout,
    Snapshot,
    SnapshotTable,
    commit_folder,
)

WINDOW_BITS = 22

# Compact an id window into one folder, dropping its stale entries, once it spans this many folders.
FOLD_AT = 8


class KeyIndex:
    """Key-to-file index for a table that is unique by `keys`. The first key must be an integer."""

    def __init__(self, table: SnapshotTable, keys: Sequence[str]):
        self._keys = list(keys)
        key_ddl = table.read_paths([]).select(*keys).schema.toDDL()
        layout = TableLayout(
            f"{key_ddl}, {FILE} string, version bigint, id_window bigint",
            ("id_window",),
            (keys[0],),
        )
        self._index = SnapshotTable(table.spark, f"{table.path}/keys", layout)

    def rows_near(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the latest snapshot's rows that match `keys_df`, with their source files."""
        id_col = F.col(self._keys[0])
        windows, min_id, max_id = keys_df.select(
            F.collect_set(self._window()), F.min(id_col), F.max(id_col)
        ).first()
        candidates = snapshot.read_located(
            self.files_holding(snapshot, keys_df, windows)
        )
        # The range filter lets the scan skip the parts of unindexed files that are outside the key range.
        return candidates.filter(id_col.between(min_id, max_id))

    def files_holding(
        self, snapshot: Snapshot, keys_df: DataFrame, windows: Sequence[int]
    ) -> list[str]:
        """Return the indexed files that contain any key in `keys_df`, plus all unindexed paths.

        `windows` must list the id windows of those keys.
        """
        index = self._index.snapshot()
        folders_by_window = defaultdict(list)
        for folder in index.paths:
            folders_by_window[int(folder.rpartition("=")[2])].append(folder)
        folder_groups = [
            folders_by_window[window]
            for window in windows
            if window in folders_by_window
        ]
        if not folder_groups:
            return _unindexed_files(snapshot, index)

        entries = self._index.read_paths(
            [folder for window in folder_groups for folder in window]
        )
        files = snapshot.files_of(
            entries.join(
                broadcast_if_small(keys_df.select(*self._keys)), self._keys, "left_semi"
            )
        )
        if to_compact := [
            folder
            for window in folder_groups
            if len(window) >= FOLD_AT
            for folder in window
        ]:
            self._index.swap(
                to_compact,
                self._stage(
                    latest(self._index.read_paths(to_compact), self._keys, ["version"])
                ),
            )
        return snapshot.still_live(files) + _unindexed_files(snapshot, index)

    def catch_up(self, previous_snapshot: Snapshot) -> None:
        """Index the files of `previous_snapshot` that are still in the table."""
        index = self._index.snapshot()
        snapshot = previous_snapshot.table.snapshot()
        previous_commits = set(map(commit_folder, previous_snapshot.paths))
        unindexed = _unindexed_files(snapshot, index)
        if to_index := [
            path for path in unindexed if commit_folder(path) in previous_commits
        ]:
            index_cols = {
                "version": F.lit(snapshot.version).cast("bigint"),
                "id_window": self._window(),
            }
            staged = self._stage(
                snapshot.read_located(to_index)
                .select(*self._keys, FILE)
                .withColumns(index_cols)
            )
            indexed = set(snapshot.paths).difference(unindexed).union(to_index)
            index.commit(
                add=staged,
                properties={"covered": sorted(set(map(commit_folder, indexed)))},
            )

    def _stage(self, entries: DataFrame) -> list[str]:
        return self._index.partitions_of(self._index.stage(self._index.gather(entries)))

    def _window(self) -> Column:
        return F.shiftright(self._keys[0], WINDOW_BITS)


def _unindexed_files(snapshot: Snapshot, index: Snapshot) -> list[str]:
    indexed_commits = set(index.properties.get("covered", ()))
    return [
        path for path in snapshot.paths if commit_folder(path) not in indexed_commits
    ]
