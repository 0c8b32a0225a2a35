"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place corrupts the table when a job fails and exposes partial writes to readers.
Instead, each write goes to a new directory, `data/commit=<id>/<partition>/`, and a commit log entry then
lists the directories and files that make up the table. Readers see either the old snapshot or the new one.

Concurrency is optimistic: if two writers start from the same version, the second commit fails.

A run deletes the files it wrote once they are replaced, or if their commit fails.
It never deletes another run's files: `unused_paths` lists those for a retention policy.
"""

import posixpath
import time
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from threadmill.sources.files import ConcurrentWriteError, Folder, CommitLog

ROWS_PER_FILE = 1_000_000

# Column added by `Snapshot.read_located` with each row's source file.
FILE = "_file"

# Config key for how long replaced files are retained so active readers can finish. Defaults to immediate deletion.
GRACE_SECONDS = "spark.threadmill.graceSeconds"

_COMMIT = "commit"

# Per table, the directories created by this run, each with the expiry time of its replaced files (None if it has none).
_OWN_FOLDERS: dict[str, dict[str, float | None]] = {}

# A partition value is path-safe if it is short, printable ASCII and can't be mistaken for a hash or for null.
_DIGEST_MARK = "~"
_PATH_SAFE = rf"\A(?!{_DIGEST_MARK}|__HIVE_DEFAULT_PARTITION__)[ -~]{{1,64}}\z"

# Embedding values rarely repeat, so dictionary encoding them only adds overhead.
_WRITE_OPTIONS = {"parquet.enable.dictionary#embedding.list.element": "false"}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partition columns, clustering columns and columns that are optional on write.

    Any string is a valid partition value. The original is also stored in the data files as
    `exact_<column>`, and the directory name uses its hash if the value isn't path-safe.
    """

    schema: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    file_format: str = "parquet"


class SnapshotTable:
    """A versioned table at `path`. It reads as empty until its first commit."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._schema = StructType.fromDDL(layout.schema)
        self.journal = CommitLog(spark, f"{self.path}/journal")
        self._data = Folder(spark, f"{self.path}/data")
        self._own_folders = _OWN_FOLDERS.setdefault(self.path, {})
        self._text_partitions = [
            name
            for name in layout.partition_by
            if self._schema[name].dataType == StringType()
        ]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether anything has been committed at `path`."""
        return CommitLog(spark, f"{path}/journal").version() > 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "SnapshotTable":
        """Open an existing table using the layout recorded in its commit log."""
        _, entry = CommitLog(spark, f"{path}/journal").latest()
        if entry is None:
            raise FileNotFoundError(f"there is no table at {path}")
        return cls(spark, path, _parse_layout(entry))

    def snapshot(self) -> "Snapshot":
        """Return the latest snapshot of the table."""
        version, entry = self.journal.latest()
        if entry is None:
            return Snapshot(self, version, (), {})
        if _parse_layout(entry) != self.layout:
            raise ValueError(
                f"{self.path} holds another kind of table: {_parse_layout(entry)}"
            )
        return Snapshot(self, version, tuple(entry["paths"]), entry["properties"])

    def read(self) -> DataFrame:
        """Read the latest snapshot. Filters on partition columns enable partition pruning."""
        return self.snapshot().read()

    def read_paths(self, paths: Collection[str], *extra_cols: Column) -> DataFrame:
        """Read the given files and directories. `extra_cols` may reference the file source's `_metadata`."""
        string_cols = self._text_partitions
        schema = ", ".join(
            [
                self.layout.schema,
                *(f"exact_{name} string" for name in string_cols),
                f"{_COMMIT} string",
            ]
        )
        reader = self.spark.read.format(self.layout.file_format).schema(schema)
        if paths:
            reader = reader.option("basePath", f"{self.path}/data")
        df = reader.load([f"{self.path}/data/{path}" for path in paths])
        columns = [*self._schema.names, *extra_cols]
        if not string_cols:
            return df.select(*columns)

        # Read hashed and unhashed partitions separately so a filter on the original value can prune both.
        is_hashed = reduce(
            or_,
            (
                F.col(name).isNotNull() & F.col(name).startswith(_DIGEST_MARK)
                for name in string_cols
            ),
        )
        hashed_df = df.filter(is_hashed).select("*", *extra_cols)
        for name in string_cols:
            original_value = F.col(f"exact_{name}")
            hashed_df = hashed_df.filter(
                F.col(name) == _encode_partition_value(original_value)
            ).withColumn(name, original_value)
        unhashed_df = df.filter(~is_hashed).select(*columns)
        return unhashed_df.unionByName(hashed_df.select(*unhashed_df.columns))

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance rows to avoid small files. Large partitions are split by size, even if all rows are duplicates."""
        return df.hint("rebalance", *self.layout.partition_by)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition rows to avoid small files, giving a large partition's files disjoint clustering key ranges."""
        if not self.layout.cluster_by:
            return self.gather(df)
        return df.repartitionByRange(*self.layout.partition_by, *self.layout.cluster_by)

    def stage(self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Write uncommitted files, invisible to readers, without a shuffle. Return the directories to commit."""
        commit_dir = f"{_COMMIT}={uuid.uuid4().hex}"
        missing_cols = set(self.layout.optional) - set(df.columns)
        null_cols = {
            name: F.lit(None).cast(self._schema[name].dataType) for name in missing_cols
        }
        df = df.withColumns(null_cols).select(*self._schema.names)
        for name in self._text_partitions:
            df = df.withColumns(
                {
                    f"exact_{name}": F.col(name),
                    name: _encode_partition_value(F.col(name)),
                }
            )
        if self.layout.cluster_by:
            df = df.sortWithinPartitions(
                *self.layout.partition_by, *self.layout.cluster_by
            )
        writer = df.write.partitionBy(*self.layout.partition_by).options(
            maxRecordsPerFile=rows_per_file
        )
        self._own_folders[commit_dir] = None
        try:
            writer.save(
                f"{self.path}/data/{commit_dir}",
                self.layout.file_format,
                **_WRITE_OPTIONS,
            )
        except Exception:
            self.discard([commit_dir])
            raise
        if self.layout.partition_by and not self._data.children(commit_dir):
            self.discard([commit_dir])
            return []
        return [commit_dir]

    def discard(self, staged_paths: Iterable[str]) -> None:
        """Delete directories that this run has staged and won't commit."""
        for commit_dir in self._own_folders.keys() & set(
            map(commit_folder, staged_paths)
        ):
            self._data.remove(commit_dir)
            del self._own_folders[commit_dir]

    def expire(self, retired_paths: Iterable[str]) -> None:
        """Delete this run's unreferenced files once their directory's grace period ends. Retiring a path restarts it."""
        now = time.monotonic()
        grace_seconds = float(self.spark.conf.get(GRACE_SECONDS, "0"))
        for commit_dir in self._own_folders.keys() & set(
            map(commit_folder, retired_paths)
        ):
            self._own_folders[commit_dir] = now + grace_seconds
        expired_dirs = [
            commit_dir
            for commit_dir, deadline in self._own_folders.copy().items()
            if deadline and deadline <= now
        ]
        self._own_folders.update(dict.fromkeys(expired_dirs))
        for path in (
            self.subtract(expired_dirs, self.snapshot().paths) if expired_dirs else ()
        ):
            self._data.remove(path)
            self._own_folders.pop(path, None)

    def partitions_of(self, staged_paths: Iterable[str]) -> list[str]:
        """List the top-level partition directories under the staged directories."""
        return [
            child
            for commit_dir in staged_paths
            for child in self._data.children(commit_dir)
        ]

    def append(
        self, df: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Append rows and return them as stored."""
        snapshot = self.snapshot()
        staged_paths = self.stage(df)
        snapshot.commit(add=staged_paths, properties=properties)
        return self.read_paths(staged_paths)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`."""
        snapshot = self.snapshot()
        snapshot.commit(add=self.stage(df), retire=snapshot.paths)

    def swap(self, old_paths: Collection[str], new_paths: Sequence[str]) -> None:
        """Replace paths with their rewritten versions. Fails if a concurrent writer has changed any of `old_paths`."""
        snapshot = self.snapshot()
        if len(snapshot.still_live(old_paths)) < len(old_paths):
            self.discard(new_paths)
            raise ConcurrentWriteError(
                f"some of the rewritten files of {self.path} have been replaced"
            )
        snapshot.commit(add=new_paths, retire=old_paths)

    def subtract(self, paths: Iterable[str], excluded: Collection[str]) -> list[str]:
        """Return `paths` minus `excluded`, expanding partially excluded directories into their remaining children."""
        excluded, parent_dirs = set(excluded), _get_parent_dirs(excluded)

        def list_remaining(path: str) -> list[str]:
            if path in parent_dirs:
                return [
                    remaining_path
                    for child in self._data.children(path)
                    for remaining_path in list_remaining(child)
                ]
            return [] if path in excluded else [path]

        return [
            remaining_path for path in paths for remaining_path in list_remaining(path)
        ]

    def unused_paths(self) -> list[str]:
        """List unreferenced files and directories: replaced ones, and those from failed or in-progress writes."""
        commit_dirs = self._data.children() if self._data.exists() else []
        return [
            f"{self.path}/data/{path}"
            for path in self.subtract(commit_dirs, self.snapshot().paths)
        ]


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Its `properties` let a job commit its progress atomically with its data."""

    table: SnapshotTable
    version: int
    paths: tuple[str, ...]
    properties: Mapping[str, Any]

    def read(self) -> DataFrame:
        """Read this version of the table, regardless of later commits."""
        return self.table.read_paths(self.paths)

    def read_located(self, paths: Collection[str] | None = None) -> DataFrame:
        """Read `paths` (all by default), adding the `FILE` column used by `files_of` and `folders_of`."""
        file_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.table.layout.partition_by) - 2
        )
        return self.table.read_paths(
            self.paths if paths is None else paths, file_path.alias(FILE)
        )

    def still_live(self, paths: Iterable[str]) -> list[str]:
        """Filter `paths` to the files and directories that this version references in full."""
        live_paths = set(self.paths)
        return [
            path
            for path in paths
            if path in live_paths or not live_paths.isdisjoint(_get_parent_dirs([path]))
        ]

    def files_of(self, df: DataFrame) -> list[str]:
        """Return the distinct source files of `df`, which must come from `read_located`."""
        return sorted(
            unquote(row[FILE]) for row in df.select(FILE).distinct().collect()
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Like `files_of`, but for whole partitions: return a single path for each directory that is still intact."""
        live_paths = set(self.paths)
        return sorted(
            {
                file if file in live_paths else posixpath.dirname(file)
                for file in self.files_of(df)
            }
        )

    def commit(
        self,
        add: Sequence[str] = (),
        retire: Collection[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the next version, failing if this snapshot is stale. A commit with no changes is a no-op."""
        paths = (*self.table.subtract(self.paths, retire), *add)
        properties = {**self.properties, **(properties or {})}
        if (paths, properties) != (self.paths, self.properties):
            entry = {
                "layout": asdict(self.table.layout),
                "paths": paths,
                "properties": properties,
            }
            try:
                self.table.journal.append(entry, after=self.version)
            except ConcurrentWriteError:
                self.table.discard(add)
                raise
            self.table.expire(retire)


def commit_folder(path: str) -> str:
    """Return the commit directory that a table's data path belongs to."""
    return path.partition("/")[0]


def _encode_partition_value(text: Column) -> Column:
    return F.when(text.rlike(_PATH_SAFE), text).otherwise(
        F.concat(F.lit(_DIGEST_MARK), F.md5(text))
    )


def _get_parent_dirs(paths: Iterable[str]) -> set[str]:
    return {str(parent) for path in paths for parent in PurePosixPath(path).parents}


def _parse_layout(entry: Mapping[str, Any]) -> TableLayout:
    return TableLayout(
        **{
            key: tuple(value) if isinstance(value, list) else value
            for key, value in entry["layout"].items()
        }
    )
