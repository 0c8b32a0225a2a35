"""Small-file compaction for snapshot tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.sources.scratch import materialize
from threadmill.sources.snapshot_table import (
    FILE,
    ROWS_PER_FILE,
    Snapshot,
    SnapshotTable,
)


def partition_file_stats(snapshot: Snapshot) -> DataFrame:
    """Return `row_count`, `file_count` and `largest_file` (in rows) for each partition."""
    return _partition_stats(_file_stats(snapshot))


def _file_stats(snapshot: Snapshot) -> DataFrame:
    """Return each file's row `count` along with its partition's statistics."""
    partition_cols = snapshot.table.layout.partition_by
    aggregations = {
        "row_count": F.sum("count"),
        "file_count": F.count("*"),
        "largest_file": F.max("count"),
    }
    file_row_counts = snapshot.read_located().groupBy(*partition_cols, FILE).count()
    return file_row_counts.withColumns(
        {
            name: agg.over(Window.partitionBy(*partition_cols))
            for name, agg in aggregations.items()
        }
    )


def _partition_stats(file_stats: DataFrame) -> DataFrame:
    return file_stats.drop(FILE, "count").distinct()


def compact(table: SnapshotTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite partitions with at least twice the target file count, or an oversized file, in clustering order.

    The new files become visible to readers only after their row count is verified. Concurrent streaming
    appends are safe. Returns the `partition_file_stats` from before compaction.
    """
    snapshot = table.snapshot()
    partition_cols = table.layout.partition_by
    cluster_cols = table.layout.cluster_by
    file_stats = materialize(_file_stats(snapshot))
    target_file_count = F.ceil(F.col("row_count") / rows_per_file)
    files_to_compact = file_stats.filter(
        (F.col("file_count") >= 2 * target_file_count)
        | (F.col("largest_file") > rows_per_file)
    )

    def get_paths_and_row_count(selected_files: DataFrame) -> tuple[list[str], int]:
        paths = snapshot.folders_of(selected_files)
        return paths, selected_files.select(F.sum("count")).first()[0] if paths else 0

    small_paths, small_row_count = get_paths_and_row_count(
        files_to_compact.filter(target_file_count == 1)
    )
    large_paths, large_row_count = get_paths_and_row_count(
        files_to_compact.filter(target_file_count > 1)
    )
    staged_paths = []
    if small_paths:
        df = table.read_paths(small_paths)
        staged_paths += table.stage(
            df.repartition(*partition_cols) if partition_cols else df.repartition(1),
            rows_per_file,
        )
    if large_paths:
        # Target two files per task to limit undersized files. The last sort key salts duplicate keys to avoid skew.
        row_identifier = (
            "_metadata.row_index" if table.layout.file_format == "parquet" else "*"
        )
        df = table.read_paths(
            large_paths,
            F.xxhash64("_metadata.file_name", row_identifier).alias("_origin"),
        )
        num_tasks = max(1, large_row_count // (2 * rows_per_file))
        staged_paths += table.stage(
            df.repartitionByRange(num_tasks, *partition_cols, *cluster_cols, "_origin"),
            rows_per_file,
        )

    written_count = table.read_paths(staged_paths).count()
    if written_count != small_row_count + large_row_count:
        table.discard(staged_paths)
        raise RuntimeError(
            f"compacting {table.path} wrote {written_count} of {small_row_count + large_row_count} rows"
        )
    table.swap(small_paths + large_paths, staged_paths)
    return _partition_stats(file_stats)
