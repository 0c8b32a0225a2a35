"""Tests for atomic commits and upserts on snapshot tables."""

import random
import time
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tests.compare import read_data_files, executed_plan, sorted_rows, sorted_values
from tests.faults import stopped_at
from threadmill.jobs import key_index
from threadmill.jobs.compaction import compact
from threadmill.jobs.upsert import upsert
from threadmill.sources import snapshot_table
from threadmill.sources.files import ConcurrentWriteError, CommitLog
from threadmill.sources.scratch import get_scratch_dir
from threadmill.sources.snapshot_table import TableLayout, Snapshot, SnapshotTable

LAYOUT = TableLayout(
    "key bigint, rank bigint, part string", partition_by=("part",), cluster_by=("key",)
)


@pytest.fixture
def rows(spark):
    return lambda *records: table(spark, LAYOUT.schema, records)


def unused_files(target):
    paths = [Path(path) for path in target.unused_paths()]
    return [
        file
        for path in paths
        for file in ([path] if path.is_file() else path.rglob("*.parquet"))
    ]


def test_commit_log_returns_latest_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    assert commit_log.latest() == (0, None)
    for version in range(1, 12):
        commit_log.append({"é": version}, after=version - 1)
        assert commit_log.latest() == (version, {"é": version})


def test_reads_have_snapshot_isolation(rows, new_table, grace):
    target = new_table(LAYOUT)
    assert target.read().columns == ["key", "rank", "part"] and target.read().isEmpty()
    target.append(rows((1, 1, "a")))
    snapshot_df = target.read()
    target.replace(rows((2, 1, "b")))
    assert sorted_rows(snapshot_df) == [(1, 1, "a")]
    assert sorted_rows(target.read()) == [(2, 1, "b")]
    target.replace(rows())
    assert target.read().isEmpty()


def test_failed_write_leaves_table_unchanged(rows, new_table):
    target = new_table(LAYOUT)
    target.append(rows((1, 1, "a")))
    failing_df = (
        rows((2, 1, "a"), (3, 1, "b"))
        .repartition(2)
        .filter(F.assert_true(F.col("key") < 3, "bad row").isNull())
    )
    with pytest.raises(Exception, match="bad row"):
        target.replace(failing_df)
    assert (
        sorted_rows(target.read())
        == sorted_rows(read_data_files(target))
        == [(1, 1, "a")]
    )


def test_stale_snapshot_cannot_commit(rows, new_table):
    target = new_table(LAYOUT)
    stale_snapshot = target.snapshot()
    target.append(rows((1, 1, "a")))
    with pytest.raises(ConcurrentWriteError):
        stale_snapshot.commit(add=target.stage(rows((2, 1, "a"))))
    assert (
        sorted_values(target.read(), "key")
        == sorted_values(read_data_files(target), "key")
        == [1]
    )


def test_replaced_files_are_deleted_on_first_commit_after_grace_period(
    rows, new_table, grace, monkeypatch
):
    target = new_table(LAYOUT)
    for key in (1, 2):
        target.replace(rows((key, 1, "a")))
    assert sorted_values(read_data_files(target), "key") == [1, 2]
    monkeypatch.setattr(
        snapshot_table,
        "time",
        SimpleNamespace(monotonic=lambda: time.monotonic() + 3601),
    )
    target.append(rows((3, 1, "a")))
    assert sorted_values(read_data_files(target), "key") == [2, 3]


def test_unused_files_from_another_run_are_listed_but_not_deleted(
    spark, rows, new_table, monkeypatch
):
    previous_run_table = new_table(LAYOUT)
    previous_run_table.append(rows((1, 1, "a")))
    monkeypatch.setattr(snapshot_table, "_OWN_FOLDERS", {})
    target = SnapshotTable.open(spark, previous_run_table.path)
    target.replace(rows((2, 1, "a")))
    assert [
        sorted_values(pq.ParquetFile(file).read(), "key")
        for file in unused_files(target)
    ] == [[1]]


def test_table_layout_is_persisted_and_validated(spark, rows, new_table):
    target = new_table(LAYOUT)
    with pytest.raises(FileNotFoundError):
        SnapshotTable.open(spark, target.path)
    target.append(rows((1, 1, "a")))
    assert SnapshotTable.open(spark, target.path).layout == LAYOUT
    with pytest.raises(ValueError, match="another kind of table"):
        SnapshotTable(spark, target.path, TableLayout("key bigint")).read()


@pytest.mark.parametrize("locate", [Snapshot.files_of, Snapshot.folders_of])
def test_edge_case_partition_values_round_trip_and_can_be_removed(
    rows, new_table, locate, grace
):
    partitions = [
        " en",
        "en ",
        "a/b",
        "50%",
        "a+b",
        "x=y",
        "{a,b}",
        "}",
        "*",
        "[",
        "007",
        "..",
        "_x",
        "null",
        "a:b",
        "a\\b",
    ]
    partitions += [
        "",
        "x" * 300,
        '{"a":1}' * 40,
        "%" * 64,
        "a\0b",
        "a\n",
        "日本語",
        "~",
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    target = new_table(LAYOUT)
    target.append(
        rows(*((key, 0, partition) for key, partition in enumerate(partitions)))
    )
    assert sorted_values(target.read(), "part") == [None, *sorted(partitions[:-1])]
    for parity, remaining in ((0, partitions[1::2]), (1, [])):
        snapshot = target.snapshot()
        snapshot.commit(
            retire=locate(
                snapshot, snapshot.read_located().filter(F.col("key") % 2 == parity)
            )
        )
        assert Counter(sorted_values(target.read(), "part")) == Counter(remaining)
        assert len(unused_files(target)) == len(partitions) - len(remaining)


def test_out_of_order_upserts_keep_highest_rank_per_key(rows, new_table, monkeypatch):
    monkeypatch.setattr(key_index, "WINDOW_BITS", 3)
    monkeypatch.setattr(key_index, "FOLD_AT", 2)
    rng = random.Random(5)
    updates = [
        (rng.randrange(15), rank, rng.choice("abc"))
        for rank in rng.sample(range(100), 60)
    ]
    target = new_table(LAYOUT)
    for batch in (updates[:25], [], updates[20:45], updates[45:]):
        upsert(target, rows(*batch), ["key"], ["rank"])
    expected = sorted({row[0]: row for row in sorted(updates)}.values())
    assert (
        sorted_rows(target.read()) == sorted_rows(read_data_files(target)) == expected
    )

    version = target.snapshot().version
    upsert(target, rows(*updates), ["key"], ["rank"])
    assert target.snapshot().version == version


def test_upsert_rewrites_only_files_with_replaced_rows(rows, new_table, grace):
    target = new_table(LAYOUT)
    initial_df = rows((1, 1, "a"), (2, 1, "a"), (3, 1, "a"), (4, 1, "b")).coalesce(1)
    target.snapshot().commit(add=target.stage(initial_df, rows_per_file=2))
    upsert(target, rows((1, 2, "b"), (4, 0, "a")), ["key"], ["rank"])
    expected = [(1, 2, "b"), (2, 1, "a"), (3, 1, "a"), (4, 1, "b")]
    assert sorted_rows(target.read()) == expected
    assert [
        sorted_values(pq.ParquetFile(file).read(), "key")
        for file in unused_files(target)
    ] == [[1, 2]]

    # The logically deleted file still shares a directory with an active one, so compaction must not reintroduce it.
    compact(target)
    assert (
        sorted_rows(target.read()) == expected and len(target.read().inputFiles()) == 2
    )


def test_upsert_of_new_and_existing_keys_skips_unrelated_files(spark, rows, new_table):
    target = new_table(LAYOUT)
    window_size = 1 << key_index.WINDOW_BITS
    for batch in (
        [(-1, 1, "old"), (0, 1, "unrelated"), (window_size, 1, "unrelated")],
        [(2 * window_size, 1, "recent")],
    ):
        upsert(target, rows(*batch), ["key"], ["rank"])
    root = Path(target.path)
    unrelated_files = [
        *root.glob("data/*/part=unrelated/*.parquet"),
        *root.glob("keys/data/*/id_window=[01]/*.parquet"),
    ]
    assert len(unrelated_files) >= 3
    for file in unrelated_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not parquet")

    checkpoints = set(Path(get_scratch_dir(spark)).rglob("rdd-*"))
    upsert(
        target,
        rows((-1, 2, "new"), *((3 * window_size + key, 1, "new") for key in range(50))),
        ["key"],
        ["rank"],
    )
    assert sorted_values(target.read().filter("part != 'unrelated'"), "part") == [
        "new"
    ] * 51 + ["recent"]
    assert set(Path(get_scratch_dir(spark)).rglob("rdd-*")) <= checkpoints


def read_indexed_keys(target):
    return sorted_values(
        SnapshotTable.open(target.spark, f"{target.path}/keys").read(), "key"
    )


def test_key_index_includes_only_files_retained_by_upsert(rows, new_table):
    target = new_table(LAYOUT)
    upsert(target, rows((1, 1, "edited"), (2, 1, "lasting")), ["key"], ["rank"])
    for rank in (2, 3):
        upsert(target, rows((1, rank, "edited")), ["key"], ["rank"])
        assert read_indexed_keys(target) == [2]
    assert (
        sorted_rows(target.read())
        == sorted_rows(read_data_files(target))
        == [(1, 3, "edited"), (2, 1, "lasting")]
    )


def test_key_range_filter_is_pushed_down_to_unindexed_files(
    spark, rows, new_table, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    target = new_table(LAYOUT)
    target.append(rows(*((key, 1, "a") for key in range(10))))
    candidates_df = key_index.KeyIndex(target, ["key"]).rows_near(
        target.snapshot(), table(spark, "key bigint", [(3,), (5,)])
    )
    assert sorted_values(candidates_df, "key") == [3, 4, 5]
    assert "GreaterThanOrEqual(key,3), LessThanOrEqual(key,5)" in executed_plan(
        candidates_df
    )


@pytest.mark.parametrize("after", [False, True])
def test_upserts_match_existing_rows_after_crash_at_commit(rows, new_table, after):
    target = new_table(LAYOUT)
    upsert(target, rows((1, 1, "a"), (2, 1, "b"), (3, 1, "c")), ["key"], ["rank"])
    with stopped_at(target.journal, "append", after):
        upsert(target, rows((1, 2, "a")), ["key"], ["rank"])
    for batch in ([(1, 2, "a"), (2, 0, "late")], [(3, 2, "c")]):
        upsert(target, rows(*batch), ["key"], ["rank"])
    assert sorted_rows(target.read()) == [(1, 2, "a"), (2, 1, "b"), (3, 2, "c")]


def test_upsert_replaces_all_duplicates_of_a_key_and_never_matches_null_keys(
    rows, new_table
):
    target = new_table(LAYOUT)
    target.append(
        rows((1, None, "a"), (1, None, "b"), (2, 5, None), (2, 5, None), (3, 1, "c"))
    )
    upsert(
        target,
        rows((1, 1, None), (1, 1, None), (2, 4, "a"), (3, None, "a"), (None, 1, "a")),
        ["key"],
        ["rank"],
    )
    assert sorted_rows(target.read()) == [
        (None, 1, "a"),
        (1, 1, None),
        (2, 5, None),
        (2, 5, None),
        (3, 1, "c"),
    ]
