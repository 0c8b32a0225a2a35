"""Tests for the result store and lake, including table maintenance and exports."""

import json
import math
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOON,
    at,
    change,
    changes,
    comment,
    comments,
    make_message,
    make_messages_df,
    result,
    results,
    make_result_payload,
)
from tests.compare import assert_same_rows, read_data_files, sorted_rows, sorted_values
from tests.faults import stopped_at
from threadmill import layouts
from threadmill.jobs import export, storage
from threadmill.jobs.compaction import compact
from threadmill.jobs.releases import ReleaseManager
from threadmill.jobs.tiers import TieredResults
from threadmill.schemas import RESULT_COLUMNS
from threadmill.sources.files import ConcurrentWriteError
from threadmill.sources.snapshot_table import SnapshotTable


def files_of(df):
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def read_parquet_column(file, column):
    return pq.ParquetFile(file).read([column])[column].to_pylist()


def test_merge_keeps_latest_result_and_prefers_message_on_tie(
    spark, new_table, new_topic
):
    store = new_table(layouts.RESULT_STORE)
    dead_letters = new_topic()
    stored_rows = [
        result(1, 0.1, embedding=[1.0]),
        result(2, 0.1),
        result(2, 0.1),
        result(3, 0.1),
    ]
    storage.merge_results(results(spark, *stored_rows), store)
    incoming_df = make_messages_df(
        spark,
        make_message(9, make_result_payload(1, 0.2)),
        make_message(1, make_result_payload(1, 0.3), partition=1),
        make_message(2, make_result_payload(2, 0.4, at(-1))),
        make_message(3, make_result_payload(3, 0.5, at(days=1))),
        make_message(4, make_result_payload(3, 0.6, model_version="V1")),
        make_message(5, make_result_payload(3, 7.0, at(days=2))),
    )
    storage.merge_result_messages(incoming_df, store, dead_letters)
    assert sorted_rows(store.read(), "comment_id", "toxicity", "embedding", "dt") == [
        (1, 0.3, None, date(2026, 5, 20)),
        (2, 0.1, None, date(2026, 5, 20)),
        (3, 0.5, None, date(2026, 5, 21)),
        (3, 0.6, None, date(2026, 5, 20)),
    ]
    assert sorted_values(dead_letters.read(spark), "msg_offset") == [5]


@pytest.fixture
def lake(spark, new_table):
    comments_df = comments(
        spark,
        *(comment(key, language=["EN", " en", None][key % 3]) for key in range(50))
    )
    results_df = results(
        spark,
        *(result(key * 7 % 60, processed_at=at(days=key % 2)) for key in range(120))
    )
    table = new_table(layouts.RESULT_LAKE)
    for _ in range(2):
        storage.write_lake(results_df, comments_df, table)
    return table


def test_lake_stores_deduplicated_results_in_sorted_files(lake):
    assert (
        sorted_values(lake.read(), "comment_id")
        == sorted_values(read_data_files(lake), "comment_id")
        == list(range(60))
    )
    files = files_of(lake.read())
    assert {file.parent.name for file in files} == {
        "language=en",
        "language= en",
        "language=und",
    }
    assert all(
        ids == sorted(ids)
        for ids in (read_parquet_column(file, "comment_id") for file in files)
    )


def test_lake_read_prunes_other_partitions(lake):
    for file in files_of(lake.read()):
        if file.parent.parts[-2:] != ("dt=2026-05-20", "language=en"):
            # Corrupt the files that should be pruned so that reading any of them fails.
            file.write_bytes(b"not parquet")
    partition_df = storage.read_lake_partitions(
        lake, "en", date(2026, 5, 19), date(2026, 5, 20)
    )
    assert sorted_values(partition_df, "comment_id") == list(range(0, 50, 6))


def test_arbitrary_language_values_round_trip_and_support_pruning(spark, new_table):
    languages = ["en", "x" * 300, '{"code": "' + "y" * 200 + '"}', "a\0b", "русский"]
    comments_df = comments(
        spark,
        *(comment(key, language=language) for key, language in enumerate(languages))
    )
    table = new_table(layouts.RESULT_LAKE)
    day = NOON.date()
    storage.write_lake(
        results(spark, *map(result, range(len(languages)))), comments_df, table
    )
    assert sorted_rows(table.read(), "comment_id", "language") == list(
        enumerate(languages)
    )

    for file in files_of(table.read()):
        if read_parquet_column(file, "comment_id")[0] > 1:
            # Corrupt the files that should be pruned so that reading any of them fails.
            file.write_bytes(b"not parquet")
    for key in (0, 1):
        assert sorted_values(
            storage.read_lake_partitions(table, languages[key], day, day), "comment_id"
        ) == [key]


@pytest.fixture
def fragmented(spark, new_table):
    """Build a store with three date partitions: one large with many duplicates, one small, and one single-file."""
    large_rows = [
        result(key * 37 % 400, processed_at=at(minutes=key)) for key in range(400)
    ] + [result(399)] * 200
    small_rows = [
        result(9 - key, processed_at=at(days=1, hours=key)) for key in range(5)
    ]
    store = new_table(layouts.RESULT_STORE)
    storage.land_hourly(
        results(spark, *large_rows, *small_rows, result(1, processed_at=at(days=2))),
        store,
    )
    return store


def test_each_landed_file_covers_a_single_hour(fragmented):
    for file in files_of(fragmented.read()):
        assert (
            len(
                {
                    timestamp.hour
                    for timestamp in read_parquet_column(file, "processed_at")
                }
            )
            == 1
        )


def test_compaction_preserves_rows_in_fewer_sorted_files(fragmented):
    before_df = fragmented.read()
    expected = fragmented.read().toArrow()
    compact(fragmented, rows_per_file=50)
    assert_same_rows(fragmented.read(), expected)
    assert_same_rows(read_data_files(fragmented), expected)

    files = files_of(fragmented.read())
    for ids in (read_parquet_column(file, "comment_id") for file in files):
        assert ids == sorted(ids) and len(ids) <= 50
    files_per_day = Counter(file.parent.name for file in files)
    assert (
        files_per_day["dt=2026-05-20"] < 2 * math.ceil(600 / 50)
        and files_per_day["dt=2026-05-21"] == 1
    )
    assert [file.parent.name for file in set(files) & set(files_of(before_df))] == [
        "dt=2026-05-22"
    ]

    compact(fragmented, rows_per_file=50)
    assert set(files_of(fragmented.read())) == set(files)


def test_compaction_that_loses_rows_is_not_committed(fragmented, monkeypatch):
    original_stage = SnapshotTable.stage
    snapshot_before = fragmented.snapshot()
    monkeypatch.setattr(
        SnapshotTable,
        "stage",
        lambda table, df, *args: original_stage(
            table, df.filter("comment_id > 0"), *args
        ),
    )
    with pytest.raises(RuntimeError, match="wrote 604 of 605 rows"):
        compact(fragmented)
    assert fragmented.snapshot() == snapshot_before


@pytest.mark.parametrize("overlapping", [False, True])
def test_compaction_conflicts_only_with_overlapping_writes(
    spark, fragmented, monkeypatch, overlapping
):
    original_swap = SnapshotTable.swap

    def swap_after_concurrent_write(table, old, new):
        write = storage.copy_results if overlapping else storage.land_hourly
        write(results(spark, result(-1)), table)
        original_swap(table, old, new)

    monkeypatch.setattr(SnapshotTable, "swap", swap_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError) if overlapping else nullcontext():
        compact(fragmented)
    assert fragmented.read().count() == (1 if overlapping else 607)


@pytest.mark.parametrize(
    ("file_format", "rows_per_file", "files"), [("parquet", 100, 1), ("json", 2, 2)]
)
def test_compacts_unpartitioned_table(
    spark, new_table, file_format, rows_per_file, files
):
    table = new_table(replace(layouts.COMMENTS, file_format=file_format))
    for key in range(4):
        table.append(comments(spark, comment(key)))
    compact(table, rows_per_file)
    assert len(files_of(table.read())) == files and sorted_values(
        table.read(), "id"
    ) == [0, 1, 2, 3]


def test_interrupted_tier_migration_does_not_lose_or_duplicate_rows(spark, new_table):
    tiers = TieredResults(
        new_table(layouts.RESULT_STORE), new_table(layouts.RESULT_STORE)
    )
    results_df = results(
        spark, result(0), *(result(day, processed_at=at(days=day)) for day in range(3))
    )
    for _ in range(2):
        tiers.load(results_df, date(2026, 5, 1))
    assert sorted_values(tiers.read(), "tier") == ["hot"] * 4

    with stopped_at(tiers.hot.journal, "append"):
        tiers.cool(date(2026, 5, 21))
    assert sorted_rows(tiers.read(), "comment_id", "tier") == [
        (0, "cold"),
        (0, "cold"),
        (1, "hot"),
        (2, "hot"),
    ]
    for _ in range(2):
        tiers.cool(date(2026, 5, 22))
        assert sorted_rows(tiers.read(), "comment_id", "tier") == [
            (0, "cold"),
            (0, "cold"),
            (1, "cold"),
            (2, "hot"),
        ]
    assert (
        sorted_values(tiers.hot.read(), "comment_id")
        == sorted_values(read_data_files(tiers.hot), "comment_id")
        == [2]
    )


def test_retried_purge_is_audited_once(spark, new_table):
    store = new_table(layouts.RESULT_STORE)
    audit = new_table(layouts.PURGE_AUDIT)
    stored_rows = [
        result(1),
        result(1),
        result(1, processed_at=at(days=1), model_version="v2"),
        result(2),
        result(3),
        result(3),
    ]
    storage.copy_results(results(spark, *stored_rows), store)
    changes_df = changes(
        spark,
        change(1, 1, "d"),
        change(2, 2, "d"),
        change(3, 2, "c"),
        change(4, 8, "d"),
    )

    with stopped_at(store.journal, "append"):
        storage.purge_deleted(changes_df, store, audit)
    assert store.read().count() == len(stored_rows)
    for _ in range(2):
        storage.purge_deleted(changes_df, store, audit)
        assert sorted_values(store.read(), "comment_id") == [2, 3, 3]
        assert sorted_rows(audit.read(), "comment_id", "row_count") == [(1, 3)]


def test_purge_deletes_rows_from_disk(spark, new_table):
    store = new_table(layouts.RESULT_STORE)
    storage.copy_results(
        results(spark, result(1), result(2), result(3, processed_at=at(days=1))), store
    )
    storage.purge_deleted(
        changes(spark, change(1, 1, "d")), store, new_table(layouts.PURGE_AUDIT)
    )
    assert sorted_values(read_data_files(store), "comment_id") == [2, 3]


def test_repeated_or_interrupted_export_leaves_one_row_per_key(spark, new_table):
    target = export.FileServingTable(new_table(layouts.SERVING))
    latest_rows = [result(1, 0.2, at(0.000001), embedding=[0.5, -1.0]), result(2)]
    export.export_results(results(spark, result(1, 0.1)), target)
    with stopped_at(target.table.journal, "append"):
        export.export_results(results(spark, *latest_rows), target)
    assert (
        export.export_results(
            results(spark, result(1, 0.1), *latest_rows, *latest_rows), target
        )
        == 2
    )
    assert_same_rows(
        target.read(), results(spark, *latest_rows).select(*RESULT_COLUMNS)
    )


def test_export_fails_when_target_drops_rows(spark, new_table, monkeypatch):
    target = export.FileServingTable(new_table(layouts.SERVING))
    monkeypatch.setattr(
        export.FileServingTable,
        "load",
        lambda self, df: self.table.append(df.filter("comment_id = 1")),
    )
    with pytest.raises(RuntimeError, match="1 of 2 results"):
        export.export_results(results(spark, result(1), result(2)), target)


def test_search_export_writes_one_document_per_line(spark, new_table):
    text = 'Line one\r\n"two"\u2028\\ 🙂'
    comments_df = comments(spark, comment(1, text), comment(2, " "))
    documents = new_table(layouts.SEARCH_DOCUMENTS)
    results_df = results(
        spark, result(1, 0.9, at(-1)), result(1, 0.1, NOON), result(2), result(3)
    )
    for _ in range(2):
        export.export_search_documents(results_df, comments_df, documents)
    (line,) = [
        line
        for file in Path(documents.path).glob("data/*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert (
        json.loads(line).items()
        >= {
            "document_id": "1:v1",
            "text": text,
            "language": "und",
            "toxicity": 0.1,
        }.items()
    )


def test_release_publish_is_atomic_and_can_be_rolled_back(spark, new_table):
    results_df = results(
        spark,
        result(1, 0.1),
        result(1, 0.2, at(-1)),
        result(1, 0.3, at(-9), "v2"),
        result(2, 0.4),
    )
    releases = ReleaseManager(new_table(layouts.RELEASES))
    assert releases.read().isEmpty()
    releases.publish(results_df, ["v2"])
    with pytest.raises(LookupError):
        releases.roll_back()

    releases.publish(results_df, ["v1"])
    with stopped_at(releases.table.journal, "append"):
        releases.publish(results_df, ["v2", "v1"])
    previous_df = releases.read()
    releases.publish(results_df, ["v2", "v1"])
    assert sorted_values(previous_df, "toxicity") == [0.1, 0.4] and sorted_values(
        releases.read(), "toxicity"
    ) == [0.3, 0.4]
    for _ in range(2):
        releases.roll_back()
        assert sorted_values(releases.read(), "toxicity") == [0.1, 0.4]
    assert releases.table.read().count() == 4
