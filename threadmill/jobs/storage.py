"""Jobs that load results into the store and the lake, read them back, and purge those of deleted comments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.times import HOUR, floor_div, to_micros
from threadmill.jobs.upsert import upsert
from threadmill.operators.changes import get_deleted_ids
from threadmill.operators.decoding import filter_valid, decode_results
from threadmill.operators.encoding import encode_dead_letters
from threadmill.operators.relational import broadcast_if_small
from threadmill.operators.results import (
    get_latest_results,
    enrich,
    with_processing_date,
)
from threadmill.schemas import POSITION_COLUMNS, RESULT_COLUMNS, RESULT_KEY
from threadmill.sources.scratch import materialize
from threadmill.sources.snapshot_table import FILE, SnapshotTable
from threadmill.sources.topics import Topic

# Upserts keep the latest result. Ties go to the highest message position; a null position ranks lowest.
RESULT_ORDER = ("processed_at", *POSITION_COLUMNS)


def copy_results(results: DataFrame, store: SnapshotTable) -> None:
    """Overwrite a `layouts.RESULT_STORE` table with `results`, including duplicates and superseded rows."""
    store.replace(store.gather(with_processing_date(results)))


def land_hourly(results: DataFrame, store: SnapshotTable) -> None:
    """Append results to a store as if loaded hourly, so that each file covers a single `processed_at` hour."""
    # Each task handles one hour of the day and writes one file per date. A busy hour is spread over several tasks.
    tasks_per_hour = -(-int(store.spark.conf.get("spark.sql.shuffle.partitions")) // 24)
    hour = F.pmod(floor_div(F.unix_micros("processed_at"), to_micros(HOUR)), F.lit(24))
    partition_id = hour * tasks_per_hour + F.pmod(
        F.hash("comment_id", "processed_at"), F.lit(tasks_per_hour)
    )
    store.append(
        with_processing_date(results).repartitionById(
            24 * tasks_per_hour, partition_id.cast("int")
        )
    )


def merge_results(results: DataFrame, store: SnapshotTable) -> None:
    """Upsert results into a store that holds one row per comment and model version."""
    with_null_position = results.withColumns(
        {name: F.lit(None).cast("bigint") for name in POSITION_COLUMNS}
    )
    upsert(store, with_processing_date(with_null_position), RESULT_KEY, RESULT_ORDER)


def merge_result_messages(
    messages: DataFrame,
    store: SnapshotTable,
    dead_letters: Topic,
    along_with: DataFrame | None = None,
) -> None:
    """Upsert valid result messages and any results in `along_with` into the store; dead-letter invalid messages."""
    decoded = decode_results(messages)
    dead_letters.write(encode_dead_letters(decoded))
    results = filter_valid(decoded).select(*RESULT_COLUMNS, *POSITION_COLUMNS)
    if along_with is not None:
        results = results.unionByName(
            along_with.select(*RESULT_COLUMNS), allowMissingColumns=True
        )
    upsert(store, with_processing_date(results), RESULT_KEY, RESULT_ORDER)


def write_lake(results: DataFrame, comments: DataFrame, lake: SnapshotTable) -> None:
    """Overwrite a `layouts.RESULT_LAKE` table with the latest results, enriched from `comments`."""
    lake.replace(lake.cluster(enrich(get_latest_results(results), comments)))


def read_lake_partitions(
    lake: SnapshotTable, language: str, start_date: date, end_date: date
) -> DataFrame:
    """Read one language's results for an inclusive date range. All other partitions are pruned."""
    return lake.read().filter(
        (F.col("language") == language) & F.col("dt").between(start_date, end_date)
    )


def purge_deleted(
    changes: DataFrame, store: SnapshotTable, audit: SnapshotTable
) -> None:
    """Remove all results of deleted comments, rewriting only the affected files.

    The ids and row counts are first written to the store's `layouts.PURGE_AUDIT` table, under the store
    version they were read from. A retry replaces those entries instead of duplicating them.
    """
    snapshot = store.snapshot()
    deleted_ids = broadcast_if_small(materialize(get_deleted_ids(changes)))
    counts = materialize(
        snapshot.read_located()
        .join(deleted_ids, "comment_id")
        .groupBy("comment_id", FILE)
        .count()
    )
    affected_files = snapshot.files_of(counts)
    if not affected_files:
        return

    entries = counts.groupBy("comment_id").agg(F.sum("count").alias("row_count"))
    audit_log = audit.snapshot()
    stale_paths = audit_log.folders_of(
        audit_log.read_located().filter(F.col("store_version") == snapshot.version)
    )
    audit_log.commit(
        add=audit.stage(entries.withColumn("store_version", F.lit(snapshot.version))),
        retire=stale_paths,
    )

    retained_rows = store.read_paths(affected_files).join(
        deleted_ids, "comment_id", "left_anti"
    )
    store.swap(affected_files, store.stage(retained_rows))
