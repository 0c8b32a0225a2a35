"""Queries that store, maintain and export results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import layouts
from threadmill.jobs import compaction, export, storage
from threadmill.jobs.releases import ReleaseManager
from threadmill.jobs.tiers import TieredResults
from threadmill.operators import results
from threadmill.plans.workspace import (
    CANARY_VERSION,
    MAIN_VERSION,
    Workspace,
    copy_result_store,
    get_input_topic,
)
from threadmill.schemas import RESULT_COLUMNS, RESULT_KEY
from threadmill.sources.snapshot_table import SnapshotTable
from threadmill.sources.tables import read_table, read_tables

OLD_RELEASE = (MAIN_VERSION, "v0.8.0")
HOT_FROM = date(2026, 5, 15)
SLICE_DAYS = (date(2026, 5, 14), date(2026, 5, 16))


def _create_result_lake(spark: SparkSession, data_dir: str) -> SnapshotTable:
    lake = Workspace(spark, "lake").table("results", layouts.RESULT_LAKE)
    storage.write_lake(
        *read_tables(spark, data_dir, "stored_results", "source_comments"), lake
    )
    return lake


def enrich_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored result with the lake's partition columns: processing date and language."""
    return results.enrich(
        *read_tables(spark, data_dir, "stored_results", "source_comments")
    )


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the result topic into a copy of the store, and return it with each row's `origin`."""
    ws = Workspace(spark, "upsert")
    store = ws.table("results", layouts.RESULT_STORE)
    stored_df = read_table(spark, data_dir, "stored_results")
    incoming_df = get_input_topic(data_dir, "result_messages").read(spark)
    storage.merge_result_messages(
        incoming_df, store, ws.topic("dead_letters"), along_with=stored_df
    )
    origin = F.when(F.col("msg_offset").isNull(), "stored").otherwise("incoming")
    return store.read().select(*RESULT_COLUMNS, origin.alias("origin"))


def write_result_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest results to a lake partitioned by date and language, and summarize each partition."""
    return results.summarize_partitions(_create_result_lake(spark, data_dir).read())


def read_lake_slice(
    spark: SparkSession,
    data_dir: str,
    language: str = "en",
    days: tuple[date, date] = SLICE_DAYS,
) -> DataFrame:
    """Write the lake, then read a date range for one language using partition pruning."""
    slice_df = storage.read_lake_partitions(
        _create_result_lake(spark, data_dir), language, *days
    )
    return slice_df.select(*RESULT_KEY, "dt", "sentiment", "toxicity", "processed_at")


def compact_result_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results as hourly files, compact them, and return daily statistics and file counts."""
    store = Workspace(spark, "compact").table("results", layouts.RESULT_STORE)
    storage.land_hourly(read_table(spark, data_dir, "stored_results"), store)
    before_df = compaction.compact(store).select(
        "dt", F.col("file_count").alias("files_before")
    )
    after_df = compaction.partition_file_stats(store.snapshot()).select(
        "dt", F.col("file_count").alias("files_after")
    )
    by_day = store.read().groupBy("dt")
    daily_stats_df = by_day.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("comment_id").alias("comment_count"),
        F.count("embedding").alias("embedded_count"),
        F.sum("toxicity").alias("toxicity_sum"),
    )
    return daily_stats_df.join(before_df, "dt").join(after_df, "dt")


def tier_results(
    spark: SparkSession, data_dir: str, cutoff: date = HOT_FROM
) -> DataFrame:
    """Split the stored results into a hot and a cold tier, and read both back as one table."""
    ws = Workspace(spark, "tiers")
    tiers = TieredResults(
        ws.table("hot", layouts.RESULT_STORE), ws.table("cold", layouts.RESULT_STORE)
    )
    tiers.load(read_table(spark, data_dir, "stored_results"), cutoff)
    return tiers.read().select(*RESULT_COLUMNS, "dt", "tier")


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest results into a serving table twice to simulate a retry, and return the table."""
    stored_df = read_table(spark, data_dir, "stored_results")
    serving_table = export.FileServingTable(
        Workspace(spark, "export").table("serving", layouts.SERVING)
    )
    export.export_results(stored_df, serving_table)
    export.export_results(stored_df, serving_table)
    return serving_table.read()


def export_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export search index documents as JSON Lines, and return them."""
    documents = Workspace(spark, "search").table("documents", layouts.SEARCH_DOCUMENTS)
    export.export_search_documents(
        *read_tables(spark, data_dir, "stored_results", "source_comments"), documents
    )
    return documents.read()


def purge_deleted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the results of deleted comments from a copy of the store, and return the remaining rows."""
    store = copy_result_store(spark, data_dir)
    audit_table = Workspace(spark, "purge").table("audit", layouts.PURGE_AUDIT)
    storage.purge_deleted(
        read_table(spark, data_dir, "comment_changes"), store, audit_table
    )
    return store.read().select(*RESULT_COLUMNS)


def switch_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a release, promote the canary, roll back, and return the results served after each switch."""
    stored_df = read_table(spark, data_dir, "stored_results")
    releases = ReleaseManager(
        Workspace(spark, "rollout").table("serving", layouts.RELEASES)
    )
    releases.publish(stored_df, OLD_RELEASE)
    releases.publish(stored_df, (CANARY_VERSION, *OLD_RELEASE))
    switched_df = releases.read().select(F.lit("switched").alias("phase"), "*")
    releases.roll_back()
    return switched_df.union(releases.read().select(F.lit("rolled_back"), "*"))
