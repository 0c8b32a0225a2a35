"""Shared helpers for the built-in queries: input topics, output workspaces and stored model versions."""

from pyspark.sql import SparkSession

from threadmill import layouts
from threadmill.jobs.storage import copy_results
from threadmill.sources.scratch import new_scratch_path
from threadmill.sources.snapshot_table import TableLayout, SnapshotTable
from threadmill.sources.tables import read_table, table_path
from threadmill.sources.topics import FolderTopic, StreamSettings

MAIN_VERSION = "v0.9.0"
CANARY_VERSION = "v1.1.0"


def get_input_topic(data_dir: str, name: str) -> FolderTopic:
    """Return a topic backed by the named message table."""
    return FolderTopic(table_path(data_dir, name))


class Workspace:
    """A new directory on shared storage for the outputs of a single query run."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._root = new_scratch_path(spark, prefix)
        self.stream = StreamSettings(self.path("checkpoint"))

    def path(self, name: str) -> str:
        """Return the path of `name` in the workspace."""
        return f"{self._root}/{name}"

    def topic(self, name: str) -> FolderTopic:
        """Return a topic stored in the workspace."""
        return FolderTopic(self.path(name))

    def table(self, name: str, layout: TableLayout) -> SnapshotTable:
        """Return a table stored in the workspace."""
        return SnapshotTable(self._spark, self.path(name), layout)


def copy_result_store(spark: SparkSession, data_dir: str) -> SnapshotTable:
    """Copy the stored results into a new table that jobs can modify."""
    store = Workspace(spark, "store").table("results", layouts.RESULT_STORE)
    copy_results(read_table(spark, data_dir, "stored_results"), store)
    return store
