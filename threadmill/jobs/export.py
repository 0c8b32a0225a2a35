"""Export results to downstream serving systems."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.jobs.upsert import upsert
from threadmill.operators.results import get_latest_results, build_search_documents
from threadmill.schemas import RESULT_KEY
from threadmill.sources.snapshot_table import SnapshotTable


class ServingTable(Protocol):
    """A table for dashboards with one row per comment and model version; see also `DatabaseServingTable`."""

    def load(self, results: DataFrame) -> None:
        """Atomically upsert results, creating the table if needed. The results must be unique by key."""

    def read(self) -> DataFrame:
        """Read the results in the serving table."""


@dataclass(frozen=True)
class FileServingTable:
    """A serving table backed by a `layouts.SERVING` table, for engines that query Parquet."""

    table: SnapshotTable

    def load(self, results: DataFrame) -> None:
        upsert(self.table, results, RESULT_KEY, ["processed_at"])

    def read(self) -> DataFrame:
        return self.table.read()


def export_results(results: DataFrame, target: ServingTable) -> int:
    """Load the latest results, verify that each key appears exactly once in the target, and return the count."""
    target.load(get_latest_results(results))

    target_key_counts = (
        target.read().groupBy(*RESULT_KEY).agg(F.count("*").alias("copies"))
    )
    joined = (
        results.select(*RESULT_KEY)
        .distinct()
        .join(target_key_counts, list(RESULT_KEY), "left")
    )
    expected_count, loaded_count = joined.select(
        F.count("*"), F.count_if(F.col("copies") == 1)
    ).first()
    if loaded_count != expected_count:
        raise RuntimeError(
            f"the serving table holds {loaded_count} of {expected_count} results exactly once"
        )
    return loaded_count


def export_search_documents(
    results: DataFrame, comments: DataFrame, target: SnapshotTable
) -> list[str]:
    """Overwrite a `layouts.SEARCH_DOCUMENTS` table and return its JSON Lines file paths for the indexer."""
    target.replace(build_search_documents(results, comments))
    return target.read().inputFiles()
