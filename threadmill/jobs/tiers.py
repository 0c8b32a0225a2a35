"""Hot/cold tiering: recent results stay on fast storage and older ones move to cheap storage."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.jobs.storage import copy_results
from threadmill.operators.results import with_processing_date
from threadmill.sources.snapshot_table import SnapshotTable

# Cold table property that lists the hot paths copied by the most recent migration.
_MIGRATED_KEY = "taken_over"


@dataclass(frozen=True)
class TieredResults:
    """Hot and cold tables with the same layout, partitioned by `dt` and read as a single table.

    Upserts into the hot tier don't check the cold tier, so use `get_latest_results` to deduplicate across both.
    """

    hot: SnapshotTable
    cold: SnapshotTable

    def load(self, results: DataFrame, cutoff: date) -> None:
        """Overwrite both tiers with `results`: rows before `cutoff` go to cold, the rest to hot."""
        dated_results = with_processing_date(results)
        copy_results(dated_results.filter(F.col("dt") < cutoff), self.cold)
        copy_results(dated_results.filter(F.col("dt") >= cutoff), self.hot)

    def cool(self, cutoff: date) -> None:
        """Migrate hot partitions older than `cutoff` to the cold tier.

        The cold commit records the migrated paths. If the job fails before they are removed from
        the hot tier, readers skip them and the next run completes the migration.
        """
        self._release_moved()
        hot = self.hot.snapshot()
        to_migrate = hot.folders_of(hot.read_located().filter(F.col("dt") < cutoff))
        if to_migrate:
            cold = self.cold.snapshot()
            cold.commit(
                add=self.cold.stage(self.hot.read_paths(to_migrate)),
                properties={_MIGRATED_KEY: to_migrate},
            )
            self._release_moved()

    def _release_moved(self) -> None:
        hot = self.hot.snapshot()
        hot.commit(retire=self.cold.snapshot().properties.get(_MIGRATED_KEY, ()))

    def read(self) -> DataFrame:
        """Read both tiers, returning each row once with a `tier` column for its source."""
        hot = self.hot.snapshot()
        cold = self.cold.snapshot()
        hot_df = self.hot.read_paths(
            self.hot.subtract(hot.paths, cold.properties.get(_MIGRATED_KEY, ()))
        )
        return hot_df.withColumn("tier", F.lit("hot")).unionByName(
            cold.read().withColumn("tier", F.lit("cold"))
        )
