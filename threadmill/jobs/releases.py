"""Blue/green rollouts: readers get one result per comment, all from the same release."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.relational import latest
from threadmill.schemas import RESULT_COLUMNS
from threadmill.sources.snapshot_table import SnapshotTable


def released_results(results: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Return each comment's latest result from the first model version in `versions` that scored it."""
    version_rank = F.array_position(
        F.lit(list(versions)).cast("array<string>"), F.col("model_version")
    )
    candidates = results.filter(F.col("model_version").isin(*versions)).withColumn(
        "preference", -version_rank
    )
    return latest(candidates, ["comment_id"], ["preference", "processed_at"]).select(
        *RESULT_COLUMNS
    )


@dataclass(frozen=True)
class ReleaseManager:
    """Manages the live and standby releases in a `layouts.RELEASES` table. Switching takes a single commit."""

    table: SnapshotTable

    def publish(self, results: DataFrame, versions: Sequence[str]) -> None:
        """Stage a release and make it live. The current release becomes the standby; the old standby is dropped."""
        snapshot = self.table.snapshot()
        release_no = snapshot.version + 1
        standby = snapshot.properties.get("standby")
        release_df = self.table.cluster(
            released_results(results, versions).withColumn(
                "release_no", F.lit(release_no)
            )
        )
        release = {
            "number": release_no,
            "versions": list(versions),
            "paths": self.table.stage(release_df),
        }
        roles = {"live": release, "standby": snapshot.properties.get("live")}
        snapshot.commit(
            add=release["paths"],
            retire=standby["paths"] if standby else (),
            properties=roles,
        )

    def roll_back(self) -> None:
        """Make the older of the two releases live, unless it already is. This is a metadata-only operation."""
        snapshot = self.table.snapshot()
        live, standby = (snapshot.properties.get(role) for role in ("live", "standby"))
        if standby is None:
            raise LookupError(f"{self.table.path} has no earlier release")
        if standby["number"] < live["number"]:
            snapshot.commit(properties={"live": standby, "standby": live})

    def read(self) -> DataFrame:
        """Read the live release. The DataFrame stays pinned to that release across the next switch."""
        live = self.table.snapshot().properties.get("live")
        return self.table.read_paths(live["paths"] if live else []).drop("release_no")
