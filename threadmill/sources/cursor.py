"""The incremental extraction cursor for the comments table, and its persistence between runs."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threadmill.sources.files import CommitLog

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True, order=True)
class Cursor:
    """A keyset pagination cursor over `(created_at, id)`. Defaults to the starting position of the first run."""

    created_at: datetime = _EPOCH
    id: int = 0

    def __post_init__(self) -> None:
        if self.created_at.tzinfo is None:
            object.__setattr__(self, "created_at", self.created_at.replace(tzinfo=UTC))

    @classmethod
    def from_micros(cls, created_micros: int, comment_id: int) -> "Cursor":
        """Create a cursor from a timestamp in microseconds since the Unix epoch."""
        return cls(_EPOCH + timedelta(microseconds=created_micros), comment_id)

    @classmethod
    def from_json(cls, data: dict[str, Any] | None) -> "Cursor":
        """Deserialize the output of `to_json`, or return the initial cursor if `data` is None."""
        return (
            cls(datetime.fromisoformat(data["last_created_at"]), data["last_id"])
            if data
            else cls()
        )

    def to_json(self) -> dict[str, Any]:
        """Serialize the cursor to a JSON-compatible dict."""
        return {"last_created_at": self.created_at.isoformat(), "last_id": self.id}

    def as_struct(self) -> Column:
        """Return the cursor as a struct literal comparable with `struct(created_at, id)`."""
        return F.struct(
            F.lit(self.created_at).alias("created_at"),
            F.lit(self.id).cast("bigint").alias("id"),
        )

    def is_passed(self) -> Column:
        """Return a filter for comments strictly after the cursor, in a form that supports predicate pushdown."""
        created_at = F.col("created_at")
        cursor_ts = F.lit(self.created_at)
        return (created_at >= cursor_ts) & (
            (created_at > cursor_ts) | (F.col("id") > self.id)
        )


class CursorStore:
    """Persists a cursor in a directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = CommitLog(spark, path)
        self._version, entry = self._journal.latest()
        self.position = Cursor.from_json(entry)

    def advance(self, position: Cursor) -> None:
        """Commit a new position. Raises `ConcurrentWriteError` if another run has committed since this one started."""
        self._journal.append(position.to_json(), after=self._version)
        self._version += 1
        self.position = position
