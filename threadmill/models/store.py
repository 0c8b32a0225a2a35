"""Versioned storage for trained models."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from threadmill.sources.files import CommitLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelVersion:
    """Metadata for a saved version: its model kind, artifact path and holdout metrics."""

    number: int
    kind: str
    path: str
    quality: Mapping[str, Any]


class ModelStore:
    """Registry of one model's versions, numbered from 1. A version is visible only once saved and evaluated."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._journal = CommitLog(spark, f"{self.path}/versions")

    def new_path(self) -> str:
        """Return a unique path for a model's artifacts."""
        return f"{self.path}/files/{uuid.uuid4().hex}"

    def publish(self, kind: str, path: str, metrics: Mapping[str, Any]) -> ModelVersion:
        """Register the artifacts at `path`, obtained from `new_path`, as the next version."""
        previous_version = self._journal.version()
        entry = {
            "kind": kind,
            "files": path.removeprefix(f"{self.path}/"),
            "quality": metrics,
        }
        self._journal.append(entry, after=previous_version)
        logger.info(
            "saved version %d in %s; held-out quality: %s",
            previous_version + 1,
            self.path,
            metrics,
        )
        return self.version(previous_version + 1)

    def version(self, number: int | None = None) -> ModelVersion:
        """Return the version with the given number, defaulting to the latest."""
        latest_version = self._journal.version()
        number = latest_version if number is None else number
        if not 1 <= number <= latest_version:
            raise LookupError(f"{self.path} has no version {number}")
        entry = self._journal.read(number)
        return ModelVersion(
            number, entry["kind"], f"{self.path}/{entry['files']}", entry["quality"]
        )
