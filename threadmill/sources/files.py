"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

import json
import uuid
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has appended to a commit log since this writer read it."""


class Folder:
    """A directory on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._root = self._hadoop.Path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop.Path(self._root, name)

    def exists(self, name: str = ".") -> bool:
        """Return whether `name` exists in this directory. Checks the directory itself by default."""
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._root)

    def children(self, parent: str = ".") -> list[str]:
        """List the entries in `parent` as sorted paths relative to this directory, excluding hidden files."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(parent))
        )
        return sorted(
            str(PurePosixPath(parent, name))
            for name in names
            if not name.startswith(("_", "."))
        )

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory written by the caller."""
        self._fs.delete(self._child(name), True)
        self._fs.cancelDeleteOnExit(self._child(name))

    def remove_at_exit(self, name: str) -> None:
        """Mark a file or subdirectory written by the caller for deletion when the application exits."""
        self._fs.deleteOnExit(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._fs.rename(temp_path, self._child(name))


class CommitLog:
    """A durable, append-only log of versioned JSON files. The highest version is the current state.

    Entries are never overwritten, so the previous entry stays current if a writer crashes. Simultaneous writes
    are detected only on file systems where rename fails if the destination exists, such as HDFS.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}.json"

    def version(self) -> int:
        """Return the latest version, or 0 if empty. Versions are contiguous, so exponential search avoids a listing."""
        low, high = 0, 1
        while self._folder.exists(self._name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.exists(self._name(mid)) else (low, mid)
            )
        return low

    def read(self, version: int) -> dict[str, Any]:
        """Read the entry for the given version."""
        return json.loads(self._folder.read_text(self._name(version)))

    def latest(self) -> tuple[int, dict[str, Any] | None]:
        """Return the latest version and its entry, or `(0, None)` if the log is empty."""
        version = self.version()
        return version, self.read(version) if version else None

    def append(self, entry: dict[str, Any], after: int) -> None:
        """Commit `entry` as version `after + 1`. Raises `ConcurrentWriteError` if that version already exists."""
        if not self._folder.create_text(self._name(after + 1), json.dumps(entry)):
            raise ConcurrentWriteError(f"{self.path} has moved on from version {after}")
