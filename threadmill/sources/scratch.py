"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from threadmill.sources.files import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Use small row groups and check their size from the first row to bound memory use, even with multi-megabyte rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local sessions fall back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="threadmill-")
        Folder(spark, checkpoint_dir).remove_at_exit(".")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that they survive executor loss."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block, such as a micro-batch. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Scratch:
    """Manages a job's intermediate tables, which truncate lineage and survive executor loss.

    A table is deleted when it is released, when this context manager exits, or at the latest when the
    application exits. No other data is ever deleted.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._purpose = prefix
        self._root = get_scratch_dir(spark)
        self._folder = Folder(spark, self._root)
        self._names: dict[DataFrame, str] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet in the scratch directory, and return a DataFrame that reads them back."""
        name = f"{self._purpose}-{uuid.uuid4().hex}"
        with _shuffle_cleanup_enabled(rows.sparkSession):
            rows.write.options(**_PARQUET_OPTIONS).parquet(f"{self._root}/{name}")
        self._folder.remove_at_exit(name)
        table = self._spark.read.schema(rows.schema).parquet(f"{self._root}/{name}")
        self._names[table] = name
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `keep`. They must not be read afterwards."""
        for table in tables:
            self._folder.remove(self._names.pop(table))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._names)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on query completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
