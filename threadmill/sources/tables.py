"""Readers for plain Parquet tables with declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from threadmill import schemas
from threadmill.sources.files import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables declared in `schemas.TABLE_SCHEMAS`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming files, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not Folder(spark, path).is_file():
        return reader.parquet(path)
    # The file source only accepts a single file as a glob pattern. Directories must not be globbed:
    # that bypasses their commit log and picks up files from failed batches.
    parent, separator, filename = re.sub(r"([*?\[\]{},\\])", r"\\\1", path).rpartition(
        "/"
    )
    return reader.parquet(f"{parent}{separator}{{{filename}}}")
