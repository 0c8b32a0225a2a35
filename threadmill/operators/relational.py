"""Generic DataFrame helpers that mitigate key skew and avoid recomputing expensive expressions."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About 100 MB as a hash table, for key-only rows.
MAX_BROADCAST_ROWS = 2_000_000

# Approximate number of ranges pushed down for integer keys, so that one outlier doesn't widen the range for the rest.
_MAX_PUSHDOWN_RANGES = 32


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest_rows.select(*keys, "_winner.*").select(*df.columns)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key` within each Arrow batch, without a shuffle.

    Unlike in batch queries, streaming `dropDuplicates` does no partial aggregation before its shuffle.
    Running this first prevents a heavily duplicated key from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often downstream filters reference it.

    Pushing a predicate below a projection inlines a copy of the expression for every reference.
    Wrapping the expression in a generator blocks that pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows. Otherwise its join shuffles."""
    return F.broadcast(df) if df.count() <= max_rows else df


def semi_join(
    df: DataFrame, keys_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the rows of a large table that match the narrow `keys_df`, which should be cheap to re-read.

    Range predicates on the first key column are pushed down so that the source can skip data outside them.
    The remaining rows go through a broadcast join for up to `max_rows` keys, and a shuffle join otherwise.
    """
    first_key = F.col(keys_df.columns[0])
    bounds = F.min(first_key).alias("lowest"), F.max(first_key).alias("highest")
    key_count, min_key, max_key = (
        keys_df.select(F.count("*"), *bounds).toArrow().to_pylist()[0].values()
    )
    ranges = [(min_key, max_key)]
    if isinstance(min_key, int):
        bucket = F.shiftright(
            first_key, ((max_key - min_key) // _MAX_PUSHDOWN_RANGES).bit_length()
        )
        ranges = (
            keys_df.groupBy(bucket).agg(*bounds).select("lowest", "highest").collect()
        )
    in_range = df.filter(
        reduce(
            or_, (first_key.between(F.lit(low), F.lit(high)) for low, high in ranges)
        )
    )
    return in_range.join(
        F.broadcast(keys_df) if key_count <= max_rows else keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )
