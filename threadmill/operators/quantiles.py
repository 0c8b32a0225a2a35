"""Compute quantiles for groups that are too large to hold in memory or sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.sequences import (
    Ordering,
    sum_before,
    sum_overall,
    with_running_aggregates,
)

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_BLOCK_BITS = 20


def build_ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    few_values: bool = False,
) -> DataFrame:
    """Return one row per key and distinct integer in `value_col`, with `aggregates` and ranks for `exact_quantile`.

    The built-in `percentile` keeps all of a group's distinct values in one task's memory. This function
    instead counts each value and computes cumulative counts in blocks, or in a single window if
    `few_values` marks the column as low-cardinality. Null values get a row but no rank.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("_count"), *aggregates
    )
    count = F.col("_count")
    if few_values:
        group_window = Window.partitionBy(*keys)
        count_below = F.sum(count).over(group_window.orderBy(value_col)) - count
        return histogram.withColumns(
            {"_below": count_below, "_total": F.sum(count).over(group_window)}
        )
    ordering = Ordering(
        keys, [value_col], F.shiftright(F.coalesce(value_col, F.lit(0)), _BLOCK_BITS)
    )
    return with_running_aggregates(
        histogram, ordering, _below=sum_before(count), _total=sum_overall(count)
    )


def exact_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate a key's `build_ranked_histogram` rows to a linearly interpolated quantile, or null if it has no values."""

    def value_at(index: Column) -> Column:
        contains_index = index.between(
            F.col("_below"), F.col("_below") + F.col("_count") - 1
        )
        return F.max(F.when(contains_index, F.col(value_col).cast("double")))

    position = quantile * (F.col("_total") - 1)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def approx_quantiles(value_col: str, **quantiles: float) -> list[Column]:
    """Return aggregates that estimate the named quantiles from one shared sketch. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), SKETCH_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
