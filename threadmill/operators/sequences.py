"""Window functions for skewed keys that have too many rows for one task.

`Window.partitionBy(key)` sends all rows of a key to one task, and one topic partition, service or
comment can account for a third of a table. These operators split each key's rows into consecutive
blocks and evaluate the window within each block. Only small per-block summaries are then sorted per
key, to propagate results across block boundaries. The output is identical to a regular window's.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadmill.functions.times import DASHBOARD_WINDOW, floor_time
from threadmill.operators.relational import broadcast_if_small
from threadmill.sources.scratch import materialize

_BLOCK = "_block"


@dataclass(frozen=True)
class Ordering:
    """Partitioning and sort order. Rows with equal, non-null `keys` form a sequence in which `order` must be unique.

    `block` must be non-decreasing in `order`, and each block should be small enough for one task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column

    @classmethod
    def by_time(cls, keys: Sequence[str], time_col: str) -> "Ordering":
        """Order by a timestamp column, in five-minute blocks."""
        return cls(keys, (time_col,), floor_time(time_col, DASHBOARD_WINDOW))

    @classmethod
    def by_number(
        cls, keys: Sequence[str], number_col: str, block_bits: int = 16
    ) -> "Ordering":
        """Order by an integer column such as an offset, in blocks of at most `2 ** block_bits` rows."""
        return cls(keys, (number_col,), F.shiftright(number_col, block_bits))

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add the block column and drop rows with a null key or block.

        A join on key and block implies this filter. Applying it up front keeps it identical for the
        rows and their summaries, so Spark can reuse the upstream shuffles.
        """
        keys_not_null = reduce(
            and_, (F.col(name).isNotNull() for name in (*self.keys, _BLOCK))
        )
        return df.withColumn(_BLOCK, self.block).filter(keys_not_null)

    @property
    def within_block(self) -> WindowSpec:
        """Ordered window over the rows of one block."""
        return Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        """Ordered window over the block summaries of one key."""
        return Window.partitionBy(*self.keys).orderBy(_BLOCK)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate decomposed into the four stages that `with_running_aggregates` evaluates."""

    local: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over all preceding rows; 0 for the first row."""
    return RunningAggregate(
        local=lambda window: F.sum(value).over(_preceding_frame(window)),
        summary=F.sum(value),
        carry=lambda block_sum, window: F.sum(block_sum).over(_preceding_frame(window)),
        combine=lambda local, carry: F.coalesce(local, F.lit(0))
        + F.coalesce(carry, F.lit(0)),
    )


def sum_overall(value: Column) -> RunningAggregate:
    """Sum `value` over the entire sequence."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningAggregate(
        local=lambda window: F.lit(None),
        summary=F.sum(value),
        carry=lambda block_sum, window: F.sum(block_sum).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combine=lambda local, carry: carry,
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum `value` over all preceding rows; null for the first row."""
    return RunningAggregate(
        local=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        carry=lambda block_max, window: F.max(block_max).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def next_value(value: Column, order_col: str) -> RunningAggregate:
    """Take the next row's `value`, like `lead`; null for the last row. `value` must be non-null."""
    return RunningAggregate(
        local=lambda window: F.lead(value).over(window),
        summary=F.min_by(value, order_col),
        carry=lambda block_first, window: F.lead(block_first).over(window),
        combine=F.coalesce,
    )


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column for each of `aggregates`. The rows are shuffled once, by key and block."""
    blocked = ordering.with_block(df)
    block_key = [*ordering.keys, _BLOCK]
    summaries = blocked.groupBy(*block_key).agg(
        *(agg.summary.alias(name) for name, agg in aggregates.items())
    )
    carry_values = summaries.select(
        *block_key,
        *(
            agg.carry(F.col(name), ordering.across_blocks).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return blocked.join(carry_values, block_key).select(
        *df.columns,
        *(
            agg.combine(
                agg.local(ordering.within_block), F.col(f"_carried_{name}")
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_trailing_window(
    df: DataFrame,
    ordering: Ordering,
    reach: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window `columns` that look back at most `reach` rows.

    Rows with at least `reach` preceding rows in their block are computed within the block. The rest
    use a second window over only the first and last `reach` rows of each block.
    """
    within_block = ordering.within_block
    flagged = ordering.with_block(df).withColumns(
        {
            "_near_start": F.row_number().over(within_block) <= reach,
            "_near_end": F.lead(_BLOCK, reach).over(within_block).isNull(),
        }
    )
    local_results = flagged.withColumns(dict(columns(within_block))).filter(
        ~F.col("_near_start")
    )
    boundary_rows = flagged.filter(F.col("_near_start") | F.col("_near_end"))
    boundary_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.order)
    boundary_results = boundary_rows.withColumns(dict(columns(boundary_window))).filter(
        "_near_start"
    )
    return local_results.unionByName(boundary_results).drop(
        _BLOCK, "_near_start", "_near_end"
    )


def with_runs(
    df: DataFrame,
    ordering: Ordering,
    value_col: str,
    breaks: Callable[[Column, Column], Column],
) -> DataFrame:
    """Split each sequence into runs (gaps and islands) wherever `breaks(previous value, value)` is true.

    Adds `run_start`, the order value of the run's first row, and `run_index`, the row's 0-based
    position within its run. The ordering must have a single column.
    """
    (order_col,) = ordering.order
    block_key = [*ordering.keys, _BLOCK]
    within = ordering.within_block
    across = ordering.across_blocks

    # Detect breaks within each block. A break at the block's first row depends on the previous block.
    is_local_break = breaks(F.lag(value_col).over(within), F.col(value_col))
    numbered = ordering.with_block(df).withColumn("_place", F.row_number().over(within))
    numbered = numbered.withColumn(
        "_break",
        F.when(
            (F.col("_place") > 1) & is_local_break,
            F.struct(F.col("_place").alias("place"), order_col),
        ),
    )

    blocks = numbered.groupBy(*block_key).agg(
        F.count("*").alias("_size"),
        F.min(order_col).alias(order_col),
        F.min_by(value_col, order_col).alias("_first"),
        F.max_by(value_col, order_col).alias("_last"),
        F.max("_break").alias("_break"),
    )
    blocks = blocks.withColumn(
        "_rows_before",
        F.coalesce(F.sum("_size").over(_preceding_frame(across)), F.lit(0)),
    )

    def to_global(local_start: Column) -> Column:
        position = (F.col("_rows_before") + local_start["place"]).alias("place")
        return F.when(
            local_start.isNotNull(),
            F.struct(position, local_start[order_col].alias(order_col)),
        )

    starts_run = (F.col("_rows_before") == 0) | breaks(
        F.lag("_last").over(across), F.col("_first")
    )
    blocks = blocks.withColumn(
        "_opening",
        F.when(starts_run, to_global(F.struct(F.lit(1).alias("place"), order_col))),
    )
    last_start = F.coalesce(to_global(F.col("_break")), "_opening")
    carry_values = blocks.select(
        *block_key,
        "_rows_before",
        F.coalesce("_opening", F.max(last_start).over(_preceding_frame(across))).alias(
            "_open"
        ),
    )

    running_window = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = numbered.withColumn("_break", F.max("_break").over(running_window)).join(
        carry_values, block_key
    )
    run_start = F.coalesce(to_global(F.col("_break")), "_open")
    return joined.select(
        *df.columns,
        run_start[order_col].alias("run_start"),
        (F.col("_rows_before") + F.col("_place") - run_start["place"]).alias(
            "run_index"
        ),
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row index per non-null key, ordered by `order_cols`, which must have no ties.

    Blocks here are range partitions whose bounds Spark samples, so they stay balanced on skewed data,
    even when most rows share one timestamp. Recomputation could sample different bounds, so the
    sorted rows are materialized.
    """
    ordered = df.repartitionByRange(*keys, *order_cols).sortWithinPartitions(
        *keys, *order_cols
    )
    numbered = materialize(
        ordered.withColumns(
            {_BLOCK: F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
        )
    )
    blocks = numbered.groupBy(*keys, _BLOCK).agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    rows_before = F.sum("_size").over(
        _preceding_frame(Window.partitionBy(*keys).orderBy(_BLOCK))
    )
    offsets = blocks.select(
        *keys,
        _BLOCK,
        (F.coalesce(rows_before, F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    joined = numbered.join(broadcast_if_small(materialize(offsets)), [*keys, _BLOCK])
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
