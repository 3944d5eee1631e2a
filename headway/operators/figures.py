"""Window metrics over series of any length.

A short series is sorted in a single task. A long series is indexed and split into blocks of consecutive rows. Each
block is padded with the overlapping rows that bounded frames need from its neighbours, plus a carry row at each end
holding the running aggregates of all blocks on that side. Carry rows are computed recursively from the series of
block totals, so no task holds much more than one block, regardless of series length.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)
from pyspark.sql.types import DateType

from headway import sizing
from headway.operators.reshape import union_all
from headway.scratch import materialize

# Row index column available to metrics. It increases by one between consecutive rows of a series.
ROW_INDEX = "_entry"

_MIN_BLOCK_SIZE = 16
# `monotonically_increasing_id` stores the row offset in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of `value` over the current row and all preceding rows, or all following rows if `backwards`.

    The `reducer` must ignore nulls, be order-independent, and give the same result when applied to its own
    partial aggregates.
    """

    reducer: Callable[[Column], Column]
    value: Column
    backwards: bool = False

    def over(self, keys: Sequence[str], time: str) -> Column:
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
        window = Window.partitionBy(*keys).orderBy(
            desc(time) if self.backwards else time
        )
        return self.reducer(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )


@dataclass(frozen=True, eq=False)
class WindowMetric:
    """A column that `compute` derives from the ordered window of a series and the values of the `running` aggregates.

    `compute` may read at most `behind` preceding and `ahead` following rows through the window, and must treat an
    all-null row as absent.
    """

    compute: Callable[..., Column]
    behind: int = 0
    ahead: int = 0
    running: Sequence[RunningAggregate] = ()

    @classmethod
    def of(cls, aggregate: RunningAggregate) -> WindowMetric:
        """Wrap a single running aggregate as a metric."""
        return cls(lambda window, value: value, running=[aggregate])


def series_fit_single_task(df: DataFrame, keys: Sequence[str], time: str) -> bool:
    """Return whether each series fits in one task: `keys` is non-empty, and `time` is a date or the input is small."""
    return bool(keys) and (
        df.schema[time].dataType == DateType() or sizing.fits_one_task(df)
    )


def with_window_metrics(
    df: DataFrame, keys: Sequence[str], time: str, metrics: Mapping[str, WindowMetric]
) -> DataFrame:
    """Add or replace a column for each named metric. Metrics computed in the same call share their shuffles."""
    if not metrics:
        return df
    if series_fit_single_task(df, keys, time):
        window = Window.partitionBy(*keys).orderBy(time)
        running_cols = {
            agg: agg.over(keys, time)
            for metric in metrics.values()
            for agg in metric.running
        }
        return _apply_window_metrics(
            df.withColumn(ROW_INDEX, row_number().over(window)),
            metrics,
            window,
            running_cols,
        ).drop(ROW_INDEX)
    max_overlap = max(metric.behind + metric.ahead for metric in metrics.values())
    block_size = max(
        sizing.limit(df.sparkSession, sizing.TASK_ROWS) // 10,
        _MIN_BLOCK_SIZE,
        max_overlap,
    )
    return _compute_in_blocks(
        *_add_row_index(df, keys, time), keys, metrics, block_size
    ).drop(ROW_INDEX)


def _apply_window_metrics(
    df: DataFrame,
    metrics: Mapping[str, WindowMetric],
    window: WindowSpec,
    running_cols: Mapping[RunningAggregate, Column],
) -> DataFrame:
    return df.withColumns(
        {
            name: metric.compute(window, *map(running_cols.get, metric.running))
            for name, metric in metrics.items()
        }
    )


def _add_row_index(
    df: DataFrame, keys: Sequence[str], time: str
) -> tuple[DataFrame, int]:
    """Return `df` with a global zero-based row index ordered by `keys` and `time`, and the total row count.

    Collects one count per partition to the driver.
    """
    sorted_df = df.repartitionByRange(*keys, time).sortWithinPartitions(*keys, time)
    # Range partition boundaries come from a sample, so materialize the result before reading it twice.
    partitioned_df = materialize(
        sorted_df.withColumn(ROW_INDEX, monotonically_increasing_id()), "series"
    )
    partition_id = shiftright(ROW_INDEX, _ROW_BITS).cast("int")
    row_offset = col(ROW_INDEX) % (1 << _ROW_BITS)
    partition_sizes = dict(partitioned_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return (
        partitioned_df.withColumn(ROW_INDEX, partition_offset + row_offset),
        offsets[-1],
    )


def _compute_in_blocks(
    indexed_df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    metrics: Mapping[str, WindowMetric],
    block_size: int,
) -> DataFrame:
    behind, ahead = (
        max(getattr(metric, side) for metric in metrics.values())
        for side in ("behind", "ahead")
    )
    block_ids = expr(
        f"sequence(greatest({ROW_INDEX} - {ahead}, 0) div {block_size}, ({ROW_INDEX} + {behind}) div {block_size})"
    )
    blocks_df = indexed_df.withColumn("_block", explode(block_ids)).withColumn(
        "_own", expr(f"_block = {ROW_INDEX} div {block_size}")
    )

    running_aggs = list(
        dict.fromkeys(agg for metric in metrics.values() for agg in metric.running)
    )
    named_aggs = {
        f"_running_{i}": replace(agg, value=col(f"_running_{i}"))
        for i, agg in enumerate(running_aggs)
    }
    blocks_df = blocks_df.withColumns(
        {
            name: when(col("_own"), agg.value)
            for name, agg in zip(named_aggs, running_aggs)
        }
    )
    running_cols = {}
    if running_aggs:
        block_totals = blocks_df.filter("_own").groupBy(
            *keys, col("_block").alias(ROW_INDEX)
        )
        block_totals = block_totals.agg(
            *(agg.reducer(agg.value).alias(name) for name, agg in named_aggs.items())
        )
        dtypes = dict(block_totals.dtypes)
        for agg, name in zip(running_aggs, named_aggs):
            running_cols[agg] = (
                named_aggs[name].over([*keys, "_block"], ROW_INDEX).cast(dtypes[name])
            )
        if row_count > block_size:
            blocks_df = union_all(
                [
                    blocks_df,
                    _build_carry_rows(
                        block_totals, row_count, keys, named_aggs, block_size
                    ),
                ]
            )

    window = Window.partitionBy(*keys, "_block").orderBy(ROW_INDEX)
    return (
        _apply_window_metrics(blocks_df, metrics, window, running_cols)
        .filter("_own")
        .select(*dict.fromkeys([*indexed_df.columns, *metrics]))
    )


def _build_carry_rows(
    block_totals: DataFrame,
    row_count: int,
    keys: Sequence[str],
    named_aggs: Mapping[str, RunningAggregate],
    block_size: int,
) -> DataFrame:
    """Build the carry rows that propagate each block's running aggregates to the adjacent end of both neighbours."""
    metrics = {name: WindowMetric.of(agg) for name, agg in named_aggs.items()}
    cumulative_df = _compute_in_blocks(
        block_totals, -(-row_count // block_size), keys, metrics, block_size
    )
    step = col("_step")
    return cumulative_df.withColumn("_step", explode(lit([1, -1]))).select(
        *keys,
        (col(ROW_INDEX) + step).alias("_block"),
        when(step == 1, -1).otherwise(row_count).alias(ROW_INDEX),
        *(
            when(step == (-1 if agg.backwards else 1), agg.value).alias(name)
            for name, agg in named_aggs.items()
        ),
    )
