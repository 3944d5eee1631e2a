"""Pivot tables and subtotals. Margins are aggregated over all underlying rows, never as a mean of means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from headway.functions.columns import all_of, any_of, all_not_null, quoted_col
from headway.functions.numbers import share
from headway.operators.aggregates import Metric, aggregate, axis_values
from headway.operators.joins import lookup_join
from headway.operators.reshape import stack_columns, union_all
from headway.operators.rollups import can_merge, split_partial_and_final
from headway.scratch import materialize

NULL_LABEL = "<NULL>"
MARGIN_LABEL = "All"


def _cells(
    df: DataFrame,
    axes: Mapping[str, Sequence[str]],
    depths: Sequence[Sequence[int]],
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Aggregate at each combination of depths. Unlike grouping sets, this also supports exact quantiles.

    If all metrics are mergeable, rows are pre-aggregated at the finest grain and only those results are
    replicated per depth.
    """
    # Group by copies of the fields, because a metric may read the original field.
    keys = {f"_axis_{field}": field for fields in axes.values() for field in fields}
    keyed_df = df.withColumns({key: col(field) for key, field in keys.items()})
    combinations = [struct(*map(lit, combination)) for combination in product(*depths)]
    if len(combinations) > 1 and all(
        can_merge(df, metric) for metric in metrics.values()
    ):
        partial_metrics, metrics = split_partial_and_final(metrics)
        keyed_df = aggregate(keyed_df, list(keys), partial_metrics)
    masked_keys = {
        f"_axis_{field}": when(col(depth) > position, col(f"_axis_{field}"))
        for depth, fields in axes.items()
        for position, field in enumerate(fields)
    }
    masked_df = keyed_df.select(
        "*", inline(array(*combinations)).alias(*axes)
    ).withColumns(masked_keys)
    return aggregate(masked_df, [*axes, *keys], metrics).withColumnsRenamed(keys)


def subtotals(
    df: DataFrame, axes: Mapping[str, Sequence[str]], metrics: Mapping[str, Metric]
) -> DataFrame:
    """Aggregate at every level of one or more hierarchies.

    `axes` maps the name of a depth column to the hierarchy's fields. The depth is the number of leading fields a
    row is grouped by, which distinguishes a subtotal from a null value.
    """
    return _cells(
        df, axes, [range(len(fields) + 1) for fields in axes.values()], metrics
    )


def cross_table(
    df: DataFrame,
    rows: Sequence[str],
    columns: Sequence[str],
    metrics: Mapping[str, Metric],
    share_of: str,
    metrics_on: str = "columns",
) -> DataFrame:
    """Return a long-format pivot table with all subtotals and one metric's share of row, column and grand totals.

    If `metrics_on` is "rows", the metrics and shares are unpivoted into `metric` and `value` columns.
    """
    cells_df = materialize(
        subtotals(df, {"row_depth": rows, "column_depth": columns}, metrics), "cells"
    )
    result_df = cells_df
    for axis, fields, other_axis in (
        ("row", rows, "column"),
        ("column", columns, "row"),
    ):
        join_keys = [f"{axis}_depth", *fields]
        totals_df = cells_df.filter(col(f"{other_axis}_depth") == 0).select(
            *join_keys, col(share_of).alias("_total")
        )
        result_df = lookup_join(result_df, totals_df, join_keys, match_nulls=True)
        result_df = result_df.withColumn(
            f"{axis}_share", share(share_of, "_total")
        ).drop("_total")
    grand_total = (
        cells_df.filter("row_depth = 0 AND column_depth = 0").select(share_of).scalar()
    )
    result_df = result_df.withColumn("total_share", share(share_of, grand_total))
    value_columns = [*metrics, "row_share", "column_share", "total_share"]
    return (
        _unpivot_metrics(result_df, value_columns)
        if metrics_on == "rows"
        else result_df
    )


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    columns: Sequence[str],
    metrics: Mapping[str, Metric],
    values: Sequence[Sequence[Any]] | None = None,
    margins: bool = False,
    fill: Any = None,
    header: str = "{metric}, {value}",
    metrics_on: str = "columns",
    drop_empty: bool = False,
) -> DataFrame:
    """Return a wide table with a column per metric and value of `columns`, named using the `header` template.

    `values` lists the value tuples to pivot on and defaults to those in the data. `margins` adds an "All" column
    per metric and a totals row with a null index, flagged by `is_margin`. If `columns` is empty, each metric is
    one column. If `metrics_on` is "rows", the result has a row per index and `metric`, and a double column per
    value. `drop_empty` drops rows and columns whose cells are all null.
    """
    if not metrics or metrics_on not in ("columns", "rows"):
        raise ValueError(
            "a pivot needs at least one metric, on its 'columns' or its 'rows'"
        )
    axes = {"_row_depth": index, "_column_depth": columns}
    depths = [
        sorted({0, len(fields)}) if margins else [len(fields)]
        for fields in axes.values()
    ]
    cells_df = _cells(df, axes, depths, metrics)
    if margins and df.isEmpty():
        cells_df = union_all(
            [
                cells_df,
                aggregate(df, [], metrics).withColumns(dict.fromkeys(axes, lit(0))),
            ]
        )

    def matches_pivot_value(value: Sequence[Any]) -> Column:
        matches = (
            col(column).eqNullSafe(part)
            for column, part in zip(columns, value, strict=True)
        )
        return (col("_column_depth") > 0) & all_of(matches)

    values = axis_values(df, columns) if values is None and columns else values or []
    conditions = [
        (
            ", ".join(NULL_LABEL if part is None else str(part) for part in v),
            matches_pivot_value(v),
        )
        for v in values
    ]
    if margins or not columns:
        conditions.append((MARGIN_LABEL, col("_column_depth") == 0))
    group_keys = [*index, "is_margin"] if margins else list(index)
    if metrics_on == "rows":
        cells_df = _unpivot_metrics(cells_df, list(metrics))
        group_keys = [*group_keys, "metric"]
        pivot_exprs = [(label, when(cond, col("value"))) for label, cond in conditions]
    else:
        format_header = header.format if columns else "{metric}".format
        pivot_exprs = [
            (format_header(metric=m, value=label), when(cond, col(m)))
            for label, cond in conditions
            for m in metrics
        ]

    grouped = cells_df.withColumn("is_margin", col("_row_depth") == 0).groupBy(
        *group_keys
    )
    pivot_df = grouped.agg(
        F.count("*").alias("_cells"),
        *(F.max(expr).alias(name) for name, expr in pivot_exprs),
    )
    headers = [name for name, _ in pivot_exprs]
    if drop_empty:
        pivot_df = materialize(
            pivot_df.filter(any_of(all_not_null(quoted_col(name)) for name in headers)),
            "pivot",
        )
        counts = pivot_df.agg(
            array(*(F.count(quoted_col(name)) for name in headers)), F.count("*")
        ).first()[0]
        headers = [name for name, count in zip(headers, counts) if count]
    return pivot_df.select(
        *group_keys,
        *(coalesce(quoted_col(name), lit(fill)).alias(name) for name in headers),
    )


def _unpivot_metrics(cells_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    keys = [name for name in cells_df.columns if name not in metrics]
    return stack_columns(cells_df, metrics, keep=keys).withColumnRenamed(
        "column_name", "metric"
    )


def approx_distinct_cube(
    df: DataFrame, keys: Sequence[str], column: str, precision: int = 13
) -> DataFrame:
    """Compute the row count (`rows`) and approximate distinct count of `column` for every subset of the keys.

    HyperLogLog sketches are built once and merged for each rollup. The standard error is
    1.04 / sqrt(2 ** `precision`). Rolled-up keys are null.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    sketches_df = df.groupBy(*keys).agg(
        F.count("*").alias("rows"), hll_sketch_agg(hashed, precision).alias("sketch")
    )
    merged_sketch = hll_union_agg("sketch")
    # An unmerged sketch's estimate depends on input order; a union with itself removes that dependency.
    estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return sketches_df.cube(*keys).agg(
        F.sum("rows").alias("rows"), estimate.alias("approx_distinct")
    )
