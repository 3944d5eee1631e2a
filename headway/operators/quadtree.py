"""Quadtree index that splits polygons into square cells, so point-in-polygon tests check few edges or none.

A cell at level k has side length 2 ** k and is indexed by its column and row from the origin, so one grid works for
any unit and scale, and a point's cell is found by exact division. Each polygon has its own quadtree, subdivided two
levels at a time while a cell contains too many vertices. Cells outside the polygon are dropped.

Containment uses ray casting: a point is inside a ring if its eastward ray crosses an odd number of edges. For an edge
east of a cell, the crossing depends only on the point's y coordinate, so the edge is replaced by two "steps": vertical
segments starting at the y coordinates of its endpoints. Identical steps cancel in pairs, which leaves a cell with
little more than the edges that intersect it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_COLUMNS = ("_level", "_column", "_row")

_LEAF_SCHEMA = """_level int, _column long, _row long, is_inner boolean,
    rings array<struct<number: int, edges: array<struct<x1: double, y1: double, x2: double, y2: double>>>>"""
_POLYGON_CELL_KEYS = ["polygon", "level", "column", "row"]
_POLYGON_RING_KEYS = [*_POLYGON_CELL_KEYS, "ring"]
_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
_LEVELS_PER_SPLIT = 2
_SPLIT_FACTOR = 2**_LEVELS_PER_SPLIT
# An edge within this fraction of the cell size counts as intersecting. Cells stay far larger than rounding error.
_CELL_TOLERANCE = 2.0**-10
_MIN_CELL_FRACTION = 2.0**-32
_VERTICES_PER_BATCH = 20_000


def polygon_cells(
    polygons_df: DataFrame,
    label_column: str,
    polygon_column: str,
    max_leaf_vertices: int = 16,
) -> DataFrame:
    """Return each polygon's quadtree leaves as `label_column`, `CELL_COLUMNS`, `is_inner` and `rings`.

    An inner cell lies entirely within the polygon. For other cells, `rings` holds each ring's `number` and the upward
    `edges` that give the same containment result as the full ring for points in that cell. A cell is split while it
    has more than `max_leaf_vertices` vertices, which affects only performance. Non-finite vertices are skipped.
    """
    schema = StructType(
        [polygons_df.schema[label_column], *StructType.fromDDL(_LEAF_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = _extract_edges(batch[polygon_column])
            polygon_offsets = np.searchsorted(edges.polygon, edges.polygon)
            for _, chunk in edges.groupby(polygon_offsets // _VERTICES_PER_BATCH):
                for leaves in _build_leaves(
                    _assign_root_cells(chunk), max_leaf_vertices
                ):
                    yield pa.record_batch(
                        _to_nested_arrays(leaves, batch[label_column]),
                        schema=arrow_schema,
                    )

    return polygons_df.select(label_column, polygon_column).mapInArrow(
        index_batches, schema
    )


def _extract_edges(polygons: pa.ListArray) -> pd.DataFrame:
    """Return all edges, oriented upwards so that the arithmetic does not depend on ring winding order."""
    rings = polygons.flatten()
    polygon_ids = pc.list_parent_indices(polygons).to_numpy()
    x, y = (
        pc.struct_field(rings.flatten(), axis).to_numpy(zero_copy_only=False)
        for axis in "xy"
    )
    is_finite = np.isfinite(x) & np.isfinite(y)
    x = x[is_finite]
    y = y[is_finite]
    ring_ids = pc.list_parent_indices(rings).to_numpy()[is_finite]

    start = np.arange(len(x))
    end = np.where(
        start + 1 < np.searchsorted(ring_ids, ring_ids, "right"),
        start + 1,
        np.searchsorted(ring_ids, ring_ids),
    )
    is_upward = (y < y[end]) | (y == y[end]) & (x <= x[end])
    low = np.where(is_upward, start, end)
    high = np.where(is_upward, end, start)
    polygon = polygon_ids[ring_ids]
    endpoints = dict(zip(_ENDPOINT_COLUMNS, (x[low], y[low], x[high], y[high])))
    return pd.DataFrame(
        {
            "polygon": polygon,
            "ring": ring_ids - np.searchsorted(polygon_ids, polygon),
            **endpoints,
        }
    )


def _assign_root_cells(edges: pd.DataFrame) -> pd.DataFrame:
    """Assign each edge the south-west cell of the finest grid, `_SPLIT_FACTOR` cells square, covering its polygon."""
    boxes = edges.assign(
        x1=np.minimum(edges.x1, edges.x2), x2=np.maximum(edges.x1, edges.x2)
    ).groupby("polygon")
    west, south, east, north = (
        boxes[name].transform(agg)
        for name, agg in zip(_ENDPOINT_COLUMNS, ["min"] * 2 + ["max"] * 2)
    )
    min_cell_size = (
        np.abs([west, south, east, north]).max(axis=0, initial=np.finfo(float).tiny)
        * _MIN_CELL_FRACTION
    )
    cell_size = np.maximum(
        np.maximum(east - west, north - south) / (_SPLIT_FACTOR - 1), min_cell_size
    )
    level = -(-np.frexp(cell_size)[1] // _LEVELS_PER_SPLIT) * _LEVELS_PER_SPLIT
    column, row = (
        np.floor(np.ldexp(bound, -level)).astype(np.int64) for bound in (west, south)
    )
    return edges.assign(
        level=level, column=column, row=row, finest=min_cell_size, is_step=False
    )


def _build_leaves(
    segments: pd.DataFrame, max_leaf_vertices: int
) -> Iterator[pd.DataFrame]:
    """Yield the segments (edges and steps) of the leaf cells, one depth at a time."""
    while len(segments := _drop_exterior_cells(_subdivide_cells(segments))):
        cell_size = np.ldexp(1.0, segments.level)
        starts_in_cell = (np.floor(segments.x1 / cell_size) == segments.column) & (
            np.floor(segments.y1 / cell_size) == segments.row
        )
        needs_split = (
            _sum_by_group(segments, _POLYGON_CELL_KEYS, starts_in_cell)
            > max_leaf_vertices
        ) & (cell_size > segments.finest)
        yield segments[~needs_split]
        pending = segments[needs_split]
        segments = pending.assign(
            level=pending.level - _LEVELS_PER_SPLIT,
            column=pending.column * _SPLIT_FACTOR,
            row=pending.row * _SPLIT_FACTOR,
        )


def _subdivide_cells(segments: pd.DataFrame) -> pd.DataFrame:
    """Replicate each segment across the grid starting at its cell, then keep, drop or convert each copy to steps."""
    candidates = segments.iloc[
        np.repeat(np.arange(len(segments)), _SPLIT_FACTOR**2)
    ].reset_index(drop=True)
    column_offset, row_offset = np.divmod(
        candidates.index % _SPLIT_FACTOR**2, _SPLIT_FACTOR
    )
    candidates = candidates.assign(
        column=candidates.column + column_offset, row=candidates.row + row_offset
    )
    cell_size, (x1, y1, x2, y2) = np.ldexp(1.0, candidates.level), (
        candidates[name] for name in _ENDPOINT_COLUMNS
    )
    west = candidates.column * cell_size
    south = candidates.row * cell_size
    north = (candidates.row + 1) * cell_size

    def interpolate_x(y: pd.Series, fraction_if_horizontal: float) -> pd.Series:
        return x1 + (x2 - x1) * ((y - y1) / (y2 - y1)).clip(0, 1).where(
            y1 < y2, fraction_if_horizontal
        )

    entry_x = interpolate_x(south, 0)
    exit_x = interpolate_x(north, 1)
    overlaps_y = (y1 < north) & (y2 >= south)
    passes_east = overlaps_y & (
        np.minimum(entry_x, exit_x) > west + cell_size * (1 + _CELL_TOLERANCE)
    )
    intersects = (
        overlaps_y
        & ~passes_east
        & (np.maximum(entry_x, exit_x) >= west - cell_size * _CELL_TOLERANCE)
    )

    vertical_segments = candidates.assign(
        x1=west + 2 * cell_size, x2=west + 2 * cell_size, y2=north, is_step=True
    )
    steps = pd.concat(
        vertical_segments.assign(y1=np.maximum(y, south))[passes_east & (y < north)]
        for y in (y1, y2)
    )
    step_groups = steps.groupby([*_POLYGON_RING_KEYS, "y1"])
    is_unpaired = (step_groups.cumcount().to_numpy() == 0) & (
        step_groups.cumcount(ascending=False).to_numpy() % 2 == 0
    )
    return pd.concat([candidates[intersects], steps[is_unpaired]], ignore_index=True)


def _drop_exterior_cells(segments: pd.DataFrame) -> pd.DataFrame:
    """Drop cells outside the exterior ring or inside a hole. A ring contains a cell if it reduces to a step there."""
    ring_contains_cell = (
        _sum_by_group(segments, _POLYGON_RING_KEYS, ~segments.is_step) == 0
    )
    in_hole = (
        _sum_by_group(
            segments, _POLYGON_CELL_KEYS, ring_contains_cell & (segments.ring > 0)
        )
        > 0
    )
    return segments[
        (_sum_by_group(segments, _POLYGON_CELL_KEYS, segments.ring == 0) > 0) & ~in_hole
    ]


def _sum_by_group(
    segments: pd.DataFrame, keys: Sequence[str], values: pd.Series
) -> pd.Series:
    return values.groupby([segments[key] for key in keys]).transform("sum")


def _to_nested_arrays(leaves: pd.DataFrame, labels: pa.Array) -> list[pa.Array]:
    """Nest segments by ring and rings by cell to build the output columns of `polygon_cells`."""

    def nest_by_keys(
        rows: pd.DataFrame, keys: Sequence[str], **fields: Sequence
    ) -> tuple[pd.DataFrame, pa.ListArray]:
        offsets = np.flatnonzero(~rows.duplicated(keys))
        records = pa.record_batch(fields).to_struct_array()
        return rows.iloc[offsets], pa.ListArray.from_arrays(
            np.append(offsets, len(rows)), records
        )

    leaves = leaves.assign(
        is_inner=_sum_by_group(leaves, _POLYGON_CELL_KEYS, ~leaves.is_step) == 0
    ).sort_values(_POLYGON_RING_KEYS)
    rings, edge_lists = nest_by_keys(
        leaves,
        _POLYGON_RING_KEYS,
        **{name: leaves[name].to_numpy() for name in _ENDPOINT_COLUMNS},
    )
    cells, ring_lists = nest_by_keys(
        rings,
        _POLYGON_CELL_KEYS,
        number=rings.ring.to_numpy(np.int32),
        edges=edge_lists,
    )
    cell_arrays = (
        pa.array(cells[name]) for name in ("level", "column", "row", "is_inner")
    )
    return [labels.take(cells.polygon.to_numpy()), *cell_arrays, ring_lists]
