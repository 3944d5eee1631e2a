"""DataFrame operators on planar points, lines and shapes. See `headway.functions.geo` for their types."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode,
    posexplode_outer,
    signum,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from headway import sizing
from headway.functions.columns import ColumnOrName, as_column
from headway.functions.geo import (
    geohash_centre,
    geohash_encode,
    is_valid_coordinate,
    parse_wkt_lines,
    parse_wkt_vertex,
)
from headway.functions.numbers import finite_or_null
from headway.operators.joins import lookup_join
from headway.operators.quadtree import CELL_COLUMNS, polygon_cells
from headway.scratch import materialize

# Net area below this fraction of the total ring area is rounding error, e.g. when a hole fills its exterior ring.
_AREA_EPSILON = 1e-12


def _explode_rings(
    shapes: DataFrame, shape_col: str, keep_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Explode shapes into one row per ring; a shape without rings yields one row with a null ring."""
    polygons = shapes.select(
        *keep_cols, posexplode_outer(shape_col).alias("_polygon_no", "_polygon")
    )
    return polygons.select(
        "*", posexplode_outer("_polygon").alias("_ring_no", "_ring")
    ).drop("_polygon")


def _ring_edges(ring: ColumnOrName) -> Column:
    ring = as_column(ring)

    def build_edge(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % size(ring)]
        endpoints = {"x1": start["x"], "y1": start["y"], "x2": end["x"], "y2": end["y"]}
        return struct(*(value.alias(name) for name, value in endpoints.items()))

    return transform(ring, build_edge)


def _cross_product(edge: Column, x: Column, y: Column) -> Column:
    """Return twice the signed area of the edge-point triangle, positive if the point is left of the edge."""
    return (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (edge["y2"] - edge["y1"]) * (
        x - edge["x1"]
    )


def _triangle_fan_sum(
    ring: str, weight_fn: Callable[[Column, Column], Column | int]
) -> Column:
    """Fan-triangulate a ring from its first vertex and sum the doubled signed areas, weighted by `weight_fn`."""
    apex = get(ring, 0)

    def add_triangle(acc: Column, edge: Column) -> Column:
        return acc + _cross_product(edge, apex["x"], apex["y"]) * weight_fn(edge, apex)

    return aggregate(_ring_edges(ring), lit(0.0), add_triangle)


def centroids(
    shapes: DataFrame,
    shape_col: str,
    keys: Sequence[str],
    project: Callable[[Column], Column] = lambda p: p,
) -> DataFrame:
    """Return the area-weighted centroid `x`, `y` of each shape, after applying `project` to its vertices.

    Holes are subtracted, and rings may have either winding order. A zero-area shape has a null centroid.
    """
    rings = _explode_rings(shapes, shape_col, keys).withColumn(
        "_projected", transform("_ring", project)
    )
    rings = rings.withColumns(
        {
            "_drawn_area": _triangle_fan_sum("_ring", lambda edge, apex: 1),
            "_area": _triangle_fan_sum("_projected", lambda edge, apex: 1),
            "_x": _triangle_fan_sum(
                "_projected",
                lambda edge, apex: (edge["x1"] + edge["x2"] + apex["x"]) / 3,
            ),
            "_y": _triangle_fan_sum(
                "_projected",
                lambda edge, apex: (edge["y1"] + edge["y2"] + apex["y"]) / 3,
            ),
        }
    )

    def net_moment(moment: str, area: str) -> Column:
        return F.sum(
            when(col("_ring_no") == 0, 1).otherwise(-1) * signum(area) * col(moment)
        )

    # Check the unprojected area, because projection can turn a degenerate ring into a sliver polygon.
    has_area = net_moment("_drawn_area", "_drawn_area") > _AREA_EPSILON * F.sum(
        F.abs("_drawn_area")
    )
    centroid = {
        axis: try_divide(net_moment(f"_{axis}", "_area"), net_moment("_area", "_area"))
        for axis in "xy"
    }
    return rings.groupBy(*keys).agg(
        *(when(has_area, value).alias(axis) for axis, value in centroid.items())
    )


def join_points_in_shapes(
    points: DataFrame,
    shapes: DataFrame,
    x: str,
    y: str,
    shape_col: str,
    vertices_per_leaf: int = 16,
) -> DataFrame:
    """Left-join points to the shapes that strictly contain them, adding the other columns of `shapes`.

    Points on a boundary or in a hole do not match; a point in several shapes is repeated. Shapes may be of any unit
    and size. They are indexed in a quadtree, and each point is joined to its cell at every level in use. Interior
    cells match directly; other cells need a ray-casting test against their few edges. Points are never grouped by
    cell, so dense cells do not cause skew.
    """
    labels = struct(*(name for name in shapes.columns if name != shape_col)).alias(
        "_labels"
    )
    polygons = sizing.spread(shapes).select(
        labels, explode(shape_col).alias("_polygon")
    )
    leaf = struct("_labels", "is_inner", "rings").alias("_leaf")
    leaves = materialize(
        polygon_cells(polygons, "_labels", "_polygon", vertices_per_leaf).select(
            *CELL_COLUMNS, leaf
        ),
        "quadtree",
    )
    # Levels are base-2 exponents, so there are few enough to collect to the driver.
    levels = sorted(
        level for (level,) in leaves.select("_level").distinct().collect()
    ) or [0]
    join_fn = (
        _broadcast_join_points
        if sizing.fits_broadcast(leaves)
        else _shuffle_join_points
    )
    return join_fn(points, leaves, x, y, levels)


def _point_to_cell(x: str, y: str, level: Column) -> dict[str, Column]:
    cell_size = F.pow(lit(2.0), level)
    return dict(
        zip(
            CELL_COLUMNS,
            (
                level,
                floor(finite_or_null(x) / cell_size),
                floor(finite_or_null(y) / cell_size),
            ),
        )
    )


def _contains(leaf: Column, x: str, y: str) -> Column:
    px, py = col(x), col(y)

    def is_on_edge(edge: Column) -> Column:
        within_x = px.between(
            least(edge["x1"], edge["x2"]), greatest(edge["x1"], edge["x2"])
        )
        return (
            py.between(edge["y1"], edge["y2"])
            & within_x
            & (_cross_product(edge, px, py) == 0)
        )

    def crosses_ray(edge: Column) -> Column:
        return (
            (edge["y1"] <= py) & (py < edge["y2"]) & (_cross_product(edge, px, py) > 0)
        )

    enclosing_rings = F.filter(
        leaf["rings"], lambda ring: size(F.filter(ring["edges"], crosses_ray)) % 2 == 1
    )
    on_boundary = exists(leaf["rings"], lambda ring: exists(ring["edges"], is_on_edge))
    return (
        leaf["is_inner"] | (enclosing_rings["number"] == array(lit(0))) & ~on_boundary
    )


def _broadcast_join_points(
    points: DataFrame, leaves: DataFrame, x: str, y: str, levels: Sequence[int]
) -> DataFrame:
    """Broadcast-join a small quadtree once per level, so the joins do not shuffle the points."""
    cells = materialize(
        leaves.groupBy(*CELL_COLUMNS).agg(collect_list("_leaf").alias("_leaves")),
        "cells",
    )
    joined = sizing.spread(points, bytes_per_task=1 << 17)
    candidate_cols = [f"_found_{n}" for n in range(len(levels))]
    for level, name in zip(levels, candidate_cols):
        joined = lookup_join(
            joined.withColumns(_point_to_cell(x, y, lit(level))), cells, CELL_COLUMNS
        )
        joined = joined.withColumnRenamed("_leaves", name)
    candidates = concat(*(coalesce(name, array()) for name in candidate_cols))
    matches = F.filter(candidates, lambda leaf: _contains(leaf, x, y))
    return joined.select(
        *points.columns, inline_outer(array_distinct(matches["_labels"]))
    )


def _shuffle_join_points(
    points: DataFrame, leaves: DataFrame, x: str, y: str, levels: Sequence[int]
) -> DataFrame:
    """Join distinct positions to all levels of a large quadtree at once, then join the matches back to the points."""
    positions = materialize(points.select(x, y).dropna().distinct(), "positions")
    probes = positions.withColumn("_level", explode(lit(list(levels)))).withColumns(
        _point_to_cell(x, y, col("_level"))
    )
    matches = lookup_join(probes, leaves, CELL_COLUMNS, "inner").filter(
        _contains(col("_leaf"), x, y)
    )
    return lookup_join(
        points, matches.select(x, y, "_leaf._labels.*").distinct(), [x, y]
    )


def line_vertices(df: DataFrame, wkt_col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Explode WKT lines into one row per vertex, with `line_index`, `vertex_index` (both 1-based), `x` and `y`.

    Other geometry types and malformed WKT produce no rows.
    """
    lines = df.select(
        *keep_cols, posexplode(parse_wkt_lines(wkt_col)).alias("_line_no", "_line")
    )
    vertices = lines.select(
        *keep_cols, "_line_no", posexplode(split("_line", ",")).alias("_no", "_vertex")
    )
    return vertices.withColumn("_numbers", parse_wkt_vertex("_vertex")).select(
        *keep_cols,
        (col("_line_no") + 1).alias("line_index"),
        (col("_no") + 1).alias("vertex_index"),
        col("_numbers")[0].alias("x"),
        col("_numbers")[1].alias("y"),
    )


def geohash_cells(
    points: DataFrame, latitude: str, longitude: str, precision: int = 6
) -> DataFrame:
    """Add each point's `geohash`, its `cell` prefix of `precision` characters, and the cell's centre and point count.

    Points with invalid coordinates are dropped.
    """
    hashed = points.filter(is_valid_coordinate(latitude, longitude)).withColumn(
        "geohash", geohash_encode(latitude, longitude)
    )
    hashed = hashed.withColumn("cell", substring("geohash", 1, precision))
    centre = geohash_centre("cell")
    cells = hashed.groupBy("cell").agg(
        centre["y"].alias("cell_latitude"),
        centre["x"].alias("cell_longitude"),
        count("*").alias("cell_points"),
    )
    return lookup_join(hashed, cells, ["cell"])
