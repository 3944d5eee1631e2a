"""Tests for spatial operators, including polygons with holes, multipolygons and boundary points."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, flatten, size, when

from headway.operators.quadtree import polygon_cells
from headway.operators.spatial import centroids, join_points_in_shapes, line_vertices
from headway.plans.zones import STATE_PLANE
from tests.support import LARGE_INPUT_CONF, sorted_rows, settings

SHAPES_SCHEMA = "name string, shape array<array<array<struct<x: double, y: double>>>>"


def ring(*vertices):
    return [{"x": x, "y": y} for x, y in (*vertices, vertices[0])]


def box(west, south, east, north):
    return ring((west, south), (east, south), (east, north), (west, north))


def in_box(x, y, west, south, east, north):
    return west < x < east and south < y < north


# Maps each shape name to its geometry and a predicate that is true for interior points.
LAND = {
    "lake": (
        [[box(0, 0, 6, 6), box(2, 2, 4, 4)]],
        lambda x, y: in_box(x, y, 0, 0, 6, 6) and max(abs(x - 3), abs(y - 3)) > 1,
    ),
    "enclave": ([[box(2, 2, 4, 4)]], lambda x, y: in_box(x, y, 2, 2, 4, 4)),
    "diamond": (
        [[ring((5, -2), (8, 1), (5, 4), (2, 1))]],
        lambda x, y: abs(x - 5) + abs(y - 1) < 3,
    ),
    "notched": (
        [[ring((-4, -4), (0, -4), (0, 0), (-2, -2), (-4, 0))]],
        lambda x, y: in_box(x, y, -4, -4, 0, abs(x + 2) - 2),
    ),
    "overlapping parts": (
        [[box(-4, 3, -2, 6)], [box(-3, 4, -1, 7)]],
        lambda x, y: in_box(x, y, -4, 3, -2, 6) or in_box(x, y, -3, 4, -1, 7),
    ),
    "nothing": ([], lambda x, y: False),
}


@pytest.mark.parametrize(("direction", "leaf_corners"), [(1, 16), (-1, 3)])
def test_spatial_join_uses_strict_containment(
    table, either_plan, direction, leaf_corners
):
    grid = [(x / 2, y / 2) for x in range(-10, 19) for y in range(-10, 17)]
    invalid_points = [(None, 1.0), (1.0, None), (1e300, -1e300)]
    shapes = [
        (name, [[ring[::direction] for ring in part] for part in shape])
        for name, (shape, _) in LAND.items()
    ]
    points_df = table(grid + invalid_points, "x double, y double")
    joined_df = join_points_in_shapes(
        points_df, table(shapes, SHAPES_SCHEMA), "x", "y", "shape", leaf_corners
    )

    expected = [(*point, None) for point in invalid_points]
    for x, y in grid:
        expected += [
            (x, y, name) for name, (_, contains) in LAND.items() if contains(x, y)
        ] or [(x, y, None)]
    assert sorted_rows(joined_df) == sorted_rows(table(expected, joined_df.schema))


def make_random_ring(rng, center, radius, num_vertices):
    angles = np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)
    radii = radius * (
        1 + 0.2 * np.sin(7 * angles) + rng.uniform(-0.02, 0.02, num_vertices)
    )
    return ring(
        *(
            center + radii[:, None] * np.column_stack([np.cos(angles), np.sin(angles)])
        ).tolist()
    )


def brute_force_point_in_ring(vertices, points):
    """Return a boolean mask of the points inside a ring, using ray casting against every edge."""
    x, y = (np.array([vertex[axis] for vertex in vertices]) for axis in "xy")
    px, py = points[:, :1], points[:, 1:]
    cross_product = np.diff(x) * (py - y[:-1]) - np.diff(y) * (px - x[:-1])
    return (((y[:-1] > py) != (y[1:] > py)) & (cross_product * np.diff(y) > 0)).sum(
        axis=1
    ) % 2 == 1


@pytest.mark.parametrize(
    ("origin", "unit", "limits"),
    [
        ((-74, 40.7), 1e-4, {}),
        ((984_250, 200_000), 9e3, {}),
        ((0, 0), 1e9, LARGE_INPUT_CONF),
    ],
)
def test_spatial_join_matches_brute_force_across_coordinate_scales(
    spark, table, origin, unit, limits
):
    rng = np.random.default_rng(8)
    shapes = {}
    point_clusters = []
    for name, radius in enumerate(unit * np.array([1, 1, 0.6, 0.03, 0.001])):
        center = origin + rng.uniform(-unit, unit, 2) / 2
        shapes[str(name)] = [
            [
                make_random_ring(rng, center, radius, 1500),
                make_random_ring(rng, center, radius / 3, 90),
            ]
        ]
        point_clusters.append(center + rng.uniform(-1.3, 1.3, (600, 2)) * radius)
    points = np.vstack(point_clusters)
    containing_shapes = [[] for _ in range(3000)]
    for name, ((exterior, hole),) in shapes.items():
        for point_index in np.flatnonzero(
            brute_force_point_in_ring(exterior, points)
            & ~brute_force_point_in_ring(hole, points)
        ):
            containing_shapes[point_index].append(name)

    points_df = table(
        [(n, x, y) for n, (x, y) in enumerate(points)], "n int, x double, y double"
    )
    with settings(spark, limits):
        actual = sorted_rows(
            join_points_in_shapes(
                points_df, table(shapes.items(), SHAPES_SCHEMA), "x", "y", "shape"
            ),
            "n",
            "name",
        )
    assert actual == [
        (n, name)
        for n, names in enumerate(containing_shapes)
        for name in names or [None]
    ]


def test_polygon_cells_cover_most_area_with_interior_cells_and_limit_edges_per_cell(
    table,
):
    shape = [
        [make_random_ring(np.random.default_rng(9), np.array([1e6, 2e5]), 5000, 20_000)]
    ]
    cells_df = polygon_cells(
        table([("coast", shape)], SHAPES_SCHEMA).selectExpr("name", "shape[0] AS part"),
        "name",
        "part",
    )
    interior_area_expr = F.sum(when(col("is_inner"), F.pow(4.0, "_level")))
    interior_area, max_edges = cells_df.agg(
        interior_area_expr, F.max(size(flatten("rings.edges")))
    ).first()
    assert interior_area > 0.8 * np.pi * 5000**2 and max_edges < 200


def test_spatial_join_with_no_shapes_leaves_points_unmatched(table):
    joined_df = join_points_in_shapes(
        table([(1.0, 1.0)], "x double, y double"),
        table([], SHAPES_SCHEMA),
        "x",
        "y",
        "shape",
    )
    assert sorted_rows(joined_df) == [(1, 1, None)]


def test_state_plane_projection_round_trip(table):
    coords_df = table(
        [(-74.0, 40.16666666666666), (-73.7, 40.9), (-73.7, 91.0)],
        "longitude double, latitude double",
    )
    projected = STATE_PLANE.from_degrees(coords_df.longitude, coords_df.latitude)
    origin_row, city_row, invalid_row = coords_df.select(
        projected, STATE_PLANE.to_degrees(projected)
    ).collect()
    assert tuple(origin_row[0]) == pytest.approx((984_250, 0), abs=1e-6) and tuple(
        invalid_row[0]
    ) == (None, None)
    assert tuple(city_row[1]) == pytest.approx((-73.7, 40.9), abs=1e-11)


def test_centroids_weight_parts_by_area_and_subtract_holes(table):
    shapes = {
        "holed": [[box(0, 0, 4, 4), box(0, 0, 2, 2)[::-1]]],
        "two parts": [[box(0, 0, 1, 1)[::-1]], [box(4, 0, 7, 1)]],
        "filled by its hole": [[box(0, 0, 1, 1), box(0, 0, 1, 1)]],
        "empty ring": [[[]]],
        "empty": [],
        "missing": None,
    }
    actual = {
        name: centroid
        for name, *centroid in centroids(
            table(shapes.items(), SHAPES_SCHEMA), "shape", ["name"]
        ).collect()
    }
    assert actual.pop("holed") == pytest.approx([7 / 3, 7 / 3])
    assert actual.pop("two parts") == pytest.approx([4.25, 0.5])
    assert list(actual.values()) == [[None, None]] * 4


def test_collinear_ring_has_null_centroid_despite_projection_distortion(table):
    collinear_df = table(
        [("flat", [[ring((1e6, 2e5), (1.01e6, 2e5), (1.03e6, 2e5))]])], SHAPES_SCHEMA
    )
    assert sorted_rows(
        centroids(collinear_df, "shape", ["name"], STATE_PLANE.to_degrees)
    ) == [("flat", None, None)]


def test_line_vertices_explodes_valid_wkt_and_skips_malformed_or_unsupported(table):
    valid_wkt = [
        " linestring ( 1 2 , 1 2 ) ",
        "MULTILINESTRING((-1.5 2e1,3 4), (.5 +6,7 8))",
    ]
    # Synthetic malformed WKT.
    malformed_wkt = [
        "LINESTRING (1 2, 3)",
        "LINESTRING (1 2 3, 4 5 6)",
        "MULTILINESTRING ((1 2, 3 4)",
        "LINESTRING ((1 2, 3 4))",
    ]
    edge_cases = [
        "LINESTRING EMPTY",
        "MULTIPOINT (1 2, 3 4)",
        "LINESTRING (1 2, 3 4) x",
        None,
    ]
    vertices_df = line_vertices(
        table(enumerate(valid_wkt + malformed_wkt + edge_cases), "id int, wkt string"),
        "wkt",
        ["id"],
    )
    linestring_rows = [(0, 1, 1, 1, 2), (0, 1, 2, 1, 2)]
    assert sorted_rows(vertices_df) == linestring_rows + [
        (1, 1, 1, -1.5, 20),
        (1, 1, 2, 3, 4),
        (1, 2, 1, 0.5, 6),
        (1, 2, 2, 7, 8),
    ]


def test_long_linestring_does_not_cause_regex_stack_overflow(table):
    wkt = "LINESTRING (" + ", ".join(f"{i}.25 -{i}" for i in range(50_000)) + ")"
    assert (
        line_vertices(
            table([(1, wkt), (2, wkt[:-1])], "id int, wkt string"), "wkt", ["id"]
        ).count()
        == 50_000
    )
