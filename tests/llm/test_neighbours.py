from __future__ import annotations

import numpy as np
import pytest

from headway.llm import neighbours
from headway.llm.cell_tree import CellTree
from headway.llm.neighbours import (
    ProjectedIndex,
    RandomProjection,
    chi_square_quantile,
    find_nearest_neighbours,
)
from headway.llm.queries import embedding_neighbours
from tests.llm.support import INVALID_VECTORS, VECTORS_SCHEMA
from tests.support import sorted_rows


def recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    scores = vectors @ vectors.T
    assert [score for *_, score in results] == pytest.approx(
        [scores[query, row] for query, _, row, _ in results]
    )
    assert [row[:2] for row in results] == [
        (query, rank + 1) for query in query_ids for rank in range(k)
    ]
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, row) for query in query_ids for row in np.argsort(-scores[query])[:k]
    }
    return len(ground_truth & {(query, row) for query, _, row, _ in results}) / len(
        ground_truth
    )


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.95, dof) for dof in (1, 6, 8)] == pytest.approx(
        [3.841, 12.592, 15.507], abs=1e-3
    )


def test_recall_across_multiple_blocks_with_varying_vector_norms(table):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    vectors_df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = sorted_rows(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=5, block_rows=800
        )
    )
    assert recall(actual, vectors, range(0, 3000, 3), 5) >= 0.95


def test_search_terminates_early_on_well_separated_clusters():
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(400, 32)), 20, axis=0) + rng.normal(
        scale=0.05, size=(8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(np.arange(8000), vectors, RandomProjection(8, 0, 1.0))
    query_ids = np.arange(0, 8000, 100)
    query_indices, neighbour_ids, _ = index.search(
        query_ids, vectors[query_ids], 10, chi_square_quantile(0.95, 8)
    )
    assert (
        len(neighbour_ids) == 800
        and (neighbour_ids // 20 == query_ids[query_indices] // 20).all()
    )
    assert index.verified < 0.05 * len(query_ids) * len(vectors)


def test_cells_near_returns_exactly_cells_with_bounding_box_in_radius():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(60, 3))
    queries = rng.normal(size=(50, 3))
    tree = CellTree.fit(points[:20], 5)
    radii = np.append(rng.random(49), np.inf)
    point_cells = tree.cell_of(points)
    cells = np.unique(tree.cell_of(points))
    mins, maxs = (
        np.array([agg_fn(points[point_cells == n], axis=0) for n in cells])
        for agg_fn in (np.min, np.max)
    )
    squared_distances = (
        (queries[:, None] - np.clip(queries[:, None], mins, maxs)) ** 2
    ).sum(axis=2)
    query_indices, cell_indices = np.nonzero(squared_distances <= radii[:, None])
    assert len(cells) < tree.cells
    assert np.array_equal(
        tree.with_boxes(cells, mins, maxs).cells_near(queries, radii),
        [query_indices, cells[cell_indices]],
    )


def test_queries_probe_few_cells_on_clustered_data(table, monkeypatch):
    rng = np.random.default_rng(7)
    avg_cells_probed = []
    search_cells = neighbours._search_cells
    vectors = np.repeat(rng.normal(size=(400, 32)), 16, axis=0) + rng.normal(
        scale=0.02, size=(6400, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def search_cells_spy(queries, *args):
        avg_cells_probed.append(queries.selectExpr("avg(size(cells))").first()[0])
        return search_cells(queries, *args)

    monkeypatch.setattr(neighbours, "_search_cells", search_cells_spy)
    vectors_df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    actual = sorted_rows(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 8 = 0"), vectors_df, k=3, block_rows=100
        )
    )
    assert recall(actual, vectors, range(0, 6400, 8), 3) >= 0.95
    assert avg_cells_probed[0] == 1 and 0 < avg_cells_probed[1] < 0.1 * 64


@pytest.mark.parametrize("block_rows", [1, 1000])
def test_handles_edge_case_rows(table, block_rows):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (None, [9.0, 0.0]),
        (5, [9.0, 9.0, 9.0]),
        *enumerate(INVALID_VECTORS, start=10),
    ]
    vectors_df = table(
        [(*row, 1, "x") for row in valid_rows + invalid_rows],
        f"{VECTORS_SCHEMA}, rank int, key string",
    )
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 0 OR vec_id >= 5"),
        vectors_df,
        block_rows=block_rows,
    )
    assert sorted_rows(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
        (0, 4, 4, -1.0),
    ]
    assert find_nearest_neighbours(vectors_df, table([], VECTORS_SCHEMA)).count() == 0
    assert find_nearest_neighbours(table([], VECTORS_SCHEMA), vectors_df).count() == 0


def test_ties_between_duplicate_vectors_break_by_smallest_id(table):
    vectors_df = table([(n, [0.1, 0.7, 0.3]) for n in range(900)], VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, k=3, block_rows=400
    )
    assert sorted_rows(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_report_meets_recall_target(spark, medium_dir):
    vectors = np.array(
        [
            row[1]
            for row in sorted_rows(
                spark.read.parquet(f"{medium_dir}/embeddings.parquet")
            )
        ]
    )
    assert (
        recall(
            sorted_rows(embedding_neighbours(spark, medium_dir)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )
