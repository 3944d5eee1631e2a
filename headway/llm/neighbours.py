"""Approximate nearest-neighbour search with stable random projections (SRS: Sun, Wang, Qin, Zhang and Lin, 2014).

Under m Gaussian projections, the ratio of two vectors' squared projected distance to their squared true distance is
chi-square with m degrees of freedom. A kd-tree therefore visits rows in order of projected distance, scoring them
exactly until the chi-square test shows that an unvisited row is unlikely to beat the k-th best. An extra coordinate
gives all rows the same norm, which reduces maximum inner product search to nearest-neighbour search.

The top levels of the tree partition the rows into cells, and each task builds the subtree for one cell. A query first
searches its home cell. The k-th best score there sets its search radius, and it is then routed only to cells in range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    xxhash64,
)

from headway import sizing
from headway.llm.batches import (
    Columns,
    derive_columns,
    map_cogroups,
    lengths_to_offsets,
    positions_in_runs,
)
from headway.llm.cell_tree import CellTree
from headway.llm.graph import assign_block, explode_blocks
from headway.llm.keys import content_key
from headway.llm.vectors import (
    as_matrix,
    group_indices_by_length,
    gaussian_directions,
    is_valid_vector,
    normalize_rows,
)
from headway.operators.reshape import local_table
from headway.scratch import materialize

# Limit the size of the broadcast cell tree and of the sample used to fit its splits.
MAX_TREE_DEPTH = 14
SAMPLE_PER_CELL = 32

_LEAF_ROWS = 128
_QUERY_BATCH_SIZE = 2048
_MAX_PENDING_PAIRS = 1 << 19
_ROUNDING_TOLERANCE = 1e-9
_ROUTING_SLICE_BYTES = 1 << 16
_TILE_KEYS = ["cell", "dimensions", "rows_block", "queries_block"]
_ROUTING_OUTPUTS = {"cells": "array<long>"}
_CELL_SIZES_SCHEMA = "cell long, rows long"


def find_nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 20,
    confidence: float = 0.95,
    projections: int = 8,
    block_rows: int = 16_384,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top `k` rows by inner product for each query, as `query_id`, `rank`, the row's id and `score`.

    Scores are exact, in double precision, and each true neighbour is found with probability at least `confidence`.
    Every vector is indexed, in cells of up to about `block_rows` rows. Cell pruning and early termination depend on how
    well separated a query's neighbours are from other rows: on uniformly distributed vectors it visits nearly all cells.

    Rows with the query's own id are excluded, and ties are broken by the smaller id. If there are fewer than `k`
    candidates, all are returned. Rows are skipped if their id is null, or their vector is null, zero, or contains a null
    or non-finite value. Only vectors of the same dimension are compared. Queries are deduplicated, while duplicate rows
    are ranked separately. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and the confidence between 0 and 1")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vectors_df = df.select(
            col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
        )
        valid_df = vectors_df.filter(
            col("id").isNotNull() & is_valid_vector(col("vector"))
        )
        return valid_df.withColumn("key", xxhash64("id", "vector"))

    # Keep the k + 1 smallest ids among identical vectors: smaller ids win ties, and at most one is the query's own.
    duplicate_rank = dense_rank().over(
        Window.partitionBy(content_key(col("vector"))).orderBy("id")
    )
    candidates = (
        select_valid_vectors(rows)
        .withColumn("place", duplicate_rank)
        .filter(col("place") <= k + 1)
        .drop("place")
    )
    index_df = materialize(candidates, "indexed")
    query_df = materialize(select_valid_vectors(queries).distinct(), "queries")
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    count, max_norm = index_df.agg(F.count("*"), F.max(norm)).first()
    projection = RandomProjection(projections, seed, max_norm or 1.0)
    tree, assigned_df, cell_sizes = _assign_rows_to_cells(
        index_df, count, block_rows, projection
    )

    reach = chi_square_quantile(confidence, projections)
    search = partial(_search_tile, k=k, reach=reach, projection=projection)

    def route_and_search(df: DataFrame, at_home: bool) -> DataFrame:
        route = partial(
            _route_queries,
            tree=tree,
            projection=projection,
            reach=reach,
            at_home=at_home,
        )
        routed = derive_columns(
            df,
            df.columns,
            struct("vector", "floor"),
            route,
            _ROUTING_OUTPUTS,
            _ROUTING_SLICE_BYTES,
        )
        return _search_cells(
            materialize(routed, "visits"), assigned_df, cell_sizes, block_rows, search
        )

    rank = row_number().over(
        Window.partitionBy("query_id", "key").orderBy(desc("score"), "id")
    )
    neighbours = route_and_search(
        query_df.withColumn("floor", lit(-math.inf)), at_home=True
    )
    if tree.cells > 1:
        neighbours = materialize(
            neighbours.withColumn("rank", rank).filter(col("rank") <= k),
            "first-neighbours",
        )
        min_scores = neighbours.filter(col("rank") == k).selectExpr(
            "query_id AS id", "key", "score AS floor"
        )
        bounded_queries = query_df.join(min_scores, ["id", "key"], "left").fillna(
            {"floor": -math.inf}
        )
        neighbours = neighbours.drop("rank").union(
            route_and_search(bounded_queries, at_home=False)
        )
    return neighbours.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


class RandomProjection(NamedTuple):
    """A random projection to `size` dimensions, identical in every task, for vectors with norm at most `longest`."""

    size: int
    seed: int
    longest: float

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        directions = self._directions(vectors)
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return scaled @ directions[:-1] + extra_coord * directions[-1]

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_rows(vectors) @ self._directions(vectors)[:-1]

    def squared_radii(
        self, vectors: np.ndarray, min_scores: np.ndarray, reach: float
    ) -> np.ndarray:
        """Return each query's squared search radius in projected space for rows that meet its minimum score."""
        return (
            reach
            * (2 - 2 * min_scores / (np.linalg.norm(vectors, axis=1) * self.longest))
            + _ROUNDING_TOLERANCE
        )

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        return gaussian_directions(vectors.shape[1] + 1, self.size, self.seed)


def _assign_rows_to_cells(
    index_df: DataFrame, count: int, block_rows: int, projection: RandomProjection
) -> tuple[CellTree, DataFrame, DataFrame]:
    """Return the cell tree, the rows with their assigned `cell`, and the number of `rows` per cell.

    Only the splits are fitted on a sample. Bounding boxes are computed from all rows.
    """
    depth = min(math.ceil(math.log2(max(count / block_rows, 1))), MAX_TREE_DEPTH)
    if not depth:
        assigned_df = index_df.withColumn("cell", lit(0).cast("long"))
        return (
            CellTree.fit(np.zeros(0), 0),
            assigned_df,
            local_table(index_df.sparkSession, [(0, count)], _CELL_SIZES_SCHEMA),
        )

    def project(vectors: pa.Array) -> np.ndarray:
        points = np.zeros((len(vectors), projection.size))
        for rows in group_indices_by_length(vectors.value_lengths()):
            points[rows] = projection.of_rows(as_matrix(vectors.take(rows)))
        return points

    sample_size = SAMPLE_PER_CELL << depth
    point_schema = {"point": "array<double>"}
    sample_df = index_df.filter(
        pmod("key", lit(max(count // sample_size // 2, 1))) == 0
    )
    sample_df = derive_columns(
        sample_df,
        ["key"],
        col("vector"),
        lambda vectors: [list(project(vectors))],
        point_schema,
    )
    sample = pc.list_flatten(
        sample_df.orderBy("key").limit(sample_size).toArrow()["point"]
    )
    tree = CellTree.fit(
        np.asarray(sample, np.float64).reshape(-1, projection.size), depth
    )

    def assign_cells(vectors: pa.Array) -> Columns:
        points = project(vectors)
        return list(points), tree.cell_of(points)

    assigned_df = materialize(
        derive_columns(
            index_df,
            index_df.columns,
            col("vector"),
            assign_cells,
            point_schema | {"cell": "long"},
        )
    )
    corners = (
        array(*(agg_fn(col("point")[axis]) for axis in range(projection.size)))
        for agg_fn in (F.min, F.max)
    )
    boxes = (
        assigned_df.groupBy("cell")
        .agg(F.count("*"), *corners)
        .toDF("cell", "rows", "low", "high")
        .toArrow()
    )
    sizes = local_table(
        index_df.sparkSession,
        zip(boxes["cell"].to_pylist(), boxes["rows"].to_pylist()),
        _CELL_SIZES_SCHEMA,
    )
    bounded_tree = tree.with_boxes(
        boxes["cell"].to_numpy(), as_matrix(boxes["low"]), as_matrix(boxes["high"])
    )
    return bounded_tree, assigned_df.drop("point"), sizes


def _route_queries(
    queries: pa.StructArray,
    tree: CellTree,
    projection: RandomProjection,
    reach: float,
    at_home: bool,
) -> Columns:
    """Return each query's home cell if `at_home`, or else the other cells within its search radius."""
    (vectors, min_scores), query_indices, cells = queries.flatten(), [], []
    for same_dim in group_indices_by_length(vectors.value_lengths()):
        for rows in np.array_split(
            same_dim,
            min(len(same_dim) * tree.cells // _MAX_PENDING_PAIRS + 1, len(same_dim)),
        ):
            matrix = as_matrix(vectors.take(rows))
            points = projection.of_queries(matrix)
            query_idx = np.arange(len(rows))
            cell = tree.cell_of(points)
            if not at_home:
                point_idx, nearby = tree.cells_near(
                    points,
                    projection.squared_radii(
                        matrix, min_scores.to_numpy()[rows], reach
                    ),
                )
                query_idx = point_idx[nearby != cell[point_idx]]
                cell = nearby[nearby != cell[point_idx]]
            query_indices.append(rows[query_idx])
            cells.append(cell)
    query_indices = np.concatenate(query_indices)
    cells = np.concatenate(cells)
    offsets = lengths_to_offsets(np.bincount(query_indices, minlength=len(queries)))
    return [
        pa.ListArray.from_arrays(
            offsets, cells[np.argsort(query_indices, kind="stable")]
        )
    ]


def _search_cells(
    queries: DataFrame,
    placed: DataFrame,
    sizes: DataFrame,
    block_rows: int,
    search: Callable[..., Columns],
) -> DataFrame:
    """Search each query's `cells`. Cells too large for one task are split into row blocks and query blocks."""
    query_cells = queries.withColumn("cell", explode("cells")).drop("cells")
    cell_counts = materialize(
        query_cells.groupBy("cell")
        .agg(F.count("*").alias("queries"))
        .join(broadcast(sizes), "cell")
    )

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_cols = {
            "dimensions": F.size("vector"),
            f"{side}_block": assign_block(col("key"), col(side), block_rows),
        }
        blocked = df.join(broadcast(cell_counts), "cell").withColumns(block_cols)
        replicated = blocked.withColumn(
            f"{other_side}_block", explode_blocks(col(other_side), block_rows)
        ).drop(side, other_side)
        return replicated.repartition(
            sizing.get_shuffle_partitions(df.sparkSession), *_TILE_KEYS
        )

    sides = partition_by_tile(query_cells, "queries", "rows"), partition_by_tile(
        placed, "rows", "queries"
    )
    return map_cogroups(
        *sides, _TILE_KEYS, search, "query_id long, key long, id long, score double"
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Invert the chi-square CDF by bisection, evaluating it as a power series."""

    def cdf(x: float) -> float:
        orders = (degrees / 2 + term for term in range(int(x) + 100))
        return sum(
            math.exp(order * math.log(x / 2) - x / 2 - math.lgamma(order + 1))
            for order in orders
        )

    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class ProjectedIndex:
    """A kd-tree over the projections of one block of rows. `verified` counts the exact comparisons so far."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: RandomProjection
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.projection = projection
        self.verified = 0
        self.points = projection.of_rows(vectors)
        self.leaves = list(self._split(np.arange(len(ids))))

    def search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        reach: float,
        min_scores: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row id and score of each query's top `k` rows that meet its minimum score.

        A query stops once the squared distance to the next leaf exceeds `reach` times its k-th best squared distance.
        Queries are batched in rounds that double the number of leaves, so a leaf takes one matrix product per round.
        """
        points = self.projection.of_queries(vectors)
        scales = np.linalg.norm(vectors, axis=1) * self.projection.longest
        leaf_distances = np.stack([self._gap_to(leaf, points) for leaf in self.leaves])
        leaf_rounds = np.log2(
            leaf_distances.argsort(axis=0).argsort(axis=0) + 1
        ).astype(int)
        top_k = _TopK(np.full(len(ids), min_scores), k)
        for round_idx in range(leaf_rounds.max() + 1):
            radii = self.projection.squared_radii(vectors, top_k.floors, reach)
            for leaf, is_active in zip(
                self.leaves, (leaf_rounds == round_idx) & (leaf_distances <= radii)
            ):
                active = np.flatnonzero(is_active)
                in_radius = (
                    _squared_distances(points[active], self.points[leaf])
                    <= radii[active, None]
                )
                active = active[in_radius.any(axis=1)]
                rows = leaf[in_radius.any(axis=0)]
                self.verified += len(active) * len(rows)
                min_scores = top_k.floors[active] - _ROUNDING_TOLERANCE * scales[active]
                query, row = np.nonzero(
                    vectors[active] @ self.vectors[rows].T >= min_scores[:, None]
                )
                not_self = ids[active[query]] != self.ids[rows[row]]
                query = active[query[not_self]]
                row = rows[row[not_self]]
                top_k.offer(
                    query, self.ids[row], self._exact_scores(vectors, query, row)
                )
            top_k.settle()
        return top_k.pending[0]

    def _exact_scores(
        self, vectors: np.ndarray, query: np.ndarray, row: np.ndarray
    ) -> np.ndarray:
        """Score each pair separately. A matrix product may round identical rows differently, so they would not tie."""
        batches = np.array_split(np.arange(len(row)), len(row) // _QUERY_BATCH_SIZE + 1)
        return np.concatenate(
            [
                (vectors[query[batch]] * self.vectors[row[batch]]).sum(axis=1)
                for batch in batches
            ]
        )

    def _split(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaves under a node, splitting recursively at the median of the widest axis."""
        if len(rows) <= _LEAF_ROWS:
            yield rows
            return
        points = self.points[rows]
        sorted_rows = rows[
            np.lexsort((self.ids[rows], points[:, np.ptp(points, axis=0).argmax()]))
        ]
        for half in np.array_split(sorted_rows, 2):
            yield from self._split(half)

    def _gap_to(self, leaf: np.ndarray, points: np.ndarray) -> np.ndarray:
        nearest = np.clip(
            points, self.points[leaf].min(axis=0), self.points[leaf].max(axis=0)
        )
        return ((points - nearest) ** 2).sum(axis=1)


class _TopK:
    """Tracks the top k (query, id, score) entries per query. `floors` holds each query's k-th best score."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.k = k
        self.floors = min_scores
        self.pending = []
        self.offered = 0

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer scored pairs, pruning when the buffer is full."""
        self.pending.append((queries, ids, scores))
        self.offered += len(ids)
        if self.offered > _MAX_PENDING_PAIRS:
            self.settle()

    def settle(self) -> None:
        """Prune to the top k pairs per query and update the minimum scores."""
        queries, ids, scores = map(np.concatenate, zip(*self.pending))
        order = np.lexsort((ids, -scores, queries))
        ranks = positions_in_runs(np.bincount(queries))
        kth_idx = order[ranks == self.k - 1]
        top_idx = order[ranks < self.k]
        self.floors[queries[kth_idx]] = scores[kth_idx]
        self.pending, self.offered = [
            (queries[top_idx], ids[top_idx], scores[top_idx])
        ], 0


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _search_tile(
    queries: pa.Table,
    rows: pa.Table,
    k: int,
    reach: float,
    projection: RandomProjection,
) -> Columns:
    index = ProjectedIndex(rows["id"].to_numpy(), as_matrix(rows["vector"]), projection)
    queries, results = queries.sort_by("key"), []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids, keys, min_scores = (
            batch[name].to_numpy() for name in ("id", "key", "floor")
        )
        query_idx, ids, scores = index.search(
            query_ids, as_matrix(batch["vector"]), k, reach, min_scores
        )
        results.append((query_ids[query_idx], keys[query_idx], ids, scores))
    return [np.concatenate(column) for column in zip(*results)]
