"""Connected components of similarity graphs, and tiling helpers that split large groups across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from headway import sizing
from headway.llm.batches import Columns, map_partitions
from headway.operators.joins import lookup_join
from headway.scratch import materialize


def build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each node with the smallest node in its component, preserving connectivity with fewer edges."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`a`, `b`, both long) with a `component`, identified by one of its members.

    Each iteration contracts every node into its lowest-hash neighbour. This removes a roughly constant fraction of
    the nodes regardless of graph topology, so even a long chain takes O(log n) iterations. Once the remaining edge
    count is at most `spark.headway.taskRows`, a single task finishes the computation.
    """
    edges = materialize(edges.filter("a != b"), "links")
    contractions = []
    while edges.count() > sizing.limit(edges.sparkSession, sizing.TASK_ROWS):
        contractions.append(
            materialize(_find_min_neighbours(edges, seed=len(contractions)), "merges")
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
        ).filter("a != b")
        edges = materialize(
            relabelled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "links",
        )

    components = materialize(
        map_partitions(
            edges.coalesce(1), _compute_local_components, "node long, component long"
        ),
        "components",
    )
    for contraction in reversed(contractions):
        components = materialize(
            _relabel_nodes(contraction, "component", components), "components"
        )
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labels = components.select(
        col("node").alias(column), col("component").alias("renamed")
    )
    return (
        lookup_join(df, labels, [column])
        .withColumn(column, coalesce("renamed", column))
        .drop("renamed")
    )


def _compute_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        yield build_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())


def assign_block(member: Column, group_size: Column, block_rows: int) -> Column:
    """Hash-partition the members of a group into blocks of about `block_rows` rows."""
    return pmod(xxhash64(member), _block_count(group_size, block_rows))


def explode_blocks(group_size: Column, block_rows: int) -> Column:
    """Replicate a row once for each block that `assign_block` splits a group into."""
    return explode(
        sequence(lit(0).cast("long"), _block_count(group_size, block_rows) - 1)
    )


def _block_count(group_size: Column, block_rows: int) -> Column:
    return greatest(ceil(group_size / block_rows), lit(1))
