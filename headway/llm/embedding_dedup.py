"""Near-duplicate detection for embeddings using sorted random-projection hashes (based on Charikar, 2002).

Each pass hashes every vector to the sign bits of random projections and sorts by that hash, which places similar
vectors close together. Each vector is compared with a sliding window of preceding rows, and the verified edges from
all passes are merged into connected components. In dense regions, a bucket of vectors sharing a hash prefix can
exceed the window size. These oversized buckets are compared exhaustively in tiles, so the probability of comparing
a pair does not depend on the other vectors. Exact node degrees are then computed per component, also in tiles,
without materializing the edge list.

The passes sort quantized codes with one byte per dimension. A code's angular error is bounded, which is enough to
classify nearly every pair. Full vectors are only joined back for borderline pairs and oversized buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from headway import sizing
from headway.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    map_cogroups,
    iter_slices,
)
from headway.llm.graph import (
    assign_block,
    connected_components,
    explode_blocks,
    build_star_edges,
)
from headway.llm.keys import content_key
from headway.llm.vectors import (
    as_matrix,
    group_indices_by_length,
    gaussian_directions,
    is_valid_vector,
    normalize_rows,
)
from headway.operators.joins import lookup_join
from headway.scratch import materialize

_HASH_BITS = 63
_ROW_BATCH_SIZE = 256
# Floating-point error may put a cosine that equals the threshold this far below it.
_COSINE_TOLERANCE = 1e-14
# Floating-point error bound for an angle computed from a cosine near 1.
_ANGLE_TOLERANCE = 1e-6
_MAX_QUANTIZED_VALUE = 127
_MAX_PENDING_PAIRS = 1 << 19
_BUCKET_KEYS = ["dimensions", "pass", "prefix"]


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    window: int = 512,
    recall: float = 0.999,
    block_rows: int = 2048,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs whose cosine similarity is at least `threshold`.

    Return each row's id, `n_links` (the number of other rows linked directly), `component_id` (the smallest id in
    its connected component) and `kept` (true for the row with that id). There are no false-positive links. The
    number of passes is chosen so that an isolated pair exactly at the threshold is found with probability `recall`,
    regardless of the other vectors; more similar pairs have higher recall. The cost of a dense region is quadratic
    in its row count, unless the rows are near-duplicates of each other.

    Null vectors, zero vectors and vectors with null or non-finite values are never linked, nor are vectors of
    different lengths. Duplicate rows link to each other, and each produces an output row. A row with a null id is
    linked normally, but never supplies a `component_id` and is never kept. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1 or window < 1:
        raise ValueError(
            "the threshold must lie in (0, 1] and the recall in (0, 1), and the window be positive"
        )
    vector = when(is_valid_vector(col(vector_col)), col(vector_col))
    input_df = df.select(col(id_col).cast("long").alias("id"), vector.alias("vector"))
    input_df = input_df.withColumn("key", content_key(col("vector")))
    deduped = input_df.filter("vector IS NOT NULL").groupBy("key")
    deduped = deduped.agg(
        first("vector").alias("vector"),
        F.min("id").alias("first"),
        count("*").alias("copies"),
    )
    nodes = materialize(
        deduped.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    num_vectors = nodes.count()
    passes = compute_num_passes(num_vectors, threshold, window, recall)
    encode = partial(_hash_vectors, passes=passes, seed=seed)
    hashed = map_slices(
        nodes.select("node", "vector"),
        encode,
        "node long, code binary, hashes array<long>",
    )
    hashes = materialize(hashed, "hashes").select(
        "node", "code", posexplode("hashes").alias("pass", "hash")
    )
    components = connected_components(
        _find_window_edges(nodes, hashes, num_vectors * passes, threshold, window)
    )
    components = _link_oversized_buckets(
        nodes,
        hashes,
        components,
        _compute_prefix_bits(num_vectors, window),
        threshold,
        window,
        block_rows,
    )

    members = lookup_join(nodes, components, ["node"]).filter(
        "component IS NOT NULL OR copies > 1"
    )
    degrees = _compute_degrees(
        members.withColumn("component", coalesce("component", "node")),
        threshold,
        block_rows,
    )
    component_id = coalesce("component_id", "id")
    return lookup_join(input_df.drop("vector"), degrees, ["key"]).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("id"), lit(False)).alias("kept"),
    )


def compute_num_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed to reach `recall`. A pass covers every pair that shares a hash prefix."""
    if num_vectors <= window + 1 or threshold == 1:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _compute_prefix_bits(
        num_vectors, window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _compute_prefix_bits(num_vectors: int, window: int) -> int:
    """Return the hash prefix length that gives an average bucket size of at most half a window."""
    return (
        math.ceil(math.log2(2 * num_vectors / window))
        if num_vectors > window + 1
        else 0
    )


def _find_window_edges(
    nodes: DataFrame, hashes: DataFrame, num_hashes: int, threshold: float, window: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as the sliding-window matches from all passes.

    Range partitioning can split a run of equal hashes. Rows on either side of a partition boundary are compared
    in a separate step.
    """
    sort_keys = [length("code"), "pass", "hash", xxhash64("pass", "code"), "node"]
    num_partitions = max(
        1,
        min(
            sizing.get_shuffle_partitions(nodes.sparkSession),
            num_hashes // (8 * window),
        ),
    )
    sorted_hashes = hashes.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    scan = partial(_scan_range, threshold=threshold, window=window)
    scanned = materialize(
        map_partitions(sorted_hashes, scan, "a long, b long, sure boolean, cut int"),
        "window-links",
    )

    boundary = scanned.filter("cut IS NOT NULL").selectExpr(
        "coalesce(a, b) AS node", "a IS NOT NULL AS before", "cut"
    )
    boundary = boundary.join(
        nodes.select("node", "vector", size("vector").alias("dimensions")), "node"
    )
    sides = (boundary.filter("before"), boundary.filter("NOT before"))
    link_sides = partial(_link_tile, threshold=threshold)
    boundary_edges = map_cogroups(
        *sides, ["cut", "dimensions"], link_sides, "a long, b long"
    )

    # Each node appears in at most 2 * window pairs per pass, so these joins have no hot keys.
    candidates = scanned.filter("NOT sure").select("a", "b").distinct()
    for endpoint in ("a", "b"):
        candidates = candidates.join(
            nodes.select(
                col("node").alias(endpoint), col("vector").alias(f"{endpoint}_vector")
            ),
            endpoint,
        )
    verified_edges = map_slices(
        candidates, partial(_verify_pairs, threshold=threshold), "a long, b long"
    )
    return (
        scanned.filter("sure")
        .select("a", "b")
        .union(boundary_edges)
        .union(verified_edges)
        .distinct()
    )


def _link_oversized_buckets(
    nodes: DataFrame,
    hashes: DataFrame,
    components: DataFrame,
    prefix_bits: int,
    threshold: float,
    window: int,
    block_rows: int,
) -> DataFrame:
    """Update `components` with all edges inside hash-prefix buckets that are too large for the window.

    Rows in a bucket's largest component are already connected and are not compared with each other, which keeps
    large groups of near-duplicates cheap. They are assigned to the bucket's last blocks. Each block of the remaining
    rows is compared with itself and all later blocks. If the same pairs recur across many passes, the oversized
    buckets are merged instead so that each pair is compared only once.
    """
    prefix = shiftright("hash", _HASH_BITS - prefix_bits).alias("prefix")
    bucketed = hashes.select("node", length("code").alias("dimensions"), "pass", prefix)
    oversized = (
        bucketed.groupBy(*_BUCKET_KEYS).count().filter(col("count") > window + 1)
    )
    oversized_keys = materialize(oversized.select(*_BUCKET_KEYS), "crowded-runs")
    if oversized_keys.isEmpty():
        return components
    members = lookup_join(
        lookup_join(bucketed, oversized_keys, _BUCKET_KEYS, "left_semi"),
        components,
        ["node"],
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "node")), "crowds"
    )

    merged = members.withColumns(
        {"pass": lit(0), "prefix": lit(0).cast("long")}
    ).distinct()
    layouts = [
        (layout, materialize(_compute_bucket_stats(layout), "crowd-sizes"))
        for layout in (members, merged)
    ]
    members = lookup_join(
        *min(layouts, key=lambda layout: _estimate_comparisons(layout[1])),
        _BUCKET_KEYS,
        "inner",
    )
    # Each node is in one bucket per pass, so this join has no hot keys.
    members = members.join(nodes.select("node", "vector"), "node")
    outside_largest = col("component") != col("largest")
    num_other_blocks = ceil(col("loose") / block_rows)
    other_block, largest_component_block = (
        assign_block(col("node"), col(size_col), block_rows)
        for size_col in ("loose", "united")
    )
    block = when(outside_largest, other_block).otherwise(
        num_other_blocks + largest_component_block
    )
    last_block = num_other_blocks + ceil(col("united") / block_rows) - 1

    def assign_tiles(df: DataFrame, low: Column, high: Column) -> DataFrame:
        return df.select(
            *_BUCKET_KEYS,
            low.alias("low"),
            high.alias("high"),
            col("component").alias("node"),
            "vector",
        )

    left_df = assign_tiles(
        members.filter(outside_largest), block, explode(sequence(block, last_block))
    )
    right_df = assign_tiles(
        members,
        explode(sequence(lit(0).cast("long"), least(block, num_other_blocks - 1))),
        block,
    )
    edges = map_cogroups(
        left_df,
        right_df,
        [*_BUCKET_KEYS, "low", "high"],
        partial(_link_tile, threshold=threshold),
        "a long, b long",
    )
    return connected_components(
        edges.filter("a != b").distinct().union(components.select("node", "component"))
    )


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Return each bucket's `largest` component, its row count (`united`) and the count of other rows (`loose`).

    Buckets with a single component are omitted.
    """
    buckets = members.groupBy(*_BUCKET_KEYS, "component").count().groupBy(*_BUCKET_KEYS)
    return buckets.agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.max("count").alias("united"),
        (F.sum("count") - F.max("count")).alias("loose"),
    ).filter("loose > 0")


def _estimate_comparisons(bucket_stats: DataFrame) -> float:
    return bucket_stats.selectExpr(
        "coalesce(sum(loose * (loose / 2 + united)), 0)"
    ).first()[0]


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantize each vector to int8, scaling by its maximum absolute value."""
    return np.rint(
        vectors / np.abs(vectors).max(axis=1, keepdims=True) * _MAX_QUANTIZED_VALUE
    ).astype(np.int8)


def dequantize_with_error_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's unit vector and an upper bound on its angle to the original vector.

    Rounding error is at most 0.5 per dimension, so the scaled original is within sqrt(dimensions) / 2 of the code.
    """
    norms = np.linalg.norm(codes.astype(np.float64), axis=1)
    return (
        codes / norms[:, None],
        np.arcsin(np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1))
        + _ANGLE_TOLERANCE,
    )


def _hash_vectors(batch: pa.RecordBatch, passes: int, seed: int) -> Columns:
    hashes = np.zeros((len(batch), passes), np.int64)
    codes = np.empty(len(batch), object)
    for indices in group_indices_by_length(batch["vector"].value_lengths()):
        unit_vectors = normalize_rows(as_matrix(batch["vector"].take(indices)))
        for row_idx, code in zip(indices, quantize_vectors(unit_vectors)):
            codes[row_idx] = code.tobytes()
        for pass_idx in range(passes):
            signs = (
                unit_vectors
                @ gaussian_directions(unit_vectors.shape[1], _HASH_BITS, seed, pass_idx)
                > 0
            )
            hashes[indices, pass_idx] = signs @ (1 << np.arange(_HASH_BITS))
    return (
        batch["node"],
        codes,
        pa.ListArray.from_arrays(np.arange(len(batch) + 1) * passes, hashes.ravel()),
    )


def _scan_range(
    batches: Iterator[pa.RecordBatch], threshold: float, window: int
) -> Iterator[Columns]:
    """Yield the candidate pairs in a sorted partition, followed by its boundary rows.

    The last rows are emitted as `a` with the next partition's id in `cut`, and the first rows as `b` with this
    partition's id.
    """
    tail = []
    head_nodes = []
    pairs = []
    num_pending = 0
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        batch = pa.concat_batches([*tail, chunk])
        for indices in group_indices_by_length(pc.binary_length(batch["code"])):
            codes = np.frombuffer(
                b"".join(batch["code"].take(indices).to_pylist()), np.int8
            ).reshape(len(indices), -1)
            nodes = batch["node"].to_numpy()[indices]
            first_new_idx = np.searchsorted(indices, len(batch) - len(chunk))
            for later, earlier, is_confirmed in _find_window_candidates(
                codes, first_new_idx, threshold, window
            ):
                pairs.append(
                    _reduce_to_spanning_pairs(
                        nodes[later], nodes[earlier], is_confirmed
                    )
                )
                if (
                    num_pending := num_pending + len(pairs[-1][0])
                ) > _MAX_PENDING_PAIRS:
                    yield _merge_pair_batches(pairs)
                    pairs, num_pending = [], 0
        tail = [batch.slice(max(len(batch) - window, 0))]
        head_nodes += chunk["node"][: window - len(head_nodes)].to_pylist()
    if pairs:
        yield _merge_pair_batches(pairs)
    if tail:
        boundary_ids = np.full(len(head_nodes), TaskContext.get().partitionId())
        nulls = pa.nulls(len(head_nodes))
        yield tail[0]["node"], nulls, nulls, boundary_ids + 1
        yield nulls, head_nodes, nulls, boundary_ids


def _find_window_candidates(
    codes: np.ndarray, first_idx: int, threshold: float, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each row from `first_idx` onward with its candidate matches in the preceding window.

    Yield both index arrays and a mask of the pairs confirmed to match despite quantization error.
    """
    (unit_vectors, errors), max_angle = dequantize_with_error_bounds(codes), math.acos(
        threshold
    )
    for start in range(first_idx, len(codes), _ROW_BATCH_SIZE):
        query_slice = slice(start, start + _ROW_BATCH_SIZE)
        window_slice = slice(max(start - window, 0), start + _ROW_BATCH_SIZE)
        cosines = unit_vectors[query_slice] @ unit_vectors[window_slice].T
        flat_idx = np.flatnonzero(
            cosines
            >= math.cos(min(max_angle + 2 * errors[window_slice].max(), math.pi))
        )
        later = flat_idx // cosines.shape[1] + query_slice.start
        earlier = flat_idx % cosines.shape[1] + window_slice.start
        excess_angle = np.arccos(cosines.take(flat_idx).clip(-1, 1)) - max_angle
        error = errors[later] + errors[earlier]
        if (
            is_candidate := (earlier < later)
            & (later - earlier <= window)
            & (excess_angle <= error)
        ).any():
            yield later[is_candidate], earlier[is_candidate], (excess_angle <= -error)[
                is_candidate
            ]


def _reduce_to_spanning_pairs(
    left: np.ndarray, right: np.ndarray, is_confirmed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Reduce confirmed pairs to star edges, and drop unconfirmed pairs whose nodes are already connected."""
    unconfirmed = np.sort([left[~is_confirmed], right[~is_confirmed]], axis=0)
    nodes, roots = build_star_edges(
        np.append(left[is_confirmed], unconfirmed),
        np.append(right[is_confirmed], unconfirmed),
    )
    star_edges = np.stack([nodes, roots])[:, nodes != roots]
    endpoint_roots = roots[nodes.searchsorted(unconfirmed)]
    a, b = np.hstack(
        [star_edges, unconfirmed[:, endpoint_roots[0] != endpoint_roots[1]]]
    )
    return a, b, np.arange(len(a)) < star_edges.shape[1]


def _merge_pair_batches(pairs: list[tuple[np.ndarray, ...]]) -> Columns:
    """Merge and reduce the pairs from multiple windows, so a node shared by several windows is emitted once."""
    a, b, is_confirmed = _reduce_to_spanning_pairs(*map(np.concatenate, zip(*pairs)))
    return a, b, is_confirmed, pa.nulls(len(a))


def _verify_pairs(batch: pa.RecordBatch, threshold: float) -> Columns:
    is_match = np.zeros(len(batch), bool)
    for indices in group_indices_by_length(batch["a_vector"].value_lengths()):
        left, right = (
            normalize_rows(as_matrix(batch[column].take(indices)))
            for column in ("a_vector", "b_vector")
        )
        is_match[indices] = (left * right).sum(axis=1) >= threshold - _COSINE_TOLERANCE
    return batch["a"].filter(is_match), batch["b"].filter(is_match)


def _link_tile(before: pa.Table, after: pa.Table, threshold: float) -> Columns:
    left_idx, right_idx = _find_similar_pairs(
        *(normalize_rows(as_matrix(side["vector"])) for side in (before, after)),
        threshold,
    )
    return build_star_edges(
        before["node"].to_numpy()[left_idx], after["node"].to_numpy()[right_idx]
    )


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(
        np.flatnonzero(left @ right.T >= threshold - _COSINE_TOLERANCE), len(right)
    )


def _compute_degrees(
    members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return `key`, `component_id` and the exact degree (`n_links`) of each component member.

    Members within half the threshold angle of the component's pivot form its core, which is a clique. Only the
    fringe (non-core members) is compared with the component, so a tight cluster of near-duplicates needs no
    pairwise comparisons.
    """
    members = materialize(members, "members")
    pivots = members.filter("node = component").select(
        "component", col("vector").alias("pivot")
    )
    cosine = try_divide(
        _dot("vector", "pivot"),
        sqrt(_dot("vector", "vector")) * sqrt(_dot("pivot", "pivot")),
    )
    near_pivot = cosine.between(math.sqrt((1 + threshold) / 2) + 1e-9, 2)
    in_core = coalesce(near_pivot | (col("node") == col("component")), lit(False))
    members = (
        lookup_join(members, pivots, ["component"])
        .withColumn("in_core", in_core)
        .drop("pivot")
    )
    component_stats = members.groupBy("component").agg(
        F.min("first").alias("component_id"),
        count("*").alias("size"),
        count_if(~col("in_core")).alias("fringe_size"),
        F.sum(when(col("in_core"), col("copies"))).alias("core_copies"),
    )
    members = materialize(
        lookup_join(members, component_stats, ["component"]), "members"
    )

    def assign_tiles(df: DataFrame, size_col: str, other_size_col: str) -> DataFrame:
        block = assign_block(col("node"), col(size_col), block_rows).alias(
            f"{size_col}_block"
        )
        other_block = explode_blocks(col(other_size_col), block_rows).alias(
            f"{other_size_col}_block"
        )
        return df.select(
            "component", block, other_block, "node", "vector", "copies", "in_core"
        )

    fringe_tiles = assign_tiles(members.filter("NOT in_core"), "fringe_size", "size")
    member_tiles = assign_tiles(
        members.filter("fringe_size > 0"), "size", "fringe_size"
    )
    tile_keys = ["component", "fringe_size_block", "size_block"]
    count_edges = partial(_compute_tile_degrees, threshold=threshold)
    tile_degrees = map_cogroups(
        fringe_tiles, member_tiles, tile_keys, count_edges, "node long, links long"
    )
    base_degree = when(col("in_core"), col("core_copies")).otherwise(col("copies")) - 1
    return members.join(
        tile_degrees.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).select(
        "key",
        "component_id",
        (base_degree + coalesce("links", lit(0))).alias("n_links"),
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x.cast("double") * y),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def _compute_tile_degrees(
    fringe: pa.Table, everyone: pa.Table, threshold: float
) -> Columns:
    """Count each fringe node's edges, and each core node's edges to the fringe, within one tile."""
    left, right = (
        normalize_rows(as_matrix(side["vector"])) for side in (fringe, everyone)
    )
    left_nodes = fringe["node"].to_numpy()
    right_nodes = everyone["node"].to_numpy()
    in_core = everyone["in_core"]
    adjacency = (left @ right.T >= threshold - _COSINE_TOLERANCE) & (
        left_nodes[:, None] != right_nodes
    )
    core_degrees = (fringe["copies"].to_numpy() @ adjacency) * in_core.to_numpy()
    degrees = np.concatenate([adjacency @ everyone["copies"].to_numpy(), core_degrees])
    return np.concatenate([left_nodes, right_nodes])[degrees > 0], degrees[degrees > 0]
