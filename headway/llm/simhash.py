"""Near-duplicate detection with SimHash, using a range join on per-segment bit counts.

Flipping one bit of a fingerprint changes one segment's count by one, so the Manhattan distance between two count
vectors never exceeds the Hamming distance. Each distinct fingerprint is therefore replicated to all grid cells
within half the maximum distance of its count vector. Every matching pair shares a cell, where it is compared exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from headway.llm.batches import Columns, map_partitions, map_slices, rebatch_by_key
from headway.llm.graph import (
    assign_block,
    connected_components,
    explode_blocks,
    build_star_edges,
)
from headway.llm.keys import add_document_keys, utf8_bytes
from headway.operators.joins import lookup_join
from headway.scratch import materialize

HASH_SEED = 42

_VOTE_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_BYTES = 1 << 18


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 16,
    block_rows: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (long) and `component_id`, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most `max_distance`, and no match is missed. `segments` and
    `block_rows` affect only performance: 32 segments give a finer grid for billions of documents, and a cell with
    more than `block_rows` fingerprints is split across tasks.

    Null or blank text has fingerprint zero and is matched normally; long text is not truncated. Duplicate rows are
    preserved. A row with a null id is matched normally, but never supplies the component id. Other columns are
    ignored, and empty input gives an empty result.
    """
    keyed_docs = add_document_keys(docs, id_col, text_col)
    clusters = _assign_clusters(
        keyed_docs, shingle_words, max_distance, segments, block_rows
    )
    return clusters.select(
        col("id").alias(id_col), "fingerprint", col("leader.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 16,
    block_rows: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by `cluster_by_simhash`.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, then by row hash.
    """
    keyed_docs = add_document_keys(docs, id_col, text_col)
    clusters = _assign_clusters(
        keyed_docs, shingle_words, max_distance, segments, block_rows
    )
    doc_counts = clusters.groupBy(
        "doc", (col("doc") == col("leader.doc")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        doc_counts.filter("NOT leads OR count > 1").drop("count"), "contested"
    )
    deduped = lookup_join(
        keyed_docs.select("doc", "row"), duplicate_keys, ["doc"], "left_anti"
    )
    if not duplicate_keys.filter("leads").isEmpty():
        tied_leaders = lookup_join(
            keyed_docs.select("doc", "row"),
            duplicate_keys.filter("leads"),
            ["doc"],
            "left_semi",
        )
        deduped = deduped.union(
            tied_leaders.groupBy("doc").agg(
                min_by("row", xxhash64(col("row").cast("string")))
            )
        )
    return deduped.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle_words` words form a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, segments: int, block_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct `fingerprint`s, forming the same components as all pairs within `max_distance`."""
    if segments not in (2, 4, 8, 16, 32):
        raise ValueError("a fingerprint can be cut into 2, 4, 8, 16 or 32 segments")
    assigned_df = _assign_grid_cells(
        fingerprints, segments, radius=-(-max_distance // 2)
    )
    candidates = lookup_join(
        assigned_df,
        materialize(assigned_df.groupBy("cell").count().filter("count > 1")),
        ["cell"],
        "inner",
    )
    blocks = candidates.select(
        "cell",
        "fingerprint",
        assign_block(col("fingerprint"), col("count"), block_rows).alias("own"),
        explode_blocks(col("count"), block_rows).alias("other"),
    )
    tiles = blocks.selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile", "fingerprint"
    )
    verify = partial(_verify_tiles, max_distance=max_distance)
    return map_partitions(
        tiles.repartition("tile").sortWithinPartitions("tile"), verify, "a long, b long"
    ).distinct()


def _assign_clusters(
    keyed_docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segments: int,
    block_rows: int,
) -> DataFrame:
    """Return each row's `doc`, `id`, `fingerprint` and `leader`, the `doc` and `id` of its cluster representative."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "a shingle needs at least one word, and a distance cannot be negative"
        )

    def hash_texts(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc"],
            batch["id"],
            [fingerprint(text, shingle_words) for text in batch["text"].to_pylist()],
        )

    texts = keyed_docs.select("doc", "id", utf8_bytes("text").alias("text"))
    schema = f"doc {dict(texts.dtypes)['doc']}, id long, fingerprint long"
    hashed_docs = materialize(map_slices(texts, hash_texts, schema), "fingerprints")
    member = struct("doc", "id")
    distinct_df = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(member).alias("first"), count("*").alias("rows")
        )
    )

    components = connected_components(
        link_similar_fingerprints(distinct_df, max_distance, segments, block_rows)
    )
    labelled = lookup_join(
        distinct_df,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    clustered = labelled.filter("rows > 1 OR component IS NOT NULL")
    clustered = clustered.withColumn("component", coalesce("component", "fingerprint"))
    leaders = clustered.groupBy("component").agg(F.min("first").alias("leader"))
    leader_lookup = lookup_join(clustered, leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(hashed_docs, leader_lookup, ["fingerprint"]).withColumn(
        "leader", coalesce("leader", member)
    )


def _assign_grid_cells(
    fingerprints: DataFrame, segments: int, radius: int
) -> DataFrame:
    """Assign each fingerprint to all cells within a Manhattan radius. A cell id has one digit per segment bit count."""
    width = 64 // segments
    strides = [(width + 1) ** segment for segment in range(segments)]

    def count_set_bits(segment: int) -> Column:
        bits = shiftrightunsigned("fingerprint", segment * width).bitwiseAND(
            (1 << width) - 1
        )
        return bit_count(bits).cast("long")

    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (-1, 1)
        }
    home_cell = sum(
        count_set_bits(segment) * stride for segment, stride in enumerate(strides)
    )
    home_cells_df = fingerprints.select("fingerprint", home_cell.alias("home"))
    return home_cells_df.withColumn("move", explode(lit(sorted(offsets)))).selectExpr(
        "fingerprint", "home + move AS cell"
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "tile", _COMPARISON_BATCH_BYTES):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        tile_ends = np.searchsorted(tiles, tiles, "right")
        rows = np.arange(len(tiles))
        left, right, offset = [], [], 1
        while (rows := rows[rows + offset < tile_ends[rows]]).size:
            hamming_distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            matches = rows[hamming_distances <= max_distance]
            left.append(fingerprints[matches])
            right.append(fingerprints[matches + offset])
            offset += 1
        if left:
            yield build_star_edges(np.concatenate(left), np.concatenate(right))
