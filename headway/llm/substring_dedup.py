"""Exact substring deduplication using suffix arrays.

A window is a substring of the minimum match length. Its anchor (minimizer) is the smallest hash among its k-grams,
so identical windows have the same anchor. Texts are split into overlapping excerpts whose windows share an anchor,
and excerpts are sharded by anchor. All occurrences of a window therefore land in one shard, where external induced
sorting makes them adjacent suffixes with a long common prefix. Excerpts with a unique anchor are never shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from headway import sizing
from headway.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    lengths_to_offsets,
    positions_in_runs,
    find_run_starts,
    rebatch_by_key,
)
from headway.llm.induced_sort import SpillWorkspace, sort_suffixes
from headway.llm.keys import content_key, hash_powers, prefix_hashes, utf8_bytes
from headway.operators.joins import lookup_join
from headway.scratch import materialize

_KEY_FIELD_DDL = "key struct<high: long, low: long>"
_MAX_LENGTH = 2**31 - 1
_WINDOW_BATCH_SIZE = 1 << 16
# Shard encoding: 0 is the end sentinel, 1 terminates an excerpt, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE, _ALPHABET = 1, 2, 258
_PART_BYTES = 1 << 19
# An anchor with fewer bytes than this cannot cause a straggler, however small the other tasks are.
_LIGHT_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the input.

    Return each row's id, `n_bytes`, `spans` (the maximal removed ranges, as `start` and `stop` UTF-8 byte offsets)
    and `kept` (the remaining bytes). All occurrences are removed, including overlapping ones and those within one
    text, but matches never cross text boundaries. Removal may split a character, so `kept` is binary. `shard_bytes`
    sets how much data is sorted at once; it affects only performance and may exceed available memory.

    Null texts are treated as empty, texts shorter than `min_bytes` are unchanged, and long texts are not truncated.
    Duplicate rows count as repeats, and ids are only passed through. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("a repeat must be at least one byte long")
    data = utf8_bytes(text_col)
    texts = docs.select(
        col(id_col).cast("long").alias("id"),
        content_key(data).alias("key"),
        data.alias("bytes"),
    )
    spans = _find_repeated_spans(
        texts.drop("id"), min_bytes, min_bytes * 2 // 3, shard_bytes
    )
    spans_by_text = spans.groupBy("key").agg(
        collect_set(array("start", "stop")).alias("spans")
    )
    boundaries = materialize(
        map_slices(spans_by_text, _merge_spans, f"{_KEY_FIELD_DDL}, edges array<int>"),
        "spans",
    )
    texts_with_spans = lookup_join(texts, boundaries, ["key"])
    schema = f"`{id_col}` long, n_bytes long, spans array<struct<start: int, stop: int>>, kept binary"
    return map_slices(texts_with_spans.drop("key"), _remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, choices: int, shard_bytes: int
) -> DataFrame:
    """Return spans (`key`, `start`, `stop`) that together cover the repeated windows in `texts` (`key`, `bytes`).

    Each window's anchor is selected from `choices` k-grams. An anchor is skewed if its distinct excerpts exceed the
    shard size or twice the average task size. Those excerpts are split recursively using fewer, longer k-grams,
    until the anchor covers the whole window.
    """
    split_texts = partial(
        _compute_excerpt_ranges, min_bytes=min_bytes, choices=max(choices, 1)
    )
    ranges = materialize(
        map_slices(
            texts, split_texts, f"{_KEY_FIELD_DDL}, offset int, length int, anchor long"
        ),
        "cuts",
    )
    excerpts = materialize(_fetch_candidate_excerpts(texts, ranges), "excerpts")
    excerpt_counts = materialize(
        excerpts.groupBy("anchor", "key", "length").count(), "excerpt-counts"
    )
    anchor_sizes = excerpt_counts.groupBy("anchor").agg(
        count("*").alias("excerpts"), F.sum("length").alias("load")
    )
    shared_anchors = materialize(
        flag_skewed_anchors(
            anchor_sizes.filter("excerpts > 1"), shard_bytes, choices > 1
        ),
        "anchors",
    )

    candidates = lookup_join(
        excerpts.select("anchor", "key", "bytes"), shared_anchors, ["anchor"], "inner"
    )
    shards = candidates.filter("NOT crowded").drop("crowded").distinct()
    shards = shards.repartition(
        sizing.get_shuffle_partitions(texts.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    find_spans = partial(
        _find_duplicate_spans, min_bytes=min_bytes, shard_bytes=shard_bytes
    )
    spans = map_partitions(shards, find_spans, f"{_KEY_FIELD_DDL}, start int, stop int")
    spans = spans.union(
        excerpt_counts.filter("count > 1").select("key", lit(0), "length")
    )
    if not shared_anchors.filter("crowded").isEmpty():
        skewed_excerpts = materialize(
            candidates.filter("crowded").select("key", "bytes").distinct(), "crowded"
        )
        spans = spans.union(
            _find_repeated_spans(skewed_excerpts, min_bytes, choices // 8, shard_bytes)
        )

    # An excerpt is shorter than two windows, so its spans all overlap. Merge them so each occurrence joins to one span.
    merged = spans.groupBy("key").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    matches = lookup_join(
        excerpts.select("key", "text", "offset"),
        materialize(merged, "repeats"),
        ["key"],
        "inner",
    )
    duplicate_texts = (
        ranges.filter("offset = 0").groupBy("key").count().filter("count > 1")
    )
    return matches.selectExpr(
        "text AS key", "offset + start AS start", "offset + stop AS stop"
    ).union(duplicate_texts.select("key", lit(0), lit(_MAX_LENGTH)))


def flag_skewed_anchors(
    anchor_sizes: DataFrame, shard_bytes: int, can_split: bool = True
) -> DataFrame:
    """Flag each `anchor` as skewed (`crowded`) if its `load` in bytes is too large for one task."""
    avg_task_bytes = anchor_sizes.agg(
        F.sum("load") / sizing.get_shuffle_partitions(anchor_sizes.sparkSession)
    ).scalar()
    max_bytes = least(lit(shard_bytes), greatest(2 * avg_task_bytes, lit(_LIGHT_BYTES)))
    return anchor_sizes.select(
        "anchor", ((col("load") > max_bytes) & lit(can_split)).alias("crowded")
    )


def _fetch_candidate_excerpts(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return excerpts whose anchor occurs at multiple locations, with their `text`, `offset` and content `key`."""
    location_hash = xxhash64("key", "offset")
    anchors = ranges.groupBy("anchor").agg(
        (F.min(location_hash) != F.max(location_hash)).alias("shared")
    )
    shared_anchors = materialize(
        anchors.filter("shared").select("anchor"), "shared-anchors"
    )
    candidates = lookup_join(ranges, shared_anchors, ["anchor"], "left_semi").groupBy(
        "key"
    )
    candidates = candidates.agg(
        sort_array(collect_set(struct("offset", "length", "anchor"))).alias("cuts")
    )
    candidates = materialize(
        candidates.select("key", "cuts.offset", "cuts.length", "cuts.anchor"), "wanted"
    )
    excerpts = lookup_join(texts, candidates, ["key"], "inner").selectExpr(
        "key AS text",
        """inline(transform(arrays_zip(offset, length, anchor), cut -> struct(
            cut.offset AS offset, cut.length AS length, cut.anchor AS anchor,
            substring(bytes, cut.offset + 1, cut.length) AS bytes)))""",
    )
    return excerpts.withColumn("key", content_key(col("bytes")))


def _find_anchor_runs(
    data: np.ndarray, min_bytes: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count, anchor and anchor occurrence count of each run of windows sharing an anchor."""
    width = min_bytes - choices + 1
    prefixes = prefix_hashes(data)
    hashes = (
        (prefixes[width:] - prefixes[:-width]) * hash_powers(len(prefixes) - width, -1)
    ).view(np.int64)
    # Pack each hash's position into its low bits so the sliding minimum also gives the argmin.
    position_mask = (1 << (_WINDOW_BATCH_SIZE + choices).bit_length()) - 1
    min_hashes = hashes & ~position_mask | np.arange(len(hashes))
    covered = 1
    while step := min(covered, choices - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    argmin_changes = find_run_starts(min_hashes)
    anchors = hashes[min_hashes[argmin_changes] & position_mask]
    anchor_changes = np.append(find_run_starts(anchors), len(argmin_changes))
    bounds = np.append(argmin_changes, len(min_hashes))[anchor_changes]
    return (
        bounds[:-1],
        bounds[1:] - bounds[:-1],
        anchors[anchor_changes[:-1]],
        anchor_changes[1:] - anchor_changes[:-1],
    )


def _compute_excerpt_ranges(
    batch: pa.RecordBatch, min_bytes: int, choices: int
) -> Columns:
    runs = [(np.zeros(0, np.int64),) * 5]
    for row, text in enumerate(batch["bytes"].to_pylist()):
        data = np.frombuffer(text, np.uint8)
        for offset in range(0, len(data) - min_bytes + 1, _WINDOW_BATCH_SIZE):
            starts, *details = _find_anchor_runs(
                data[offset : offset + _WINDOW_BATCH_SIZE + min_bytes - 1],
                min_bytes,
                choices,
            )
            runs.append((np.full(len(starts), row), starts + offset, *details))
    rows, offsets, window_counts, anchors, occurrences = map(np.concatenate, zip(*runs))
    # Periodic text may repeat within a run. Split it into at least two excerpts so its anchor counts as shared.
    max_windows = np.where(
        occurrences > 1, np.minimum(window_counts - 1, choices), window_counts
    )
    excerpt_counts = -(-window_counts // max_windows)
    run_indices = np.repeat(np.arange(len(rows)), excerpt_counts)
    offsets_in_run = positions_in_runs(excerpt_counts) * max_windows[run_indices]
    lengths = (
        np.minimum(
            window_counts[run_indices] - offsets_in_run, max_windows[run_indices]
        )
        + min_bytes
        - 1
    )
    return (
        batch["key"].take(rows[run_indices]),
        offsets[run_indices] + offsets_in_run,
        lengths,
        anchors[run_indices],
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int, shard_bytes: int
) -> Iterator[Columns]:
    """Spill each shard of excerpts to disk, build its suffix array, and yield the spans of repeated windows."""
    workspace = SpillWorkspace()
    parts = rebatch_by_key(batches, "anchor", min(_PART_BYTES, shard_bytes))
    while True:
        text, part_metadata = _spill_shard(
            itertools.islice(parts, -(-shard_bytes // _PART_BYTES)), workspace
        )
        if not part_metadata:
            return
        suffix_array, lcp_array = sort_suffixes(text, _ALPHABET, min_bytes, workspace)
        is_repeated = workspace.zeros(len(text), np.bool_)
        for block in workspace.blocks(len(text)):
            ranks = np.flatnonzero(lcp_array[block] >= min_bytes) + block.start
            is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = (
                True
            )
        del text, suffix_array, lcp_array
        for keys, lengths in part_metadata:
            offsets = lengths_to_offsets(lengths + 1)
            yield _windows_to_spans(
                keys, offsets, np.flatnonzero(is_repeated[: offsets[-1]]), min_bytes
            )
            is_repeated = is_repeated[offsets[-1] :]


def _spill_shard(
    parts: Iterator[pa.RecordBatch], workspace: SpillWorkspace
) -> tuple[np.ndarray, list[tuple]]:
    """Write a shard to disk and return its memory-mapped text, plus the excerpt keys and lengths of each part."""
    part_metadata = []
    with workspace.file() as file:
        for part in parts:
            lengths = pc.binary_length(part["bytes"]).to_numpy()
            symbols = (
                np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8).astype(
                    np.uint16
                )
                + _FIRST_BYTE
            )
            file.write(np.insert(symbols, np.cumsum(lengths), _SEPARATOR))
            part_metadata.append((part["key"], lengths))
        file.write(np.zeros(1, np.uint16))
        file.flush()
        return np.asarray(np.memmap(file, np.uint16, "r")), part_metadata


def _windows_to_spans(
    keys: pa.Array, offsets: np.ndarray, windows: np.ndarray, min_bytes: int
) -> Columns:
    excerpt_ids = np.searchsorted(offsets, windows, "right") - 1
    in_bounds = windows + min_bytes < offsets[excerpt_ids + 1]
    windows = windows[in_bounds]
    excerpt_ids = excerpt_ids[in_bounds]
    run_starts = find_run_starts(windows - np.arange(len(windows)))
    starts = windows[run_starts] - offsets[excerpt_ids[run_starts]]
    return (
        keys.take(excerpt_ids[run_starts]),
        starts,
        starts + np.diff(run_starts, append=len(windows)) + min_bytes - 1,
    )


def _merge_spans(batch: pa.RecordBatch) -> Columns:
    """Merge each text's overlapping or adjacent spans into a flat list of alternating start and stop offsets."""
    merged = []
    for spans in batch["spans"].to_pylist():
        boundaries = []
        for start, stop in sorted(spans):
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = max(boundaries[-1], stop)
            else:
                boundaries += [start, stop]
        merged.append(boundaries)
    return batch["key"], merged


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    spans, deduplicated_texts = [], []
    for text, boundaries in zip(batch["bytes"].to_pylist(), batch["edges"].to_pylist()):
        boundaries = [
            0,
            *(min(offset, len(text)) for offset in boundaries or ()),
            len(text),
        ]
        spans.append(list(zip(boundaries[1::2], boundaries[2::2])))
        deduplicated_texts.append(
            b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        )
    return batch["id"], pc.binary_length(batch["bytes"]), spans, deduplicated_texts
