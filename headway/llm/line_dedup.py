"""Corpus-wide removal of exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines within edit distance k reduce to the same string when at most k characters are deleted from each. Each line
therefore emits the hashes of its deletion variants, lines are joined on those hashes, and candidate pairs are verified
by edit distance. Two lossless pruning steps run first: exact duplicates are collapsed, and a line emits variants only
if it shares one of its k + 1 segments with another line, since k edits must leave one segment unchanged.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from headway.llm.batches import Columns, map_partitions, map_slices, lengths_to_offsets
from headway.llm.keys import content_key, hash_powers, add_document_keys, prefix_hashes
from headway.operators.joins import lookup_join
from headway.scratch import materialize

_VARIANT_BATCH_SIZE = 1 << 17


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    chars_per_edit: int = 10,
) -> DataFrame:
    """Remove every line that is within `max_edits` character edits of an earlier line in the input.

    Return `row`, a struct of the input columns with the deduplicated text, and the zero-based `removed_lines`. Lines
    are split on line feeds and ordered by document id (nulls last), then position. Blank lines and lines shorter than
    `min_chars` are always kept and never matched. One edit can change a short line's meaning, as from `x = 1` to
    `y = 1`, so lines shorter than `max_edits * chars_per_edit` match only exact duplicates. A line has about
    length ** max_edits variants, so values above 1 are only practical for short lines.

    Null text stays null, and text with all lines removed becomes empty. Documents that share an id are ordered by
    text hash. Rows with the same id and text are treated as the same document and get the same result.
    Empty input returns no rows. Input columns are nested in `row` to avoid name collisions.
    """
    if max_edits < 0:
        raise ValueError("the edit bound cannot be negative")
    keyed_df = add_document_keys(docs, id_col, text_col)
    lines_df = _explode_lines(keyed_df).withColumn("length", F.length("line"))
    lines_df = lines_df.filter(col("line").rlike(r"\S") & (col("length") >= min_chars))
    segments = when(
        col("length") >= max_edits * chars_per_edit, _segment_keys(max_edits)
    ).alias("segments")
    hashed_df = materialize(
        lines_df.select("place", content_key(col("line")).alias("key"), segments),
        "lines",
    )

    duplicate_keys_df = (
        hashed_df.groupBy("key.high", "key.low").count().filter("count > 1")
    )
    duplicate_keys_df = materialize(
        duplicate_keys_df.select(struct("high", "low").alias("key")), "copied-lines"
    )
    duplicates_df = materialize(
        lookup_join(
            hashed_df.drop("segments"), duplicate_keys_df, ["key"], "left_semi"
        ),
        "copies",
    )
    first_seen_df = duplicates_df.groupBy("key").agg(F.min("place").alias("first"))
    removed_df = (
        lookup_join(duplicates_df, first_seen_df, ["key"])
        .filter("place > first")
        .select("place")
    )
    if max_edits:
        removed_df = removed_df.union(
            _find_near_duplicates(_find_candidate_lines(keyed_df, hashed_df), max_edits)
        )

    line_numbers = sort_array(collect_set("place.number")).alias("removed_lines")
    removed_by_doc_df = materialize(
        removed_df.groupBy(col("place.doc").alias("doc")).agg(line_numbers),
        "removed-lines",
    )
    return _remove_marked_lines(
        lookup_join(keyed_df.select("doc", "row"), removed_by_doc_df, ["doc"]), text_col
    )


def _explode_lines(keyed_df: DataFrame) -> DataFrame:
    lines_df = keyed_df.select(
        "doc", posexplode(split("text", "\n")).alias("number", "line")
    )
    return lines_df.select(struct("doc", "number").alias("place"), "line")


def _segment_keys(max_edits: int) -> Column:
    """Hash each substring that could match an unedited segment from a line of equal or shorter length.

    Some segment i is unedited, with at most i edits before it and at most k - i after it, which bounds its shift.
    """
    keys = []
    for length_diff, segment in itertools.product(range(max_edits + 1), repeat=2):
        length = col("length") - length_diff
        start, stop = (
            (length * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        edits_after = max_edits - segment
        for shift in range(
            max(-segment, length_diff - edits_after),
            min(segment, length_diff + edits_after) + 1,
        ):
            keys.append(
                xxhash64(
                    length,
                    lit(segment),
                    substring("line", start + shift + 1, stop - start),
                )
            )
    return array(*keys)


def _find_candidate_lines(keyed_df: DataFrame, hashed_df: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment with a different line, each with its earliest `place`."""
    segments_df = hashed_df.select("place", "key", explode("segments").alias("segment"))
    shared_df = segments_df.groupBy("segment").agg(
        (F.min("key.high") != F.max("key.high")).alias("shared")
    )
    shared_df = materialize(
        shared_df.filter("shared").select("segment"), "shared-segments"
    )
    first_seen_df = (
        lookup_join(segments_df, shared_df, ["segment"], "left_semi")
        .groupBy("key")
        .agg(F.min("place").alias("place"))
    )
    candidates_df = lookup_join(
        _explode_lines(keyed_df),
        materialize(first_seen_df.select("place"), "suspect-places"),
        ["place"],
        "left_semi",
    )
    return materialize(candidates_df.distinct(), "suspects")


def _find_near_duplicates(candidates_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line that is within `max_edits` of an earlier line.

    `gaps` holds a variant's deletion positions. Deleting from both lines at the same position is one substitution,
    so the gaps determine whether a shared variant is within the edit limit. Lines with the same variant and gaps
    are therefore interchangeable, and each line is joined only to the earliest of them rather than to all.
    """
    place_ddl = f"place {dict(candidates_df.dtypes)['place']}"
    emit_variants = partial(_emit_variants, max_edits=max_edits)
    variants_df = map_partitions(
        candidates_df, emit_variants, f"{place_ddl}, variant long, gaps array<int>"
    )
    shared_variants_df = materialize(
        variants_df.groupBy("variant").count().filter("count > 1").select("variant"),
        "shared-variants",
    )
    variants_df = materialize(
        lookup_join(variants_df, shared_variants_df, ["variant"], "left_semi"),
        "variants",
    )
    first_seen_df = variants_df.groupBy(
        "variant", col("gaps").alias("earlier_gaps")
    ).agg(F.min("place").alias("earlier"))

    def add_occurrence_index(gaps_col: str) -> Column:
        return transform(
            gaps_col,
            lambda gap, index: array(gap, index - array_position(gaps_col, gap)),
        )

    within_max_edits = (
        size(
            array_union(
                add_occurrence_index("gaps"), add_occurrence_index("earlier_gaps")
            )
        )
        <= max_edits
    )
    pairs_df = lookup_join(variants_df, first_seen_df, ["variant"], "inner").filter(
        (col("earlier") < col("place")) & within_max_edits
    )
    pairs_df = (
        pairs_df.select("place", "earlier").distinct().join(candidates_df, "place")
    )
    earlier_lines_df = candidates_df.select(
        col("place").alias("earlier"), col("line").alias("earlier_line")
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        line_pairs = zip(batch["line"].to_pylist(), batch["earlier_line"].to_pylist())
        return [
            batch["place"].filter(
                [
                    is_within_edit_distance(line, earlier, max_edits)
                    for line, earlier in line_pairs
                ]
            )
        ]

    return map_slices(
        lookup_join(pairs_df, earlier_lines_df, ["earlier"], "inner"),
        verify_pairs,
        place_ddl,
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most `max_edits`. Runs in linear time for a small, fixed limit."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes of all variants with up to `max_edits` deletions, and a row of deletion positions for each."""
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    yield prefix_hashes(code_points)[-1:], np.zeros((1, 0), np.int32)
    for num_deletions in range(1, max_edits + 1):
        for leading_positions in itertools.combinations(
            range(len(code_points) - 1), num_deletions - 1
        ):
            prefixes = prefix_hashes(
                np.delete(code_points, leading_positions)
                if leading_positions
                else code_points
            )
            leading_gaps = [
                position - prior_deletions
                for prior_deletions, position in enumerate(leading_positions)
            ]
            last_gaps = np.arange(
                leading_gaps[-1] if leading_positions else 0, len(prefixes) - 1
            )
            gaps = np.empty((len(last_gaps), num_deletions), np.int32)
            gaps[:, :-1], gaps[:, -1] = leading_gaps, last_gaps
            yield prefixes[last_gaps] + (
                prefixes[-1] - prefixes[last_gaps + 1]
            ) * hash_powers(2, -1)[1], gaps


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[Columns]:
    for batch in batches:
        buffer, variant_count = [], 0
        for row_idx, line in enumerate(batch["line"].to_pylist()):
            for hashes, gaps in deletion_variants(line, max_edits):
                buffer.append((row_idx, hashes, gaps))
                variant_count += len(hashes)
                if variant_count >= _VARIANT_BATCH_SIZE:
                    yield _build_variant_columns(batch["place"], buffer)
                    buffer, variant_count = [], 0
        if buffer:
            yield _build_variant_columns(batch["place"], buffer)


def _build_variant_columns(
    line_positions: pa.Array, buffer: list[tuple[int, np.ndarray, np.ndarray]]
) -> Columns:
    row_indices, hashes, gaps = zip(*buffer)
    counts, widths = zip(*(matrix.shape for matrix in gaps))
    gap_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(np.repeat(widths, counts)), np.concatenate(gaps, axis=None)
    )
    return (
        line_positions.take(np.repeat(row_indices, counts)),
        np.concatenate(hashes).view(np.int64),
        gap_lists,
    )


def _remove_marked_lines(marked_df: DataFrame, text_col: str) -> DataFrame:
    text = col("row")[text_col]
    has_removals = col("removed_lines").isNotNull()
    # Explode a single-element array to bind the split to a column, so it is not re-evaluated for every line.
    split_df = marked_df.select(
        "*", explode(array(when(has_removals, split(text, "\n")))).alias("lines")
    )
    remaining_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    )
    return split_df.select(
        col("row")
        .withField(
            text_col,
            when(has_removals, array_join(remaining_lines, "\n")).otherwise(text),
        )
        .alias("row"),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
    )
