"""Token alignment between two tokenizers, used to transfer labels or logits from one to the other.

The two tokenizations are sparse token-by-byte matrices, A and B. Each entry of A @ B.T is the number of bytes two
tokens share, so its nonzero entries are the overlap links. Links whose tokens end at the same offset split the text
into groups. Given the group-by-token matrices, G_a.T @ G_b then links all tokens in the same group.

Both tokenizers encode words independently, so each task aligns every distinct word once and assembles the text
alignments from the word alignments. No text is shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from headway.llm.batches import (
    Columns,
    derive_columns,
    lengths_to_offsets,
    get_cached_model,
)
from headway.llm.keys import utf8_bytes
from headway.llm.sparse_rows import SparseRows
from headway.llm.vocabularies import Vocabulary, VocabularyFile
from headway.operators.joins import lookup_join
from headway.scratch import materialize

DEFAULT_A = "byte_bpe_50k.json"
DEFAULT_B = "piece_bpe_32k.model"
LINK_RULES = ("overlap", "same_end", "same_group")
OUTPUTS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int, weight: int>>",
    "groups": "string",
    "id_pairs": "array<struct<a_id: int, b_id: int, links: int>>",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
}

_SLICE_BYTES = 1 << 20
_MAX_CACHE_BYTES = 32 << 20
_ID_PAIR = ["a_id", "b_id"]

# Flag the bytes that cannot be the last byte of a whitespace character. A space after such a byte starts a new word.
_WHITESPACE_CHARS = [*filter(str.isspace, map(chr, range(0x3001))), "\u180e", "▁"]
_IS_WORD_END_BYTE = ~np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)


def align_tokens(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    link_rule: str = "overlap",
    outputs: Sequence[str] = ("a_ids", "b_ids", "links"),
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Encode each text, prefixed with a space, with two tokenizers and return the `keep` columns and `outputs`.

    - `a_ids`, `b_ids`: the token ids, with counts in `n_a`, `n_b`. Special token strings are treated as plain text.
    - `links`: zero-based positions `a` and `b` of tokens that "overlap", have the "same_end" or are in the
      "same_group". `weight` is the number of shared bytes, or 1 for "same_group", where the number of links is
      quadratic in the group size.
    - `groups`: the ids between shared token boundaries, formatted as `a1,a2|b1;a3|b2,b3`; `n_groups` counts them.
    - `id_pairs`: each distinct pair of linked ids, with its number of `links`.

    Each path points to a byte-level `.json` tokenizer or a SentencePiece `.model`. The defaults are
    byte_bpe_50k.json and piece_bpe_32k.model in $TOKENIZER_DIR.

    A text that is null, empty, or not encoded losslessly by both tokenizers has no tokens, groups or links.
    Long texts are not truncated. The output has one row per input row, including duplicates, so empty input
    produces empty output. An output overwrites any `keep` column with the same name.
    """
    if link_rule not in LINK_RULES:
        raise ValueError(
            f"unknown link rule {link_rule!r}; choose from {', '.join(LINK_RULES)}"
        )
    if not outputs or not set(outputs) <= set(OUTPUTS):
        raise ValueError(f"choose one or more outputs from {', '.join(OUTPUTS)}")
    vocab_files = VocabularyFile.read(a_path, DEFAULT_A), VocabularyFile.read(
        b_path, DEFAULT_B
    )
    output_types = {name: OUTPUTS[name] for name in outputs}

    def align_batch(texts: pa.BinaryArray) -> Columns:
        aligned = get_cached_model(_Aligner, *vocab_files, link_rule).align(
            texts.to_pylist()
        )
        return [getattr(aligned, name) for name in output_types]

    return derive_columns(
        docs, keep, utf8_bytes(text_col), align_batch, output_types, _SLICE_BYTES
    )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Aggregate `id_pairs` into one row per (`a_id`, `b_id`), with its link `count` and an `is_best` flag.

    `is_best` marks the most frequent pairs for each `b_id`, including ties. They map one vocabulary to the other.
    """
    counts = (
        aligned.select(inline("id_pairs"))
        .groupBy(*_ID_PAIR)
        .agg(F.sum("links").alias("count"))
    )
    # Each window partition has at most one row per id in vocabulary A, however frequent its `b_id` is.
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace each row's `id_pairs` with statistics on how frequent its links are across the table.

    `n_links` is the row's link count, `n_best` counts links whose pair `is_best`, and `count_sum` sums the global
    count of each link's pair. Rows without links get zeros, and duplicate rows are counted separately.
    """
    other_cols = struct(
        *(f"`{name}`" for name in aligned.columns if name != "id_pairs"),
        lit(0).alias("id_pairs"),
    )
    with_row_ids = aligned.select(
        monotonically_increasing_id().alias("row_no"),
        other_cols.alias("rest"),
        "id_pairs",
    )
    alignments = materialize(with_row_ids, "alignments")
    pair_counts = materialize(count_id_pairs(alignments), "id-pairs")
    row_pairs = lookup_join(
        alignments.select("row_no", inline("id_pairs")), pair_counts, _ID_PAIR, "inner"
    )

    links = col("links").cast("long")
    metrics = {
        "n_links": links,
        "n_best": when(col("is_best"), links),
        "count_sum": links * col("count"),
    }
    totals = row_pairs.groupBy("row_no").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    scored = col("rest").dropFields("id_pairs")
    for name in metrics:
        scored = scored.withField(name, coalesce(name, lit(0)))
    return (
        alignments.join(totals, "row_no", "left")
        .select(scored.alias("scored"))
        .select("scored.*")
    )


class _Aligner:
    """Aligns texts across two vocabularies, caching the first words seen, which tend to be the most frequent."""

    def __init__(
        self, a_file: VocabularyFile, b_file: VocabularyFile, link_rule: str
    ) -> None:
        self._sides = (a_file.load(), b_file.load())
        self._link_rule = link_rule
        joined_surfaces = (
            b"\n".join(vocab.surfaces.to_pylist()) for vocab in self._sides
        )
        self._words_are_apart = not any(
            _word_start_mask(surfaces).any() for surfaces in joined_surfaces
        )
        self._known = self._align_words(pa.array([b" a"], pa.large_binary()))

    def align(self, texts: Sequence[bytes]) -> _AlignedTexts:
        data = b" " + b" ".join(texts)
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        is_boundary = _word_start_mask(data) & self._words_are_apart
        # Keep a trailing space with the preceding word: SentencePiece emits no token for its prefix space alone.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts) - 1, buffers
        ).dictionary_encode()

        table, word_rows = self._look_up(words.dictionary)
        word_rows = word_rows[words.indices.to_numpy()]
        word_offsets = np.searchsorted(starts, text_offsets)
        is_lossless = np.logical_and.reduceat(
            table["n_groups"].to_numpy()[word_rows] > 0, word_offsets[:-1]
        )
        counts = np.diff(word_offsets)
        return _AlignedTexts(
            table,
            word_rows[np.repeat(is_lossless, counts)],
            lengths_to_offsets(counts * is_lossless),
        )

    def _look_up(self, words: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return an alignment table for the distinct `words` and each word's row index, aligning any cache misses."""
        cache_rows = pc.index_in(words, value_set=self._known["word"])
        parts = [self._known.take(cache_rows.drop_null())]
        is_new = cache_rows.is_null().to_numpy(zero_copy_only=False)
        if is_new.any():
            parts.append(self._align_words(words.filter(is_new)))
            if self._known.nbytes + parts[-1].nbytes <= _MAX_CACHE_BYTES:
                self._known = pa.concat_batches([self._known, parts[-1]])
        return (
            pa.concat_batches(parts),
            np.where(is_new, len(parts[0]) + np.cumsum(is_new), np.cumsum(~is_new)) - 1,
        )

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        """Align concatenated words with one matrix product. A word gets no tokens if either encoding is lossy."""
        ids = _encode_lossless_words(words, self._sides)
        a, b = (
            SparseRows.of_runs(
                pc.binary_length(vocab.surfaces).take(tokens.values).to_numpy()
            )
            for vocab, tokens in zip(self._sides, ids)
        )
        product = overlaps = a @ b.transposed()
        has_same_end = a.starts[overlaps.rows + 1] == b.starts[overlaps.columns + 1]
        group_starts = [
            np.append(0, tokens[has_same_end] + 1)
            for tokens in (overlaps.rows, overlaps.columns)
        ]
        if self._link_rule == "same_group":
            a_groups, b_groups = (
                SparseRows.of_runs(np.diff(starts)) for starts in group_starts
            )
            product = a_groups.transposed() @ b_groups
        selection = has_same_end if self._link_rule == "same_end" else slice(None)
        rows = product.rows[selection]
        columns = product.columns[selection]
        weights = product.values[selection]

        a_offsets, b_offsets = (tokens.offsets.to_numpy() for tokens in ids)
        link_offsets = np.searchsorted(rows, a_offsets)
        group_offsets = np.searchsorted(group_starts[0], a_offsets)
        word_idx = np.repeat(np.arange(len(words)), np.diff(link_offsets))
        links = _build_struct_lists(
            link_offsets,
            a=rows - a_offsets[word_idx],
            b=columns - b_offsets[word_idx],
            weight=weights,
        )
        id_strings = (
            _join_strings(tokens.values.cast(pa.string()), starts, ",")
            for tokens, starts in zip(ids, group_starts)
        )
        return pa.record_batch(
            {
                "word": words,
                "a_ids": ids[0],
                "b_ids": ids[1],
                "links": links,
                "groups": _join_strings(
                    pc.binary_join_element_wise(*id_strings, "|"), group_offsets, ";"
                ),
                "n_groups": np.diff(group_offsets),
            }
        )


class _AlignedTexts:
    """Computes the `OUTPUTS` for texts represented as row indices into a table of word alignments."""

    def __init__(
        self, table: pa.RecordBatch, words: np.ndarray, word_offsets: np.ndarray
    ) -> None:
        self._table = table
        self._words = words
        self._first_words = word_offsets

    @cached_property
    def _tokens(self) -> list[pa.ListArray]:
        return [self._table[name].take(self._words) for name in ("a_ids", "b_ids")]

    @property
    def a_ids(self) -> pa.ListArray:
        return self._per_text(self._tokens[0])

    @property
    def b_ids(self) -> pa.ListArray:
        return self._per_text(self._tokens[1])

    @property
    def n_a(self) -> pa.Array:
        return self.a_ids.value_lengths()

    @property
    def n_b(self) -> pa.Array:
        return self.b_ids.value_lengths()

    @property
    def n_groups(self) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(self._table["n_groups"].to_numpy()[self._words])[
                self._first_words
            ]
        )

    @property
    def groups(self) -> pa.StringArray:
        return _join_strings(
            self._table["groups"].take(self._words), self._first_words, ";"
        )

    @cached_property
    def links(self) -> pa.ListArray:
        links = self._table["links"].take(self._words)
        counts, (a, b, weight) = links.value_lengths().to_numpy(), map(
            np.asarray, links.values.flatten()
        )
        a_word_start, b_word_start = (
            np.repeat(tokens.offsets.to_numpy()[:-1], counts) for tokens in self._tokens
        )
        offsets = links.offsets.to_numpy()[self._first_words]
        a_text_start, b_text_start = (
            np.repeat(ids.offsets.to_numpy()[:-1], np.diff(offsets))
            for ids in (self.a_ids, self.b_ids)
        )
        return _build_struct_lists(
            offsets,
            a=a + a_word_start - a_text_start,
            b=b + b_word_start - b_text_start,
            weight=weight,
        )

    @property
    def id_pairs(self) -> pa.ListArray:
        text_idx = pc.list_parent_indices(self.links).to_numpy()
        a_id, b_id = (
            ids.values.to_numpy()[
                ids.offsets.to_numpy()[text_idx]
                + self.links.values.field(side).to_numpy()
            ]
            for side, ids in (("a", self.a_ids), ("b", self.b_ids))
        )
        shape = len(self.links), a_id.max(initial=0) + 1, b_id.max(initial=0) + 1
        flat_idx, counts = np.unique(
            np.ravel_multi_index((text_idx, a_id, b_id), shape), return_counts=True
        )
        text_idx, a_id, b_id = np.unravel_index(flat_idx, shape)
        return _build_struct_lists(
            np.searchsorted(text_idx, np.arange(shape[0] + 1)),
            a_id=a_id,
            b_id=b_id,
            links=counts,
        )

    def _per_text(self, per_word: pa.ListArray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            per_word.offsets.take(self._first_words), per_word.values
        )


def _word_start_mask(data: bytes) -> np.ndarray:
    """Return a mask over all byte offsets, including the end offset, that is true where a space follows a word."""
    byte_values = np.frombuffer(data, np.uint8)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (byte_values[1:] == ord(" ")) & _IS_WORD_END_BYTE[byte_values[:-1]]
    return mask


def _encode_lossless_words(
    words: pa.Array, vocabs: Sequence[Vocabulary]
) -> list[pa.ListArray]:
    """Return each vocabulary's token ids per word, or empty lists if either encoding of the word is lossy."""
    texts = [word.decode(errors="replace") for word in words.to_pylist()]
    encodings = []
    is_lossless = np.ones(len(words), bool)
    for vocab in vocabs:
        ids = vocab.encode(texts)
        lengths, flat_ids = np.fromiter(map(len, ids), np.int64), np.fromiter(
            itertools.chain.from_iterable(ids), np.int32
        )
        decoded = _join_strings(
            vocab.surfaces.take(flat_ids), lengths_to_offsets(lengths), b""
        ).cast(words.type)
        is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)
        encodings.append((lengths, flat_ids))
    return [
        pa.ListArray.from_arrays(
            lengths_to_offsets(lengths * is_lossless),
            flat_ids[np.repeat(is_lossless, lengths)],
        )
        for lengths, flat_ids in encodings
    ]


def _join_strings(
    parts: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    records = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, records)
