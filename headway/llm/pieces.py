"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Encoding keeps a priority queue of adjacent symbol pairs, ordered by the score of the resulting piece, and merges
the best pair until none remain. The sentencepiece library loads the model file, normalises the text, and
re-encodes every row for verification. No shuffle is required.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit

from headway.llm.batches import Columns, derive_columns, get_cached_model, iter_slices
from headway.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"

# Token ids use ten times as much memory in Python lists as in Arrow.
_COMPARISON_BATCH_BYTES = 1 << 18


class TokenizerMismatchError(RuntimeError):
    """Raised when the sentencepiece library encodes or decodes a row differently, e.g. for an unsupported model type."""


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    check_every: int = 1,
    text_col: str = "text",
) -> DataFrame:
    """Return the `keep` columns and `ids`, the token ids of each full text without BOS or EOS tokens.

    `round_trip` adds `decoded`, the text decoded from the ids. `model_path` is read on the driver and defaults to
    piece_bpe_32k.model in $TOKENIZER_DIR. Every row is verified against the sentencepiece library, and a mismatch
    fails the job. Setting `check_every` to n verifies only the first row of each batch and every n-th row after it.

    Null or empty text produces no ids. There is one output row per input row, including duplicates, so empty input
    gives an empty result. When pair scores tie, the leftmost merges first. Outputs overwrite `keep` columns of the
    same name.
    """
    proto = _read_model(model_path)
    output_schema = (
        {"ids": "array<int>", "decoded": "string"}
        if round_trip
        else {"ids": "array<int>"}
    )

    def encode(texts: pa.StringArray) -> Columns:
        model = get_cached_model(PieceModel, proto)
        ids = model.encode(texts.to_pylist())
        verify_against_library(model.library.encode, texts, ids, check_every)
        return ids, *(
            [_decode_and_verify(model, ids, check_every)] if round_trip else []
        )

    return derive_columns(
        docs, keep, coalesce(col(text_col), lit("")), encode, output_schema
    )


def decode_ids(
    encoded: DataFrame,
    model_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
    check_every: int = 1,
    ids_col: str = "ids",
) -> DataFrame:
    """Return the `keep` columns and `decoded`, the text for each list of token ids, verified as in `encode_texts`.

    Null lists, null ids and control tokens produce no text, and each invalid UTF-8 byte decodes to U+FFFD. An
    out-of-vocabulary id fails the job.
    """
    proto = _read_model(model_path)

    def decode(ids: pa.ListArray) -> Columns:
        return [
            _decode_and_verify(get_cached_model(PieceModel, proto), ids, check_every)
        ]

    ids = coalesce(array_compact(ids_col), array()).cast("array<int>")
    return derive_columns(encoded, keep, ids, decode, {"decoded": "string"})


def model_digest(model_path: str | None = None) -> str:
    """Return the SHA-256 of a model file, used to check whether stored ids were encoded with it."""
    return hashlib.sha256(_read_model(model_path)).hexdigest()


def _read_model(path: str | None) -> bytes:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def _decode_and_verify(
    model: PieceModel, ids: pa.ListArray, every: int
) -> pa.StringArray:
    decoded = model.decode(ids)
    verify_against_library(model.library.decode, ids, decoded, every)
    return decoded


def _as_lists(rows: pa.Array) -> list:
    """Like `to_pylist`, but convert id lists through NumPy to avoid creating an Arrow scalar per id."""
    if not pa.types.is_list(rows.type):
        return rows.to_pylist()
    return [ids.tolist() for ids in rows.to_numpy(zero_copy_only=False)]


def verify_against_library(
    reference_fn: Callable, inputs: pa.Array, outputs: pa.Array, every: int
) -> None:
    """Raise if `outputs` differs from the library's output on the first row or any `every`-th row after it."""
    for batch in iter_slices(
        pa.record_batch({"given": inputs[::every], "made": outputs[::every]}),
        _COMPARISON_BATCH_BYTES,
    ):
        rows = [
            (row_input, actual)
            for row_input, actual in zip(*map(_as_lists, batch.columns))
            if row_input
        ]
        # Each task has one core, but by default the library starts a thread for every core on the machine.
        expected_outputs = (
            reference_fn([row_input for row_input, _ in rows], num_threads=1)
            if rows
            else []
        )
        for (row_input, actual), expected in zip(rows, expected_outputs, strict=True):
            if expected != actual:
                raise TokenizerMismatchError(
                    f"sentencepiece differs on the row that starts with {row_input[:20]!r}"
                )
