from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headway.llm.piece_model import PieceModel
from headway.llm.pieces import (
    DEFAULT_MODEL,
    TokenizerMismatchError,
    verify_against_library,
    decode_ids,
    encode_texts,
)
from headway.llm.queries import token_report
from tests.llm.support import DOCS_SCHEMA
from tests.support import sorted_rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        " " * 17,
        "▁",
        "\r\n",
        "the",
        "aa",
        "ing",
        "<s>",
        "漢字",
        "😀",
        "=" * 9,
        "\0",
        "12",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=6), max_size=25).map("".join)
IDS = st.sampled_from(
    [0, 1, 2, 35, 198, 172, 229, 153, 132, 259, 272, 28705]
) | st.integers(0, 31_999)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes())


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(model, texts):
    assert model.encode(texts).to_pylist() == [
        model.library.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=400, derandomize=True, database=None)
@given(rows=st.lists(st.lists(IDS, min_size=1, max_size=6), min_size=1, max_size=4))
def test_decode_matches_sentencepiece(model, rows):
    decoded = model.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [model.library.decode(ids) for ids in rows]


def test_raises_on_tokenizer_mismatch_or_out_of_vocabulary_id(model):
    with pytest.raises(TokenizerMismatchError):
        verify_against_library(
            model.library.encode,
            pa.array(["the", "the"]),
            pa.array([[272], [273]]),
            every=1,
        )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        model.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_handles_edge_case_rows(table, model):
    rows = [
        (1, " two  words "),
        (1, " two  words "),
        (2, "ab" * 50_000 + " x" * 50_000),
        (3, ""),
        (None, None),
    ]
    docs = table([(*row, "x") for row in rows], f"{DOCS_SCHEMA}, ids string")
    encoded = encode_texts(docs, keep=["doc_id", "ids"], check_every=1)
    assert sorted_rows(encoded) == [
        (doc_id, model.library.encode(text or "")) for doc_id, text in rows
    ]
    assert sorted_rows(decode_ids(encoded)) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    null_ids_df = table(
        [(1, None), (2, [1, None, 272, 2])], "doc_id long, ids array<int>"
    )
    assert sorted_rows(decode_ids(null_ids_df)) == [(1, ""), (2, "the")]
    assert encode_texts(table([], DOCS_SCHEMA)).count() == 0


def test_report_matches_sentencepiece(spark, tiny_dir, model):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = sorted_rows(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
    )
    encoded = [(doc_id, model.library.encode(text)) for doc_id, text in docs]
    assert sorted_rows(token_report(spark, tiny_dir)) == [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(model.library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_tokenizer_mismatch_on_any_row_fails_job(spark, table, tmp_path):
    # Deliberately corrupt the model: the appended field sets its type to unigram, so SentencePiece tokenizes differently.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
        + b"\x12\x02\x18\x01"
    )
    docs = table(
        [(0, ""), (1, "international understanding"), (2, "")], DOCS_SCHEMA
    ).coalesce(1)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for encoded in (
        token_report(spark, str(tmp_path), str(path)),
        encode_texts(docs, str(path)),
    ):
        with pytest.raises(Exception, match="sentencepiece differs"):
            encoded.collect()
