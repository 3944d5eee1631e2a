"""Published tokenizers, seen as ways to cut a string of bytes into tokens."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple, Protocol

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_ENCODE_BATCH_SIZE = 4096


class Vocabulary(Protocol):
    """`surfaces` holds the bytes that each id stands for."""

    surfaces: pa.BinaryArray

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Return the ids, without special tokens, of texts that begin with a space."""


class VocabularyFile(NamedTuple):
    """A tokenizer's file, read where the job is submitted so that executors need not have it."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | None, default_name: str) -> VocabularyFile:
        """Read `path`, or else the named file in $TOKENIZER_DIR."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))
        if file.suffix not in _VOCABULARY_BY_SUFFIX:
            raise ValueError(
                f"{file.name} is neither a byte-level .json tokenizer nor a SentencePiece .model"
            )
        return cls(file.suffix, file.read_bytes())

    def load(self) -> Vocabulary:
        return _VOCABULARY_BY_SUFFIX[self.suffix](self.content)


class _ByteLevelVocabulary:
    def __init__(self, content: bytes) -> None:
        # A task has one core, and the library would otherwise start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        library = self._library = Tokenizer.from_buffer(content)
        library.encode_special_tokens = True
        library.no_truncation()
        library.no_padding()
        # A visible Latin-1 character spells its own byte. The other bytes are spelled from U+0100 on, in order.
        hidden = dict(
            enumerate(
                (
                    byte
                    for byte in range(256)
                    if byte == 32 or not chr(byte).isprintable()
                ),
                256,
            )
        )
        entries = (
            library.id_to_token(token) or ""
            for token in range(library.get_vocab_size())
        )
        self.surfaces = pa.array(
            [entry.translate(hidden).encode("latin-1", "replace") for entry in entries]
        )

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        parts = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        return [
            one.ids
            for part in parts
            for one in self._library.encode_batch_fast(part, add_special_tokens=False)
        ]


class _SentencePieceVocabulary:
    def __init__(self, content: bytes) -> None:
        library = self._library = SentencePieceProcessor(model_proto=content)
        self.surfaces = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if library.is_byte(token)
                else piece.replace("▁", " ").encode()
            )
            for token, piece in enumerate(
                library.id_to_piece(list(range(library.vocab_size())))
            )
        )

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        # The model puts the leading space back by itself.
        return self._library.encode([text[1:] for text in texts], num_threads=1)


_VOCABULARY_BY_SUFFIX = {
    ".json": _ByteLevelVocabulary,
    ".model": _SentencePieceVocabulary,
}
