"""Batch encoding and decoding with a SentencePiece BPE vocabulary.

Each distinct word in the batch has a priority queue of adjacent symbol pairs, ordered by score and then left to
right. The best pair is merged and the two new adjacent pairs are enqueued, until the queue is empty. Short words
are vectorised, with their queues stored as rows of one matrix; each long word uses a heap.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from headway.llm.batches import lengths_to_offsets

SPACE = "▁"

_SHORT_WORD_LENGTH = 32
_EDGE, _NEVER = -1, 2**31 - 1
_REPLACE_EACH_BYTE = "headway-replace-each-byte"

codecs.register_error(
    _REPLACE_EACH_BYTE, lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


class PieceModel:
    """A BPE tokenizer. A symbol is a piece id, or the vocabulary size plus an out-of-vocabulary code point."""

    def __init__(self, proto: bytes) -> None:
        processor = self.library = SentencePieceProcessor(model_proto=proto)
        self._size = processor.vocab_size()
        self._byte_ids = {}
        piece_to_id = {}
        surfaces = []
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(self._size)))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                piece_to_id[piece] = piece_id
        if len(self._byte_ids) != 256:
            raise ValueError("only vocabularies with byte fallback are supported")

        # A text's first piece drops the space added by normalisation. These forms are stored after the regular ones.
        initial_surfaces = [
            s if processor.is_byte(i) else processor.decode([i]).encode()
            for i, s in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self._visible = np.array([bool(surface) for surface in surfaces])
        self._words_merge_apart = not any(
            SPACE in piece.lstrip(SPACE) for piece in piece_to_id
        )
        self._index_merges(piece_to_id)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [self.library.normalize(text) for text in texts]
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.zeros(len(code_points) + 1, bool)
        if self._words_merge_apart:
            is_boundary[1:-1] = (code_points[1:] == ord(SPACE)) & (
                code_points[:-1] != ord(SPACE)
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = [
            None,
            pa.py_buffer(word_offsets * 4),
            pa.py_buffer(self._symbol_of[code_points]),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        lengths = pc.binary_length(words.dictionary).to_numpy() // 4
        symbols = np.frombuffer(words.dictionary.buffers()[2], np.int32, lengths.sum())
        ids = self._encode_words(symbols, lengths).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().to_numpy().copy()
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < self._size:
            raise ValueError("an id is not in the vocabulary")
        is_visible = self._visible[flat_ids]
        visible_idx = np.append(np.flatnonzero(is_visible), len(flat_ids))
        control_idx = np.flatnonzero(~is_visible)
        first_visible = visible_idx[np.searchsorted(visible_idx, offsets[:-1])]
        flat_ids[first_visible[first_visible < offsets[1:]]] += self._size
        # A multi-byte character cannot span a row boundary or a control token.
        segment_offsets = np.union1d(offsets, control_idx)
        segments = pc.binary_join(
            pa.ListArray.from_arrays(segment_offsets, self._surfaces.take(flat_ids)),
            b"",
        )
        texts = pa.array(
            [
                segment.decode(errors=_REPLACE_EACH_BYTE)
                for segment in segments.to_pylist()
            ],
            pa.string(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(segment_offsets, offsets), texts),
            "",
        )

    def _index_merges(self, piece_to_id: dict[str, int]) -> None:
        """Build the merge table, mapping each mergeable symbol pair to its score rank and resulting piece."""
        symbols = {
            char: self._size + ord(char) for piece in piece_to_id for char in piece
        } | piece_to_id
        self._symbol_of = np.arange(self._size, self._size + 0x110000, dtype=np.int32)
        merges = {}
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in symbols and piece[split:] in symbols:
                    merges[symbols[piece[:split]] << 32 | symbols[piece[split:]]] = (
                        piece_id
                    )
        ranks = np.unique(
            [-self.library.get_score(piece_id) for piece_id in merges.values()],
            return_inverse=True,
        )[1]
        self._merge_of = dict(zip(merges, zip(ranks.tolist(), merges.values())))
        self._pairs, self._merged = pd.Index(list(merges), np.int64), np.array(
            list(merges.values()), np.int32
        )
        self._ranks = np.append(ranks, _NEVER).astype(np.int32)

    def _encode_words(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        offsets = lengths_to_offsets(lengths)
        results = list(self._merge_short_words(symbols, offsets, lengths))
        for word in np.flatnonzero(lengths > _SHORT_WORD_LENGTH):
            results.append(
                (
                    [word],
                    np.array(
                        [
                            self._merge_long_word(
                                symbols[offsets[word] : offsets[word + 1]]
                            )
                        ]
                    ),
                )
            )
        merged = np.concatenate([rows.ravel() for _, rows in results])
        counts = np.concatenate([np.full(*rows.shape) for _, rows in results])

        unique_symbols, inverse = np.unique(merged, return_inverse=True)
        symbol_tokens = pa.array(
            [self._spell(symbol) for symbol in unique_symbols.tolist()],
            pa.list_(pa.int32()),
        ).take(inverse)
        ids = pa.ListArray.from_arrays(
            symbol_tokens.offsets.take(lengths_to_offsets(counts)), symbol_tokens.values
        )
        return ids.take(np.argsort(np.concatenate([words for words, _ in results])))

    def _spell(self, symbol: int) -> list[int]:
        return (
            [symbol]
            if symbol < self._size
            else [self._byte_ids[byte] for byte in chr(symbol - self._size).encode()]
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)

    def _merge_short_words(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and final symbols. Each merge shortens all rows by one, then words of that length are added."""
        words = np.zeros(0, np.int64)
        rows = np.zeros((0, _SHORT_WORD_LENGTH + 2), np.int32)
        pair_ranks = np.zeros((0, _SHORT_WORD_LENGTH + 1), np.int32)
        for size in range(_SHORT_WORD_LENGTH, 0, -1):
            new_words = np.flatnonzero(lengths == size)
            new_rows = np.full((len(new_words), size + 2), _EDGE, np.int32)
            new_rows[:, 1:-1] = symbols[offsets[new_words, None] + np.arange(size)]
            words = np.concatenate([words, new_words])
            rows = np.concatenate([rows, new_rows])
            pair_ranks = np.concatenate(
                [pair_ranks, self._ranks[self._find(new_rows[:, :-1], new_rows[:, 1:])]]
            )

            best_pos = pair_ranks.argmin(axis=1)
            can_merge = pair_ranks[np.arange(len(words)), best_pos] != _NEVER
            yield words[~can_merge], rows[~can_merge, 1:-1]
            row = np.flatnonzero(can_merge)
            pos = best_pos[can_merge]
            merged = rows[row, pos + 1] = self._merged[
                self._find(rows[row, pos], rows[row, pos + 1])
            ]
            pair_ranks[row, pos - 1] = self._ranks[
                self._find(rows[row, pos - 1], merged)
            ]
            pair_ranks[row, pos + 1] = self._ranks[
                self._find(merged, rows[row, pos + 2])
            ]
            keep_mask = np.repeat(can_merge, size + 2).reshape(rows.shape)
            keep_mask[row, pos] = False
            words = words[can_merge]
            rows = rows[keep_mask].reshape(-1, size + 1)
            pair_ranks = pair_ranks[keep_mask[:, :-1]].reshape(-1, size)

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        symbols, heap = [_EDGE, *word.tolist(), _EDGE], []
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def enqueue_pair(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            if pair in self._merge_of:
                heappush(heap, (self._merge_of[pair][0], pos, pair))

        for pos in range(1, len(word)):
            enqueue_pair(pos)
        while heap:
            _, pos, pair = heappop(heap)
            right = next_pos[pos]
            if symbols[pos] << 32 | symbols[right] == pair:
                symbols[pos], symbols[right] = self._merge_of[pair][1], _EDGE
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                enqueue_pair(prev_pos[pos])
                enqueue_pair(pos)
        return [symbol for symbol in symbols if symbol != _EDGE]
