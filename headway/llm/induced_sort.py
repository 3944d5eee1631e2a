"""Build a shard's suffix and LCP arrays by external-memory induced sorting (after Bingmann, Fischer and Osipov).

A suffix is S-type (small) if it sorts before the next suffix, and L-type (large) otherwise. An S-type suffix that
follows an L-type one is a leftmost S-type (LMS) suffix, or seed. Given the sorted LMS suffixes, an ascending pass
induces the order of the L-type suffixes and a descending pass that of the S-type suffixes. The LMS suffixes are
sorted by assigning lexicographic names to the LMS substrings between them and sorting the names recursively.

Each pass uses a disk-backed priority queue of (rank, suffix, longest common prefix) tuples, and every array longer
than a block is memory-mapped. Memory usage therefore scales with the block size rather than the shard size.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from headway.llm.batches import find_run_starts

_LARGE, _SMALL, _ABSENT = 0, 1, 2
_POP_BATCH_SIZE = 1 << 14
# Periodic text induces only a few suffixes at a time. Up to this batch size, a scalar loop is faster than vectorising.
_FEW_TUPLES = 10
_LCP_DTYPE = np.int16

_SuffixArrayWithLcp = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpillWorkspace:
    """A task's spill storage: anonymous temporary files in Spark's local directory, deleted once no longer in use."""

    block: int = 1 << 18

    def file(self) -> BinaryIO:
        """Open a new spill file."""
        return tempfile.TemporaryFile(
            dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Return a zero-filled array, memory-mapped if it is longer than a block."""
        if size <= self.block:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def blocks(self, size: int) -> list[slice]:
        """Return slices that split an array of length `size` into blocks."""
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, longest: int, workspace: SpillWorkspace
) -> _SuffixArrayWithLcp:
    """Return the suffix array and each suffix's LCP with its predecessor, capped at `longest`.

    All symbols must be less than `alphabet_size`, and the text must end with a unique 0 sentinel.
    """
    if not 0 < longest < np.iinfo(_LCP_DTYPE).max:
        raise ValueError(
            f"common prefixes can be counted up to {np.iinfo(_LCP_DTYPE).max - 1}"
        )
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, _LCP_DTYPE)
    return _RecursionLevel(text, alphabet_size, workspace).sort(longest)


class _DiskPriorityQueue:
    """A priority queue keyed by consecutive ranks starting at 0, each pushed once and popped in order.

    Only the current block of ranks is held in memory. Tuples for later blocks are spilled to disk.
    """

    def __init__(
        self, size: int, index_dtype: type, block: int, file: BinaryIO
    ) -> None:
        self.size = size
        self.block = block
        self.file = file
        self.popped = 0
        self.record = np.dtype(
            [("rank", index_dtype), ("suffix", index_dtype), ("prefix", _LCP_DTYPE)]
        )
        self.waiting = [0] * (size // block + 1)
        self._load_block()

    def push(self, ranks: np.ndarray, suffixes: np.ndarray, lcps: np.ndarray) -> None:
        """Add tuples whose ranks have not been popped yet. Consecutive tuples for the same block share one write."""
        run_starts = (
            find_run_starts(ranks // self.block).tolist()
            if self.stop < self.size
            else [0][: len(ranks)]
        )
        for start, stop in zip(run_starts, [*run_starts[1:], len(ranks)]):
            write = self._place if ranks[start] < self.stop else self._spill
            write(ranks[start:stop], suffixes[start:stop], lcps[start:stop])

    def push_one(self, rank: int, suffix: int, lcp: int) -> None:
        """Add a single tuple."""
        if rank < self.stop:
            slot = rank - self.start
            self.suffixes[slot], self.prefixes[slot], self.flags[slot] = suffix, lcp, 1
        else:
            self._spill(*np.array([[rank], [suffix], [lcp]]))

    def pop(self) -> _SuffixArrayWithLcp:
        """Pop the next batch of tuples, stopping at the first rank that has not been induced yet."""
        if self.popped == self.stop:
            self._load_block()
        start = self.popped - self.start
        first_empty = self.flags.find(0, start, start + _POP_BATCH_SIZE)
        stop = start + _POP_BATCH_SIZE if first_empty < 0 else first_empty
        self.popped += stop - start
        return self.suffixes[start:stop], self.prefixes[start:stop]

    def _place(self, ranks: np.ndarray, suffixes: np.ndarray, lcps: np.ndarray) -> None:
        slots = ranks - self.start
        self.suffixes[slots], self.prefixes[slots], self.filled[slots] = (
            suffixes,
            lcps,
            1,
        )

    def _spill(self, ranks: np.ndarray, suffixes: np.ndarray, lcps: np.ndarray) -> None:
        records = np.empty(len(ranks), self.record)
        block = int(ranks[0]) // self.block
        records["rank"], records["suffix"], records["prefix"] = ranks, suffixes, lcps
        self.file.seek(
            (block * self.block + self.waiting[block]) * self.record.itemsize
        )
        self.file.write(records.view(np.uint8))
        self.waiting[block] += len(records)

    def _load_block(self) -> None:
        self.start, self.stop = self.popped, min(self.popped + self.block, self.size)
        count = self.stop - self.start
        self.suffixes, self.prefixes = np.zeros(count, np.int64), np.zeros(
            count, _LCP_DTYPE
        )
        self.flags = bytearray(count + 1)
        self.filled = np.frombuffer(self.flags, np.uint8)
        self.file.seek(self.start * self.record.itemsize)
        buffer = self.file.read(
            self.waiting[self.start // self.block] * self.record.itemsize
        )
        records = np.frombuffer(buffer, self.record)
        self._place(
            records["rank"].astype(np.int64),
            records["suffix"].astype(np.int64),
            records["prefix"].copy(),
        )


class _LcpInducer:
    """Derives the LCPs of induced suffixes from those of the suffixes that induce them.

    The LCP of adjacent suffixes in a bucket is 1 (their first symbol) plus the minimum LCP between their inducers.
    """

    def __init__(self, longest: int, after_inducer: np.ndarray) -> None:
        self.longest = longest
        self.after_inducer = after_inducer
        self.last_rank_at_most = np.full(longest + 1, -1)

    def carry(
        self,
        rank: int,
        lcps: np.ndarray,
        inducers: np.ndarray,
        buckets: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs induced by `inducers`, which are sorted by bucket, for a batch starting at `rank`."""
        starts = offsets[:-1]
        min_lcps = np.empty(len(inducers), _LCP_DTYPE)
        min_lcps[1:] = np.minimum.reduceat(
            np.concatenate([lcps, lcps[:1]]), inducers + 1
        )[:-1]
        range_starts = self.after_inducer[buckets]
        batch_min = np.minimum.accumulate(lcps)[inducers[starts]]
        prior_min = self.last_rank_at_most.searchsorted(range_starts)
        min_lcps[starts] = np.where(
            range_starts > 0, np.minimum(batch_min, prior_min), -1
        )
        self.after_inducer[buckets] = inducers[offsets[1:] - 1] + (rank + 1)
        return np.minimum(min_lcps + 1, self.longest)

    def passed(self, rank: int, lcps: np.ndarray) -> None:
        """Update the range-minimum state with a popped batch."""
        self.last_rank_at_most[lcps] = np.arange(rank, rank + len(lcps))
        np.maximum.accumulate(self.last_rank_at_most, out=self.last_rank_at_most)

    def passed_one(self, rank: int, lcp: int) -> None:
        """Update the range-minimum state with a single popped tuple."""
        self.last_rank_at_most[lcp:] = rank

    def carry_one(self, rank: int, bucket: int) -> int:
        """Return the LCP that the most recently recorded tuple induces in `bucket`."""
        range_start, self.after_inducer[bucket] = (
            self.after_inducer.item(bucket),
            rank + 1,
        )
        return (
            min(int(self.last_rank_at_most.searchsorted(range_start)) + 1, self.longest)
            if range_start
            else 0
        )


class _RecursionLevel:
    """One level of the recursive sort. `kinds[i + 1]` is the type of suffix i, so `kinds[i]` is that of suffix i - 1."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, workspace: SpillWorkspace
    ) -> None:
        self.text = text
        self.alphabet = alphabet_size
        self.space = workspace
        self.position = np.int32 if len(text) < 2**31 - 1 else np.int64
        self.kinds = self._classify()
        self.large, self.small, self.seeded = (
            workspace.zeros(alphabet_size, np.int64) for _ in range(3)
        )
        lms_positions = workspace.zeros(len(text) // 2, self.position)
        count = 0
        for block in workspace.blocks(len(text)):
            symbols = text[block]
            is_s_type = self.kinds[1:][block] == _SMALL
            lms_offsets = np.flatnonzero(is_s_type & (self.kinds[block] == _LARGE))
            np.add.at(self.large, symbols.compress(~is_s_type), 1)
            np.add.at(self.small, symbols.compress(is_s_type), 1)
            np.add.at(self.seeded, symbols[lms_offsets], 1)
            lms_positions[count : count + len(lms_offsets)] = lms_offsets + block.start
            count += len(lms_offsets)
        self.seeds = lms_positions[:count]
        self.small[0] = 0

    def sort(self, longest: int) -> _SuffixArrayWithLcp:
        """Sort the LMS suffixes, recursing unless all LMS substrings are distinct, then induce the other suffixes."""
        names, count = self._name_stretches()
        if count < len(names):
            order, name_lcps = _RecursionLevel(names, count, self.space).sort(longest)
        else:
            order, name_lcps = self.space.zeros(count, self.position), self.space.zeros(
                count, _LCP_DTYPE
            )
            for block in self.space.blocks(count):
                order[names[block]] = np.arange(block.start, block.stop)

        def get_sorted_lms_suffixes(block: slice) -> _SuffixArrayWithLcp:
            suffixes = self.seeds[order[block]]
            previous = self.seeds[order[np.arange(block.start, block.stop) - 1]]
            known_lcps = np.minimum(
                self.seeds[order[block] + name_lcps[block]] - suffixes, longest
            )
            return suffixes, self._extend(
                suffixes, previous, known_lcps, np.full(len(suffixes), longest)
            )

        return self._induce_all(
            map(get_sorted_lms_suffixes, self.space.blocks(len(order))), longest
        )

    def _classify(self) -> np.ndarray:
        types = self.space.zeros(len(self.text) + 1, np.int8)
        types[0], types[-1] = _ABSENT, _SMALL
        for block in reversed(self.space.blocks(len(self.text) - 1)):
            symbols = self.text[block]
            next_symbols = self.text[1:][block]
            run_ends = np.flatnonzero(symbols != next_symbols)
            run_types = np.append(
                symbols[run_ends] < next_symbols[run_ends], types[block.stop + 1]
            )
            types[1:][block] = np.repeat(
                run_types, np.diff(run_ends, prepend=-1, append=len(symbols) - 1)
            )
        return types

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (dense rank) of each LMS substring and the number of distinct names."""
        chunks = (self.seeds[block] for block in self.space.blocks(len(self.seeds)))
        suffixes, _ = self._induce_all(
            ((chunk, np.zeros(len(chunk), _LCP_DTYPE)) for chunk in chunks), longest=0
        )
        names = self.space.zeros(len(self.seeds), self.position)
        count = 1
        previous = []
        # LMS positions are never adjacent, so position // 2 is a unique key.
        lms_lookup = self.space.zeros(len(self.text) // 2 + 1, self.position)
        for block in self.space.blocks(len(self.seeds)):
            lms_lookup[self.seeds[block] // 2] = np.arange(block.start, block.stop)
        for block in self.space.blocks(len(suffixes) - 1):
            starts = suffixes[1:][block]
            starts = starts.compress(
                (self.kinds.take(starts) == _LARGE)
                & (self.kinds[1:].take(starts) == _SMALL)
            )
            starts = np.concatenate([np.array(previous, self.position), starts])
            lms_indices = lms_lookup[starts // 2]
            lengths = self.seeds[lms_indices + 1] - starts + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new_name = np.full(len(starts), not previous)
            is_new_name[1:] = (
                self._extend(starts[1:], starts[:-1], np.zeros_like(limits), limits)
                < lengths[1:]
            )
            names[lms_indices] = count - 1 + np.cumsum(is_new_name)
            count = count + int(is_new_name.sum())
            previous = starts[-1:].tolist()
        return names, count

    def _extend(
        self, left: np.ndarray, right: np.ndarray, lcps: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Extend the known `lcps` of suffix pairs in place, one symbol at a time, up to `limits`."""
        pairs = np.flatnonzero((lcps < limits) & (left != right))
        while pairs.size:
            offsets = lcps[pairs]
            pairs = pairs.compress(
                self.text[left[pairs] + offsets] == self.text[right[pairs] + offsets]
            )
            offsets = lcps[pairs] = lcps[pairs] + 1
            pairs = pairs.compress(offsets < limits[pairs])
        return lcps

    def _induce_all(
        self, lms_batches: Iterable[_SuffixArrayWithLcp], longest: int
    ) -> _SuffixArrayWithLcp:
        ascending, ascending_lcps = self._induce(
            _LARGE, self.large, lms_batches, self.seeded, longest
        )

        def get_l_type_suffixes(block: slice) -> _SuffixArrayWithLcp:
            is_l_type = (
                self.kinds[1:].take(ascending[block.start : block.stop + 1]) == _LARGE
            )
            indices = np.flatnonzero(is_l_type[:-1])[::-1]
            next_lcps = ascending_lcps[1:][block] * is_l_type[1:]
            return ascending[block][indices], next_lcps[indices]

        l_type_batches = map(
            get_l_type_suffixes, reversed(self.space.blocks(len(ascending) - 1))
        )
        descending, descending_lcps = self._induce(
            _SMALL, self.small, l_type_batches, self.large, longest
        )
        return descending[::-1], descending_lcps[:0:-1]

    def _induce(
        self,
        suffix_type: int,
        induced_counts: np.ndarray,
        inputs: Iterable[_SuffixArrayWithLcp],
        input_counts: np.ndarray,
        longest: int,
    ) -> _SuffixArrayWithLcp:
        """Run one induction pass. Each symbol's bucket holds its induced suffixes followed by its input suffixes.

        Return the suffixes and LCPs in scan order, ending with the sentinel suffix. `longest=0` skips LCP computation.
        """
        step = 1 if suffix_type == _LARGE else -1
        heads, input_heads = (
            self.space.zeros(self.alphabet, np.int64) for _ in range(2)
        )
        np.cumsum(
            np.add(induced_counts, input_counts, out=heads)[::step],
            out=input_heads[::step],
        )
        size = int(input_heads[::step][-1])
        input_heads -= input_counts
        np.subtract(input_heads, induced_counts, out=heads)
        order = self.space.zeros(size + 1, self.position)
        lcp_array = self.space.zeros(size + 2, _LCP_DTYPE)
        order[-1] = len(self.text) - 1
        lcp_inducer = _LcpInducer(longest, self.space.zeros(self.alphabet, np.int64))

        def induce_scalar(
            first_rank: int, suffixes: np.ndarray, lcps: np.ndarray
        ) -> None:
            for rank, (suffix, lcp) in enumerate(
                zip(suffixes.tolist(), lcps.tolist()), first_rank
            ):
                if longest:
                    lcp_array[rank] = lcp
                    if not lcp and self.text.item(
                        order.item(rank - 1)
                    ) == self.text.item(suffix):
                        self._mend_seams(
                            lcp_array[rank : rank + 1], order, rank, longest
                        )
                    lcp_inducer.passed_one(rank, lcp_array.item(rank))
                if self.kinds.item(suffix) == suffix_type:
                    bucket = self.text.item(suffix - 1)
                    queue.push_one(
                        heads.item(bucket),
                        suffix - 1,
                        lcp_inducer.carry_one(rank, bucket) if longest else 0,
                    )
                    heads[bucket] += 1

        with self.space.file() as file:
            queue = _DiskPriorityQueue(size, self.position, self.space.block, file)
            for suffixes, lcps in inputs:
                sort_indices, ranks, *_ = _allocate_bucket_ranks(
                    input_heads, self.text.take(suffixes)
                )
                queue.push(ranks, suffixes[sort_indices], lcps[sort_indices])
            while (rank := queue.popped) < size:
                suffixes, lcps = queue.pop()
                order[rank : queue.popped] = suffixes
                if len(suffixes) <= _FEW_TUPLES:
                    induce_scalar(rank, suffixes, lcps)
                    continue
                if longest:
                    self._mend_seams(lcps, order, rank, longest)
                    lcp_array[rank : queue.popped] = lcps
                if (
                    inducers := (self.kinds[suffixes] == suffix_type).nonzero()[0]
                ).size:
                    sort_indices, ranks, *buckets = _allocate_bucket_ranks(
                        heads, self.text[suffixes[inducers] - 1]
                    )
                    inducers = inducers[sort_indices]
                    induced_lcps = (
                        lcp_inducer.carry(rank, lcps, inducers, *buckets)
                        if longest
                        else lcps[inducers]
                    )
                    queue.push(ranks, suffixes[inducers] - 1, induced_lcps)
                if longest:
                    lcp_inducer.passed(rank, lcps)
        return order, lcp_array

    def _mend_seams(
        self, lcps: np.ndarray, order: np.ndarray, rank: int, longest: int
    ) -> None:
        """Compute LCPs by direct comparison at the boundary between a bucket's induced and input suffixes.

        The common prefix at such a boundary spans at most one run of identical symbols.
        """
        boundaries = (lcps == 0).nonzero()[0]
        left = order[boundaries + (rank - 1)]
        right = order[boundaries + rank]
        if (self.text[left] == self.text[right]).any():
            lcps[boundaries] = self._extend(
                left,
                right,
                np.zeros(len(boundaries), np.int64),
                np.full(len(boundaries), longest),
            )


def _allocate_bucket_ranks(
    heads: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign each item the next free rank in its symbol's bucket, advancing `heads` in place.

    Return the indices that sort the items by symbol, their ranks in that order, the buckets, and the bucket offsets.
    """
    order = symbols.argsort(kind="stable")
    symbols = symbols[order]
    is_boundary = np.ones(len(order) + 1, bool)
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    offsets = is_boundary.nonzero()[0]
    starts = offsets[:-1]
    counts = offsets[1:] - offsets[:-1]
    buckets = symbols[starts].astype(np.int64)
    next_ranks = heads[buckets]
    heads[buckets] = next_ranks + counts
    return (
        order,
        (next_ranks - starts).repeat(counts) + np.arange(len(order)),
        buckets,
        offsets,
    )
