"""Compressed sparse row (CSR) matrices with row-wise multiplication (Gustavson, 1978)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from headway.llm.batches import lengths_to_offsets, positions_in_runs


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i is the slice `starts[i]:starts[i + 1]` of `values` and `columns`, sorted by column."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> SparseRows:
        """Build the incidence matrix that maps consecutive runs to their items, e.g. tokens to their bytes."""
        starts = lengths_to_offsets(lengths)
        return cls(
            starts,
            np.arange(starts[-1]),
            np.ones(starts[-1], np.int64),
            int(starts[-1]),
        )

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        starts = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return SparseRows(starts, self.rows[order], self.values[order], self.height)

    def __matmul__(self, other: SparseRows) -> SparseRows:
        """Multiply by `other`: each value at (i, k) scales row k of `other`, which is added to row i's accumulator.

        Each accumulator is dense, but covers only its row's column range. For banded alignment matrices, their
        combined size does not exceed that of the result, so all rows are computed in one vectorized pass.
        """
        if self.width != other.height:
            raise ValueError(
                f"cannot multiply {self.width} columns by {other.height} rows"
            )
        row_sizes = np.diff(other.starts)[self.columns]
        other_indices = np.repeat(
            other.starts[self.columns], row_sizes
        ) + positions_in_runs(row_sizes)
        rows = np.repeat(self.rows, row_sizes)
        columns = other.columns[other_indices]

        min_col = np.full(self.height, other.width)
        max_col = np.full(self.height, -1)
        np.minimum.at(min_col, rows, columns)
        np.maximum.at(max_col, rows, columns)
        acc_offsets = lengths_to_offsets(np.maximum(max_col - min_col + 1, 0))
        shift = acc_offsets[:-1] - min_col
        sums = np.bincount(
            shift[rows] + columns,
            np.repeat(self.values, row_sizes) * other.values[other_indices],
        )

        nonzero_indices = np.flatnonzero(sums)
        starts = np.searchsorted(nonzero_indices, acc_offsets)
        columns = nonzero_indices - np.repeat(shift, np.diff(starts))
        return SparseRows(
            starts, columns, sums[nonzero_indices].astype(np.int64), other.width
        )
