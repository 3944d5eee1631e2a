"""Vector validation and matrix helpers shared by the embedding operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit

from headway.llm.batches import find_run_starts


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and finite in every component."""
    all_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def group_indices_by_length(lengths: pa.Array) -> list[np.ndarray]:
    """Group row indices by length, preserving row order within each group."""
    order = np.argsort(lengths.to_numpy(), kind="stable")
    return np.split(order, find_run_starts(lengths.to_numpy()[order])[1:])


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its maximum absolute value so that squaring cannot overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def gaussian_directions(dimensions: int, num_directions: int, *seed: int) -> np.ndarray:
    """Return a Gaussian random projection matrix, one direction per column. A seed gives every task the same matrix."""
    return np.random.default_rng([*seed, dimensions]).standard_normal(
        (dimensions, num_directions)
    )
