"""Synthetic data and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

from headway import sizing

# At this threshold, even a small corpus's results are too large to broadcast, but the smallest lookups still fit.
MIXED_JOINS_CONF = {sizing.BROADCAST_ROWS: "10"}

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
]


def make_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def brute_force_component_ids(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the minimum ID in each node's connected component, checking `has_edge` on all pairs of indices."""
    components = [{idx} for idx in range(len(ids))]
    for right in range(len(ids)):
        for left in range(right):
            if components[left] is not components[right] and has_edge(left, right):
                merged = components[left] | components[right]
                for member in merged:
                    components[member] = merged
    return [min(ids[member] for member in component) for component in components]
