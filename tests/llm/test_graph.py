from __future__ import annotations

import random

import pyarrow as pa

from headway import sizing
from headway.llm.batches import iter_slices, rebatch_by_key
from headway.llm.graph import connected_components
from tests.support import sorted_rows, settings


def test_contraction_finds_chain_star_and_pair_components(spark, table):
    chain = random.Random(1).sample(range(300), 300)
    components = [chain, range(1000, 1200), *([-n, -n - 1] for n in range(1, 40, 2))]
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in components[1]),
        *components[2:],
        *components[2:],
    ]
    with settings(spark, {sizing.TASK_ROWS: "40"}):
        actual = sorted_rows(connected_components(table(edges, "a long, b long")))
    assert [node for node, _ in actual] == sorted(
        node for component in components for node in component
    )
    for component in components:
        (component_id,) = {dict(actual)[node] for node in component}
        assert component_id in component


def test_slices_respect_size_limit_and_preserve_data():
    texts = pa.array(["x" * size for size in (10, 900, 10, 10, 10, 60, 60)])
    chunks = list(iter_slices(texts, 100))
    assert pa.concat_arrays(chunks) == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)


def test_rebatching_never_splits_key_across_batches():
    keys = sorted(random.Random(2).choices(range(-20, 20), k=500))
    batches = pa.table({"key": keys}).to_batches(7)
    batch_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 200)
    ]
    assert sum(batch_keys, []) == keys and len(batch_keys) > 5
    assert all(prev[-1] < curr[0] for prev, curr in zip(batch_keys, batch_keys[1:]))
