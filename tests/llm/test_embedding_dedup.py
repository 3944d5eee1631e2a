from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headway.llm.embedding_dedup import (
    quantize_vectors,
    dequantize_with_error_bounds,
    cluster_embeddings,
    compute_num_passes,
)
from headway.llm.queries import embedding_duplicates
from headway.llm.vectors import normalize_rows
from tests.llm.support import INVALID_VECTORS, VECTORS_SCHEMA, brute_force_component_ids
from tests.support import sorted_rows


def test_clusters_match_brute_force(table, either_plan):
    rng = np.random.default_rng(12)
    base = normalize_rows(rng.normal(size=(200, 24)))
    orthogonal = rng.normal(size=(60, 24))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base[:60]).sum(axis=1, keepdims=True) * base[:60]
    )
    cosines = np.repeat([0.9001, 0.8999], 30)[:, None]
    near_threshold = cosines * base[:60] + np.sqrt(1 - cosines**2) * orthogonal
    cluster = base[100] + rng.normal(size=(200, 24)) * rng.uniform(0, 0.12, (200, 1))
    chain = [
        np.cos(angle) * base[101] + np.sin(angle) * base[102]
        for angle in np.arange(0, 3, 0.3)
    ]
    vectors = np.concatenate(
        [
            base,
            near_threshold,
            3 * cluster,
            chain,
            cluster[:20],
            base[-5:],
            3 * cluster[:40],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    components = brute_force_component_ids(ids, lambda a, b: adjacency[a, b])
    expected = sorted(
        (n, degree - 1, min_id, n == min_id)
        for n, degree, min_id in zip(ids, adjacency.sum(axis=1), components)
    )
    result_df = cluster_embeddings(
        table(zip(ids, vectors.tolist()), VECTORS_SCHEMA),
        window=16,
        recall=0.99999,
        block_rows=50,
    )
    assert sorted_rows(result_df) == expected


def test_handles_edge_case_rows(table):
    valid_rows = [
        (2, [3.0, 1.0, 0.0]),
        (2, [3.0, 1.0, 0.0]),
        (1, [3.0, 0.0, 1.0]),
        (None, [6.0, 0.0, 2.0]),
        (3, [3.0, 1.0]),
    ]
    rows = [
        (*row, "x", 1)
        for row in [*valid_rows, *enumerate(INVALID_VECTORS * 2, start=10)]
    ]
    assert sorted_rows(
        cluster_embeddings(table(rows, f"{VECTORS_SCHEMA}, kept string, node int"))
    ) == [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 0, 3, True),
        *((n, 0, n, True) for n in range(10, 22)),
        (None, 3, 1, False),
    ]
    assert cluster_embeddings(table([], VECTORS_SCHEMA)).count() == 0


def test_num_passes_depends_on_row_count_and_threshold():
    assert compute_num_passes(500, 0.9, 512, 0.999) == 1
    assert compute_num_passes(10**5, 0.99, 512, 0.999) < compute_num_passes(
        10**5, 0.9, 512, 0.999
    )
    assert compute_num_passes(10**5, 0.9, 512, 0.999) < compute_num_passes(
        10**7, 0.9, 512, 0.999
    )


@pytest.mark.parametrize("dimensions", [1, 2, 64, 1500])
def test_quantization_error_is_within_angular_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    worst_case = np.append(127, np.full(dimensions - 1, 0.4999))
    vectors = np.vstack(
        [
            rng.normal(size=(200, dimensions)),
            rng.standard_cauchy((200, dimensions)),
            worst_case,
        ]
    )
    unit_vectors, error_bounds = dequantize_with_error_bounds(quantize_vectors(vectors))
    cosines = (unit_vectors * vectors).sum(axis=1) / np.linalg.norm(vectors, axis=1)
    assert (np.arccos(cosines.clip(-1, 1)) <= error_bounds).all()


def test_borderline_pairs_are_verified_at_full_precision(table):
    rng = np.random.default_rng(21)
    rows = []
    expected = []
    for pair in range(40):
        first, orthogonal = np.linalg.qr(rng.normal(size=(48 + pair % 3, 2)))[0].T
        is_match = pair % 2
        cosine = 0.9 + (1e-9 if is_match else -1e-9)
        second = cosine * first + np.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, first.tolist()), (2 * pair + 1, (1e200 * second).tolist())]
        expected += [
            (2 * pair, is_match, 2 * pair, True),
            (2 * pair + 1, is_match, 2 * pair + 1 - is_match, not is_match),
        ]
    assert sorted_rows(cluster_embeddings(table(rows, VECTORS_SCHEMA))) == expected


def test_report_meets_recall_target_just_above_threshold(spark, tmp_path):
    rng = np.random.default_rng(23)
    base = normalize_rows(rng.normal(size=(9000, 64)))
    base[::3] = normalize_rows(np.sqrt(0.8) * base[1] + np.sqrt(0.2) * base[::3])
    orthogonal = rng.normal(size=(1000, 64))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base[:1000]).sum(axis=1, keepdims=True) * base[:1000]
    )
    vectors = np.concatenate(
        [base, 0.901 * base[:1000] + np.sqrt(1 - 0.901**2) * orthogonal]
    )
    pq.write_table(
        pa.table({"vec_id": range(10_000), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )

    expected = np.concatenate(
        [(chunk @ vectors.T >= 0.9).sum(axis=1) - 1 for chunk in np.split(vectors, 10)]
    )
    actual = np.array(
        [
            degree
            for _, degree in sorted_rows(
                embedding_duplicates(spark, str(tmp_path)), "vec_id", "n_links"
            )
        ]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.995 * expected.sum()
    assert (actual[9000:] > 0).mean() >= 0.995


def test_finds_pairs_in_dense_region(table, either_plan):
    rng = np.random.default_rng(22)
    centre = normalize_rows(rng.normal(size=(1, 64)))
    dense = normalize_rows(
        np.sqrt(0.78) * centre
        + np.sqrt(0.22) * normalize_rows(rng.normal(size=(2000, 64)))
    )
    orthogonal = rng.normal(size=(300, 64))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * dense[:300]).sum(axis=1, keepdims=True) * dense[:300]
    )
    near_duplicates = 0.905 * dense[:300] + np.sqrt(1 - 0.905**2) * orthogonal
    vectors = np.concatenate(
        [dense, near_duplicates, normalize_rows(rng.normal(size=(700, 64)))]
    )

    adjacency = vectors @ vectors.T >= 0.9
    components = brute_force_component_ids(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    expected = [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in enumerate(components)
    ]
    result_df = cluster_embeddings(
        table(enumerate(vectors.tolist()), VECTORS_SCHEMA),
        window=8,
        recall=0.99999,
        block_rows=200,
    )
    num_mismatches = sum(
        row != expected_row
        for row, expected_row in zip(sorted_rows(result_df), expected, strict=True)
    )
    assert num_mismatches == 0
