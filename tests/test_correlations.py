"""Test correlations against a brute-force pairwise reference implementation."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from headway.operators.correlations import correlation_matrix, correlations
from tests.support import sorted_rows


def reference_correlations(a: pd.Series, b: pd.Series) -> tuple:
    valid_mask = a.notna() & b.notna()
    a, b = a[valid_mask], b[valid_mask]
    if min(a.nunique(), b.nunique()) < 2:
        return len(a), None, None, None
    signs_a, signs_b = (
        np.sign(series.values[:, None] - series.values) for series in (a, b)
    )
    kendall = (signs_a * signs_b).sum() / np.sqrt(
        np.abs(signs_a).sum() * np.abs(signs_b).sum()
    )
    return len(a), a.corr(b), a.rank().corr(b.rank()), kendall


def test_all_methods_match_brute_force_with_ties_and_nulls(table, either_plan):
    rng = np.random.default_rng(5)
    base = rng.normal(size=300)
    noisy = {
        "smooth": np.exp(base + rng.normal(size=300)),
        "tied": np.round(rng.normal(size=300) - 2 * base),
    }
    pdf = pd.DataFrame(
        {"base": base, **noisy, "flag": base > 0, "flat": 2.9}, dtype=float
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.15).assign(
        lone=[1.0] + [np.nan] * 299, absent=np.nan
    )
    df = table(
        pdf.astype(object).where(pdf.notna(), None).values,
        ", ".join(f"{name} double" for name in pdf),
    )
    actual = sorted_rows(correlations(df, df.columns))
    assert [row[:2] for row in actual] == list(itertools.product(sorted(pdf), repeat=2))
    for a, b, *stats in actual:
        assert stats == pytest.approx(
            list(reference_correlations(pdf[a], pdf[b])), abs=1e-12
        )


def test_correlation_method_is_configurable(table):
    df = table([(1, 1.0), (2, 30.0), (3, 20.0), (4, float("nan"))], "x int, y double")
    assert sorted_rows(correlation_matrix(df, ["x", "y"], "kendall"))[1] == (
        "x",
        "y",
        3,
        pytest.approx(1 / 3),
    )
    with pytest.raises(ValueError, match="unknown correlation"):
        correlation_matrix(df, ["x", "y"], "cosine")
