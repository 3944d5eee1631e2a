"""Tests for exact quantiles and ranks, validated against NumPy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from headway.operators import quantiles as quantiles_module
from headway.operators.quantiles import Quantile, column_quantiles, quantiles
from headway.operators.ranking import (
    ordinal_encode,
    percentile_rank,
    rank_descending,
    sort_page,
)
from tests.support import LARGE_INPUT_CONF, sorted_rows, settings

RNG = np.random.default_rng(5)
GROUPS = {
    "spread": RNG.normal(0, 1e3, 600).tolist(),
    "huddled": (1e9 + RNG.random(500)).tolist(),
    "minute": (RNG.normal(0, 1e-9, 300)).tolist(),
    "tied": RNG.integers(-2, 3, 400).astype(float).tolist(),
    "single": [4.0],
    None: [1.0, 2.0],
}


def test_quantiles_match_numpy_for_each_interpolation_rule(table, either_plan):
    rows = [
        (key, value) for key, values in GROUPS.items() for value in [*values, None]
    ] + [("empty", None)]
    specs = [
        Quantile(level, rule)
        for level in (0, 0.25, 0.5, 0.99, 1)
        for rule in ("linear", "midpoint", "lower")
    ]
    specs_by_name = {f"q{i}": quantile for i, quantile in enumerate(specs)}
    result_df = quantiles(
        table(rows, "key string, x double"), "x", specs_by_name, ["key"]
    )
    actual = {key: values for key, *values in result_df.collect()}
    assert actual.keys() == GROUPS.keys()
    for key, values in GROUPS.items():
        expected = [
            np.quantile(values, quantile.level, method=quantile.rule)
            for quantile in specs
        ]
        assert actual[key] == pytest.approx(expected, rel=1e-14, abs=0)


def test_quantile_at_integer_index_returns_exact_value(table):
    df = table([(i * 0.1, None) for i in range(91)], "x double, nothing int")
    assert column_quantiles(df, ["x", "nothing"], [0.7]) == {
        "x": [63 * 0.1],
        "nothing": [None],
    }


def test_quantiles_treat_infinities_as_min_and_max(table, either_plan):
    df = table([(-math.inf,), (1.0,), (2.0,), (3.0,), (math.inf,)], "x double")
    assert column_quantiles(df, ["x"], [0, 0.5, 1]) == {"x": [-math.inf, 2.0, math.inf]}


def test_narrow_candidates_reduces_rows_and_preserves_total_weight(spark):
    df = spark.range(200_000).selectExpr("1e6 + id / 7 AS _value", "1L AS _weight")
    with settings(spark, LARGE_INPUT_CONF):
        candidates_df = quantiles_module._narrow_candidates(
            df, [], Quantile(0.5).neighbours(), merge_first=False
        )
    row_count, total_weight = candidates_df.agg(count("*"), F.sum("_weight")).first()
    assert total_weight == 200_000
    assert row_count < 5_000


def test_quantile_rejects_invalid_level_and_rule():
    with pytest.raises(ValueError, match="between 0 and 1"):
        Quantile(50)
    with pytest.raises(ValueError, match="unknown quantile rule"):
        Quantile(0.5, "nearest")


def test_ranks_match_pandas(table, either_plan):
    rows = [
        (int(key) or None, float(x))
        for key, x in zip(RNG.integers(0, 3, 300), RNG.integers(-20, 20, 300))
    ]
    df = table([*rows, (1, None)], "key int, x double")
    ranked_pdf = rank_descending(percentile_rank(df, "x", ["key"]), "x").toPandas()
    assert len(ranked_pdf) == 301
    np.testing.assert_allclose(
        ranked_pdf.pct_rank,
        ranked_pdf.groupby("key", dropna=False).x.rank(pct=True),
        rtol=1e-14,
    )
    np.testing.assert_array_equal(
        ranked_pdf["rank"], ranked_pdf.x.rank(method="min", ascending=False)
    )


def test_ordinal_encode_orders_by_unicode_code_point(table, either_plan):
    categories = ["11", "8", "B", "a", "é", "\uffee", "\U0001f68c"]
    df = table([(value,) for value in [*categories, "8", "unseen", None]], "x string")
    encoded_df = ordinal_encode(df, "x", "code", fit_on=df.where("x != 'unseen'"))
    assert dict(sorted_rows(encoded_df)) == {
        **{value: code for code, value in enumerate(categories)},
        "unseen": -1,
        None: -1,
    }


def test_sort_page_returns_partial_page_with_global_row_numbers(spark):
    page_df = sort_page(spark.range(10), [desc("id")], size=5, offset=8)
    assert sorted_rows(page_df) == [(9, 1), (10, 0)]
