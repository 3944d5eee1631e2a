"""Tests for metrics, pivots, imputation, profiling and distributions against hand-calculated results."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from headway.operators import profiling
from headway.operators.aggregates import (
    Alert,
    Metric,
    aggregate,
    axis_values,
    check_alerts,
    limit_series,
    value_counts,
)
from headway.operators.distributions import box_stats, density_curve, histogram
from headway.operators.impute import impute_from_groups, impute_mode
from headway.operators.outliers import (
    columns_with_outliers,
    count_outliers,
    log_transform,
)
from headway.operators.pivots import approx_distinct_cube, pivot_table, subtotals
from headway.operators.reshape import (
    MissingColumnError,
    coerce_types,
    select_columns,
    union_all,
    union_common,
)
from headway.reports.subway import approx_station_runs
from headway.reports.taxi import approx_trim_thresholds
from headway.operators.correlations import correlation_matrix
from tests.support import (
    assert_same_rows,
    physical_plan,
    sorted_rows,
    run_reference_sql,
    settings,
)

SALES = [
    ("n", "x", 1.0, 3),
    ("n", "x", 3.0, 1),
    ("n", None, 8.0, 2),
    (None, "x", 0.0, 4),
    (None, "x", None, 5),
]


@pytest.fixture
def sales(table):
    return table(SALES, "area string, kind string, amount double, day int")


def test_aggregations_ignore_nulls(sales):
    expected = {
        Metric("count"): 5,
        Metric("count", "amount"): 4,
        Metric("count_nonzero", "amount"): 3,
        Metric("count_distinct", "kind"): 1,
        Metric("product", "day"): 120,
        Metric("median", "amount"): 2,
        Metric("percentile", "day", level=0.9): 4.6,
        Metric("var", "amount"): 9.5,
        Metric("sample_var", "amount"): 38 / 3,
        Metric("argmin", "amount", by="day"): 4,
        Metric("argmax", "amount", by="day"): 2,
        Metric("first", "amount", by="day"): 3,
        Metric("last", "amount", by="day"): 0,
    }
    metrics = {f"m{i}": metric for i, metric in enumerate(expected)}
    metrics["range"] = Metric("custom", "max(amount) - min(amount)")
    assert list(aggregate(sales, [], metrics).first()) == pytest.approx(
        [*expected.values(), 8]
    )


def test_quantiles_handle_null_keys_and_empty_input(sales):
    metrics = {"rows": Metric("count"), "middle": Metric("median", "amount")}
    assert sorted_rows(aggregate(sales, ["area"], metrics)) == [
        ("n", 3, 3.0),
        (None, 2, 0.0),
    ]
    assert sorted_rows(aggregate(sales.limit(0), [], metrics)) == [(0, None)]


def test_list_distinct_returns_sorted_values(sales):
    result_df = aggregate(sales, ["kind"], {"days": Metric("list_distinct", "day")})
    assert sorted_rows(result_df) == [("x", "1, 3, 4, 5"), (None, "2")]


@pytest.mark.parametrize("arguments", [("mode", "x"), ("sum",), ("argmin", "x")])
def test_metric_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Metric(*arguments)


def test_value_counts_can_keep_nulls(sales):
    assert sorted_rows(value_counts(sales, ["kind"], keep_null=True)) == [
        ("kind", "x", 4, 0.8),
        ("kind", None, 1, 0.2),
    ]


def test_limit_series_can_keep_null_key(sales):
    assert sorted_rows(
        limit_series(sales, ["area"], Metric("sum", "day"), 1), "day"
    ) == [(4,), (5,)]


def test_alerts_treat_null_as_zero(table):
    alerts = {
        "low": Alert(Metric("sum", "x"), "<", 1),
        "any": Alert(Metric("sum", "x")),
    }
    result_df = check_alerts(
        table([("a", None), ("b", 2)], "key string, x int"), alerts, ["key"]
    )
    expected = [
        ("a", "any", None, False),
        ("a", "low", None, True),
        ("b", "any", 2.0, True),
        ("b", "low", 2.0, False),
    ]
    assert sorted_rows(result_df) == expected


def test_pivot_margins_are_computed_from_source_rows(sales):
    wide_df = pivot_table(
        sales,
        ["area"],
        ["kind"],
        {"mean": Metric("mean", "amount")},
        margins=True,
        fill=-1.0,
    )
    assert wide_df.columns == [
        "area",
        "is_margin",
        "mean, <NULL>",
        "mean, x",
        "mean, All",
    ]
    assert sorted_rows(wide_df) == [
        ("n", False, 8, 2, 4),
        (None, False, -1, 0, 0),
        (None, True, 8, 4 / 3, 3),
    ]


def test_subtotals_distinguish_totals_from_null_keys_and_support_medians(sales):
    subtotals_df = subtotals(
        sales, {"depth": ["area"]}, {"middle": Metric("median", "amount")}
    )
    assert sorted_rows(subtotals_df) == [(0, None, 2.0), (1, "n", 3.0), (1, None, 0.0)]


def test_axis_values_raises_above_pivot_max_values(spark, sales):
    with settings(spark, {"spark.sql.pivotMaxValues": "4"}), pytest.raises(
        ValueError, match="more than"
    ):
        axis_values(sales, ["day"])


def test_impute_mode_replaces_invalid_values_and_breaks_ties_by_lowest_value(table):
    rows = [(1, x) for x in (3, 3, 2, 2, 0, 7, None)] + [
        (2, 0),
        (None, 5),
        (None, None),
    ]
    imputed_df = impute_mode(
        table(rows, "zone int, x int"), "x", ["zone"], col("x").between(1, 6), default=1
    )
    assert sorted_rows(imputed_df) == [(1, 2)] * 5 + [(1, 3)] * 2 + [
        (2, 1),
        (None, 1),
        (None, 5),
    ]


def test_group_imputation_falls_back_to_global_stats_excluding_null_keys(table):
    values = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 9.0),
        ("a", None),
        ("b", 20.0),
        ("c", None),
        (None, 500.0),
        (None, None),
    ]
    schema = "key string, gap boolean, x double, y double, z double"
    df = table([(key, x is None, x, x, None) for key, x in values], schema)
    imputed_df = (
        impute_from_groups(df, ["key"], medians=["x", "z"], means=["y"])
        .filter("gap")
        .drop("gap")
    )
    assert sorted_rows(imputed_df) == [
        ("a", 2, 4, None),
        ("c", 5.5, 8, None),
        (None, 5.5, 8, None),
    ]


def test_outliers_are_strictly_outside_iqr_bounds(table):
    df = table(
        zip([1, 2, 3, 4, 7], [1, 2, 3, 4, 8], [5] * 5, [None] * 5),
        "on int, past int, flat int, none int",
    )
    assert columns_with_outliers(df, df.columns) == ["past"]
    assert sorted_rows(count_outliers(df, df.columns)) == [
        ("past", 1, Decimal("20.00"), 1.0, 8.0)
    ]


def test_log_transform_returns_null_for_out_of_domain_values(table):
    assert sorted_rows(
        log_transform(table([(0.0,), (-1.0,), (-2.0,)], "x double"), ["x"])
    ) == [(0.0,), (None,), (None,)]


def test_profiling_handles_edge_case_values_and_empty_input(table):
    df = table([(0.0, None, ""), (-0.0, None, "")], "x double, none int, blank string")
    assert sorted_rows(profiling.describe_numbers(df)) == [
        ("none", 0, 0, *[None] * 7),
        ("x", 2, 1, *[0.0] * 7),
    ]
    missing_df = profiling.count_missing(df.withColumn("x", lit(math.nan)))
    assert sorted_rows(missing_df, "column_name", "missing_count") == [
        ("none", 2),
        ("x", 2),
    ]
    assert sorted_rows(profiling.count_duplicates(df)) == [(2, 1, 50.0)]
    assert sorted_rows(profiling.count_duplicates(df.limit(0))) == [(0, 0, 0.0)]


def test_correlation_is_null_when_column_is_constant_over_pairwise_complete_rows(table):
    df = table(
        [(1.0, 0.1, None), (2.0, 0.1, None), (None, 0.7, None)],
        "a double, b double, c double",
    )
    matrix = {
        (a, b): stats for a, b, *stats in correlation_matrix(df, df.columns).collect()
    }
    assert len(matrix) == 9
    assert (matrix["a", "b"], matrix["b", "a"], matrix["a", "c"]) == (
        [2, None],
        [2, None],
        [0, None],
    )
    assert matrix["b", "b"] == [3, pytest.approx(1)]


@pytest.mark.parametrize("values", [[0, 1, 2, 2, 9, 10], [3, 3]])
def test_histogram_matches_numpy(table, values):
    counts, edges = np.histogram(values, bins=5)
    actual = sorted_rows(
        histogram(table([(x,) for x in [*values, None]], "x int"), "x", 5),
        "lower",
        "count",
    )
    assert np.allclose(actual, list(zip(edges, counts)))


def test_histogram_and_density_are_empty_for_degenerate_input(table):
    constant_df = table([(3.0,), (3.0,)], "x double")
    assert (
        histogram(constant_df.limit(0), "x", 5).count()
        == density_curve(constant_df, "x").count()
        == 0
    )


@pytest.mark.parametrize(
    ("whiskers", "ends"),
    [("tukey", (1, 4, 1)), ("minmax", (1, 50, 0)), ((0.25, 0.875), (2, 27, 2))],
)
def test_box_stats_applies_whisker_method(table, whiskers, ends):
    df = table([(None, x) for x in (1, 2, 3, 4, 50)], "key string, x int")
    stats_df = box_stats(df, "x", ["key"], whiskers=whiskers)
    assert sorted_rows(
        stats_df, "q1", "q3", "whisker_low", "whisker_high", "outliers"
    ) == [(2, 4, *ends)]


def test_approx_distinct_ignores_row_order_and_duplicates(spark):
    ids_df = spark.range(0, 40_000, numPartitions=1).withColumn("key", col("id") % 2)
    shuffled_df = (
        ids_df.union(ids_df.limit(999)).repartition(3).sortWithinPartitions(desc("id"))
    )
    baseline, actual = (
        sorted_rows(approx_distinct_cube(df, ["key"], "id").drop("rows"))
        for df in (ids_df, shuffled_df)
    )
    assert baseline == actual
    assert [estimate for _, estimate in baseline] == pytest.approx(
        [20_000, 20_000, 40_000], rel=0.05
    )


def test_approx_station_runs_are_close_to_exact_counts(spark, medium_dir):
    query = """
        SELECT regexp_replace(stop_id, '[NS]$', '') AS station, date_trunc('month', service_date::DATE)::DATE AS month,
               count(*), count(DISTINCT trip_uid)
        FROM subway_stops WHERE stop_id IS NOT NULL GROUP BY CUBE (station, month)
    """
    estimated = sorted_rows(approx_station_runs(spark, medium_dir))
    exact = sorted_rows(run_reference_sql(query, medium_dir))
    for (*fields, estimate), (*expected_fields, exact_count) in zip(
        estimated, exact, strict=True
    ):
        assert fields == expected_fields
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_trim_thresholds_are_within_rank_error_tolerance(spark, medium_dir):
    thresholds = sorted_rows(approx_trim_thresholds(spark, medium_dir))
    assert len(thresholds) == 24
    for fleet, measure, percentile, count, threshold in thresholds:
        prefix = "tpep" if fleet == "yellow" else "lpep"
        duration_expr = (
            f"(epoch({prefix}_dropoff_datetime) - epoch({prefix}_pickup_datetime)) / 60"
        )
        query = f"SELECT {duration_expr if measure == 'duration_min' else measure} FROM {fleet}_trips"
        values = run_reference_sql(query, medium_dir)[0].drop_null().to_numpy()
        assert count == len(values) and threshold in values
        assert (
            (values < threshold).mean() - 0.001
            <= percentile / 100
            <= (values <= threshold).mean() + 0.001
        )


def test_select_cast_and_union_columns(table):
    raw_df = table([("1.5", "x"), ("inf", "2")], "`a.b` string, c string")
    assert sorted_rows(coerce_types(raw_df, {"a.b": "double", "c": "int"})) == [
        (1.5, None),
        (None, 2),
    ]
    assert select_columns(
        raw_df, drop=["c", "absent"], rename={"a.b": "a"}
    ).columns == ["a"]
    with pytest.raises(MissingColumnError, match="absent"):
        select_columns(raw_df, keep=["absent"])

    left_df = table([(1, 2)], "a int, b int")
    right_df = table([(3, 4)], "b int, c int")
    assert sorted_rows(union_all([left_df, right_df])) == [(1, 2, None), (None, 3, 4)]
    assert sorted_rows(union_common({"left": left_df, "right": right_df}, "side")) == [
        ("left", 2),
        ("right", 3),
    ]


def test_subtotals_from_partial_aggregates_match_direct_aggregation(table):
    df = table(
        [*SALES, ("s", "y", None, 6)],
        "area string, kind string, amount double, day int",
    )
    agg_funcs = "count count_nonzero sum money_sum product min max mean var std sample_var sample_std".split()
    metrics = {func: Metric(func, "amount") for func in agg_funcs}
    axes = {"depth": ["area", "kind"]}
    merged_df = subtotals(df, axes, metrics)
    assert_same_rows(
        merged_df,
        subtotals(df, axes, metrics | {"days": Metric("count_distinct", "day")}).drop(
            "days"
        ),
    )
    assert "Aggregate" in physical_plan(merged_df).partition("Generate")[2]


def test_merged_variance_is_numerically_stable_for_large_values(table):
    df = table(
        [("a", 1e9 + 1), ("a", 1e9 + 2), ("a", 1e9 + 3), ("b", 1e9 + 6)],
        "area string, amount double",
    )
    total_df = subtotals(
        df, {"depth": ["area"]}, {"var": Metric("var", "amount")}
    ).filter("depth = 0")
    assert total_df.first()["var"] == pytest.approx(3.5)
