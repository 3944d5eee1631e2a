"""Exact Pearson, Spearman and Kendall tau-b correlations between columns.

Rank correlations are computed from the count of each distinct value pair. Kendall's tau needs the number of
discordant row pairs, which is computed without a self-join. Any two distinct ranks in a column have a highest
differing bit. Among rows whose ranks share the prefix above a given bit, each row with that bit unset is discordant
with every row that has it set and sorts earlier in the other column, so the count reduces to a running sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    nanvl,
    posexplode,
    signum,
    sqrt,
    stack,
    try_divide,
    var_pop,
    when,
)

from headway.functions.columns import all_not_null, quoted_col
from headway.operators.aggregates import fill_missing_cells
from headway.operators.joins import lookup_join
from headway.operators.ranking import running_offsets
from headway.scratch import materialize

METHODS = ("pearson", "spearman", "kendall")


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], method: str = "pearson"
) -> DataFrame:
    """Return the `correlation` of every ordered column pair using a single method; see `correlations`."""
    return correlations(df, columns, [method]).withColumnRenamed(method, "correlation")


def correlations(
    df: DataFrame, columns: Sequence[str], methods: Sequence[str] = METHODS
) -> DataFrame:
    """Return `column_a`, `column_b`, the number of pairwise-complete rows (`pairs`), and one column per method.

    Ranks are computed over those rows only, and ties get their average rank. The correlation is null if either
    column is constant over those rows, where Spark's `corr` would raise an error.
    """
    if not methods or not set(methods) <= set(METHODS):
        raise ValueError(
            f"unknown correlation in {list(methods)}; choose from {', '.join(METHODS)}"
        )
    pairs = list(combinations_with_replacement(columns, 2))
    numeric_cols = {
        name: nanvl(quoted_col(name).cast("double"), lit(None)) for name in columns
    }
    stack_args = (
        arg
        for idx, pair in enumerate(pairs)
        for arg in (lit(idx), *map(numeric_cols.get, pair))
    )
    pairs_df = df.select(
        stack(lit(len(pairs)), *stack_args).alias("pair", "a", "b")
    ).filter(all_not_null("a", "b"))

    if set(methods) == {"pearson"}:
        corr_df = _pearson(pairs_df)
    else:
        corr_df = _rank_correlations(pairs_df, with_kendall="kendall" in methods)
        if "pearson" in methods:
            corr_df = corr_df.join(_pearson(pairs_df).drop("pairs"), "pair")

    # The matrix is symmetric, so each pair is computed once and emitted in both orders.
    name_a, name_b = (lit(list(names))[col("pair")] for names in zip(*pairs))
    mirrored = explode(
        array_distinct(array(array(name_a, name_b), array(name_b, name_a)))
    )
    matrix_df = fill_missing_cells(
        corr_df, (), "pair", range(len(pairs)), {"pairs": 0}
    ).withColumn("names", mirrored)
    return matrix_df.selectExpr(
        "names[0] AS column_a", "names[1] AS column_b", "pairs", *methods
    )


def _cosine_similarity(
    dot_product: Column, squared_norm_a: Column, squared_norm_b: Column
) -> Column:
    cosine = try_divide(dot_product, sqrt(squared_norm_a * squared_norm_b))
    return when(F.abs(cosine) > 1, signum(cosine)).otherwise(cosine)


def _pearson(pairs_df: DataFrame) -> DataFrame:
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = _cosine_similarity(covar_pop("a", "b"), var_pop("a"), var_pop("b"))
    return pairs_df.groupBy("pair").agg(
        count("*").alias("pairs"), when(has_variance, pearson).alias("pearson")
    )


def _rank_correlations(pairs_df: DataFrame, with_kendall: bool) -> DataFrame:
    def weighted_sum(term: str) -> Column:
        return F.sum(expr(f"double(count) * {term}"))

    ranked_df = _rank_value_pairs(pairs_df)
    # The `apart_*` columns count untied row pairs: all rows minus ties, halved because each pair is counted twice.
    sums_df = ranked_df.groupBy("pair").agg(
        F.sum("count").alias("pairs"),
        _cosine_similarity(
            *map(
                weighted_sum,
                ("a.offset * b.offset", "a.offset * a.offset", "b.offset * b.offset"),
            )
        ).alias("spearman"),
        weighted_sum("(a.rows - a.ties) / 2").alias("apart_in_a"),
        weighted_sum("(b.rows - b.ties) / 2").alias("apart_in_b"),
        weighted_sum("(a.rows - a.ties - b.ties + count) / 2").alias("apart_in_both"),
    )
    if not with_kendall:
        return sums_df.select("pair", "pairs", "spearman")
    kendall = _cosine_similarity(
        expr("apart_in_both - 2 * coalesce(opposed, 0)"),
        col("apart_in_a"),
        col("apart_in_b"),
    )
    joined_df = sums_df.join(_count_discordant_pairs(ranked_df), "pair", "left")
    return joined_df.select("pair", "pairs", "spearman", kendall.alias("kendall"))


def _rank_value_pairs(pairs_df: DataFrame) -> DataFrame:
    """Count rows per distinct (`a`, `b`), and replace each value with a struct of rank statistics for its column.

    The struct holds the centered average rank (`offset`), the tie count (`ties`), the total row count (`rows`), the
    zero-based dense rank (`code`) and the number of distinct values (`codes`).
    """
    joint_df = materialize(pairs_df.groupBy("pair", "a", "b").count(), "cells")
    values_df = joint_df.select(
        "pair", "count", posexplode(array("a", "b")).alias("side", "value")
    )
    marginal_df = values_df.groupBy("pair", "side", "value").agg(
        F.sum("count").alias("ties")
    )
    ranks_df = running_offsets(marginal_df, ["value"], col("ties"), ["pair", "side"])
    ranks_df = ranks_df.selectExpr(
        *marginal_df.columns, "before + (ties - total) / 2 AS offset", "total AS rows"
    )
    stats = expr(
        "struct(offset, ties, rows, before AS code, total AS codes) AS standing"
    )
    stats_df = running_offsets(ranks_df, ["value"], lit(1), ["pair", "side"]).select(
        "pair", "side", "value", stats
    )
    stats_df = materialize(stats_df, "ranks")
    for side, name in enumerate("ab"):
        lookup_df = stats_df.filter(col("side") == side).select(
            "pair", col("value").alias(name), "standing"
        )
        joint_df = (
            lookup_join(joint_df, lookup_df, ["pair", name])
            .withColumn(name, col("standing"))
            .drop("standing")
        )
    return joint_df


def _count_discordant_pairs(ranked_df: DataFrame) -> DataFrame:
    """Count discordant row pairs per column `pair`, exploding the lower-cardinality column's ranks for fewer bits."""
    bits_df = ranked_df.filter("a.codes > 1 AND b.codes > 1").selectExpr(
        "pair",
        "count",
        "if(a.codes < b.codes, a.code, b.code) AS coarse",
        "if(a.codes < b.codes, b.code, a.code) AS fine",
        "explode(sequence(0, length(bin(least(a.codes, b.codes) - 1)) - 1)) AS bit",
    )
    bit_counts_df = bits_df.groupBy(
        "pair", "bit", expr("shiftright(coarse, bit + 1) AS above"), "fine"
    ).agg(
        expr("sum(count * bit_get(coarse, bit)) AS high"),
        expr("double(sum(count * (1 - bit_get(coarse, bit)))) AS low"),
    )
    # Compute one running sum per bit across all prefix groups, then subtract its value at the start of each group.
    cumsum_df = running_offsets(
        bit_counts_df, ["above", "fine"], col("high"), ["pair", "bit"]
    )
    groups_df = cumsum_df.groupBy("pair", "bit", "above").agg(
        expr("sum(low * before) - sum(low) * min(before) AS opposed")
    )
    return groups_df.groupBy("pair").agg(F.sum("opposed").alias("opposed"))
