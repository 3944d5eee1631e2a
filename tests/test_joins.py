"""Test that lookup joins match plain joins and choose a join strategy based on lookup size."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from headway import sizing
from headway.operators.joins import lookup_join
from headway.scratch import materialize
from tests.support import (
    LARGE_INPUT_CONF,
    count_spark_jobs,
    physical_plan,
    sorted_rows,
    settings,
)

FACTS = [(1, "a")] * 30 + [(2, "b"), (3, "c"), (None, "d"), (None, "d")]
LOOKUP = [(1, 10), (2, 20), (2, 21), (None, 99), (4, 40)]
SHUFFLE_ONLY_CONF = {
    **LARGE_INPUT_CONF,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(table, either_plan, how):
    facts = table(FACTS, "key bigint, fact string")
    lookup = table(LOOKUP, "key int, found int")
    assert sorted_rows(lookup_join(facts, lookup, ["key"], how)) == sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_match_nulls_enables_null_safe_join(table, either_plan):
    facts = table(FACTS, "key int, fact string")
    lookup = table(LOOKUP, "key int, found int")
    joined = lookup_join(facts, lookup, ["key"], match_nulls=True)
    assert sorted_rows(joined.filter("key IS NULL")) == [(None, "d", 99)] * 2


def test_small_lookup_is_broadcast_without_shuffle(table):
    facts = table(FACTS, "key int, fact string")
    lookup = table(LOOKUP, "key int, found int")
    plan = physical_plan(lookup_join(facts, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_skewed_key_with_identical_rows_is_spread_across_partitions(spark):
    facts = spark.range(0, 64_000, numPartitions=64).selectExpr(
        "if(id % 10 > 0, 7, id) AS key"
    )
    lookup = spark.range(64_000).select(
        col("id").alias("key"), (col("id") * 2).alias("found")
    )
    with settings(spark, SHUFFLE_ONLY_CONF):
        joined = lookup_join(facts, lookup, ["key"]).filter("found = key * 2")
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 64_000 / 3


def test_rejects_full_join_and_empty_join_keys(table):
    df = table(LOOKUP, "key int, found int")
    with pytest.raises(ValueError, match="cannot be 'full'"):
        lookup_join(df, df, ["key"], "full")
    with pytest.raises(ValueError, match="at least one key"):
        lookup_join(df, df, [])


@pytest.mark.parametrize(
    ("rows", "text"), [(1_100_000, "'x'"), (40_000, "array(repeat('x', 1000))")]
)
def test_large_compressible_lookup_is_not_broadcast(spark, rows, text):
    lookup = materialize(
        spark.range(rows).selectExpr("id div 1000 AS key", f"{text} AS text")
    )
    assert sizing.is_estimated_small(lookup) and not sizing.fits_broadcast(lookup)
    joined = lookup_join(spark.range(2).toDF("key"), lookup, ["key"])
    assert "SortMergeJoin" in physical_plan(joined)


def test_materialized_lookup_is_reused_and_its_size_is_cached(spark, table):
    facts = table(FACTS, "key int, fact string")
    lookup = materialize(table(LOOKUP, "key int, found int"))
    assert materialize(lookup) is lookup
    assert [
        count_spark_jobs(spark, lambda: lookup_join(facts, lookup, ["key"]))
        for _ in range(2)
    ] == [1, 0]
