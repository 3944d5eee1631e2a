"""Join a large fact table to lookups, with broadcast size checks and salting for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from headway import sizing
from headway.functions.columns import all_of
from headway.scratch import materialize
from headway.session import map_concurrently

_SALT = "_salt"
# A key is hot when it would fill more than this fraction of an average shuffle partition.
_HOT_KEY_FRACTION = 0.25


def lookup_join(
    facts: DataFrame,
    lookups: DataFrame | Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join one or more lookups to `facts` on identically named join keys, cast to their types in `facts`.

    A lookup is broadcast only if its measured row count and decoded size are under the limits, which avoids
    shuffling `facts`. A lookup that is expensive to compute is materialized first. Lookups too large to broadcast
    use a sort-merge join, with each hot key salted across multiple tasks.

    `how` is "left", "inner", "left_semi" or "left_anti". Lookup keys need not be unique.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    if not keys:
        raise ValueError("a lookup join needs at least one key")
    if isinstance(lookups, DataFrame):
        checked_lookups = [_check_broadcastable(_align_key_types(lookups, facts, keys))]
    else:
        checked_lookups = map_concurrently(
            facts.sparkSession,
            _check_broadcastable,
            [_align_key_types(df, facts, keys) for df in lookups],
        )

    # Key frequencies cannot be counted up front for a stream; the micro-batch size bounds each task instead.
    hot_keys = (
        None
        if facts.isStreaming
        or all(can_broadcast for _, can_broadcast in checked_lookups)
        else _find_hot_keys(facts, keys)
    )
    joined_df = facts if hot_keys is None else _salt_facts(facts, hot_keys, keys)
    for lookup, can_broadcast in checked_lookups:
        if can_broadcast:
            joined_df = join_on(joined_df, broadcast(lookup), keys, how, match_nulls)
        else:
            right_df, join_keys = (
                (lookup, keys)
                if hot_keys is None
                else (_replicate_per_salt(lookup, hot_keys, keys), [*keys, _SALT])
            )
            # Without the hint, Spark might still broadcast the lookup based on its compressed size.
            joined_df = join_on(
                joined_df, right_df.hint("merge"), join_keys, how, match_nulls
            )
    return joined_df if hot_keys is None else joined_df.drop(_SALT)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on identically named keys, preserving the left side's column order."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        (
            col(key).eqNullSafe(col(right_key))
            if match_nulls
            else col(key) == col(right_key)
        )
        for key, right_key in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _align_key_types(
    lookup: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    lookup_types = dict(lookup.dtypes)
    fact_types = dict(facts.dtypes)
    casts = {
        key: col(key).try_cast(fact_types[key])
        for key in keys
        if lookup_types.get(key) != fact_types[key]
    }
    return lookup.withColumns(casts) if casts else lookup


def _check_broadcastable(lookup: DataFrame) -> tuple[DataFrame, bool]:
    if sizing.fits_broadcast(lookup):
        return lookup, True
    materialized_df = materialize(lookup, "lookup")
    return materialized_df, sizing.fits_broadcast(materialized_df)


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each hot key and the number of salt buckets it needs.

    There are at most 1 / _HOT_KEY_FRACTION hot keys per shuffle partition, so the result is safe to broadcast.
    """
    key_counts = facts.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    bucket_size = key_counts.agg(
        F.sum("count")
        * _HOT_KEY_FRACTION
        / sizing.get_shuffle_partitions(facts.sparkSession)
    )
    salt_counts = key_counts.select(
        "_key_hash", ceil(col("count") / bucket_size.scalar()).alias("_pieces")
    )
    return broadcast(materialize(salt_counts.filter(col("_pieces") > 1), "hot-keys"))


def _with_salt_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return df.join(hot_keys, xxhash64(*keys) == col("_key_hash"), "left").fillna(
        {"_pieces": 1}
    )


def _salt_facts(
    facts: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Identical rows from the same source partition get the same salt. A random or counter-based salt would spread
    # them more evenly, but could change on a task retry and so drop or duplicate rows.
    hashable_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), col("_pieces"))
    return _with_salt_counts(facts, hot_keys, keys).select(
        *facts.columns, salt.alias(_SALT)
    )


def _replicate_per_salt(
    lookup: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salts = explode(sequence(lit(0), col("_pieces") - 1))
    return _with_salt_counts(lookup, hot_keys, keys).select(
        *lookup.columns, salts.alias(_SALT)
    )
