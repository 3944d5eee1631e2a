"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A DataFrame that is read several times is written there as Parquet. Unlike caching, this survives executor
loss, allows column pruning on later reads, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from headway import fs

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_session_folder = functools.lru_cache(maxsize=16)(fs.make_session_folder)
_materialized_dfs: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, valid for the lifetime of the application."""
    return f"{_session_folder(spark, get_shared_dir(spark))}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write `df` to a scratch path as Parquet and read it back. An already materialized `df` is returned as is."""
    if df in _materialized_dfs:
        return df
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_dfs.add(materialized_df)
    return materialized_df
