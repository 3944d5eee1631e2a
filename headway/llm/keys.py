"""Compact hash keys used in place of full documents and texts in shuffles."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

MAX_ID = 2**63 - 1

# Base of the polynomial hash. It must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def content_key(value: Column) -> Column:
    """Return a 128-bit content hash. A 64-bit hash would collide across the lines of a large corpus."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def add_document_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return `doc`, `id`, `text` (empty if null) and `row`, a struct of all input columns to avoid name collisions.

    `doc` is the document key. It sorts by id, nulls last, with a hash of the text as the tiebreaker for duplicate ids.
    """
    doc_id = col(id_col).cast("long")
    text = coalesce(col(text_col), lit(""))
    doc_key = struct(
        coalesce(doc_id, lit(MAX_ID)).alias("id"), xxhash64(text).alias("text_hash")
    )
    return docs.select(
        doc_key.alias("doc"),
        doc_id.alias("id"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col), lit("")).cast("binary")


@functools.lru_cache(maxsize=64)
def _power_table(base: int, size: int) -> np.ndarray:
    return np.cumprod(
        np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)])
    )


def hash_powers(count: int, exponent: int = 1) -> np.ndarray:
    """Return the first `count` powers of HASH_BASE ** exponent, modulo 2**64."""
    return _power_table(
        pow(HASH_BASE, exponent, 2**64), 1 << max(int(count).bit_length(), 12)
    )[:count]


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix, starting with the empty prefix.

    The hash of `symbols[i:j]` is then `(prefixes[j] - prefixes[i]) * hash_powers(n, -1)[i]`.
    """
    prefixes = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        (symbols.astype(np.uint64) + 1) * hash_powers(len(symbols) + 1)[1:],
        out=prefixes[1:],
    )
    return prefixes
