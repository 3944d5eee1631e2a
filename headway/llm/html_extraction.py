"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

Each page becomes a token stream: every block contributes its tag path followed by its phrases. A host's streams are
concatenated, and a long token run shared by several pages appears in their suffix array as an interval with a long
common prefix. Blocks covered by such runs are the host's boilerplate. Markup heuristics then remove boilerplate that
does not repeat, such as comments.

Large hosts are split into shards. A run that occurs on a given fraction of a host's pages reaches that fraction in
at least one shard, so the per-shard suffix arrays yield every such run as a candidate, and a single count over all
pages verifies the candidates. The result does not depend on the number of shards.

A site section's menu may occur on many pages and still cover only a small fraction of a large host. Where the markup
is inconclusive, the page counts of each interval are therefore summed across shards, and the frequent runs are
joined back to only the pages that contain them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from headway.llm.batches import Columns, map_slices, lengths_to_offsets
from headway.llm.html_blocks import Block, ContentZone, split_blocks
from headway.llm.keys import content_key, hash_powers, prefix_hashes
from headway.operators.joins import lookup_join
from headway.scratch import materialize

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_PHRASES = re.compile(r"[^.!?|:;·]+[.!?|:;· ]*|[.!?|:;· ]+")
# A token holds the hash of a phrase or tag path, its weight in characters, and whether its block is unmarked,
# meaning that the markup is inconclusive (the UNMARKED or MAIN zone).
TOKEN_DTYPE = np.dtype(
    [("hash", np.uint64), ("chars", np.int32), ("unmarked", np.bool_)]
)
_PATH_WEIGHT = 8
_MAX_LINK_DENSITY = 0.5
# Minimum length, and minimum length ratio to the current best candidate, for lower-ranked text to be selected.
_STORY_CHARS, _STORY_RATIO = 400, 3


def extract_main_text(
    pages: DataFrame,
    min_chars: int = 24,
    min_pages: int = 3,
    min_share: float = 0.2,
    article_pages: int = 10,
    article_share: float = 0.9,
    shard_tokens: int = 1 << 14,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    section_pages: int = 50,
) -> DataFrame:
    """Return each page's id, url and `text`, with counts of removed blocks in `repeated_blocks` and `marked_blocks`.

    A run of `min_chars` is boilerplate if it occurs on at least `min_share` and `min_pages` of a host's distinct pages.
    Where the markup is inconclusive, `section_pages` distinct pages are enough, regardless of the host's size.
    Articles quote and copy each other, so marked articles must also meet `article_share` and `article_pages`.
    A block is removed if boilerplate covers more than half of it. `select_main_blocks` then selects the article from
    the remaining blocks by markup and length. The selected blocks are joined with newlines.

    Null HTML yields empty text, and malformed or very long HTML is parsed in full. Pages without a host are filtered
    by markup alone. Pages that differ only outside their article are counted once, but each gets an output row; ids
    are only passed through. Other columns are ignored, and empty input yields no rows.
    """
    if min_pages < 2 or not 0 < min_share <= 1 or min_chars < 1:
        raise ValueError(
            "boilerplate needs at least two pages, a share in (0, 1] and a positive length"
        )
    keyed_pages = pages.select(
        col(id_col).cast("long").alias("id"),
        col(url_col).cast("string").alias("url"),
        nullif(regexp_extract(lower(url_col), _HOST, 1), lit("")).alias("host"),
        coalesce(col(html_col), lit("")).alias("html"),
    )
    keyed_pages = keyed_pages.withColumn("page", content_key(col("html")))
    tokenised = map_slices(
        keyed_pages.filter("host IS NOT NULL").select("host", "page", "html"),
        partial(_tokenise_pages, min_chars=min_chars),
        f"host string, page {dict(keyed_pages.dtypes)['page']}, story long, stream binary, unmarked_runs array<long>",
    )
    tokenised = materialize(tokenised, "tokenised")
    streams = materialize(
        tokenised.groupBy("host", "story").agg(F.min("stream").alias("stream")),
        "streams",
    )
    intervals = materialize(
        _find_shard_candidate_runs(
            streams, min_chars, min_pages, min_share, shard_tokens
        ),
        "intervals",
    )
    host_runs = materialize(
        _find_host_boilerplate(streams, intervals, min_chars, min_pages, min_share),
        "host-runs",
    )
    section_runs = _find_section_boilerplate(
        tokenised, intervals, host_runs, max(section_pages, min_pages)
    )
    is_article_run = (col("pages") >= article_pages) & (
        col("pages") / col("host_pages") >= article_share
    )
    templates = host_runs.groupBy("host").agg(
        collect_list("run").alias("runs"),
        collect_list(when(is_article_run, col("run"))).alias("article_runs"),
    )
    schema = f"`{id_col}` long, `{url_col}` string, text string, repeated_blocks int, marked_blocks int"
    with_templates = lookup_join(
        keyed_pages, materialize(templates, "templates"), ["host"]
    )
    with_sections = lookup_join(
        with_templates, materialize(section_runs, "sections"), ["host", "page"]
    )
    all_runs = flatten(array_compact(array("runs", "section_runs"))).alias("runs")
    pages_with_runs = with_sections.select(
        "id", "url", "html", all_runs, "article_runs"
    )
    return map_slices(
        pages_with_runs, partial(_extract_text_batch, min_chars=min_chars), schema
    )


def _find_section_boilerplate(
    pages: DataFrame, intervals: DataFrame, host_runs: DataFrame, section_pages: int
) -> DataFrame:
    """Return `section_runs` per `host` and `page`: the page's frequent unmarked runs, excluding `host_runs`.

    The number of such runs per host is unbounded, so they are collected per page, where page length bounds them.
    """
    run_counts = intervals.groupBy("host", "run").agg(
        F.sum("unmarked_pages").alias("pages")
    )
    frequent = run_counts.filter(col("pages") >= section_pages).join(
        host_runs, ["host", "run"], "left_anti"
    )
    page_runs = pages.select("host", "page", explode("unmarked_runs").alias("run"))
    page_runs = lookup_join(
        page_runs,
        materialize(frequent.drop("pages"), "section-runs"),
        ["host", "run"],
        "left_semi",
    )
    return page_runs.groupBy("host", "page").agg(
        collect_set("run").alias("section_runs")
    )


def _find_shard_candidate_runs(
    streams: DataFrame,
    min_chars: int,
    min_pages: int,
    min_share: float,
    shard_tokens: int,
) -> DataFrame:
    """Build a suffix array per `host` shard and return each `run` that `is_common` there or has `unmarked_pages`."""
    shard_count = ceil(F.sum(length("stream")) / TOKEN_DTYPE.itemsize / shard_tokens)
    hosts = streams.groupBy("host").agg(
        count("*").alias("host_pages"), shard_count.alias("shards")
    )
    hosts = materialize(hosts.filter(col("host_pages") >= min_pages), "hosts")

    def find_candidates(shard: pa.Table) -> pa.Table:
        tokens = [_tokens(stream) for stream in shard["stream"].to_pylist()]
        runs = find_min_length_runs(tokens, min_chars)
        is_common = runs.pages / len(tokens) >= min_share
        indices = np.flatnonzero(is_common | (runs.unmarked_pages > 0))
        hashes = _hash_runs(
            np.concatenate(tokens), runs.starts[indices], runs.stops[indices]
        )
        host_columns = {
            name: shard[name].take(np.zeros_like(indices))
            for name in ("host", "host_pages")
        }
        run_stats = {
            "is_common": is_common[indices],
            "unmarked_pages": runs.unmarked_pages[indices],
        }
        return pa.table({**host_columns, "run": hashes, **run_stats})

    shards = lookup_join(streams, hosts, ["host"], "inner").withColumn(
        "shard", pmod(xxhash64("stream"), "shards")
    )
    schema = (
        "host string, host_pages long, run long, is_common boolean, unmarked_pages long"
    )
    return shards.groupBy("host", "shard").applyInArrow(find_candidates, schema)


def _find_host_boilerplate(
    streams: DataFrame,
    intervals: DataFrame,
    min_chars: int,
    min_pages: int,
    min_share: float,
) -> DataFrame:
    """Return each `host`'s boilerplate runs: the `run` hash, its count of `pages`, and the total `host_pages`.

    The number of runs per host is at most its average tokens per page divided by `min_share`.
    """
    candidates = materialize(
        intervals.filter("is_common").select("host", "host_pages", "run").distinct(),
        "nominated",
    )
    page_runs = map_slices(
        streams,
        partial(_list_run_hashes, min_chars=min_chars),
        "host string, runs array<long>",
    )
    matches = lookup_join(
        page_runs.select("host", explode("runs").alias("run")),
        candidates,
        ["host", "run"],
        "inner",
    )
    matches = matches.groupBy("host", "run", "host_pages").agg(
        count("*").alias("pages")
    )
    return matches.filter(
        (col("pages") >= min_pages) & (col("pages") / col("host_pages") >= min_share)
    )


class TokenRuns(NamedTuple):
    """Distinct runs: the offsets of one occurrence, and page counts overall and where it overlaps an unmarked block."""

    starts: np.ndarray
    stops: np.ndarray
    pages: np.ndarray
    unmarked_pages: np.ndarray


def find_min_length_runs(streams: Sequence[np.ndarray], min_chars: int) -> TokenRuns:
    """Return the shortest runs of at least `min_chars` in the concatenated streams, one per suffix array interval."""
    tokens = np.concatenate(streams)
    lengths = [len(stream) for stream in streams]
    page_ids = np.repeat(np.arange(len(streams)), lengths)
    stops = _find_run_stops(tokens, min_chars)
    run_lengths = np.where(
        stops <= lengths_to_offsets(lengths)[page_ids + 1],
        stops - np.arange(len(tokens)),
        0,
    )

    suffixes, lcps = build_suffix_array(tokens["hash"], depth=run_lengths.max())
    is_new_run = lcps < run_lengths[suffixes]
    is_complete = run_lengths[suffixes] > 0
    suffixes, is_new_run = suffixes[is_complete], is_new_run[is_complete]
    starts = suffixes[is_new_run]
    run_page_keys = (np.cumsum(is_new_run) - 1) * len(streams) + page_ids[suffixes]
    page_counts = (
        np.bincount(np.unique(keys) // len(streams), minlength=len(starts))
        for keys in (
            run_page_keys,
            run_page_keys[_touches_unmarked(tokens, suffixes, stops[suffixes])],
        )
    )
    return TokenRuns(starts, stops[starts], *page_counts)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and longest common prefix (LCP) arrays up to `depth` tokens, using prefix doubling."""
    ranks = np.unique(tokens, return_inverse=True)[1]
    width = 1
    symbols = np.append(ranks, -1)
    while width < depth:
        next_ranks = np.append(ranks[width:] + 1, np.zeros(width, np.int64))[
            : len(ranks)
        ]
        ranks = np.unique(ranks * (len(ranks) + 1) + next_ranks, return_inverse=True)[1]
        width = 2 * width
    suffixes = np.argsort(ranks, kind="stable")
    lcps = np.zeros(len(tokens), np.int64)
    matching = np.arange(1, len(tokens))
    for offset in range(depth):
        matching = matching[
            symbols[suffixes[matching] + offset]
            == symbols[suffixes[matching - 1] + offset]
        ]
        lcps[matching] += 1
    return suffixes, lcps


def select_main_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks of the best (`zone`, `doubts`) group, excluding marked boilerplate and link lists.

    Groups are ranked by fewest weak keyword matches, then by highest zone. An article in a wrapper with a weak
    keyword, such as one that also contains the sidebar, still outranks shorter text in a lower zone. A teaser marked
    as an article is outranked by much longer text next to it.
    """
    candidates = [
        b
        for b in blocks
        if b.zone == ContentZone.ARTICLE
        or b.zone >= ContentZone.UNMARKED
        and b.link_share <= _MAX_LINK_DENSITY
    ]
    sizes = Counter()
    for block in candidates:
        sizes[block.zone, block.doubts] += len(block.text)
    best_zone, best_penalty, best_size = ContentZone.FORM, 0, 0
    for (zone, penalty), size in sorted(
        sizes.items(), key=lambda item: (item[0][1], -item[0][0])
    ):
        is_better_marked = (
            zone > best_zone
            and size > best_size
            and (zone > ContentZone.UNMARKED or not penalty)
        )
        allow_size_override = penalty == best_penalty or best_zone < ContentZone.MAIN
        if (
            is_better_marked
            or allow_size_override
            and size >= max(_STORY_CHARS, _STORY_RATIO * best_size)
        ):
            best_zone, best_penalty, best_size = zone, penalty, size
    return [
        block
        for block in candidates
        if (block.zone, block.doubts) == (best_zone, best_penalty)
    ]


def _tokenise_block(block: Block) -> list[tuple[int, int, bool]]:
    is_unmarked = block.zone in (ContentZone.UNMARKED, ContentZone.MAIN)
    phrases = (
        (xxh64_intdigest(text), len(text), is_unmarked)
        for text in _PHRASES.findall(block.text)
    )
    return [(block.path, _PATH_WEIGHT, is_unmarked), *phrases]


def _build_token_stream(
    block_tokens: Sequence[list[tuple[int, int, bool]]],
) -> np.ndarray:
    """Concatenate a page's block tokens and append a zero-weight sentinel so that runs cannot match across pages."""
    return np.array(
        [*(token for tokens in block_tokens for token in tokens), (0, 0, False)],
        TOKEN_DTYPE,
    )


def _tokens(stream: bytes) -> np.ndarray:
    return np.frombuffer(stream, TOKEN_DTYPE)


def _find_run_stops(tokens: np.ndarray, min_chars: int) -> np.ndarray:
    """Return the end offset of the shortest run of `min_chars` from each token, or one out of bounds if none exists."""
    char_offsets = lengths_to_offsets(tokens["chars"])
    return np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)


def _touches_unmarked(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = lengths_to_offsets(tokens["unmarked"])
    return prefix_sums[stops] > prefix_sums[starts]


def _hash_runs(tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    prefixes = prefix_hashes(tokens["hash"])
    return (
        (prefixes[stops] - prefixes[starts]) * hash_powers(len(tokens), -1)[starts]
    ).view(np.int64)


def _extract_page_runs(
    tokens: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    stops = _find_run_stops(tokens, min_chars)
    starts = np.flatnonzero(stops <= len(tokens))
    return starts, stops[starts], _hash_runs(tokens, starts, stops[starts])


def _tokenise_pages(batch: pa.RecordBatch, min_chars: int) -> Columns:
    """Return each page's main text hash, token stream, and the hashes of runs that overlap an unmarked block."""
    text_hashes, streams, unmarked_runs = [], [], []
    for blocks in map(split_blocks, batch["html"].to_pylist()):
        tokens = _build_token_stream([_tokenise_block(block) for block in blocks])
        starts, stops, hashes = _extract_page_runs(tokens, min_chars)
        text_hashes.append(
            xxh64_intdigest(
                "\n".join(block.text for block in select_main_blocks(blocks))
            )
            - 2**63
        )
        streams.append(tokens.tobytes())
        unmarked_runs.append(
            np.unique(hashes[_touches_unmarked(tokens, starts, stops)])
        )
    return batch["host"], batch["page"], text_hashes, streams, unmarked_runs


def _list_run_hashes(batch: pa.RecordBatch, min_chars: int) -> Columns:
    streams = batch["stream"].to_pylist()
    return batch["host"], [
        np.unique(_extract_page_runs(_tokens(stream), min_chars)[2])
        for stream in streams
    ]


def _extract_text_batch(batch: pa.RecordBatch, min_chars: int) -> Columns:
    results = []
    for page, runs, article_runs in zip(
        *(batch[name].to_pylist() for name in ("html", "runs", "article_runs"))
    ):
        blocks = split_blocks(page)
        filtered = (
            _remove_boilerplate(blocks, runs, article_runs or [], min_chars)
            if runs and blocks
            else blocks
        )
        main_texts = [block.text for block in select_main_blocks(filtered)]
        results.append(
            (
                "\n".join(main_texts),
                len(blocks) - len(filtered),
                len(filtered) - len(main_texts),
            )
        )
    return batch["id"], batch["url"], *zip(*results)


def _remove_boilerplate(
    blocks: list[Block], runs: list[int], article_runs: list[int], min_chars: int
) -> list[Block]:
    block_tokens = [_tokenise_block(block) for block in blocks]
    tokens, block_offsets = (
        _build_token_stream(block_tokens),
        lengths_to_offsets([len(tokens) for tokens in block_tokens])[:-1],
    )
    starts, stops, hashes = _extract_page_runs(tokens, min_chars)
    chars = tokens["chars"].astype(np.int64)
    chars[block_offsets] = 0

    def is_mostly_covered(template_runs: list[int]) -> np.ndarray:
        match_stops = np.zeros(len(tokens), np.int64)
        match_stops[starts] = stops * np.fromiter(
            map(set(template_runs).__contains__, hashes.tolist()), bool
        )
        is_covered = np.maximum.accumulate(match_stops) > np.arange(len(tokens))
        return np.add.reduceat(np.where(is_covered, chars, -chars), block_offsets) > 0

    in_article = [block.zone == ContentZone.ARTICLE for block in blocks]
    repeated_mask = np.where(
        in_article, is_mostly_covered(article_runs), is_mostly_covered(runs)
    )
    return [
        block for block, is_repeated in zip(blocks, repeated_mask) if not is_repeated
    ]
