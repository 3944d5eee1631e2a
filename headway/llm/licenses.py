"""Licence scanning using an exact set-containment join between text blocks and licence templates.

A block (a line by default) matches a template if it contains at least a threshold fraction of the template's tokens:
its distinct words and bigrams. Tokens are ranked by ascending corpus frequency. A candidate must share one of the
template's rarest tokens (prefix filter), have enough tokens (length filter), and have enough remaining from the first
shared token onwards (positional filter). Only these candidates are verified, and the texts are never shuffled.

A hard-wrapped notice spans several lines, so short word spans that cross line breaks can also be joined as blocks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
)

from headway.llm.batches import Columns, map_slices
from headway.llm.keys import utf8_bytes
from headway.llm.license_texts import PHRASES, TEMPLATES
from headway.operators.joins import lookup_join
from headway.operators.reshape import local_table
from headway.scratch import materialize

# Lower-cases A-Z and replaces non-alphanumeric ASCII with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_MATCHES_TYPE = "array<struct<block: int, label: string, containment: double>>"
_SCAN_SCHEMA = """id long, n_words long, mentions array<struct<word: long, label: string>>,
    blocks array<struct<block: int, tokens: array<int>>>"""
# Maximum length of a wrapped notice relative to its template. Allows for a comment marker or number on every line.
_WRAP_SPAN_FACTOR = 2

_Token = tuple[bytes, ...]


class _LicenseTemplate(NamedTuple):
    """A template's tokens, distinct words, minimum matching word count (`needed`) and maximum span (`reach`)."""

    tokens: frozenset[_Token]
    words: frozenset[bytes]
    needed: int
    reach: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    block_separator: str = "\n",
    id_col: str = "doc_id",
    text_col: str = "text",
    wrapped: bool = False,
    word_pairs: bool = True,
) -> DataFrame:
    """Scan for licences and return each row's id, `n_words`, `mentions`, `matches`, `labels` and `score`.

    `mentions` lists the word position and label of each occurrence of the `phrases`. `matches` lists the index, label
    and containment of each block with at least `threshold` of a template's tokens. Both use zero-based indexing.
    `labels` lists the sorted distinct labels of both, and `score` is the highest containment, or 0 with no match.
    With `wrapped`, a template can also match a span of up to twice its word count, across any number of blocks.
    Such a match is reported with the index of the block where it starts.

    `word_pairs` adds bigrams, which prevent false positives on prose that merely contains a short template's words.
    A bigram still matches with one intervening word, such as a comment marker. If disabled, only words are tokens.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Texts are never truncated,
    and null is treated as empty. Each input row produces one output row, even with a null or duplicate id, and all
    tied templates are reported. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    template_words = [
        (label, split_words(text.encode()))
        for label, texts in templates.items()
        for text in texts
    ]
    template_tokens = [
        frozenset(chain(zip(words), pairwise(words if word_pairs else ())))
        for _, words in template_words
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(sorted(frozenset().union(*template_tokens)))
    }
    notices = [
        _LicenseTemplate(
            tokens,
            frozenset(words),
            _min_match_count(len(set(words)), threshold),
            _WRAP_SPAN_FACTOR * len(words),
        )
        for tokens, (_, words) in zip(template_tokens, template_words)
        if wrapped and words
    ]
    separator = block_separator.encode()
    scan_batch = partial(
        _scan_text_batch,
        vocabulary=vocabulary,
        phrases=dict(phrases),
        separator=separator,
        notices=notices,
    )
    scanned_df = map_slices(
        docs.select(col(id_col).cast("long"), utf8_bytes(text_col)),
        scan_batch,
        _SCAN_SCHEMA,
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", monotonically_increasing_id()), "scanned"
    )

    token_sets = [
        (label, list(map(vocabulary.get, tokens)))
        for tokens, (label, _) in zip(template_tokens, template_words)
        if tokens
    ]
    matches_df = _join_by_containment(
        scanned_df.select("row", inline("blocks")),
        token_sets,
        len(vocabulary),
        threshold,
    )
    matches = array_sort(collect_set(struct("block", "label", "containment")))
    joined_df = scanned_df.drop("blocks").join(
        matches_df.groupBy("row").agg(matches.alias("matches")), "row", "left"
    )
    return joined_df.withColumn(
        "matches", coalesce("matches", array().cast(_MATCHES_TYPE))
    ).select(
        col("id").alias(id_col),
        "n_words",
        "mentions",
        "matches",
        array_sort(array_union("mentions.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _min_match_count(size: int, threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * size)


def _scan_text_batch(
    batch: pa.RecordBatch,
    vocabulary: dict[_Token, int],
    phrases: dict[str, str],
    separator: bytes,
    notices: Sequence[_LicenseTemplate],
) -> Columns:
    """Extract each text's word count and licence mentions, and each block's vocabulary token ids."""
    vocabulary_tokens = frozenset(vocabulary)
    search_phrases = [
        (words, label)
        for phrase, label in phrases.items()
        if (words := split_words(phrase.encode()))
    ]
    word_counts, mentions, blocks = [], [], []
    for text in batch.column(1).to_pylist():
        words = split_words(text)
        word_counts.append(len(words))
        mentions.append(
            sorted(
                (pos, label)
                for phrase, label in search_phrases
                for pos in _find_phrase_positions(phrase, words)
            )
        )
        lines = [split_words(block) for block in text.split(separator)]
        block_tokens = chain(
            enumerate(
                _extract_vocabulary_tokens(vocabulary_tokens, line) for line in lines
            ),
            _find_wrapped_blocks(lines, notices),
        )
        blocks.append(
            [
                (block_idx, list(map(vocabulary.get, tokens)))
                for block_idx, tokens in block_tokens
                if tokens
            ]
        )
    return batch.column(0), word_counts, mentions, blocks


def _extract_vocabulary_tokens(
    vocabulary_tokens: frozenset[_Token], words: list[bytes]
) -> frozenset[_Token]:
    unigrams = vocabulary_tokens.intersection(zip(words))
    return unigrams and unigrams | vocabulary_tokens.intersection(
        chain(pairwise(words), zip(words, words[2:]))
    )


def _find_wrapped_blocks(
    lines: list[list[bytes]], notices: Sequence[_LicenseTemplate]
) -> Iterator[tuple[int, frozenset[_Token]]]:
    """Yield the first line and the template's tokens of each stretch that has a notice's words across a line break."""
    words = list(chain.from_iterable(lines))
    line_ends = list(accumulate(map(len, lines)))
    distinct_words = frozenset(words)
    for notice in (
        notice
        for notice in notices
        if len(notice.words & distinct_words) >= notice.needed
    ):
        for first, last in _find_matching_spans(
            words, notice.words, notice.needed, notice.reach
        ):
            if line_ends[line_idx := bisect_right(line_ends, first)] <= last:
                yield line_idx, _extract_vocabulary_tokens(
                    notice.tokens, words[first : first + notice.reach]
                )


def _find_matching_spans(
    words: list[bytes], target_words: frozenset[bytes], min_matches: int, reach: int
) -> list[tuple[int, int]]:
    """Return the inclusive bounds of spans of up to `reach` words with at least `min_matches` distinct `target_words`.

    Among overlapping spans, prefer the one with the most matches, then the earliest end, then the shortest length.
    """
    positions = [pos for pos, word in enumerate(words) if word in target_words]
    spans = []
    for i, first in enumerate(positions):
        first_positions = {
            words[pos]: pos
            for pos in reversed(positions[i : bisect_left(positions, first + reach)])
        }
        if len(first_positions) >= min_matches:
            last = max(first_positions.values())
            priority = len(first_positions), -last, first
            if not spans or first > spans[-1][1]:
                spans.append((first, last, priority))
            elif priority > spans[-1][2]:
                spans[-1] = first, last, priority
    return [(first, last) for first, last, _ in spans]


def _find_phrase_positions(phrase: list[bytes], words: list[bytes]) -> list[int]:
    if phrase[-1] not in words:
        return []
    return [
        pos
        for pos, word in enumerate(words)
        if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
    ]


def _join_by_containment(
    blocks_df: DataFrame,
    templates: Sequence[tuple[str, list[int]]],
    vocabulary_size: int,
    threshold: float,
) -> DataFrame:
    """Join blocks to the templates they contain. Only one count per template token is collected to the driver."""
    token_counts = dict(
        blocks_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        range(vocabulary_size), key=lambda token: token_counts.get(token, 0)
    )
    token_to_rank = {token: rank for rank, token in enumerate(tokens_by_frequency)}

    prefix_rows = []
    for label, tokens in templates:
        ranks = sorted(token_to_rank[token] for token in tokens)
        min_overlap = _min_match_count(len(ranks), threshold)
        prefix_rows += [
            (rank, label, ranks, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    prefixes_df = local_table(
        blocks_df.sparkSession,
        prefix_rows,
        "rank int, label string, template array<int>, needed int",
    )
    global_min_overlap = min(
        (min_overlap for *_, min_overlap in prefix_rows), default=1
    )

    def to_rank(token: Column) -> Column:
        return lit([token_to_rank[token] for token in range(vocabulary_size)]).cast(
            "array<int>"
        )[token]

    ranked_df = blocks_df.filter(F.size("tokens") >= global_min_overlap)
    ranked_df = ranked_df.select(
        "row", "block", sort_array(transform("tokens", to_rank)).alias("ranks")
    )
    block_prefix = F.slice(
        "ranks", 1, greatest(F.size("ranks") - global_min_overlap + 1, lit(0))
    )
    probes_df = ranked_df.select(
        "*", posexplode(block_prefix).alias("position", "rank")
    )
    length_filter = F.size("ranks") >= col("needed")
    positional_filter = F.size("ranks") - col("position") >= col("needed")
    candidates_df = lookup_join(probes_df, prefixes_df, ["rank"], "inner").filter(
        length_filter & positional_filter
    )
    verified_df = candidates_df.withColumn(
        "shared", F.size(array_intersect("ranks", "template"))
    ).filter("shared >= needed")
    return verified_df.select(
        "row",
        "block",
        "label",
        (col("shared") / F.size("template")).alias("containment"),
    )
