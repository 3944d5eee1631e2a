"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is cut greedily into the longest phrases that occur in a language's sample, which a suffix automaton of
the sample recognises. Naming a phrase takes log2(sample length) bits, so the phrases per byte estimate the
cross-entropy of the text against that language. The language with the lowest wins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    struct,
    substring,
    when,
    xxhash64,
)

from headway.llm.batches import (
    lengths_to_offsets,
    get_cached_model,
    ship_library,
    iter_slices,
)

UNDETERMINED = "und"

# Texts are parsed side by side in stretches of so many bytes. These two affect only the work.
_STRETCH_BYTES, _RUN_UP_BYTES = 512, 64
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PADDING, _UNSEEN = 0, 1
_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())]
)


@dataclass(frozen=True)
class LanguageModel:
    """The languages in code-point order, and a sample of normalised text for each."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_rows: int = 256,
        excerpt_chars: int = 256,
        max_languages: int = 256,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageModel:
        """Learn from a bounded sample: per language, up to `sample_rows` distinct excerpts of `excerpt_chars`.

        Hashes of the texts pick the rows and where their excerpts start, so row order and copies change nothing.
        Rows without a label or a letter are not used. More than `max_languages` labels are an error. With the
        defaults, a language's automaton takes about 15 MB in each Python worker.
        """
        text = col(text_col)
        start = (
            pmod(xxhash64(text), greatest(length(text) - excerpt_chars + 1, lit(1))) + 1
        )
        drawn = labelled.filter(
            col(lang_col).isNotNull() & text.rlike(r"\p{L}")
        ).select(
            col(lang_col).cast("string").alias("lang"),
            text.alias("text"),
            substring(text, start.cast("int"), excerpt_chars).alias("drawn"),
        )
        from_first_letter = substring(
            "text", regexp_instr("text", lit(r"\p{L}")), excerpt_chars
        )
        excerpt = when(col("drawn").rlike(r"\p{L}"), col("drawn")).otherwise(
            from_first_letter
        )
        # Excerpts compete for a fixed number of places, so each task sends on at most one for each place.
        draw = xxhash64("excerpt")
        places = drawn.select("lang", excerpt.alias("excerpt")).groupBy(
            "lang", pmod(draw, lit(4 * sample_rows))
        )
        winners = places.agg(F.min(struct(draw, "excerpt")).alias("winner"))
        lowest = F.slice(array_sort(collect_list("winner")), 1, sample_rows)
        samples = winners.groupBy("lang").agg(array_join(lowest["excerpt"], " "))
        found = sorted(samples.orderBy("lang").limit(max_languages + 1).collect())
        if len(found) > max_languages:
            raise ValueError(f"{lang_col} holds more than {max_languages} languages")
        return cls(
            tuple(lang for lang, _ in found),
            tuple(normalise(sample) for _, sample in found),
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the `lang` of each whole text, a `score` from 0 to 1, and its `bits_per_byte`.

        The score is the winner's probability among the languages, times the share of bytes that extend a phrase.
        It is low both for an ambiguous text and for one unlike any sample. Ties go to the first language.
        A null text, one without a letter, and any text under a model of no languages give `und` and score 0.
        """
        ship_library(SparkSession.active())

        def predict_all(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    found
                    for part in iter_slices(texts)
                    for found in self._predict(part.to_pylist())
                ],
                _PREDICTION_TYPE,
            )

        predictor = arrow_udf(
            predict_all, "lang string, score double, bits_per_byte double"
        )
        # The mark keeps the planner from parsing each text once for a filter and again for the output.
        return predictor.asNondeterministic()(text)

    def _predict(self, texts: Sequence[str | None]) -> list[tuple]:
        predictions = [(UNDETERMINED, 0.0, None)] * len(texts)
        rows = [
            row
            for row, text in enumerate(texts)
            if text and any(map(str.isalpha, text))
        ]
        if not rows or not self.languages:
            return predictions
        normalised = [normalise(texts[row]) for row in rows]
        lengths = np.array([len(text) for text in normalised])
        phrases = count_phrases(normalised, self.samples)
        bits = phrases * np.log2([len(sample) for sample in self.samples])
        winners = bits.argmin(axis=1)
        fewest = bits.min(axis=1)
        extending = 1 - phrases[np.arange(len(rows)), winners] / lengths
        scores = extending / np.exp2(fewest[:, None] - bits).sum(axis=1)
        for row, winner, score, entropy in zip(rows, winners, scores, fewest / lengths):
            predictions[row] = (self.languages[winner], score, entropy)
        return predictions


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` to every row, replacing columns of those names.

    See `LanguageModel.predict` for nulls and ties. Nothing is shuffled: repeated rows stay, and no rows give none.
    """
    found = docs.select(
        struct("*").alias("row"), model.predict(col(text_col)).alias("found")
    )
    row = (
        col("row")
        .withField("lang_pred", col("found.lang"))
        .withField("score", col("found.score"))
    )
    return found.select(
        row.withField("bits_per_byte", col("found.bits_per_byte")).alias("row")
    ).select("row.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.15,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Drop the rows that are `und` or score under `min_score`, and label the others with their language."""
    found = docs.select(
        struct("*").alias("row"), model.predict(col(text_col)).alias("found")
    )
    accepted = found.filter(
        (col("found.lang") != UNDETERMINED) & (col("found.score") >= min_score)
    )
    return accepted.select(
        col("row").withField(lang_col, col("found.lang")).alias("row")
    ).select("row.*")


def normalise(text: str) -> bytes:
    """Return lower-case UTF-8 with one space around each word, and without ASCII digits and punctuation."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split(), b""]
    )


def count_phrases(texts: Sequence[bytes], samples: tuple[bytes, ...]) -> np.ndarray:
    """Return how many phrases each normalised text (row) needs from each sample (column)."""
    # At least one byte of padding ends each text, and with it the text's last phrase.
    stretches = [len(text) // _STRETCH_BYTES + 1 for text in texts]
    padded = b"".join(
        text.ljust(count * _STRETCH_BYTES, b"\0")
        for text, count in zip(texts, stretches)
    )
    steps = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, _STRETCH_BYTES).T
    )
    phrases = np.column_stack(
        [parser.parse(steps) for parser in get_cached_model(_build_parsers, samples)]
    )
    return np.add.reduceat(phrases, lengths_to_offsets(stretches)[:-1], dtype=np.int64)


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the edges of each state. The paths from state 0 spell exactly the substrings of the sample."""
    edges, links, lengths, last = [{}], [-1], [0], 0
    for byte in sample:
        state, last = last, len(edges)
        edges.append({})
        links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        target = links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = links[state]
    return edges


class _PhraseParser:
    """A suffix automaton as a table in which a missing edge opens the next phrase.

    The first rows are the states just after opening a phrase with each symbol, so phrases are counted by visits
    to them. An idle state without edges follows, and then the automaton.
    """

    def __init__(self, sample: bytes) -> None:
        column_of = {
            byte: column
            for column, byte in enumerate(sorted(set(sample)), start=_UNSEEN + 1)
        }
        self.columns = np.array(
            [_PADDING, *(column_of.get(byte, _UNSEEN) for byte in range(1, 256))],
            np.int32,
        )
        width = len(column_of) + 2
        edges = _build_suffix_automaton(sample)
        idle, root = width, width + 1
        table = np.tile(np.arange(width, dtype=np.int32), (root + len(edges), 1))
        table[:, _PADDING] = idle
        for state, leaving in enumerate(edges, start=root):
            for byte, target in leaving.items():
                table[state, column_of[byte]] = root + target
        table[:width] = table[table[root]]
        table *= width
        self.table = table.ravel()
        self.idle = idle * width

    def parse(self, steps: np.ndarray) -> np.ndarray:
        """Count the phrases that open in each column of a matrix of bytes, whose columns follow one another.

        Greedy parses from different starts soon fall into step, so a short run-up mostly finds the state in which
        a column begins. Wherever the column before it ends in another state, it is parsed again from that one.
        """
        run_up, _ = self._advance(
            np.full(steps.shape[1], self.idle, np.int32), steps[-_RUN_UP_BYTES:]
        )
        starts = np.roll(run_up, 1)
        ends, phrases = self._advance(starts, steps)
        for column in np.flatnonzero(starts[1:] != ends[:-1]) + 1:
            while column < len(starts) and starts[column] != ends[column - 1]:
                starts[column] = ends[column - 1]
                ends[column], phrases[column] = self._advance_one(
                    int(starts[column]), steps[:, column]
                )
                column += 1
        return phrases

    def _advance(
        self, states: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrases = np.zeros(len(states), np.int16)
        for step in steps:
            states = self.table.take(states + self.columns.take(step))
            phrases += states < self.idle
        return states, phrases

    def _advance_one(self, state: int, stretch: np.ndarray) -> tuple[int, int]:
        table, phrases = memoryview(self.table), 0
        for column in self.columns.take(stretch).tolist():
            state = table[state + column]
            phrases += state < self.idle
        return state, phrases


def _build_parsers(samples: tuple[bytes, ...]) -> list[_PhraseParser]:
    return [_PhraseParser(sample) for sample in samples]
