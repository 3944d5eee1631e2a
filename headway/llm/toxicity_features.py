"""Dense feature extraction for the toxicity model, over a batch of texts.

Token-level features are computed once per distinct token with Arrow string kernels, then summed per text. A "word"
is a normalized token: lowercased, stripped of leading and trailing punctuation, and deobfuscated.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headway.llm.batches import lengths_to_offsets

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves you're u ur du dich dir dein deine deinen euch tu toi ton tes vous votre"
    " tú tus usted ustedes vosotros"
).split()
# Maps leetspeak digits and symbols to letters, and deletes separators inserted between letters.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".*_-#")

STEM_LENGTH = 5
STEM_MARKER = "…"
SURFACE_FEATURES = (
    "log_words",
    "lexicon_hits",
    "disguised_hit_rate",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "shouted_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_PUNCTUATION = "".join(sorted(set(string.punctuation + "«»‹›„“”‘’…–—¡¿") - set("@$")))
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATED_PATTERN = rf"\pL[013457@$!*#]+\pL|^[013457@$]\pL\pL|\pL\pL[013457@$]+$|^\pL([.*_-]\pL){{2,}}$|{_ELONGATED_PATTERN}"
_REPEATED_CHAR_RE = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicons:
    """Named term lists. A term is a word or a stem (a word's first `STEM_LENGTH` letters plus `STEM_MARKER`).

    `members[term, edition]` is a bitmask of the lexicons that contain the term. Edition 0 is fitted on all training
    texts; each other edition is fitted with one fold held out.
    """

    names: Sequence[str]
    terms: Sequence[str]
    members: np.ndarray

    def entries(self, name: str) -> list[str]:
        """Return the terms in the named lexicon."""
        return [
            term
            for term, mask in zip(self.terms, self.members[:, 0])
            if mask >> self.names.index(name) & 1
        ]

    @property
    def feature_names(self) -> list[str]:
        return [*(f"{name}_density" for name in self.names), *SURFACE_FEATURES]


class Tokens:
    """Whitespace-tokenized texts. Each token is stored as a text index and an index into the distinct tokens."""

    def __init__(self, texts: pa.StringArray) -> None:
        token_lists = pc.utf8_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        self.texts = len(texts)
        self.distinct = encoded.dictionary
        self.lengths = np.asarray(pc.utf8_length(self.distinct))
        codes = encoded.indices.to_numpy()
        is_token = self.lengths[codes] > 0
        self.codes = codes[is_token]
        self.text_of = pc.list_parent_indices(token_lists).to_numpy()[is_token]

        self.cores = pc.utf8_trim(self.distinct, _PUNCTUATION)
        lowered = pc.utf8_lower(self.cores)
        self.is_disguised = pc.match_substring_regex(lowered, _OBFUSCATED_PATTERN)
        deobfuscated = [
            deobfuscate(word) for word in lowered.filter(self.is_disguised).to_pylist()
        ]
        self.words = pc.replace_with_mask(
            lowered, self.is_disguised, pa.array(deobfuscated, lowered.type)
        )
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.words, 0, STEM_LENGTH), "", STEM_MARKER
        )
        self.stems = pc.if_else(
            pc.greater_equal(pc.utf8_length(self.words), STEM_LENGTH), stems, self.words
        )

    def terms(self) -> pa.ListArray:
        """Return the distinct terms of each text."""
        encoded = pa.concat_arrays([self.words, self.stems]).dictionary_encode()
        term_ids = encoded.indices.to_numpy().reshape(2, -1)[:, self.codes]
        num_terms = max(len(encoded.dictionary), 1)
        text_ids, distinct_term_ids = np.divmod(
            np.unique(self.text_of * num_terms + term_ids), num_terms
        )
        offsets = lengths_to_offsets(np.bincount(text_ids, minlength=self.texts))
        return pa.ListArray.from_arrays(
            offsets, encoded.dictionary.take(distinct_term_ids)
        )

    def features(self, lexicons: Lexicons, editions: np.ndarray) -> np.ndarray:
        """Return one row of `lexicons.feature_names` per text, using the lexicon edition given for that text."""
        vocab = pa.array(lexicons.terms, self.words.type)
        oov_id = len(lexicons.terms)
        members = np.vstack(
            [
                lexicons.members,
                np.zeros((1, lexicons.members.shape[1]), lexicons.members.dtype),
            ]
        )
        word_ids, stem_ids = (
            pc.index_in(arr, vocab).fill_null(oov_id).to_numpy()
            for arr in (self.words, self.stems)
        )
        hits = np.flatnonzero((np.minimum(word_ids, stem_ids) < oov_id)[self.codes])
        hit_codes = self.codes[hits]
        hit_editions = editions[self.text_of[hits]]
        bitmasks = (
            members[word_ids[hit_codes], hit_editions]
            | members[stem_ids[hit_codes], hit_editions]
        )
        hits, bitmasks = hits[bitmasks > 0], bitmasks[bitmasks > 0]

        def sum_hits_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.text_of[hits], values, self.texts)

        is_obfuscated = np.asarray(self.is_disguised)
        is_pronoun = np.asarray(
            pc.is_in(self.words, pa.array(SECOND_PERSON, self.words.type))
        )
        trimmed_lengths = np.asarray(pc.utf8_length(self.cores))
        token_counts = np.bincount(self.text_of, minlength=self.texts)
        num_words = np.maximum(token_counts, 1)
        num_chars = np.maximum(self._total(self.lengths), 1)
        return np.column_stack(
            [
                *(
                    sum_hits_per_text(bitmasks >> bit & 1) / num_words
                    for bit in range(len(lexicons.names))
                ),
                np.log1p(token_counts),
                sum_hits_per_text(np.ones(len(hits))),
                sum_hits_per_text(is_obfuscated[self.codes[hits]]) / num_words,
                self._total(is_pronoun) / num_words,
                self._proximity(hits, np.flatnonzero(is_pronoun[self.codes])),
                self._total(pc.count_substring_regex(self.distinct, r"\p{Lu}"))
                / num_chars,
                self._total(
                    np.asarray(pc.utf8_is_upper(self.cores)) & (trimmed_lengths > 1)
                )
                / num_words,
                self._total(self.lengths - trimmed_lengths) / num_chars,
                self._total(pc.count_substring(self.distinct, "!")) / num_words,
                self._total(is_obfuscated) / num_words,
            ]
        )

    def _total(self, per_distinct_token: pa.Array | np.ndarray) -> np.ndarray:
        return np.bincount(
            self.text_of, np.asarray(per_distinct_token, float)[self.codes], self.texts
        )

    def _proximity(self, hits: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
        """Return each text's inverse minimum word distance from a lexicon hit to a pronoun, or 0 if it lacks either."""
        proximity = np.zeros(self.texts)
        if len(pronouns):
            next_idx = np.searchsorted(pronouns, hits)
            for neighbors in (
                pronouns.take(next_idx - 1, mode="clip"),
                pronouns.take(next_idx, mode="clip"),
            ):
                in_same_text = self.text_of[neighbors] == self.text_of[hits]
                np.maximum.at(
                    proximity,
                    self.text_of[hits],
                    in_same_text / np.maximum(np.abs(neighbors - hits), 1),
                )
        return proximity


def deobfuscate(word: str) -> str:
    """Decode leetspeak, remove separators and collapse runs of 3+ identical characters: "f.0.0.l" becomes "fool"."""
    return _REPEATED_CHAR_RE.sub(r"\1", word.translate(LEETSPEAK_TABLE))
