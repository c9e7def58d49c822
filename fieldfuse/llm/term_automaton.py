"""Count occurrences of a fixed set of terms in raw text with an Aho-Corasick automaton (Aho and Corasick, 1975).

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Text is first
normalized by replacing all other bytes with spaces. Each pattern is a term padded with a space on both sides, so it
cannot match inside a longer term.
"""

import operator
import string
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from fieldfuse.llm.arrays import lengths_to_offsets, segment_sums, count_by_key

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)

# Normalized text contains no newlines, so a newline pattern can serve as the delimiter between texts.
END_OF_TEXT = -1


def extract_terms(text: Column | str) -> Column:
    """Return the terms in a text, including duplicates."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


class TermCounts(NamedTuple):
    """Sparse term frequencies: term `terms[i]` occurs `counts[i]` times in text `texts[i]`.

    `texts` is sorted in ascending order. `lengths` is the total term count per text, including unmatched terms.
    """

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


class TermAutomaton:
    """Matcher for a set of distinct terms. Term ids are assigned in input order."""

    def __init__(self, terms: Iterable[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(terms):
            self._automaton.add_word(f" {term} ".encode().decode("latin-1"), term_id)
        self.n_terms = len(self._automaton)
        self._automaton.add_word("\n", END_OF_TEXT)
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> TermCounts:
        """Count term occurrences in all `texts` in a single pass. Null texts have no terms."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded_texts = [
            b" %b \n" % text.translate(NORMALIZATION_TABLE) for text in raw_texts
        ]
        joined = b"".join(padded_texts)
        in_term = np.frombuffer(joined, np.uint8) > ord(" ")
        lengths = segment_sums(
            in_term & ~np.roll(in_term, 1),
            lengths_to_offsets(list(map(len, padded_texts))),
        )

        matches = np.fromiter(
            map(operator.itemgetter(1), self._automaton.iter(joined.decode("latin-1"))),
            np.int64,
        )
        is_delimiter = matches == END_OF_TEXT
        pair_keys, counts = count_by_key(
            (np.cumsum(is_delimiter) * self.n_terms + matches)[~is_delimiter]
        )
        return TermCounts(*np.divmod(pair_keys, self.n_terms), counts, lengths)
