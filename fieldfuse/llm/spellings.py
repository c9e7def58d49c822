"""Unicode word tokenization with hashed affix and character n-gram features."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from fieldfuse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_sums,
    mix,
    positions_within_segments,
    find_true_runs,
)

# Words are padded with a boundary marker on each side. N-grams longer than `MAX_NGRAM_LENGTH` must include a marker.
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 5

CODE_POINT_BITS = 21


class LowercaseWords:
    """Lowercased words from a batch of texts, indexed consecutively across the batch. Null texts have no words.

    A word is a maximal run of letters and combining marks containing at least one letter. Text t contains the words
    `bounds[t]:bounds[t + 1]`. Word i spans the code points `starts[i]:stops[i]` of its text. Its vocabulary index is
    `kinds[i]` and its 64-bit fingerprint is `keys[kinds[i]]`.
    """

    def __init__(self, texts: pa.Array):
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded_texts = [f" {text.decode(errors='replace')} " for text in raw_texts]
        self._folded, is_letter = _normalize_code_points(
            np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
        )
        starts, stops = find_true_runs(self._folded > 0)
        run_offsets = lengths_to_offsets(stops - starts)
        in_run = self._folded > 0
        hashes = segment_sums(
            mix(
                positions_within_segments(stops - starts) << CODE_POINT_BITS
                | self._folded[in_run]
            ),
            run_offsets,
            np.uint64,
        )
        is_word = segment_sums(is_letter[in_run], run_offsets) > 0
        self._starts = starts[is_word]
        self._stops = stops[is_word]
        self.kinds, self.keys = pd.factorize(hashes[is_word].view(np.int64))

        text_offsets = lengths_to_offsets(list(map(len, padded_texts)))
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)
        text_starts = np.repeat(text_offsets[:-1] + 1, self.counts)
        self.starts, self.stops = self._starts - text_starts, self._stops - text_starts

    def features(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hash buckets for each distinct word's n-grams, prefixes and suffixes, plus per-word offsets."""
        word_indices = np.empty(len(self.keys), np.int64)
        word_indices[self.kinds] = np.arange(len(self.kinds))
        lengths = self._stops[word_indices] - self._starts[word_indices] + 2
        positions = positions_within_segments(lengths)
        remaining = np.repeat(lengths, lengths) - positions
        padded_chars = self._folded[
            np.repeat(self._starts[word_indices] - 1, lengths) + positions
        ].astype(np.uint64)

        buckets = np.empty((len(padded_chars), MAX_AFFIX_LENGTH), np.int32)
        is_valid = np.empty(buckets.shape, bool)
        ngram_hashes = np.zeros(len(padded_chars), np.uint64)
        for n in range(1, MAX_AFFIX_LENGTH + 1):
            ngram_hashes = (
                ngram_hashes + np.roll(padded_chars, 1 - n) + 1
            ) * GOLDEN_RATIO_64
            buckets[:, n - 1] = (ngram_hashes >> 32) * n_buckets >> 32
            is_valid[:, n - 1] = (remaining >= n) & (
                (n <= MAX_NGRAM_LENGTH) | (positions == 0) | (remaining == n)
            )
        return buckets[is_valid], lengths_to_offsets(
            segment_sums(
                is_valid.ravel(), MAX_AFFIX_LENGTH * lengths_to_offsets(lengths)
            )
        )


def split_on_word_boundaries(text: str, chunk_size: int) -> Iterator[slice]:
    """Yield slices of about `chunk_size` code points without splitting words, skipping slices with no words."""
    start = 0
    while start < len(text):
        boundaries = (
            i
            for i in range(start + chunk_size, len(text))
            if unicodedata.category(text[i])[0] not in "LM"
        )
        chunk = slice(start, next(boundaries, len(text)))
        if any(map(str.isalpha, text[chunk])):
            yield chunk
        start = chunk.stop


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase letters and combining marks and map everything else to 0. Return the result and a letter mask."""
    counts = np.bincount(code_points)
    normalized = np.zeros(len(counts), np.int32)
    is_letter = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            normalized[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    return normalized[code_points], is_letter[code_points]
