"""Tokenize text on ASCII whitespace and fingerprint the resulting words."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from fieldfuse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    segment_sums,
    flatten_bytes,
    mix,
    owners,
    positions_within_segments,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    return coalesce(
        trim(regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")), lit("")
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Words:
    """The words in a batch of texts, indexed consecutively across texts. Null texts have no words.

    Word i is `data[starts[i]:stops[i]]`. Text t spans words `bounds[t]:bounds[t + 1]` and bytes
    `byte_bounds[t]:byte_bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)
        space_mask = is_space(self.data)
        may_start = np.append(True, space_mask)
        may_stop = np.append(space_mask, True)
        may_start[self.byte_bounds] = may_stop[self.byte_bounds] = True
        self.starts = np.flatnonzero(may_start[:-1] & ~space_mask)
        self.stops = np.flatnonzero(may_stop[1:] & ~space_mask) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self._windows = {}

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of each word, computed over all its bytes in 8-byte chunks."""
        chunks = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hashes = mix(
            chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        byte_offsets = 8 * (positions_within_segments(n_tail_chunks) + 1)
        tail_chunks = (
            chunks[self.starts[word_idx] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_word_idx] += segment_sums(
            mix(mix(tail_chunks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(n_tail_chunks),
            np.uint64,
        )
        return mix(hashes)

    def windows(self, width: int) -> np.ndarray:
        """Return the `window_hashes` of all words, cached per width. Windows may cross text boundaries."""
        if width not in self._windows:
            self._windows[width] = window_hashes(self.hashes, width)
        return self._windows[width]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that lies within a single text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(self.bounds[:-1], n_windows) + positions_within_segments(
            n_windows
        )

    def as_array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = lengths_to_offsets(self.stops - self.starts)
        data = self.data[~is_space(self.data)]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` fingerprints by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix(
            hashes[:-step] * GOLDEN_RATIO_64
            + hashes[step:]
            + np.uint64(current_width + step)
        )
        current_width += step
    return hashes
