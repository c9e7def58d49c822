"""Per-text statistics shared by the quality rules and the quality classifier."""

import itertools

import numpy as np

from fieldfuse.llm.arrays import segment_sums, mix, representative_indices
from fieldfuse.llm.words import Words, is_space

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

ALL_BYTES = np.arange(256)
STARTS_WORD_CHARACTER = ~is_space(ALL_BYTES) & (ALL_BYTES & 0xC0 != 0x80)


def byte_histograms(words: Words) -> np.ndarray:
    """Return a 256-bin histogram of byte values for each text."""
    spans = itertools.pairwise(words.byte_bounds)
    return np.array(
        [np.bincount(words.data[start:stop], minlength=256) for start, stop in spans]
    )


def text_statistics(words: Words, histograms: np.ndarray) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name.

    - `n_words`, `word_chars`: number of words and of code points in those words.
    - `n_symbols`: number of characters that are in `SYMBOLS`.
    - `n_lines`, `n_dup_lines`: number of non-blank lines and of those that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by an eight-word window that occurs more than once.
    """
    spans = itertools.pairwise(words.byte_bounds)
    n_lines, n_distinct_lines = np.array(
        [_count_lines(words.data[start:stop].tobytes()) for start, stop in spans]
    ).T
    return {
        "n_words": words.counts,
        "word_chars": histograms[:, STARTS_WORD_CHARACTER].sum(axis=1),
        "n_symbols": histograms[:, list(SYMBOLS)].sum(axis=1),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_repeated_words(words, REPEAT_WINDOW),
    }


def count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    """Count the words in each text covered by a window of `window_size` words that repeats within that text."""
    starts = words.window_starts(window_size)
    n_texts = len(words.counts)
    salts = np.repeat(
        mix(np.arange(n_texts)), np.maximum(words.counts - window_size + 1, 0)
    )
    representatives = representative_indices(
        words.windows(window_size).take(starts) + salts
    )
    is_repeated = representatives != np.arange(len(representatives))
    is_repeated[representatives.compress(is_repeated)] = True
    repeated_starts = starts.compress(is_repeated)
    # Count each window only up to the start of the next, so overlapping words are not counted twice.
    covered_counts = np.minimum(
        np.diff(repeated_starts, append=len(words)), window_size
    )
    return segment_sums(covered_counts, np.searchsorted(repeated_starts, words.bounds))


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))
