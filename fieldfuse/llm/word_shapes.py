"""Word shape features: four capitalization classes, four final-character classes and four length buckets."""

import string

import numpy as np

from fieldfuse.llm.words import Words

LOWER, CAPITALISED, UPPER, NO_LETTER = range(4)
PLAIN, FULL_STOP, PAUSE, SYMBOL = range(4)
LENGTH_LIMITS = (3, 6, 10)
N_SHAPES = 4**3

FIRST_BYTE_CLASSES = np.full(256, NO_LETTER, np.uint8)
FIRST_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = FIRST_BYTE_CLASSES[
    0x80:
] = LOWER
FIRST_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = CAPITALISED

LAST_BYTE_CLASSES = np.full(256, SYMBOL, np.uint8)
LAST_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = (
    LAST_BYTE_CLASSES[0x80:]
) = PLAIN
LAST_BYTE_CLASSES[list(b".?")] = FULL_STOP
LAST_BYTE_CLASSES[list(b",;:")] = PAUSE


def fingerprints_with_shapes(words: Words) -> np.ndarray:
    """Return each word's fingerprint with the six lowest bits replaced by its shape."""
    lengths = words.stops - words.starts
    case_classes = FIRST_BYTE_CLASSES[words.data[words.starts]]
    upper_candidates = np.flatnonzero((case_classes == CAPITALISED) & (lengths > 1))
    case_classes[
        upper_candidates[
            FIRST_BYTE_CLASSES[words.data[words.starts[upper_candidates] + 1]]
            == CAPITALISED
        ]
    ] = UPPER
    shapes = 16 * case_classes + 4 * LAST_BYTE_CLASSES[words.data[words.stops - 1]]
    for limit in LENGTH_LIMITS:
        shapes += lengths > limit
    return words.hashes.view(np.int64) & -N_SHAPES | shapes


def extract_shapes(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints & N_SHAPES - 1
