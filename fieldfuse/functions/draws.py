"""Deterministic random numbers derived from a seed and a row key.

Spark's `rand` depends on partitioning and row order, so a task retry or a larger cluster would produce different
values. Hashing the key makes each row's values reproducible across runs and cluster sizes.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 42

# The increment of SplitMix64, and the shifts and multipliers of its finaliser.
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_ROUNDS = (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)


class RandomDraws:
    """Deterministic random values for the row identified by `key`. Different salts give independent values."""

    def __init__(self, seed: int, *key: Column | str):
        self._identity = (*key, lit(seed).cast("bigint"))

    def bits(self, salt: Column | str) -> Column:
        """Return 64 random bits as a signed integer."""
        return xxhash64(*self._identity, lit(salt))

    def uniform(
        self, salt: Column | str, low: float = 0.0, high: float = 1.0
    ) -> Column:
        """Sample uniformly between `low` and `high`. With the default bounds, the result is never exactly 0 or 1."""
        return (shiftrightunsigned(self.bits(salt), 12) + 0.5) * (
            (high - low) / 2**52
        ) + low

    def normal(self, salt: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(log(self.uniform(f"{salt}.radius")) * -2.0)
        return radius * cos(self.uniform(f"{salt}.angle", 0.0, 2 * math.pi))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash each 64-bit key to 64 random bits, for sampling inside a task."""
    bits = keys.view(np.uint64) + SPLITMIX_INCREMENT
    for shift, multiplier in SPLITMIX_ROUNDS:
        bits = (bits ^ bits >> shift) * multiplier
    return bits
