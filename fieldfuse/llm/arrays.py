"""Small NumPy kernels for ragged arrays, stored as variable-length segments of one flat array."""

import numpy as np
import pandas as pd
import pyarrow as pa

# The SplitMix64 finaliser multipliers and golden-ratio increment.
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Chunk size at which 64-bit values and their temporaries stay in the per-core CPU cache between operations.
CACHED_VALUES = 2**15


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64 with the bijective SplitMix64 mixer."""
    flat = values.view(np.uint64).reshape(-1)
    mixed = np.empty(values.size, np.uint64)
    for start in range(0, len(flat), CACHED_VALUES):
        chunk = np.add(
            flat[start : start + CACHED_VALUES],
            GOLDEN_RATIO_64,
            out=mixed[start : start + CACHED_VALUES],
        )
        for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
            chunk ^= chunk >> shift
            chunk *= multiplier
        chunk ^= chunk >> 31
    return mixed.reshape(values.shape)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit keys as int64, along with their counts."""
    sorted_keys = np.sort(keys.view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    return sorted_keys[run_starts], np.diff(run_starts, append=len(sorted_keys))


def representative_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each 64-bit key. Equal keys get the same index.

    All indices are scattered into a hash table at once, which is faster than probing per key once the table outgrows
    the CPU cache. Probing is only needed for keys that were overwritten in a collision.
    """
    n_bits = max(1, 2 * len(keys)).bit_length()
    slots = keys.view(np.uint64) * GOLDEN_RATIO_64
    slots >>= 64 - n_bits
    table = np.empty(2**n_bits, np.min_scalar_type(len(keys)))
    table[slots.view(np.int64)] = np.arange(len(keys), dtype=table.dtype)
    indices = table.take(slots.view(np.int64)).astype(np.int64)
    collisions = np.flatnonzero(keys.take(indices) != keys)
    codes, distinct_keys = pd.factorize(keys.take(collisions))
    representatives = np.empty(len(distinct_keys), np.int64)
    representatives[codes] = collisions
    indices[collisions] = representatives.take(codes)
    return indices


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index for each distinct key, and a dense integer code for each input key."""
    indices = representative_indices(keys)
    codes = np.empty(len(keys), np.int64)
    representatives = np.flatnonzero(indices == np.arange(len(keys)))
    codes[representatives] = np.arange(len(representatives))
    return representatives, codes.take(indices)


class SortedHashes:
    """Sorted, distinct, uniformly distributed uint64 hashes, with a bucket index on their leading bits."""

    def __init__(self, hashes: np.ndarray):
        n_bits = (2 * len(hashes) + 1).bit_length()
        self._hashes, self._shift = hashes, 64 - n_bits
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=2**n_bits
        ).astype(np.int32)
        self._starts = np.cumsum(bucket_sizes, dtype=np.int32) - bucket_sizes

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's index, or -1. Most are at or next to their bucket start; the rest use binary search."""
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        indices = self._starts.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        indices += self._hashes.take(indices, mode="clip") < hashes
        unresolved = np.flatnonzero(self._hashes.take(indices, mode="clip") < hashes)
        indices[unresolved] = np.searchsorted(self._hashes, hashes[unresolved])
        return np.where(self._hashes.take(indices, mode="clip") == hashes, indices, -1)


class KeySet:
    """A hash set of int64 keys with a low load factor. Colliding keys go into a sorted overflow array."""

    def __init__(self, keys: np.ndarray):
        n_bits = max(14, (4 * len(keys)).bit_length())
        self._shift = 64 - n_bits
        self._table = np.zeros(2**n_bits, np.int64)
        self._crowded = np.zeros(2**n_bits, bool)
        # To avoid false matches, an empty slot must hold a key that hashes elsewhere. Zero hashes to slot 0.
        self._table[0] = 1
        self._table[self._slots(keys)] = keys
        self._displaced = np.sort(keys[self._table[self._slots(keys)] != keys])
        self._crowded[self._slots(self._displaced)] = True

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self._table.take(slots) == keys
        collisions = np.flatnonzero(self._crowded.take(slots))
        probe_keys = keys[collisions]
        found[collisions] |= (
            self._displaced.take(
                np.searchsorted(self._displaced, probe_keys), mode="clip"
            )
            == probe_keys
        )
        return found

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one segment."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
