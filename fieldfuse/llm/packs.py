"""Shuffle integer records that are too numerous and too small to be individual Spark rows.

Records are the columns of an int64 matrix. A pack is a single row that holds, in columnar layout, all records of one
`kind` that an input slice sends to one `task`. Each field uses the byte width that minimises its encoded size. Values
that overflow are replaced by a sentinel and appended to the field as full-width patches (patched coding; Zukowski et
al., 2006). Wide values that occur in runs are run-length encoded: only the first of each run is stored as a patch.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldfuse.llm.arrays import GOLDEN_RATIO_64, factorize_keys, run_start_mask
from fieldfuse.llm.frames import Columns, map_batches

PACK_SCHEMA = "task bigint, kind int, data binary"
SIZE_BYTES = 4

# The sentinel that replaces an overflowing value, keyed by byte width.
OVERFLOW_SENTINELS = {width: -(2 ** (8 * width - 1)) for width in (1, 2, 4, 8)}
DTYPES_BY_WIDTH = {width: np.dtype(f"i{width}") for width in OVERFLOW_SENTINELS}
WIDTH_SAMPLE_SIZE = 1024
RECORDS_PER_PACK_BATCH = 250_000

# Bit flags stored with a field's width. PATCHED: may contain sentinels. RUNS: non-sentinels repeat the previous value.
PATCHED, RUNS = 16, 32
EMPTY_INDICES = np.empty(0, np.int64)

# An encoded field: (downcast values, patch indices, patch values).
PatchedField = tuple[np.ndarray, np.ndarray, np.ndarray]

# The arguments of `packed`.
Records = tuple[int, np.ndarray, Sequence[np.ndarray]]


def packed(kind: int, tasks: np.ndarray, fields: Sequence[np.ndarray]) -> Columns:
    """Encode records into one pack per destination task, preserving their order within each pack."""
    downcast_tasks = tasks.astype(
        np.min_scalar_type(min(tasks.min(initial=-1), ~tasks.max(initial=0))),
        copy=False,
    )
    order = np.argsort(downcast_tasks, kind="stable")
    starts = np.flatnonzero(run_start_mask(downcast_tasks[order]))
    data = _encode_spans(
        [_reorder_field(field, order, starts) for field in fields],
        [*starts.tolist(), len(order)],
    )
    return {"task": tasks[order[starts]], "kind": [kind] * len(starts), "data": data}


def coalesce_and_pack(batches: Iterable[Records]) -> Iterator[Columns]:
    """Encode batches with `packed`, coalescing small batches of the same kind to avoid single-record packs."""
    buffers = defaultdict(list)
    sizes = defaultdict(int)

    def flush(kind: int) -> Columns:
        tasks, *fields = map(np.concatenate, zip(*buffers.pop(kind)))
        del sizes[kind]
        return packed(kind, tasks, fields)

    for kind, tasks, fields in batches:
        buffers[kind].append([tasks, *fields])
        sizes[kind] += len(tasks)
        if sizes[kind] >= RECORDS_PER_PACK_BATCH:
            yield flush(kind)
    yield from map(flush, list(buffers))


def encode_pack(fields: Sequence[np.ndarray]) -> bytes:
    """Encode all records as the `data` payload of a single pack."""
    encoded = [
        _build_patched_field(
            _downcast_field(field, _choose_byte_width(field)), field.take
        )
        for field in fields
    ]
    return _encode_spans(encoded, [0, len(fields[0])])[0]


def decode_packs(packs: Iterable[bytes], n_fields: int) -> np.ndarray:
    """Decode the `data` payloads of packs into a single record matrix."""
    sized_packs = [(pack, _read_record_count(pack, n_fields)) for pack in packs]
    records = np.empty((n_fields, sum(size for _, size in sized_packs)), np.int64)
    start = 0
    for pack, size in sized_packs:
        fields = zip(
            pack, records[:, start : start + size], iter_patched_fields(pack, n_fields)
        )
        for flags, field, (downcast, patch_indices, patch_values) in fields:
            if flags & RUNS:
                field[:] = patch_values.repeat(np.diff(patch_indices, append=size))
            else:
                field[:] = downcast
                if len(patch_indices):
                    field[patch_indices] = patch_values
        start += size
    return records


def iter_patched_fields(pack: bytes, n_fields: int) -> Iterator[PatchedField]:
    """Yield each field of a pack in encoded form. Fields written by `encode_pack` are never run-length encoded."""
    size = _read_record_count(pack, n_fields)
    offset = n_fields + SIZE_BYTES
    for flags in pack[:n_fields]:
        width = flags % PATCHED
        # Slicing copies the values to an aligned address, which avoids numpy's slow paths for unaligned data.
        downcast = np.frombuffer(
            pack[offset : offset + width * size], DTYPES_BY_WIDTH[width]
        )
        offset += width * size
        if flags & PATCHED:
            (patch_indices,) = (downcast == OVERFLOW_SENTINELS[width]).nonzero()
            offset += 8 * len(patch_indices)
            yield downcast, patch_indices, np.frombuffer(
                pack[offset - 8 * len(patch_indices) : offset], np.int64
            )
        else:
            yield downcast, EMPTY_INDICES, EMPTY_INDICES


def task_of(keys: np.ndarray, n_tasks: int) -> np.ndarray:
    """Hash-partition arbitrary 64-bit keys evenly across tasks, using multiply-shift to avoid a division."""
    tasks = keys.view(np.uint64) * GOLDEN_RATIO_64
    tasks >>= 32
    tasks *= n_tasks
    tasks >>= 32
    return tasks.view(np.int64)


def dealt(packs: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition packs, using `task` modulo `n_tasks` as the partition id."""
    return packs.repartitionById(n_tasks, col("task").cast("int"))


def tallies(n_tasks: int, *fields: np.ndarray) -> Records:
    """Build partial count records for `sum_packed_counts`.

    The first field is the key and the last is its count. Any other fields must be functionally dependent on the key.
    """
    return 0, task_of(fields[0], n_tasks), fields


def sum_packed_counts(
    packs: DataFrame,
    n_tasks: int,
    *names: str,
    choose: Callable[[Columns], Columns] = lambda sums: sums,
) -> DataFrame:
    """Sum packed partial counts from `tallies`, returning one row per key with the columns `names`.

    `choose` can filter each task's final sums before they are converted to rows.
    """

    def sum_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        *fields, counts = decode_packs(
            (data for batch in batches for data in batch["data"].to_pylist()),
            len(names),
        )
        unique_indices, group_ids = factorize_keys(fields[0])
        sums = np.bincount(group_ids, counts).astype(np.int64)
        yield choose(
            dict(zip(names, [*(field[unique_indices] for field in fields), sums]))
        )

    return map_batches(
        dealt(packs, n_tasks), sum_by_key, ", ".join(f"{name} bigint" for name in names)
    )


def _read_record_count(pack: bytes, n_fields: int) -> int:
    return int.from_bytes(pack[n_fields : n_fields + SIZE_BYTES])


def _reorder_field(
    field: np.ndarray, order: np.ndarray, pack_starts: np.ndarray
) -> tuple[int, PatchedField]:
    """Reorder and encode a field, returning it with its flags. It is downcast first so that fewer bytes are copied."""
    if (width := _choose_byte_width(field)) < 8:
        return _build_patched_field(
            _downcast_field(field, width).take(order),
            lambda indices: field.take(order.take(indices)),
        )
    values = field.take(order).astype(np.int64, copy=False)
    is_run_start = run_start_mask(values)
    is_run_start[pack_starts] = True
    if 2 * np.count_nonzero(is_run_start) > len(values):
        return _build_patched_field(values, values.take)
    flags, runs = _build_patched_field(
        is_run_start * np.int8(OVERFLOW_SENTINELS[1]), values.take
    )
    return flags | RUNS, runs


def _downcast_field(field: np.ndarray, width: int) -> np.ndarray:
    downcast = field.astype(DTYPES_BY_WIDTH[width])
    downcast[np.flatnonzero(downcast != field)] = OVERFLOW_SENTINELS[width]
    return downcast


def _build_patched_field(
    downcast: np.ndarray, get_values: Callable[[np.ndarray], np.ndarray]
) -> tuple[int, PatchedField]:
    patch_indices = np.flatnonzero(downcast == OVERFLOW_SENTINELS[downcast.itemsize])
    flags = downcast.itemsize | (PATCHED if len(patch_indices) else 0)
    return flags, (
        downcast,
        patch_indices,
        get_values(patch_indices).astype(np.int64, copy=False),
    )


def _encode_spans(
    fields: Sequence[tuple[int, PatchedField]], bounds: list[int]
) -> list[bytes]:
    header = bytes(flags for flags, _ in fields)
    spans = [
        [header, (stop - start).to_bytes(SIZE_BYTES)]
        for start, stop in itertools.pairwise(bounds)
    ]

    def append_slices(values: np.ndarray, offsets: list[int]) -> None:
        for parts, (start, stop) in zip(spans, itertools.pairwise(offsets)):
            parts.append(values[start:stop])

    for flags, (downcast, patch_indices, patch_values) in fields:
        append_slices(downcast, bounds)
        if flags & PATCHED:
            append_slices(patch_values, np.searchsorted(patch_indices, bounds).tolist())
    return [b"".join(parts) for parts in spans]


def _choose_byte_width(field: np.ndarray) -> int:
    sample = field[:: max(1, len(field) // WIDTH_SAMPLE_SIZE)]
    return min(
        OVERFLOW_SENTINELS,
        key=lambda width: width * len(sample)
        + 8 * np.count_nonzero(sample.astype(DTYPES_BY_WIDTH[width]) != sample),
    )
