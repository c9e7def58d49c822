"""Find positions in a corpus that share the same 64-bit fingerprint.

A posting is a fingerprint with its document id and position. Postings are numerous and smaller than the overhead of a
Spark row, so they are shuffled in packs, one per text slice and key bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldfuse.llm.arrays import to_binary_array, flatten_bytes, mix, run_start_mask
from fieldfuse.llm.frames import Columns, map_batches, map_texts, choose_task_count
from fieldfuse.runtime import MIB

POSTINGS_PER_TASK = 1_000_000
BUCKETS_PER_TASK = 8
SLICE_BYTES = 4 * MIB


class Postings(NamedTuple):
    keys: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return Postings(*(column[indices] for column in self))

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))


POSTING_DTYPES = Postings(np.uint64, np.int64, np.int32)


def find_duplicate_postings(
    texts: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], Postings],
    n_postings: float,
) -> DataFrame:
    """Return every posting with a duplicate key as `doc_id`, `place`, `earlier_doc_id` and `earlier_place`.

    Each posting except the earliest for its key is paired once with some earlier posting. A posting referenced as the
    earlier one is also paired with itself, possibly more than once. `extract_postings` must return postings ordered by
    row and position; the rows are sorted by all columns except `text`. `n_postings` is an estimate of the total.
    """
    n_tasks = choose_task_count(texts.sparkSession, n_postings, POSTINGS_PER_TASK)
    n_buckets = n_tasks * BUCKETS_PER_TASK

    def pack_postings(batch: pa.RecordBatch) -> Columns:
        postings = _rekey_local_duplicates(extract_postings(batch))
        buckets = (mix(postings.keys) % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
        bounds = np.append(bucket_starts, len(order))
        packs = (
            to_binary_array(column.astype(dtype), bounds)
            for column, dtype in zip(postings.take(order), POSTING_DTYPES)
        )
        return dict(zip(Postings._fields, packs), bucket=buckets[order[bucket_starts]])

    # Both sorts keep retries deterministic: a retried task sees the same batches and produces the same output.
    sorted_texts = texts.sortWithinPartitions(
        [name for name in texts.columns if name != "text"]
    )
    packs = map_texts(
        sorted_texts,
        pack_postings,
        "bucket int, keys binary, doc_ids binary, places binary",
        slice_bytes=SLICE_BYTES,
    )
    schema = "doc_id bigint, place int, earlier_doc_id bigint, earlier_place int"
    return map_batches(
        packs.repartition(n_tasks, "bucket").sortWithinPartitions(packs.columns),
        _match_packs,
        schema,
    )


def _rekey_local_duplicates(postings: Postings) -> Postings:
    """Give each group of duplicates in a slice its own salted key to limit skew.

    Only the first posting of each group is also emitted under the original key, to match against other slices. A hot
    key, such as one found in a third of all documents, therefore sends only one posting per slice to its bucket.
    """
    group_ids, _ = pd.factorize(postings.keys)
    first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(group_ids)))
    has_duplicates = np.bincount(group_ids) > 1
    duplicate_indices = np.flatnonzero(has_duplicates[group_ids])
    earliest = postings.take(first_indices[group_ids[duplicate_indices]])
    keys = postings.keys.copy()
    keys[duplicate_indices] = mix(
        earliest.keys + mix(mix(earliest.doc_ids) + earliest.places.astype(np.uint64))
    )
    return Postings.joined(
        [postings._replace(keys=keys), postings.take(first_indices[has_duplicates])]
    )


def _match_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Match postings whenever the buffer fills, keeping the earliest per key so memory scales with distinct keys."""
    buffer, limit = [], 2 * POSTINGS_PER_TASK
    for batch in batches:
        buffer.append(
            Postings(
                *(
                    flatten_bytes(batch[name])[0].view(dtype)
                    for name, dtype in POSTING_DTYPES._asdict().items()
                )
            )
        )
        if sum(len(part.keys) for part in buffer) > limit:
            matches, earliest = _match_postings(Postings.joined(buffer))
            yield matches
            buffer, limit = [earliest], max(limit, 2 * len(earliest.keys))
    if buffer:
        yield _match_postings(Postings.joined(buffer))[0]


def _match_postings(postings: Postings) -> tuple[Columns, Postings]:
    postings = postings.take(np.argsort(postings.keys))
    group_starts = np.flatnonzero(run_start_mask(postings.keys))
    group_sizes = np.diff(group_starts, append=len(postings.keys))
    first_doc_ids = np.minimum.reduceat(postings.doc_ids, group_starts)
    in_first_doc = postings.doc_ids == np.repeat(first_doc_ids, group_sizes)
    first_positions = np.minimum.reduceat(
        np.where(in_first_doc, postings.places, np.iinfo(POSTING_DTYPES.places).max),
        group_starts,
    )
    has_duplicates = group_sizes > 1
    is_duplicate = np.repeat(has_duplicates, group_sizes)
    matches = {
        "doc_id": postings.doc_ids[is_duplicate],
        "place": postings.places[is_duplicate],
        "earlier_doc_id": np.repeat(
            first_doc_ids[has_duplicates], group_sizes[has_duplicates]
        ),
        "earlier_place": np.repeat(
            first_positions[has_duplicates], group_sizes[has_duplicates]
        ),
    }
    return matches, Postings(
        postings.keys[group_starts], first_doc_ids, first_positions
    )
