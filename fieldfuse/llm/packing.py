"""Pack pieces into training sequences using non-negative least squares over length patterns (Krell et al., 2021).

Spark counts the pieces of each length. The packing plan is built from that histogram alone, so its size is bounded by
the sequence length rather than the corpus size: enumerate every way to fill a sequence exactly with up to three
pieces, fit a repeat count for each, round the counts, and pack the remainder with best-fit decreasing. Spark then
ranks the pieces within each length and looks up each rank in the plan.
"""

import bisect
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from fieldfuse.functions.draws import DEFAULT_SEED
from fieldfuse.llm.arrays import lengths_to_offsets
from fieldfuse.llm.frames import Columns, nest_rows, map_batches, stored, unnest_rows
from fieldfuse.operators.ranking import shuffled_positions

# Longer sequences are planned in multi-token cells, which keeps the pattern count below 352,000.
MAX_CELLS = 2048
FIT_STEPS = 100


class PackingRun(NamedTuple):
    """`n_sequences` consecutive sequences starting at `first_sequence`, with `each` pieces of `length` per sequence."""

    length: int
    first_sequence: int
    n_sequences: int
    each: int


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `sequence_id` and `offset` columns to pieces that have `doc_id`, `piece` and `length`.

    Sequences are numbered from 0, hold at most `capacity` tokens and are filled from offset 0 without gaps. Pieces
    of equal length are assigned in a seeded random order. Duplicate rows and rows with null ids each get their own
    slot. A length that is null or outside 1..`capacity` raises `ValueError`. Other columns pass through, unless they
    share a name with an output column. Empty input returns an empty DataFrame.
    """
    cell_size = math.ceil(capacity / MAX_CELLS)
    n_cells = capacity // cell_size
    cells = when(
        col("length").between(1, capacity),
        least(ceil(col("length") / cell_size), lit(n_cells)),
    )
    keyed = nest_rows(
        pieces, "length", cells.alias("cells"), struct("doc_id", "piece").alias("key")
    )
    keyed = stored(keyed.withColumn("row_id", monotonically_increasing_id()), "pieces")

    counts = dict(keyed.groupBy("cells").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    histogram = np.array([counts.get(length, 0) for length in range(n_cells + 1)])
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        plan_sequences(histogram)
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        runs = PackingRun(*broadcast_plan.value.T)
        run_starts = lengths_to_offsets(runs.n_sequences * runs.each)
        length_starts = lengths_to_offsets(histogram)
        for batch in batches:
            slots = (
                length_starts[batch["cells"].to_numpy()]
                + batch["position"].to_numpy()
                - 1
            )
            run_indices = np.searchsorted(run_starts, slots, side="right") - 1
            sequence_ids = (
                runs.first_sequence[run_indices]
                + (slots - run_starts[run_indices]) // runs.each[run_indices]
            )
            yield {
                "row_id": batch["row_id"],
                "length": batch["length"],
                "slot": slots,
                "sequence_id": sequence_ids,
            }

    ranked = shuffled_positions(keyed.drop("row"), ["cells"], "key", seed, "packing")
    ranked = ranked.select("row_id", col("length").cast("bigint"), "cells", "position")
    assigned = map_batches(
        ranked,
        assign_sequences,
        "row_id bigint, length bigint, slot bigint, sequence_id bigint",
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("slot"))
    ) - col("length")
    placements = assigned.select("row_id", "sequence_id", offset.alias("offset"))
    return unnest_rows(keyed.join(placements, "row_id"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def plan_sequences(histogram: np.ndarray) -> np.ndarray:
    """Return `PackingRun` rows, sorted by length, that assign exactly `histogram[n]` pieces of each length n.

    A sequence holds `len(histogram) - 1` cells.
    """
    patterns = find_exact_patterns(histogram)
    # Round the cumulative sum so that the many repeat counts below 0.5 are not all rounded to zero.
    repeats = np.diff(
        np.round(np.cumsum(fit_repeat_counts(patterns, histogram))), prepend=0
    ).astype(np.int64)
    remaining = histogram.tolist()
    runs = []
    n_sequences = 0
    for pattern, target_repeats in zip(
        patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        piece_counts = {length: pattern.count(length) for length in pattern if length}
        if n_repeats := min(
            target_repeats,
            *(remaining[length] // count for length, count in piece_counts.items()),
        ):
            for length, count in piece_counts.items():
                runs.append(PackingRun(length, n_sequences, n_repeats, count))
                remaining[length] -= n_repeats * count
            n_sequences += n_repeats
    runs.extend(_best_fit_decreasing(remaining, n_sequences))
    return np.array(sorted(runs), np.int64).reshape(-1, len(PackingRun._fields))


def find_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all descending triples of observed lengths that fill a sequence exactly. Length 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    patterns = [np.empty((0, 3), np.int64)]
    for longest in lengths[3 * lengths >= capacity]:
        free_space = capacity - longest
        middle = lengths[
            (2 * lengths >= free_space) & (lengths <= min(longest, free_space))
        ]
        middle = middle[is_present[free_space - middle]]
        patterns.append(
            np.column_stack(
                [np.full(len(middle), longest), middle, free_space - middle]
            )
        )
    return np.concatenate(patterns)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts x >= 0 that minimise the weighted sum of squares of `pieces used by x - histogram`.

    The solver is the multiplicative update of Daube-Witherspoon and Muehllehner (1986), which needs only the three
    entries of each pattern. Residuals are weighted by length, because long leftover pieces are harder to pack.
    """
    slots = np.ascontiguousarray(patterns.T)
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)
    weighted_targets = (weights * histogram)[slots].sum(axis=0)
    repeats = np.maximum(histogram, 1).astype(float)[slots].prod(axis=0) ** (1 / 3)
    for _ in range(FIT_STEPS):
        fitted_counts = sum(
            np.bincount(slot, repeats, len(histogram)) for slot in slots
        )
        repeats *= weighted_targets / (weights * fitted_counts)[slots].sum(axis=0)
    return repeats


def _best_fit_decreasing(
    histogram: list[int], n_sequences: int
) -> Iterator[PackingRun]:
    """Pack pieces into new sequences using best-fit decreasing.

    Sequences with equal free space are updated as a group, so runtime does not scale with the piece counts.
    """
    capacity = len(histogram) - 1
    bins: list[tuple[int, int, int]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit_index = bisect.bisect_left(bins, (length,))
            if best_fit_index < len(bins):
                free_space, first_sequence, count = bins.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                count = -(-remaining // (capacity // length))
                n_sequences += count
            pieces_per_sequence = min(free_space // length, remaining)
            n_used = min(count, remaining // pieces_per_sequence)
            yield PackingRun(length, first_sequence, n_used, pieces_per_sequence)
            remaining -= n_used * pieces_per_sequence
            bisect.insort(
                bins,
                (free_space - pieces_per_sequence * length, first_sequence, n_used),
            )
            if count > n_used:
                bisect.insort(
                    bins, (free_space, first_sequence + n_used, count - n_used)
                )
