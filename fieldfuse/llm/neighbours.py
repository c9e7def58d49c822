"""Approximate nearest neighbour search by inner product, using shifted space-filling curves (Liao et al., 2001).

Every vector has a key on each of several Hilbert curves, and each curve is split into ranges with equal vector counts.
A query is compared with a window of ranges around its key on every curve; the top matches from all windows are merged
and ranked by exact inner product. A task loads one segment (`stretch`) of many ranges at a time, so a query is shuffled
once per segment rather than once per range. Hot segments, such as those hit by many duplicate queries, are split
across several tasks.

The required window width depends on the data: a few ranges if vectors lie near a low-dimensional manifold, much of the
curve if they are uniformly distributed. It is therefore calibrated against brute-force search on a sample of queries.
"""

import itertools
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from fieldfuse.functions.draws import DEFAULT_SEED
from fieldfuse.llm.arrays import (
    to_list_array,
    positions_within_segments,
    run_start_mask,
)
from fieldfuse.llm.frames import (
    Columns,
    Store,
    look_up,
    map_batches,
    sample_rows,
    scratch,
    repartition_if_small,
    stored,
    choose_task_count,
)
from fieldfuse.llm.hilbert import HilbertCurves
from fieldfuse.runtime import create_local_df

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

MIN_RANGES, MAX_RANGES = 64, 65_536
SAMPLES_PER_RANGE = 16
CELL_ROWS = 4096
STRETCH_VALUES = 4_000_000
VALUES_PER_TASK = 20_000_000
SCORES_PER_STEP = 1_000_000
MAX_PENDING_MATCHES = 1_000_000


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Curves are fitted on `n_fitting_rows` vectors, and windows on `n_trial_queries` queries."""

    k: int = 20
    recall: float = 0.96
    n_curves: int = 8
    n_fitting_rows: int = 4096
    n_trial_queries: int = 256
    seed: int = DEFAULT_SEED


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Self:
        values = pa.table(batch)["embedding"].combine_chunks().flatten().to_numpy()
        return cls(
            batch["vec_id"].to_numpy(),
            values.reshape(len(batch), -1).astype(np.float64),
        )

    def take(self, indexer: np.ndarray | slice) -> Self:
        return Vectors(self.ids[indexer], self.values[indexer])


class Matches(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def ranks(self) -> np.ndarray:
        """Return 1-based ranks within each consecutive run of the same `query_id`."""
        return (
            positions_within_segments(
                np.diff(
                    np.flatnonzero(run_start_mask(self.query_id)),
                    append=len(self.query_id),
                )
            )
            + 1
        )


@dataclass(frozen=True)
class CurveIndex:
    """Hilbert curves and their (key, id) range boundaries. Including the id lets duplicate vectors span many ranges.

    Each range is split into `n_parts` cells of bounded size; `n_parts` exceeds 1 only once the range count is capped.
    """

    curves: HilbertCurves
    cuts: np.ndarray
    n_parts: int

    @property
    def n_ranges(self) -> int:
        return self.cuts.shape[1] + 1

    def vector_ranges(self, vectors: Vectors) -> np.ndarray:
        """Return the range index of each vector, with one row per curve."""
        return self._ranges(
            _to_curve_positions(self.curves.vector_keys(vectors.values), vectors.ids)
        )

    def query_ranges(self, queries: Vectors) -> np.ndarray:
        """Return the range index of each query, with one row per curve.

        A query sorts before vectors with the same key, placing it next to the smallest ids, which win ties.
        """
        return self._ranges(
            _to_curve_positions(
                self.curves.query_keys(queries.values), np.iinfo(np.int64).min
            )
        )

    def _ranges(self, positions: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(bounds, curve_positions, side="right")
                for bounds, curve_positions in zip(self.cuts, positions)
            ]
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the approximate top `k` vectors for each query.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the exact inner product.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties go to the smaller id.
    If there are fewer than `k` candidates, all are returned. Rows are dropped if the id or vector is null, or if the
    vector is all zeros, contains a null or non-finite value, or does not have the most common dimension. Rows that
    share an id are deduplicated, keeping the highest score. Other columns are ignored. If either input is empty, so
    is the result.
    """
    spark = vectors.sparkSession
    with scratch(spark) as store:
        vectors = store(_filter_valid_vectors(vectors))
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        dim_stats = vectors.groupBy(size("embedding").alias("size")).agg(
            count("*").alias("n"), sqrt(F.max(squared_norm))
        )
        dim, n_vectors, max_norm = dim_stats.orderBy(desc("n"), "size").first() or (
            0,
            0,
            0.0,
        )
        vectors = vectors.where(size("embedding") == dim)
        queries = store(_filter_valid_vectors(queries).where(size("embedding") == dim))
        if not (n_queries := queries.count()):
            return create_local_df(spark, [], RESULT_SCHEMA)

        index = _build_index(vectors, n_vectors, max_norm, settings)
        window_radius = _estimate_window_radius(vectors, queries, index, settings)
        log.info(
            "windows reach %d of %d ranges to each side", window_radius, index.n_ranges
        )
        vectors = store(_with_ranges(vectors, index, are_queries=False))
        queries = store(_with_ranges(queries, index, are_queries=True))

        n_cells = settings.n_curves * index.n_ranges * index.n_parts
        n_segments = min(
            choose_task_count(
                spark, n_vectors * settings.n_curves * dim, STRETCH_VALUES
            ),
            n_cells,
        )
        segment_vectors, segment_queries = _assign_curve_segments(
            vectors, queries, index, window_radius, n_cells // n_segments
        )
        # With as many queries per group as vectors per segment, replicating the vectors at most doubles the shuffle.
        partitioned = _partition_query_groups(
            segment_vectors,
            segment_queries,
            math.ceil(n_vectors * settings.n_curves / n_segments),
            store,
        )
        candidates = _search_windows(partitioned, settings.k)
        n_merge_tasks = choose_task_count(
            spark, n_queries * settings.k, MAX_PENDING_MATCHES
        )
        return stored(
            _merge_windows(
                candidates.repartition(n_merge_tasks, "query_id"), settings.k
            ),
            "neighbours",
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_float32 = df.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = df.select(col("vec_id").cast("bigint"), embedding)
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return repartition_if_small(df).where(col("vec_id").isNotNull() & is_valid)


def _to_curve_positions(keys: np.ndarray, ids: np.ndarray | int) -> np.ndarray:
    positions = np.empty(keys.shape, [("key", np.int64), ("id", np.int64)])
    positions["key"], positions["id"] = keys, ids
    return positions


def _to_row_lists(by_curve: np.ndarray) -> pa.ListArray:
    return to_list_array(
        by_curve.T.ravel(), np.arange(0, by_curve.size + 1, len(by_curve))
    )


def _build_index(
    vectors: DataFrame, n_vectors: int, max_norm: float, settings: SearchSettings
) -> CurveIndex:
    """Fit the curves and split them at quantiles of sampled keys.

    Every range contains more than `k` vectors, provided the input has that many.
    """
    fit_sample = Vectors.of(
        sample_rows(vectors, settings.n_fitting_rows, "vec_id", settings.seed).toArrow()
    )
    curves = HilbertCurves.fit(
        fit_sample.values, max_norm, settings.n_curves, settings.seed
    )

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "vec_id": batch["vec_id"],
                "keys": _to_row_lists(curves.vector_keys(Vectors.of(batch).values)),
            }

    samples_per_range = max(SAMPLES_PER_RANGE, settings.k + 1)
    target_ranges = min(
        max(MIN_RANGES, n_vectors // CELL_ROWS),
        MAX_RANGES * SAMPLES_PER_RANGE // samples_per_range,
    )
    quantile_sample = sample_rows(
        vectors,
        max(target_ranges * samples_per_range, settings.n_fitting_rows),
        "vec_id",
        settings.seed,
    )
    key_table = map_batches(
        quantile_sample, compute_keys, "vec_id bigint, keys array<bigint>"
    ).toArrow()
    keys = (
        key_table["keys"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(key_table), -1)
        .T
    )
    n_ranges = max(1, min(target_ranges, len(key_table) // samples_per_range))
    bounds = np.sort(_to_curve_positions(keys, key_table["vec_id"].to_numpy()))[
        :, np.arange(1, n_ranges) * len(key_table) // n_ranges
    ]
    return CurveIndex(curves, bounds, max(1, n_vectors // (n_ranges * CELL_ROWS)))


def _estimate_window_radius(
    vectors: DataFrame, queries: DataFrame, index: CurveIndex, settings: SearchSettings
) -> int:
    """Estimate the window radius, in ranges, needed to reach the target recall on a sample of queries.

    A true neighbour counts as found if it falls within the window on at least one curve.
    """
    trial_queries = Vectors.of(
        sample_rows(
            queries, settings.n_trial_queries, "vec_id", settings.seed
        ).toArrow()
    )
    trial_bc = vectors.sparkSession.sparkContext.broadcast(
        (index, trial_queries, index.query_ranges(trial_queries))
    )

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, trial_queries, trial_ranges = trial_bc.value
        for block in map(Vectors.of, batches):
            ranges = index.vector_ranges(block)
            for query_idx, vector_idx, scores in _find_top_k_pairs(
                trial_queries, block, settings.k
            ):
                range_distances = np.abs(
                    trial_ranges[:, query_idx] - ranges[:, vector_idx]
                ).min(axis=0)
                yield {
                    "trial": query_idx,
                    "vec_id": block.ids[vector_idx],
                    "score": scores,
                    "apart": range_distances,
                }

    exact_matches = map_batches(
        vectors,
        brute_force_search,
        "trial bigint, vec_id bigint, score double, apart bigint",
    )
    rank = row_number().over(
        Window.partitionBy("trial").orderBy(desc("score"), "vec_id")
    )
    range_distances = (
        exact_matches.withColumn("rank", rank)
        .where(col("rank") <= settings.k)
        .toArrow()["apart"]
        .to_numpy()
    )
    trial_bc.destroy()
    return (
        int(np.quantile(range_distances, settings.recall, method="higher"))
        if len(range_distances)
        else 0
    )


def _with_ranges(df: DataFrame, index: CurveIndex, are_queries: bool) -> DataFrame:
    index_bc = df.sparkSession.sparkContext.broadcast(index)

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_ranges = (
            index_bc.value.query_ranges if are_queries else index_bc.value.vector_ranges
        )
        for batch in batches:
            ranges = _to_row_lists(get_ranges(Vectors.of(batch)))
            yield {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "ranges": ranges,
            }

    embedding_type = df.schema["embedding"].dataType.simpleString()
    return map_batches(
        df,
        assign_ranges,
        f"vec_id bigint, embedding {embedding_type}, ranges array<bigint>",
    )


def _assign_curve_segments(
    vectors: DataFrame,
    queries: DataFrame,
    index: CurveIndex,
    window_radius: int,
    cells_per_segment: int,
) -> tuple[DataFrame, DataFrame]:
    """Add `first` and `last` cell ids to vectors and queries, and explode to one row per overlapping segment.

    Cells are numbered sequentially along the curves. On each curve, a vector belongs to one cell and a query spans
    every cell in its window. The segment id is in the `stretch` column.
    """

    def first_cell(range_id: Column) -> Column:
        return (col("curve").cast("bigint") * index.n_ranges + range_id) * index.n_parts

    def explode_segments(df: DataFrame, first: Column, last: Column) -> DataFrame:
        by_curve = df.select(
            "vec_id", "embedding", posexplode("ranges").alias("curve", "range")
        )
        segment = explode(
            sequence(floor(first / cells_per_segment), floor(last / cells_per_segment))
        )
        cell_bounds = first.alias("first"), last.alias("last")
        return by_curve.select(
            "vec_id", "embedding", *cell_bounds, segment.alias("stretch")
        )

    range_col = col("range")
    vector_cell = first_cell(range_col) + pmod(xxhash64("vec_id"), lit(index.n_parts))
    low = greatest(range_col - window_radius, lit(0))
    high = least(range_col + window_radius + 1, lit(index.n_ranges))
    return explode_segments(vectors, vector_cell, vector_cell), explode_segments(
        queries, first_cell(low), first_cell(high) - 1
    )


def _partition_query_groups(
    vectors: DataFrame, queries: DataFrame, group_size: int, store: Store
) -> DataFrame:
    """Salt each segment's queries into groups of about `group_size` to mitigate skew.

    The segment's vectors are replicated to every group (`team`), and the result is repartitioned to one task per group.
    """
    group_counts = store(
        queries.groupBy("stretch").agg(ceil(count("*") / group_size).alias("n_teams"))
    )

    def assign_groups(df: DataFrame, team: Column, is_query: bool) -> DataFrame:
        salted = look_up(df, group_counts, "stretch", "vec_id").withColumn("team", team)
        return salted.drop("n_teams").withColumn("is_query", lit(is_query))

    all_salts = explode(sequence(lit(0), col("n_teams") - 1))
    query_salt = pmod(xxhash64("vec_id"), "n_teams")
    combined = assign_groups(vectors, all_salts, is_query=False).union(
        assign_groups(queries, query_salt, is_query=True)
    )
    return combined.repartitionByRange(
        group_counts.agg(F.sum("n_teams")).first()[0], "stretch", "team"
    )


def _search_windows(partitioned: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` per task, loading one segment's vectors at a time and streaming a group's queries."""

    def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Matches]:
        for _, group in _group_batches(batches, "stretch", "team"):
            yield from _search_curve_segment(group, k)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_k = _merge_top_k(search_groups(batches), k)
        offsets = np.append(
            np.flatnonzero(run_start_mask(top_k.query_id)), len(top_k.query_id)
        )
        list_columns = {
            "vec_id": to_list_array(top_k.vec_id, offsets),
            "score": to_list_array(top_k.score, offsets),
        }
        yield {"query_id": top_k.query_id[offsets[:-1]], **list_columns}

    schema = "query_id bigint, vec_id array<bigint>, score array<double>"
    return map_batches(
        partitioned.sortWithinPartitions(
            "stretch", "team", "is_query", "first", "last"
        ),
        search_partition,
        schema,
    )


def _search_curve_segment(team: Iterable[pa.RecordBatch], k: int) -> Iterator[Matches]:
    """Yield the matches for one query group within a segment.

    The input must contain the segment's vectors sorted by cell, followed by the queries sorted by window.
    """
    cells, candidates = np.empty(0), None
    for (is_query,), batches in _group_batches(team, "is_query"):
        if not is_query:
            cells, candidates = _prune_candidates(pa.Table.from_batches(batches), k)
            continue
        for (first, last), query_batches in _group_batches(batches, "first", "last"):
            start, stop = np.searchsorted(cells, [first, last + 1])
            if start == stop:
                continue
            window = candidates.take(slice(start, stop))
            for queries in map(Vectors.of, query_batches):
                for query_idx, vector_idx, scores in _find_top_k_pairs(
                    queries, window, k
                ):
                    yield Matches(
                        queries.ids[query_idx], window.ids[vector_idx], scores
                    )


def _prune_candidates(table: pa.Table, k: int) -> tuple[np.ndarray, Vectors]:
    """Return the cells and vectors of the rows that could appear in a query's top `k`.

    Duplicate vectors tie, so only their `k` smallest ids per cell qualify, plus one in case the query is among them.
    """
    cells = table["first"].to_numpy()
    vectors = Vectors.of(table)
    vector_codes, _ = pd.factorize(
        np.array([values.tobytes() for values in vectors.values], object)
    )
    is_candidate = (
        pd.Series(vectors.ids).groupby([cells, vector_codes]).rank("dense").to_numpy()
        <= k + 1
    )
    return cells[is_candidate], vectors.take(is_candidate)


def _group_batches(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `key_cols`, like `itertools.groupby`, yielding each group's rows as batch slices."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_run_start = np.any(
                [
                    run_start_mask(batch[name].to_numpy(zero_copy_only=False))
                    for name in key_cols
                ],
                axis=0,
            )
            for start, stop in itertools.pairwise(
                [*np.flatnonzero(is_run_start), len(batch)]
            ):
                yield batch.slice(start, stop - start)

    return itertools.groupby(
        iter_runs(), lambda run: tuple(run[name][0].as_py() for name in key_cols)
    )


def _merge_windows(candidates: DataFrame, k: int) -> DataFrame:
    def flatten_matches(batch: pa.RecordBatch) -> Matches:
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["vec_id"].value_lengths()
        )
        return Matches(
            query_ids,
            batch["vec_id"].flatten().to_numpy(),
            batch["score"].flatten().to_numpy(),
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_k = _merge_top_k(map(flatten_matches, batches), k)
        yield top_k._asdict() | {"rank": top_k.ranks()}

    return map_batches(candidates, merge_partition, RESULT_SCHEMA)


def _find_top_k_pairs(
    queries: Vectors, block: Vectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, vector indices, scores) for each query's top `k` vectors in `block`, including ties.

    Candidates come from a matrix product, whose rounding error depends on a vector's position in the matrix. Each
    pair is therefore rescored individually, so identical vectors get identical scores regardless of position.
    """
    chunk_size = max(1, SCORES_PER_STEP // len(block.ids))
    max_norm = np.linalg.norm(block.values, axis=1).max()
    n_top = min(k + len(block.ids) - len(np.unique(block.ids)), len(block.ids))
    for start in range(0, len(queries.ids), chunk_size):
        ids = queries.ids[start : start + chunk_size]
        values = queries.values[start : start + chunk_size]
        is_not_self = ids[:, None] != block.ids
        approx_scores = np.where(is_not_self, values @ block.values.T, -np.inf)
        thresholds = np.partition(approx_scores, -n_top, axis=1)[
            :, -n_top
        ] - 1e-12 * max_norm * np.linalg.norm(values, axis=1)
        pairs = np.argwhere(is_not_self & (approx_scores >= thresholds[:, None]))
        for pair_chunk in np.array_split(
            pairs, 1 + len(pairs) * values.shape[1] // SCORES_PER_STEP
        ):
            query_idx, vector_idx = pair_chunk.T
            yield start + query_idx, vector_idx, (
                values[query_idx] * block.values[vector_idx]
            ).sum(axis=1)


def _merge_top_k(parts: Iterable[Matches], k: int) -> Matches:
    """Merge partial results into each query's top `k` distinct vectors in rank order, pruning incrementally."""

    def take(matches: Matches, indexer: np.ndarray) -> Matches:
        return Matches(*(column[indexer] for column in matches))

    def select_top_k(buffer: list[Matches]) -> Matches:
        matches = Matches(*map(np.concatenate, zip(*buffer)))
        matches = take(matches, np.lexsort((matches.vec_id, matches.query_id)))
        run_starts = np.flatnonzero(
            run_start_mask(matches.query_id) | run_start_mask(matches.vec_id)
        )
        matches = take(matches, run_starts)._replace(
            score=np.maximum.reduceat(matches.score, run_starts)
        )
        matches = take(matches, np.lexsort((-matches.score, matches.query_id)))
        return take(matches, matches.ranks() <= k)

    buffer, n_pending = [
        Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ], 0
    for part in parts:
        buffer.append(part)
        n_pending += len(part.score)
        if n_pending > MAX_PENDING_MATCHES:
            buffer, n_pending = [select_top_k(buffer)], 0
    return select_top_k(buffer)
