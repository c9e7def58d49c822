"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per language.

Spark counts the n-grams and derives continuation counts, discounts and probabilities. For scoring, a model is stored
as a sorted array of hashes and a parallel array of weights.

An n-gram is encoded as a base-`n_symbols` integer with its last symbol as the least significant digit, so integer
division gives its context and modulo gives its shorter suffixes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    get,
    least,
    length,
    lit,
    log,
    try_divide,
    when,
)

from fieldfuse.llm.arrays import (
    SortedHashes,
    lengths_to_offsets,
    segment_sums,
    flatten_bytes,
    mix,
    count_by_key,
)
from fieldfuse.llm.frames import Columns, Store, choose_iterative_task_count, map_texts
from fieldfuse.llm.packs import PACK_SCHEMA, packed, sum_packed_counts, tallies
from fieldfuse.operators.joins import materialize_join_side
from fieldfuse.runtime import MIB

BEGIN, END = 0, 1
N_MARKERS = 2

# Limits the model size per language, regardless of corpus size.
MAX_POSSIBLE_GRAMS = 2**24

# Models are loaded and broadcast in groups of at most this many entries. A larger model gets its own group.
MAX_GROUP_ENTRIES = 2_000_000

COUNTING_SLICE_BYTES = MIB
SYMBOLS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class NgramSpace:
    """Encoding for n-grams of `order` symbols below `n_symbols`. Texts have `language` and binary `symbols` columns."""

    order: int = 3
    n_symbols: int = 256

    def __post_init__(self):
        if self.order < 1 or self.size > MAX_POSSIBLE_GRAMS:
            raise ValueError(
                f"order must be positive, and n_symbols ** order at most {MAX_POSSIBLE_GRAMS}"
            )

    @property
    def size(self) -> int:
        return self.n_symbols**self.order

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_symbols - 1)

    def grams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return `language * size + gram` for each symbol and end-of-text marker, along with the text offsets."""
        data, byte_offsets = flatten_bytes(batch["symbols"])
        offsets = byte_offsets // self.symbol_type.itemsize
        symbols = np.insert(data.view(self.symbol_type), offsets[1:], END)
        lengths = np.diff(offsets) + 1
        ngrams = symbols.astype(np.int32)
        offsets = lengths_to_offsets(lengths)
        for lag in range(1, self.order):
            symbols = np.roll(symbols, 1)
            symbols[offsets[:-1]] = BEGIN
            ngrams += symbols * np.int32(self.n_symbols**lag)
        return (
            np.repeat(batch["language"].to_numpy() * self.size, lengths) + ngrams,
            offsets,
        )

    def entry(
        self,
        language: np.ndarray | Column,
        level: int | Column,
        gram: np.ndarray | Column,
    ) -> np.ndarray | Column:
        """Return the key of a `level`-gram's probability, or of its context's backoff weight if `level` is negative."""
        return (language * (2 * self.order + 1) + self.order + level) * self.size + gram


@dataclass(frozen=True)
class HashedModel:
    space: NgramSpace
    hashes: np.ndarray
    weights: np.ndarray

    def log_perplexities(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each text's mean negative natural log probability per symbol, including the end marker."""
        ngrams, offsets = self.space.grams(batch)
        codes, unique_ngrams = pd.factorize(ngrams)
        return -segment_sums(
            self.log_probabilities(unique_ngrams)[codes], offsets, np.float64
        ) / np.diff(offsets)

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram.

        Uses the probability of the longest stored suffix, multiplied by the backoff weights of the longer contexts.
        Falls back to a uniform distribution if no suffix is stored.
        """
        base = self.space.n_symbols
        languages, ngrams = np.divmod(ngrams, self.space.size)
        totals = np.zeros(len(ngrams))
        unmatched = np.arange(len(ngrams))
        for level in range(self.space.order, 0, -1):
            suffixes = ngrams[unmatched] % base**level
            found, log_probability = self._find(
                self.space.entry(languages[unmatched], level, suffixes)
            )
            totals[unmatched] += log_probability
            unmatched = unmatched[~found]
            contexts = suffixes[~found] // base
            totals[unmatched] += self._find(
                self.space.entry(languages[unmatched], -level, contexts)
            )[1]
        totals[unmatched] -= math.log(base)
        return totals

    @cached_property
    def _sorted(self) -> SortedHashes:
        return SortedHashes(self.hashes)

    def _find(self, entry_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = self._sorted.find(mix(entry_keys))
        return indices >= 0, np.where(indices >= 0, self.weights[indices], 0)


def estimate_models(texts_df: DataFrame, space: NgramSpace, store: Store) -> DataFrame:
    """Fit a model per language on materialized `texts_df`, returning `language`, `entry` and `weight` (natural log)."""
    base = space.n_symbols
    gram = col("gram")
    level = col("level")
    counts_df = _compute_adjusted_counts(texts_df, space, store)
    discount = get("discounts", (least("n", lit(3)) - 1).cast("int"))
    # The window and the joins each use a single numeric key, which Spark sorts much faster than a composite key.
    context_window = Window.partitionBy("context_entry")
    context_total = F.sum("n").over(context_window)
    context_df = (
        counts_df.join(
            materialize_join_side(_compute_discounts(counts_df)), ["language", "level"]
        )
        .withColumn("context", expr(f"gram div {base}"))
        .withColumn(
            "context_entry", space.entry(col("language"), -level, col("context"))
        )
    )
    discounted_df = store(
        context_df.select(
            "language",
            "level",
            "gram",
            "context",
            ((col("n") - discount) / context_total).alias("share"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
            (gram == F.min(gram).over(context_window)).alias("leads_context"),
        )
    )

    def build_entries(
        df: DataFrame, signed_level: int, key_col: str, value_col: str
    ) -> DataFrame:
        entry_key = space.entry(col("language"), signed_level, col(key_col))
        return df.select(
            "language",
            entry_key.alias("entry"),
            log(value_col).cast("float").alias("weight"),
        )

    entry_dfs, lower_order_df = [], None
    for order in range(1, space.order + 1):
        suffix_key = space.entry(col("language"), order - 1, gram % base ** (order - 1))
        level_df = discounted_df.where(level == order).withColumn("suffix", suffix_key)
        probs_df = (
            level_df.withColumn("lower", lit(1 / base))
            if order == 1
            else level_df.join(lower_order_df, "suffix")
        )
        probs_df = probs_df.withColumn(
            "probability", col("share") + col("backoff") * col("lower")
        )
        entry_dfs.append(build_entries(probs_df, order, "gram", "probability"))
        entry_dfs.append(
            build_entries(level_df.where("leads_context"), -order, "context", "backoff")
        )
        lower_order_df = probs_df.select(
            space.entry(col("language"), order, gram), "probability"
        ).toDF("suffix", "lower")
    return store(reduce(DataFrame.union, entry_dfs))


def load_models(
    entries_df: DataFrame, space: NgramSpace
) -> Iterator[tuple[list[int], HashedModel]]:
    """Yield groups of languages with their in-memory models, loading one size-limited group at a time."""
    groups, n_entries = [], math.inf
    for language, count in sorted(entries_df.groupBy("language").count().collect()):
        if n_entries + count > MAX_GROUP_ENTRIES:
            groups.append([])
            n_entries = 0
        groups[-1].append(language)
        n_entries += count
    for languages in groups:
        yield languages, _load_model(
            entries_df.where(col("language").isin(languages)), space
        )


def _load_model(entries_df: DataFrame, space: NgramSpace) -> HashedModel:
    """Collect a model to the driver. To limit memory, hash per batch, sort in place and free intermediate data."""
    table = entries_df.select("entry", "weight").toArrow()
    hashes = np.empty(len(table), np.uint64)
    weights = np.empty(len(table), np.float32)
    start = 0
    for batch in table.to_batches():
        row_slice = slice(start, start + len(batch))
        hashes[row_slice], weights[row_slice], start = (
            mix(batch["entry"].to_numpy()),
            batch["weight"],
            row_slice.stop,
        )
    del table
    pa.default_memory_pool().release_unused()
    weights = weights[np.argsort(hashes)]
    hashes.sort()
    return HashedModel(space, hashes, weights)


def _compute_adjusted_counts(
    texts_df: DataFrame, space: NgramSpace, store: Store
) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding symbols) for lower orders.

    Nothing can precede `BEGIN`, so n-grams that start with it keep their raw counts.
    """
    n_symbols = texts_df.agg(F.sum(length("symbols"))).first()[0] or 0
    n_tasks = choose_iterative_task_count(
        texts_df.sparkSession, n_symbols, SYMBOLS_PER_TASK
    )

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        return packed(*tallies(n_tasks, *count_by_key(space.grams(batch)[0])))

    packed_df = map_texts(
        texts_df, count_ngrams, PACK_SCHEMA, "symbols", COUNTING_SLICE_BYTES
    )
    level_dfs = [
        store(
            sum_packed_counts(packed_df, n_tasks, "key", "n").selectExpr(
                f"key div {space.size} AS language",
                f"{space.order} AS level",
                f"key % {space.size} AS gram",
                "n",
            )
        )
    ]
    for level in range(space.order - 1, 0, -1):
        suffixes_df = level_dfs[-1].withColumns(
            {"level": lit(level), "gram": col("gram") % space.n_symbols**level}
        )
        weight = when(col("gram") < space.n_symbols ** (level - 1), col("n")).otherwise(
            1
        )
        level_dfs.append(
            store(
                suffixes_df.groupBy("language", "level", "gram").agg(
                    F.sum(weight).alias("n")
                )
            )
        )
    return reduce(DataFrame.union, level_dfs)


def _compute_discounts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("language", "level").agg(
        discounts_agg("n").alias("discounts")
    )


def discounts_agg(count_col: str) -> Column:
    """Build an aggregate of the discounts for counts 1, 2 and 3+. Invalid estimates default to 0.5, 1 and 1.5."""
    count_of_counts = {
        count: count_if(col(count_col) == count) for count in range(1, 5)
    }
    scale = try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * scale * try_divide(
            count_of_counts[count + 1], count_of_counts[count]
        )
        return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)

    return array(*map(estimate_discount, (1, 2, 3)))
