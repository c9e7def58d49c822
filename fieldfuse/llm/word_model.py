"""Interpolated modified Kneser-Ney trigram models over the full vocabulary, one for each half of each language.

Words are identified by fingerprint, and no word or n-gram is pruned. The models grow with the corpus, so they are
hash-partitioned, and each task holds its shard as sorted arrays. The corpus is processed in two phases:

1. Counting: trigrams are shuffled by middle word, which co-locates everything needed to count a trigram, its context
   and its suffix. Trigrams with a hot middle word are shuffled twice instead, by their first and last two words.
2. Scoring: each trigram of a line is routed by its shortest non-hot suffix to the shard that holds its suffix
   entries. Entries for hot keys are broadcast. The scores are shuffled back to the line's block.

Each phase runs in several passes over hash ranges, so only one pass's shuffle data is on disk at a time.
A pass is cheap: it selects its trigrams by the low 16 bits of the encoded words and materializes only those.
"""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fieldfuse.llm.arrays import factorize_keys
from fieldfuse.llm.frames import (
    Columns,
    Store,
    choose_iterative_task_count,
    map_batches,
    map_texts,
    relay,
    scratch,
    slice_batches,
)
from fieldfuse.llm.line_blocks import Block, EncodedLines, language_offsets
from fieldfuse.llm.packs import (
    PACK_SCHEMA,
    Records,
    dealt,
    encode_pack,
    packed,
    task_of,
    decode_packs,
)
from fieldfuse.llm.word_counts import (
    N_ENTRY_FIELDS,
    ORDER,
    CorpusProfile,
    ModelShard,
    GlobalCounts,
    aggregate_trigram_counts,
    entries_by_first_pair,
    entries_by_last_pair,
    suffix_keys,
)
from fieldfuse.runtime import MIB, temporary_defaults

COUNTING_PASSES, SCORING_PASSES = 8, 20
LEAST_PASS_WORDS = 4_000_000
WORDS_PER_TASK = 500_000
SLICE_BYTES = 2 * MIB

# Every scoring pass opens all entry files, so coalesce up to this many count partitions into each file.
PARTS_PER_FILE = 8

# 2**16 divided by the golden ratio. Fibonacci hashing spreads the low bits of keys across passes.
GOLDEN_RATIO_16 = np.uint16(40503)

# A key is hot if it would fill this fraction of a task. A key at that threshold is sampled about this many times.
HOT_SHARE, HOT_IN_SAMPLE = 1 / 8, 32
MAX_HOT_KEYS = 250_000

# Scores are shuffled as fixed-point multiples of this unit, so their sums are order-independent.
SCORE_UNIT = 2.0**-24
MEANS_SCHEMA = (
    "line_key bigint, word_log_perplexity double, unigram_log_perplexity double"
)

# Pack kinds. ENTRIES must sort before the LOOKUPS that read them. For SCORES, `task` holds the block key.
ENTRIES, LOOKUPS, SCORES, BY_MIDDLE, BY_FIRST_PAIR, BY_LAST_PAIR, TOTALS = range(7)
ALL_TASKS = -1


@dataclass(frozen=True)
class MultiPassPartitioner:
    """Assigns keys to passes and tasks. A key's low 16 bits determine its pass; task IDs are unique across passes."""

    n_passes: int
    tasks_per_pass: int

    @classmethod
    def over(cls, lines: EncodedLines, max_passes: int) -> Self:
        n_passes = min(max_passes, math.ceil((1 + lines.n_symbols) / LEAST_PASS_WORDS))
        return cls(
            n_passes,
            choose_iterative_task_count(
                lines.blocks.sparkSession, lines.n_symbols / n_passes, WORDS_PER_TASK
            ),
        )

    @property
    def n_tasks(self) -> int:
        return self.n_passes * self.tasks_per_pass

    def pass_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint16, copy=False) * GOLDEN_RATIO_16 >> 1) // math.ceil(
            2**15 / self.n_passes
        )

    def places_in_pass(self, number: int, *low_bits: np.ndarray) -> list[np.ndarray]:
        """Return the indices where `pass_of` equals `number` in each equal-length array, using one shared scan."""
        width = 2 * math.ceil(2**15 / self.n_passes)
        first = number * width
        last = min((number + 1) * width, 2**16) - 1
        masks = [bits * GOLDEN_RATIO_16 - first <= last - first for bits in low_bits]
        places = np.flatnonzero(functools.reduce(np.logical_or, masks))
        return [places.compress(mask.take(places)) for mask in masks]

    def task_of(self, keys: np.ndarray) -> np.ndarray:
        return self.pass_of(keys).astype(np.int64) * self.tasks_per_pass + task_of(
            keys, self.tasks_per_pass
        )


def word_log_perplexities(lines: EncodedLines, store: Store) -> DataFrame:
    """Return a stored table with each line's `line_key` and two mean negative log probabilities.

    The means cover the words and the end-of-line token, scored by the model trained on the other half of the language.
    `word_log_perplexity` uses the full model, `unigram_log_perplexity` only its lowest order. Both models of a
    language distribute their discounted probability mass uniformly over its full vocabulary.
    """
    spark = lines.blocks.sparkSession
    count_partitioner = MultiPassPartitioner.over(lines, COUNTING_PASSES)
    score_partitioner = MultiPassPartitioner.over(lines, SCORING_PASSES)
    profile = spark.sparkContext.broadcast(
        _profile_corpus(lines, HOT_SHARE * lines.n_symbols / count_partitioner.n_tasks)
    )
    with scratch(spark) as store_temp, relay(spark) as checkpoint:
        # Small Parquet pages let a scoring pass skip nearly all entries that belong to other passes.
        with temporary_defaults(
            spark,
            {"parquet.page.row.count.limit": str(score_partitioner.tasks_per_pass)},
        ):
            pass_dfs = (
                _run_count_pass(
                    lines, profile, count_partitioner, score_partitioner, number
                )
                for number in range(count_partitioner.n_passes)
            )
            counts_df = functools.reduce(DataFrame.union, map(store_temp, pass_dfs))
        shared_state = spark.sparkContext.broadcast(
            _collect_shared_state(counts_df, profile.value)
        )
        sums_df = counts_df.limit(0)
        for number in range(score_partitioner.n_passes):
            scores_df = _run_score_pass(
                lines, counts_df, profile, shared_state, score_partitioner, number
            ).union(sums_df)
            sums_df = checkpoint(
                map_batches(
                    scores_df.repartition("task").sortWithinPartitions("task"),
                    _sum_scores_by_line,
                    PACK_SCHEMA,
                )
            )
        shared_state.destroy()
        profile.destroy()
        line_sums_df = lines.blocks.join(sums_df, col("block") == col("task")).select(
            "lines", "data"
        )
        return store(map_texts(line_sums_df, _compute_line_means, MEANS_SCHEMA, "data"))


def _trigrams_ending_at(block: Block, places: np.ndarray) -> list[np.ndarray]:
    middles = block.before(places)
    return [block.before(middles), middles, places]


def _profile_corpus(lines: EncodedLines, hot_threshold: float) -> CorpusProfile:
    """Detect hot keys from a sample. An estimate suffices, as it only affects where keys are counted and looked up."""

    def count_sampled_keys(block: Block) -> Iterator[Columns]:
        draws = np.random.default_rng(abs(block.key)).random(len(block.symbols))
        places = np.flatnonzero(draws * hot_threshold < HOT_IN_SAMPLE)
        keys = np.concatenate(
            suffix_keys(*map(block.words_at, _trigrams_ending_at(block, places)))
        )
        languages, (unique_idx, inverse) = np.tile(
            block.models[block.lines_at(places)] // 2, ORDER
        ), factorize_keys(keys)
        yield {
            "key": keys[unique_idx],
            "language": languages[unique_idx],
            "n": np.bincount(inverse),
        }

    counts_df = (
        lines.map(count_sampled_keys, "key bigint, language bigint, n bigint")
        .groupBy("key", "language")
        .sum("n")
    )
    hot_keys_df = (
        counts_df.filter(col("sum(n)") >= HOT_IN_SAMPLE)
        .orderBy(desc("sum(n)"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys_df.toArrow().sort_by("key")
    languages = np.arange(len(lines.codebook.value.language_keys))
    return CorpusProfile(
        language_offsets(languages),
        hot_keys["key"].to_numpy(),
        hot_keys["language"].to_numpy(),
    )


def _add_language_offsets(records: np.ndarray, profile: CorpusProfile) -> np.ndarray:
    """Convert each record's three symbols to word keys in place. The fourth field must be `2 * language + half`."""
    records[:ORDER] += profile.languages[records[ORDER] // 2]
    return records


def _assign_entry_tasks(
    keys: list[np.ndarray],
    profile: CorpusProfile,
    score_partitioner: MultiPassPartitioner,
) -> np.ndarray:
    """Assign each entry to the task of its shortest non-hot suffix, or to `ALL_TASKS` if its own key is hot."""
    partition_keys = keys[0].copy()
    pending_idx = np.arange(len(keys[0]))
    for longer_keys in keys[1:]:
        pending_idx = pending_idx[profile.is_hot(partition_keys[pending_idx])]
        partition_keys[pending_idx] = longer_keys[pending_idx]
    return np.where(
        profile.is_hot(keys[-1]), ALL_TASKS, score_partitioner.task_of(partition_keys)
    )


def _assign_lookup_tasks(
    block: Block,
    profile: CorpusProfile,
    score_partitioner: MultiPassPartitioner,
    number: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and task IDs of the trigrams in one pass.

    Each trigram is assigned to the task of its shortest non-hot suffix. If all are hot, any task can score it.
    """

    def filter_by_hot_suffixes(
        candidates: np.ndarray, n_hot: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if n_hot:
            candidates = candidates.compress(
                profile.may_be_hot(low_bits[n_hot - 1].take(candidates))
            )
        places = candidates
        suffix_starts = candidates
        keys = block.words_at(candidates)
        for _ in range(n_hot):
            hot_idx = np.flatnonzero(profile.is_hot(keys))
            places = places[hot_idx]
            suffix_starts = block.before(suffix_starts[hot_idx])
            keys = suffix_keys(block.words_at(suffix_starts), keys[hot_idx])[-1]
        return places, keys

    last_bits = block.low_bits
    middle_bits = block.preceding(last_bits)
    low_bits = suffix_keys(block.preceding(middle_bits), middle_bits, last_bits)
    for n_hot, candidates in enumerate(
        score_partitioner.places_in_pass(number, *low_bits)
    ):
        places, keys = filter_by_hot_suffixes(candidates, n_hot)
        cold_idx = np.flatnonzero(~profile.is_hot(keys))
        yield places[cold_idx], score_partitioner.task_of(keys[cold_idx])
    places, _ = filter_by_hot_suffixes(
        np.arange(number, len(last_bits), score_partitioner.n_passes), ORDER
    )
    yield places, number * score_partitioner.tasks_per_pass + task_of(
        places + block.key, score_partitioner.tasks_per_pass
    )


def _run_count_pass(
    lines: EncodedLines,
    profile: Broadcast,
    count_partitioner: MultiPassPartitioner,
    score_partitioner: MultiPassPartitioner,
    number: int,
) -> DataFrame:
    """Run one counting pass. Return `TOTALS` packs, and `ENTRIES` packs keyed by scoring task."""

    def emit_trigram_counts(block: Block) -> Iterator[Records]:
        trigram_bits = (
            block.preceding(block.low_bits),
            block.low_bits,
            block.following(block.low_bits),
        )
        key_slices = {
            BY_MIDDLE: slice(1, 2),
            BY_FIRST_PAIR: slice(0, 2),
            BY_LAST_PAIR: slice(1, 3),
        }
        middles_by_kind = count_partitioner.places_in_pass(
            number,
            *(suffix_keys(*trigram_bits[span])[-1] for span in key_slices.values()),
        )
        for (kind, key_slice), middles in zip(key_slices.items(), middles_by_kind):
            middles = middles.compress(
                profile.value.is_hot(block.words_at(middles)) != (kind == BY_MIDDLE)
            )
            symbols = [
                block.symbols_at(idx)
                for idx in (block.before(middles), middles, block.after(middles))
            ]
            models = block.models[block.lines_at(middles)]
            offsets = profile.value.languages[models >> 1]
            words = [symbol_ids + offsets for symbol_ids in symbols]
            unique_idx, inverse = factorize_keys(
                suffix_keys(*words)[-1] << 1 | models & 1
            )
            tasks = count_partitioner.task_of(
                suffix_keys(*words[key_slice])[-1][unique_idx]
            )
            yield kind, tasks, [
                *(field[unique_idx] for field in (*symbols, models)),
                np.bincount(inverse),
            ]

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packs, totals, entry_groups = defaultdict(list), GlobalCounts(profile.value), []
        for kind, data in _iter_kinds_and_data(batches):
            packs[kind].append(data)

        def pop_trigram_counts(kind: int) -> np.ndarray:
            return aggregate_trigram_counts(
                _add_language_offsets(
                    decode_packs(packs.pop(kind, ()), 5), profile.value
                )
            )

        cold_trigrams = pop_trigram_counts(BY_MIDDLE)
        for kind, entries_fn in (
            (BY_FIRST_PAIR, entries_by_first_pair),
            (BY_LAST_PAIR, entries_by_last_pair),
        ):
            entry_groups += entries_fn(
                np.hstack([cold_trigrams, pop_trigram_counts(kind)]), totals
            )
        tasks = np.concatenate(
            [
                _assign_entry_tasks(keys, profile.value, score_partitioner)
                for _, keys in entry_groups
            ]
        )
        yield packed(
            ENTRIES, tasks, np.hstack([entries for entries, _ in entry_groups])
        )
        nonzero_idx = np.flatnonzero(totals.counters)
        yield packed(
            TOTALS,
            np.full(len(nonzero_idx), ALL_TASKS),
            [nonzero_idx, totals.counters[nonzero_idx]],
        )

    counts_df = map_batches(
        dealt(lines.send(emit_trigram_counts), count_partitioner.tasks_per_pass),
        build_entries,
        PACK_SCHEMA,
    )
    return counts_df.coalesce(
        choose_iterative_task_count(
            counts_df.sparkSession, count_partitioner.tasks_per_pass, PARTS_PER_FILE
        )
    )


def _collect_shared_state(
    counts_df: DataFrame, profile: CorpusProfile
) -> tuple[np.ndarray, bytes]:
    """Collect the summed `GlobalCounts` counters and one pack of hot-key entries, at most two per key."""

    def sum_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = GlobalCounts(profile).counters
        for _, data in _iter_kinds_and_data(batches):
            np.add.at(sums, *decode_packs([data], 2))
        yield {"counter": np.flatnonzero(sums), "n": sums[sums != 0]}

    partial_totals_df, hot_entries_df = (
        counts_df.filter(f"task = {ALL_TASKS} AND kind = {kind}")
        for kind in (TOTALS, ENTRIES)
    )
    coalesced_df = partial_totals_df.coalesce(
        counts_df.sparkSession.sparkContext.defaultParallelism
    )
    totals = (
        map_batches(coalesced_df, sum_counters, "counter bigint, n bigint")
        .groupBy("counter")
        .sum("n")
        .toArrow()
    )
    counters = GlobalCounts(profile).counters
    counters[totals["counter"].to_numpy()] = totals["sum(n)"].to_numpy()
    return counters, encode_pack(
        decode_packs(hot_entries_df.toArrow()["data"].to_pylist(), N_ENTRY_FIELDS)
    )


def _run_score_pass(
    lines: EncodedLines,
    counts_df: DataFrame,
    profile: Broadcast,
    shared_state: Broadcast,
    score_partitioner: MultiPassPartitioner,
    number: int,
) -> DataFrame:
    """Run one scoring pass. Return `SCORES` packs with each trigram's line index and full-model and unigram scores."""

    def emit_lookups(block: Block) -> Iterator[Records]:
        places, tasks = map(
            np.concatenate,
            zip(*_assign_lookup_tasks(block, profile.value, score_partitioner, number)),
        )
        symbols = map(block.symbols_at, _trigrams_ending_at(block, places))
        line_idx = block.lines_at(places)
        yield LOOKUPS, tasks, [
            *symbols,
            block.models[line_idx],
            line_idx,
            np.full(len(line_idx), block.key),
        ]

    def score_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters, entries = shared_state.value[0], [shared_state.value[1]]
        get_shard = functools.cache(
            lambda: ModelShard(
                decode_packs(entries, N_ENTRY_FIELDS),
                GlobalCounts(profile.value, counters),
            )
        )
        for batch in slice_batches(batches, "data", SLICE_BYTES):
            packs = list(_iter_kinds_and_data([batch]))
            entries += [data for kind, data in packs if kind == ENTRIES]
            if (
                lookups := decode_packs(
                    (data for kind, data in packs if kind == LOOKUPS), 6
                )
            ).size:
                words, (models, line_idx, block_keys) = np.split(
                    _add_language_offsets(lookups, profile.value), [ORDER]
                )
                log_probs = get_shard().log_probabilities(
                    words, models // 2, ~models & 1
                )
                surprisals = (
                    np.rint(log_prob / -SCORE_UNIT).astype(np.int64)
                    for log_prob in log_probs
                )
                yield packed(SCORES, block_keys, [line_idx, *surprisals])

    first_task = number * score_partitioner.tasks_per_pass
    pass_entries_df = counts_df.filter(
        col("task").between(
            first_task, first_task + score_partitioner.tasks_per_pass - 1
        )
    )
    shuffled_df = dealt(
        lines.send(emit_lookups).union(
            pass_entries_df.coalesce(score_partitioner.tasks_per_pass)
        ),
        score_partitioner.tasks_per_pass,
    )
    return map_batches(
        shuffled_df.sortWithinPartitions("kind"), score_lookups, PACK_SCHEMA
    )


def _sum_scores_by_line(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Reduce `SCORES` packs to one per block, holding per-line sums in line order. Input must be sorted by block."""
    packs = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    for block, block_packs in itertools.groupby(packs, lambda pack: pack["task"]):
        line_idx, *surprisals = decode_packs((pack["data"] for pack in block_packs), 3)
        sums = np.zeros((len(surprisals), line_idx.max() + 1), np.int64)
        for total, terms in zip(sums, surprisals):
            np.add.at(total, line_idx, terms)
        yield {
            "task": [block],
            "kind": [SCORES],
            "data": [encode_pack([np.arange(sums.shape[1]), *sums])],
        }


def _compute_line_means(batch: pa.RecordBatch) -> Columns:
    line_keys, n_words, _ = decode_packs(batch["lines"].to_pylist(), 3)
    word_means, unigram_means = (
        decode_packs(batch["data"].to_pylist(), 3)[1:] * SCORE_UNIT / (n_words + 1)
    )
    return {
        "line_key": line_keys,
        "word_log_perplexity": word_means,
        "unigram_log_perplexity": unigram_means,
    }


def _iter_kinds_and_data(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    return itertools.chain.from_iterable(
        zip(batch["kind"].to_pylist(), batch["data"].to_pylist()) for batch in batches
    )
