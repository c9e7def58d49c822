"""Tests for key selection and task counts in the word model's multi-pass processing."""

from collections import Counter

import numpy as np
import pytest

from fieldfuse.llm import lexicon, word_model
from fieldfuse.llm.arrays import KeySet, SortedHashes
from fieldfuse.llm.kneser_ney import BEGIN, END
from fieldfuse.llm.line_blocks import Block, EncodedLines, language_offsets
from fieldfuse.llm.packs import OVERFLOW_SENTINELS, encode_pack
from fieldfuse.llm.word_model import MultiPassPartitioner


def make_overpartitioned_lines(spark, n_symbols):
    """Build stub lines that report `n_symbols` and have far more partitions than cores. Their blocks are never read."""
    n_partitions = 20 * spark.sparkContext.defaultParallelism
    return EncodedLines(
        spark.range(0, n_partitions, 1, n_partitions).selectExpr(
            "X'' AS lines", "X'' AS symbols"
        ),
        None,
        n_symbols,
    )


def test_many_small_files_are_read_by_one_task_per_core(spark):
    packs_df = make_overpartitioned_lines(
        spark, 10**6 * spark.sparkContext.defaultParallelism
    ).send(lambda block: [])
    assert packs_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_tasks_per_pass_exceed_core_count_only_for_large_inputs(spark):
    n_cores = spark.sparkContext.defaultParallelism
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    sizes = (
        n_cores * word_model.WORDS_PER_TASK // 2,
        50 * n_cores * word_model.WORDS_PER_TASK,
    )
    spark.conf.set("spark.sql.shuffle.partitions", 10 * n_cores)
    try:
        assert [
            MultiPassPartitioner.over(
                make_overpartitioned_lines(spark, size), 1
            ).tasks_per_pass
            for size in sizes
        ] == [n_cores, 50 * n_cores]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.mark.parametrize("n_passes", [1, 3, 8, 20])
def test_each_pass_selects_exactly_its_assigned_keys(n_passes):
    partitioner = MultiPassPartitioner(n_passes, 1)
    all_keys = np.arange(2**16).astype(np.uint16)
    for pass_index in range(n_passes):
        for keys, indices in zip(
            (all_keys, ~all_keys),
            partitioner.places_in_pass(pass_index, all_keys, ~all_keys),
            strict=True,
        ):
            assert np.array_equal(
                indices, np.flatnonzero(partitioner.pass_of(keys) == pass_index)
            )


@pytest.mark.parametrize("n_keys", [0, 1, 50_000])
def test_key_lookup_handles_slot_collisions(n_keys):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    keys[[30, 31, -1]] = 0, 1, -1
    assert np.array_equal(
        KeySet(keys[:n_keys]).holds(keys), np.arange(len(keys)) < n_keys
    )
    hashes = keys.view(np.uint64)
    index_by_key = {key: index for index, key in enumerate(sorted(hashes[:n_keys]))}
    assert SortedHashes(np.sort(hashes[:n_keys])).find(hashes).tolist() == [
        index_by_key.get(key, -1) for key in hashes
    ]


@pytest.mark.parametrize("usual", [5, -3000, 2**20, 2**50])
def test_block_decodes_symbols_at_any_storage_width(usual):
    symbols = np.array(
        [BEGIN, *[usual] * 60, END, BEGIN, 2**60, *OVERFLOW_SENTINELS.values(), END]
    )
    block = Block(
        encode_pack(np.array([[7, 8], [60, 5], [0, 3]])), encode_pack([symbols])
    )
    positions = np.arange(len(symbols))[::-1]
    line_indices = np.repeat([0, 1], [62, 7])
    assert np.array_equal(block.symbols, symbols) and np.array_equal(
        block.low_bits, symbols.astype(np.uint16)
    )
    assert np.array_equal(block.lines_at(positions), line_indices[positions])
    assert np.array_equal(
        block.words_at(positions), (symbols + language_offsets(line_indices))[positions]
    )


@pytest.mark.parametrize("n_words", [0, 4, 300])
def test_vocabulary_pruning_keeps_top_k_per_language_with_ties(n_words):
    rng = np.random.default_rng(0)
    languages = rng.choice([1, 2, 5], n_words)
    counts = rng.integers(1, 30, n_words)
    words = list(zip(languages, counts))
    ranks = Counter(
        key
        for key, (language, count) in enumerate(words)
        for other_language, other_count in words
        if other_language == language and other_count > count
    )
    candidates = lexicon._prune_vocabulary_candidates(
        10, {"key": np.arange(n_words), "language": languages, "n": counts}
    )
    assert candidates["key"].tolist() == [
        key for key in range(n_words) if ranks[key] < 10
    ]
