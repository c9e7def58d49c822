"""Byte-level language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision, given the preceding bits, has a tree whose node at depth d
counts the zeros and ones following one context of d bytes. A node mixes its own Krichevsky-Trofimov (KT) estimate with
the product of its children's probabilities, weighted by the likelihood each assigns to the training bits.

The weights depend only on counts, not on the order of the text. Spark therefore counts byte n-grams, tasks weight the
subtrees rooted at depth 2, and only the 65,280 nodes above them are collected to the driver. The code length of each
distinct n-gram is then computed once, and a document's score is a sum of lookups.

An n-gram is packed into a little-endian integer, so its oldest byte is the least significant. Node ids use the same
encoding, with the decision in the bits above the context; dropping the lowest byte gives the parent's id.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright

from fieldfuse.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    flatten_bytes,
    run_start_mask,
)
from fieldfuse.llm.frames import (
    Columns,
    map_batches,
    scratch,
    repartition_if_small,
    stored,
    choose_task_count,
    select_texts,
)
from fieldfuse.llm.key_tables import count_keys, sum_weights
from fieldfuse.llm.words import LOW_BYTE_MASKS, is_space, sliding_uint64

# Pads the context before a text and marks the end of the text. It never occurs inside a word.
BOUNDARY = "\n"

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_TASK = 500_000


class TreeLevel(NamedTuple):
    """Sorted node ids at one depth, their bit counts, and their children's total log probability (None for leaves)."""

    nodes: np.ndarray
    counts: np.ndarray
    log_children: np.ndarray | None


class Mixture(NamedTuple):
    """Per-node mixture coefficients. The probabilities of 0 and 1 are `own + passed * (deeper-level probabilities)`."""

    own: np.ndarray
    passed: np.ndarray


def score_documents(docs: DataFrame, held_out: Column, depth: int = 4) -> DataFrame:
    """Train on the rows that are not `held_out` and score every row, using contexts of up to `depth` bytes.

    Returns `doc_id`, `held_out`, `n_bytes`, `bits_per_byte`, and the log10 probability `score`. A text is encoded as
    its ASCII-lowercased words, each followed by a space, and then an end-of-text byte. A null or empty text is encoded
    as that byte alone, and long texts are never truncated. Rows with null or duplicate ids are counted and scored like
    any other, and rows where `held_out` is null are used for training. With no training data, each byte costs 8 bits.
    Other columns are ignored, and empty input gives an empty result. Each task holds whole subtrees in memory, with at
    most 256 ** (depth - 1) n-grams per subtree.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between {SUBTREE_DEPTH} and {MAX_DEPTH}")
    texts = repartition_if_small(
        select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))
    )
    extract_ngrams = partial(_extract_ngrams, depth=depth)
    with scratch(docs.sparkSession) as store:
        code_lengths = store(
            _compute_code_lengths(store(count_keys(texts, extract_ngrams)), depth)
        )
        scores = sum_weights(texts, extract_ngrams, code_lengths, store).select(
            "doc_id",
            "held_out",
            col("n_keys").alias("n_bytes"),
            (col("bits") / col("n_keys")).alias("bits_per_byte"),
            (col("bits") * -math.log10(2)).alias("score"),
        )
        return stored(scores, "context-tree-scores")


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each encoded byte with its `depth` preceding bytes, and return these n-grams with per-text offsets."""
    padded_texts = pc.binary_join_element_wise(
        BOUNDARY * depth, pc.ascii_lower(texts.fill_null("")), " " + BOUNDARY, ""
    )
    data, offsets = flatten_bytes(padded_texts)
    padding_indices = (offsets[:-1, None] + np.arange(depth)).ravel()
    boundary_indices = np.concatenate([padding_indices, offsets[1:] - 1])
    space_mask = is_space(data)
    keep_mask = ~(space_mask & np.roll(space_mask, 1))
    data = np.where(space_mask, np.uint8(ord(" ")), data)
    keep_mask[boundary_indices], data[boundary_indices] = True, ord(BOUNDARY)

    lengths = segment_sums(keep_mask, offsets)
    is_ngram_start = np.ones(lengths.sum(), bool)
    is_ngram_start[
        (lengths_to_offsets(lengths)[1:, None] - 1 - np.arange(depth)).ravel()
    ] = False
    ngrams = sliding_uint64(data[keep_mask])[is_ngram_start]
    ngrams &= LOW_BYTE_MASKS[depth + 1]
    return ngrams.view(np.int64), lengths_to_offsets(lengths - depth)


def _compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return each n-gram's `key` and `n_all`, and the code length in `bits` of its last byte given its context."""
    n_tasks = choose_task_count(counts.sparkSession, counts.count(), GRAMS_PER_TASK)
    subtree_key = shiftright("key", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    partitioned_counts = counts.repartition(n_tasks, subtree_key)

    def summarize_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, _, _, level in _compute_subtree_mixtures(list(batches), depth):
            yield {
                "node": level.nodes,
                "zeros": level.counts[:, 0],
                "ones": level.counts[:, 1],
                "log": level.log_children,
            }

    summaries = map_batches(
        partitioned_counts,
        summarize_subtrees,
        "node bigint, zeros double, ones double, log double",
    )
    root_mixture = counts.sparkSession.sparkContext.broadcast(
        _compute_root_mixture(summaries)
    )

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batches, bits = list(batches), 0.0
        for node, bit, subtree_prob, _ in _compute_subtree_mixtures(batches, depth):
            bits -= np.log2(
                root_mixture.value.own[node, bit]
                + root_mixture.value.passed[node] * subtree_prob
            )
        if batches:
            ngrams = pa.concat_batches(batches)
            yield {"key": ngrams["key"], "n_all": ngrams["n_all"], "bits": bits}

    return map_batches(
        partitioned_counts, score_ngrams, "key bigint, n_all bigint, bits double"
    )


def _compute_subtree_mixtures(
    batches: list[pa.RecordBatch], depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, TreeLevel]]:
    """Yield three arrays and a summary for each of the eight binary decisions.

    The arrays hold each n-gram's node at depth 1, its bit, and that bit's probability within the subtree. The summary
    holds these subtrees' contributions to the nodes at depth 1.
    """
    if not batches:
        return
    ngrams = pa.concat_batches(batches)
    byte, context = np.divmod(ngrams["key"].to_numpy(), 256**depth)
    for bit_position in range(7, -1, -1):
        decision = (byte | 256) >> (bit_position + 1)
        bit = (byte >> bit_position) & 1
        leaves, leaf_indices = np.unique(
            decision * 256**depth + context, return_inverse=True
        )
        counts = np.bincount(
            2 * leaf_indices + bit, ngrams["n_train"].to_numpy(), 2 * len(leaves)
        ).reshape(-1, 2)
        mixture, summary = _mix_levels_upward(
            TreeLevel(leaves, counts, None), depth - SUBTREE_DEPTH + 1
        )
        yield leaves[leaf_indices] // 256 ** (depth - 1), bit, mixture.own[
            leaf_indices, bit
        ], summary


def _compute_root_mixture(summaries: DataFrame) -> Mixture:
    """Compute the mixture of depths 1 and 0, indexed by node id at depth 1."""
    totals = (
        summaries.groupBy("node").sum("zeros", "ones", "log").toArrow().sort_by("node")
    )
    nodes, zeros, ones, log_children = (column.to_numpy() for column in totals.columns)
    mixture, _ = _mix_levels_upward(
        TreeLevel(nodes, np.column_stack([zeros, ones]), log_children), SUBTREE_DEPTH
    )
    root_mixture = Mixture(
        np.zeros((256**SUBTREE_DEPTH, 2)), np.zeros(256**SUBTREE_DEPTH)
    )
    root_mixture.own[nodes], root_mixture.passed[nodes] = mixture
    return root_mixture


def _mix_levels_upward(level: TreeLevel, n_levels: int) -> tuple[Mixture, TreeLevel]:
    """Mix `n_levels` levels bottom-up, starting at `level`. Return their mixture and the level above them."""
    probs = np.zeros(level.counts.shape)
    residual_weight = np.ones(len(level.nodes))
    ancestors = np.arange(len(level.nodes))
    for _ in range(n_levels):
        total = level.counts.sum(axis=1)
        log_kt = (
            _log_gamma(level.counts + 0.5).sum(axis=1)
            - _log_gamma(total + 1)
            - math.log(math.pi)
        )
        if level.log_children is None:
            log_weighted = log_kt
            kt_weight = np.ones(len(total))
        else:
            log_sum = np.logaddexp(log_kt, level.log_children)
            log_weighted = log_sum - math.log(2)
            kt_weight = np.exp(log_kt - log_sum)
        kt_estimate = ((level.counts + 0.5) / (total + 1)[:, None])[ancestors]
        kt_weight = kt_weight[ancestors]
        probs = probs + kt_weight[:, None] * (kt_estimate - probs)
        residual_weight = residual_weight * (1 - kt_weight)

        parents = level.nodes >> 8
        is_first_child = run_start_mask(parents)
        starts = np.flatnonzero(is_first_child)
        ancestors = (np.cumsum(is_first_child) - 1)[ancestors]
        level = TreeLevel(
            parents[starts],
            np.add.reduceat(level.counts, starts),
            np.add.reduceat(log_weighted, starts),
        )
    return Mixture(probs, residual_weight), level


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.array([math.lgamma(value) for value in distinct])[
        np.searchsorted(distinct, values)
    ]
