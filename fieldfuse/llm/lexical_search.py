"""BM25 ranking (Robertson and Zaragoza, 2009) of all documents for many query items, such as benchmark questions.

No document index is built, and no text is shuffled. The items' terms are compiled into one automaton, which is
broadcast and used to scan the corpus twice: first for document frequencies, then for scores.
Each task keeps only its top-k documents per item. If the items do not fit in one automaton, they are split into blocks.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
)

from fieldfuse.functions.numeric import integer_divide
from fieldfuse.llm.arrays import lengths_to_offsets, positions_within_segments
from fieldfuse.llm.frames import (
    SLICE_BYTES,
    Columns,
    Store,
    map_batches,
    scratch,
    slice_batches,
    repartition_if_small,
    stored,
    select_texts,
)
from fieldfuse.llm.term_automaton import TermAutomaton, TermCounts, extract_terms
from fieldfuse.operators.ranking import running_totals
from fieldfuse.runtime import MIB, collect_small_table

# Size limit for a block's terms. Only the block's last item can push it over the limit.
ITEM_BLOCK_BYTES = 2 * MIB

# Scoring batches are sized to hold at most this many (document, item term) pairs.
PAIRS_PER_BATCH = 2_000_000

# Each item's per-task candidates go through a partial top-k in this many hash buckets before the final ranking.
N_SCORE_GROUPS = 64

N_DOCUMENTS, N_TERMS = -2, -1


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for integer arithmetic, which makes scores and ties reproducible on any cluster.

    `saturation_tenths` is 10 * k1 and `length_percent` is 100 * b, in standard BM25 notation.
    """

    saturation_tenths: int = 20
    length_percent: int = 50


class ItemBlock(NamedTuple):
    """A block of query items. Item i has the automaton term ids `terms[bounds[i]:bounds[i + 1]]` (at least one)."""

    item_ids: pa.Array
    automaton: TermAutomaton
    terms: np.ndarray
    bounds: np.ndarray


class CorpusStatistics(NamedTuple):
    n_documents: int
    n_terms: int
    term_weights: np.ndarray


def rank_documents(
    docs_df: DataFrame, items_df: DataFrame, k: int = 50, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return each item's top `k` documents with a positive score: `item_id`, 1-based `rank`, `doc_id` and `score`.

    `items_df` has `item_id` and `text`. Rows with the same `item_id`, including null, form one item, whose terms are
    deduplicated. Texts are never truncated. Null and empty texts have no terms: such items match nothing, and such
    documents are not counted. Every row of `docs_df` is a separate document, including duplicates. Ties are broken by
    `doc_id`, nulls last. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = docs_df.sparkSession
    texts_df = repartition_if_small(select_texts(docs_df))
    schema = f"item_id {items_df.select('item_id').dtypes[0][1]}, doc_id bigint, score bigint"
    with scratch(spark) as store:
        hit_dfs = (
            _search_block(texts_df, block, k, bm25, schema, store)
            for block in _iter_item_blocks(items_df, store)
        )
        candidates_df = functools.reduce(
            DataFrame.union, hit_dfs, spark.createDataFrame([], schema).limit(0)
        )
        partial_top_k_df = _select_top_k(
            candidates_df.withColumn(
                "heat", pmod(F.hash("doc_id"), lit(N_SCORE_GROUPS))
            ),
            k,
            "heat",
        )
        return stored(
            _select_top_k(partial_top_k_df, k).select(
                "item_id", "rank", "doc_id", "score"
            ),
            "ranking",
        )


def _select_top_k(candidates_df: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("item_id", *partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return candidates_df.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


def _iter_item_blocks(items_df: DataFrame, store: Store) -> Iterator[ItemBlock]:
    item_terms_df = items_df.select(
        "item_id", explode(extract_terms("text")).alias("term")
    ).distinct()
    n_bytes = F.sum(octet_length("term") + 1).alias("n_bytes")
    term_lists_df = store(
        item_terms_df.groupBy("item_id").agg(
            collect_list("term").alias("terms"), n_bytes
        )
    )
    offsets_df = running_totals(
        term_lists_df,
        [],
        pmod(F.hash("item_id"), lit(N_SCORE_GROUPS)),
        ["item_id"],
        col("n_bytes"),
    )
    blocks_df = store(
        offsets_df.withColumn(
            "block", integer_divide(col("position") - col("n_bytes"), ITEM_BLOCK_BYTES)
        )
    )
    for (block_id,) in blocks_df.select("block").distinct().collect():
        block = collect_small_table(
            blocks_df.filter(col("block") == block_id),
            "a block of items",
            ITEM_BLOCK_BYTES,
        )
        term_lists = block["terms"].combine_chunks()
        terms = term_lists.flatten().dictionary_encode()
        automaton = TermAutomaton(terms.dictionary.to_pylist())
        offsets = lengths_to_offsets(term_lists.value_lengths())
        yield ItemBlock(
            block["item_id"].combine_chunks(),
            automaton,
            terms.indices.to_numpy(),
            offsets,
        )


def _search_block(
    texts_df: DataFrame, block: ItemBlock, k: int, bm25: Bm25, schema: str, store: Store
) -> DataFrame:
    """Return each partition's top `k` documents for every item in the block."""
    sc = texts_df.sparkSession.sparkContext
    block_bc = sc.broadcast(block)
    stats_bc = sc.broadcast(_compute_corpus_statistics(texts_df, block_bc))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_block = block_bc.value
        stats = stats_bc.value
        buffer = _TopKBuffer(len(local_block.item_ids), k)
        chunk_size = max(1, PAIRS_PER_BATCH // len(local_block.terms))
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                counts = local_block.automaton.count(chunk["text"])
                buffer.offer(
                    chunk["doc_id"], _compute_scores(counts, local_block, stats, bm25)
                )
        top_k = buffer.best()
        yield {
            "item_id": local_block.item_ids.take(top_k["item"]),
            "doc_id": top_k["doc_id"],
            "score": top_k["score"],
        }

    try:
        return store(map_batches(texts_df, search_partition, schema))
    finally:
        block_bc.destroy()
        stats_bc.destroy()


def _compute_corpus_statistics(
    texts_df: DataFrame, block_bc: Broadcast
) -> CorpusStatistics:
    """Compute corpus totals and IDF weights by summing per-partition counters.

    There is one document frequency counter per term, followed by the `N_DOCUMENTS` and `N_TERMS` counters.
    """
    n_counters = block_bc.value.automaton.n_terms + 2

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(n_counters, np.int64)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            matches = block_bc.value.automaton.count(batch["text"])
            counters += np.bincount(matches.terms, minlength=n_counters)
            counters[[N_DOCUMENTS, N_TERMS]] += (
                np.count_nonzero(matches.lengths),
                matches.lengths.sum(),
            )
        yield {"counter": np.flatnonzero(counters), "n": counters[counters > 0]}

    partial_counts_df = map_batches(
        texts_df.select("text"), count_terms, "counter bigint, n bigint"
    )
    sums = partial_counts_df.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_counters, np.int64)
    totals[sums["counter"].to_numpy()] = sums["n"].to_numpy()
    idf_weights = np.floor(
        1000 * np.log((2 * totals[N_DOCUMENTS] + 2) / (2 * totals[:N_DOCUMENTS] + 1))
    )
    return CorpusStatistics(
        int(totals[N_DOCUMENTS]), int(totals[N_TERMS]), idf_weights.astype(np.int64)
    )


def _compute_scores(
    matches: TermCounts, block: ItemBlock, stats: CorpusStatistics, bm25: Bm25
) -> np.ndarray:
    """Return a BM25 score matrix with one row per item and one column per scanned text."""
    # Use Python ints: in a large corpus, this product overflows 64 bits before the division.
    scaled_lengths = [
        bm25.length_percent * n * stats.n_documents // max(stats.n_terms, 1)
        for n in matches.lengths.tolist()
    ]
    norms = 100 - bm25.length_percent + np.array(scaled_lengths, np.int64)
    saturated_tf = (
        10**9
        * matches.counts
        // (1000 * matches.counts + bm25.saturation_tenths * norms[matches.texts])
    )
    term_scores = np.zeros((block.automaton.n_terms, len(norms)), np.int64)
    term_scores[matches.terms, matches.texts] = (
        stats.term_weights[matches.terms] * saturated_tf
    )
    return np.add.reduceat(term_scores[block.terms], block.bounds[:-1])


class _TopKBuffer:
    """Track the top `k` documents seen so far for each item, in O(n_items * k) memory."""

    SCHEMA = pa.schema(dict.fromkeys(("item", "doc_id", "score"), pa.int64()))
    ORDER = [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._score_to_reach = np.ones(n_items, np.int64)
        self._held = [pa.RecordBatch.from_pylist([], self.SCHEMA)]
        self._n_offered = 0

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        item_idx, doc_idx = np.nonzero(scores >= self._score_to_reach[:, None])
        self._held.append(
            pa.record_batch(
                [item_idx, doc_ids.take(doc_idx), scores[item_idx, doc_idx]],
                schema=self.SCHEMA,
            )
        )
        self._n_offered += len(item_idx)
        if self._n_offered > self._k * len(scores):
            self.best()

    def best(self) -> pa.RecordBatch:
        sorted_batch = pa.concat_batches(self._held).sort_by(self.ORDER)
        item_idx = sorted_batch["item"].to_numpy()
        ranks = positions_within_segments(np.bincount(item_idx))
        is_kth = ranks == self._k - 1
        self._score_to_reach[item_idx[is_kth]] = sorted_batch["score"].to_numpy()[
            is_kth
        ]
        self._held, self._n_offered = [sorted_batch.filter(ranks < self._k)], 0
        return self._held[0]
