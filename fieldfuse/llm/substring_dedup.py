"""Exact substring deduplication: remove long word sequences seen earlier in the corpus, using sharded suffix automata.

Matching every document against every other document's automaton would take quadratic time, so fingerprints are used
to select candidates first. They only route text; the automata decide what to remove by comparing the actual words.

1. Winnowing (Schleimer et al., 2003) selects anchors such that identical windows have identical anchors. The text
   around duplicate anchors forms candidate passages. The rest of the corpus has no duplicates and is skipped.
2. Each passage window is matched by fingerprint to an earlier window, if any. That earlier text is a reference.
3. References are partitioned into shards of bounded size, and a suffix automaton is built per shard. The automata are
   broadcast, or joined with a shuffle if they are too large to broadcast.
4. Passages are matched against the automata containing their references. Words are duplicates where the match length
   reaches the threshold and the match occurs earlier. Maximal duplicate spans are removed from the text.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from fieldfuse.llm.arrays import (
    lengths_to_offsets,
    ranges_to_mask,
    run_start_mask,
    find_true_runs,
)
from fieldfuse.llm.frames import (
    SLICE_BYTES,
    Columns,
    Store,
    nest_rows,
    look_up,
    map_batches,
    map_texts,
    deduplicate_by_id,
    scratch,
    split_by_join_candidacy,
    slice_batches,
    repartition_if_small,
    stored,
    choose_task_count,
    select_texts,
    unnest_rows,
)
from fieldfuse.llm.postings import Postings, find_duplicate_postings
from fieldfuse.llm.suffix_automaton import (
    AUTOMATON_SCHEMA,
    SuffixAutomaton,
    build_automaton,
)
from fieldfuse.llm.words import Words, window_hashes
from fieldfuse.runtime import MIB, ship_package

# Passages are split at multiples of this many windows, which bounds their size regardless of document length.
WINDOWS_PER_SECTION = 1024

SHARD_WORDS = 50_000
STREAM_WORDS = 500_000
AUTOMATA_PER_TASK = 4
TYPICAL_WORD_BYTES = 6

# In addition to its own bytes, each word adds at most two states, three edges and a vocabulary entry to an automaton.
AUTOMATON_BYTES_PER_WORD = 80
MAX_BROADCAST_BYTES = 64 * MIB

# An excerpt is `n_words` words starting at document position `first`, within a passage whose `text` begins at `start`.
EXCERPT_COLUMNS = "doc_id", "first", "n_words", "start", "text"


def deduplicate_substrings_with_stats(
    docs: DataFrame, min_words: int = 20
) -> DataFrame:
    """Remove from `text` every window of `min_words` words that also starts earlier; add `n_words` and `n_removed`.

    Windows are ordered by `doc_id`, then by position. Duplicates are detected on the original input by exact word
    comparison, and long texts are not truncated. Each span is removed with its trailing whitespace; all other bytes
    are preserved. Null, empty and short texts are unchanged. Rows are deduplicated by id, keeping the maximum text.
    Rows with a null id are unchanged and excluded from matching. Other columns are preserved unless their names
    collide with an output column. Empty input produces empty output.
    """
    return unnest_rows(_remove_duplicate_spans(docs, min_words), "n_words", "n_removed")


def deduplicate_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Like `deduplicate_substrings_with_stats`, but add no columns and drop rows whose words were all removed."""
    return unnest_rows(
        _remove_duplicate_spans(docs, min_words).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
    )


def _remove_duplicate_spans(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    docs = deduplicate_by_id(docs)
    spans = _find_duplicate_spans(
        repartition_if_small(select_texts(docs).filter("doc_id IS NOT NULL")), min_words
    )
    ship_package(docs.sparkSession)
    remove_spans_udf = arrow_udf(
        _remove_spans_from_batch, "text string, n_words bigint, n_removed bigint"
    )
    candidates, non_candidates = split_by_join_candidacy(
        nest_rows(docs, "doc_id"), spans, "doc_id"
    )
    with_spans = candidates.join(spans, "doc_id", "left").unionByName(
        non_candidates, allowMissingColumns=True
    )
    # The generator blocks predicate pushdown, so downstream filters do not evaluate the UDF a second time.
    result = with_spans.select(
        "row", inline(array(remove_spans_udf(col("row.text").cast("string"), "spans")))
    )
    return result.withColumn(
        "row", col("row").withField("text", coalesce("text", "row.text"))
    )


def _find_duplicate_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate word `spans` for each document that has any. Spans may overlap."""
    with scratch(texts.sparkSession) as store:
        passages = store(_find_candidate_passages(texts, min_words, store))
        section_pairs = store(_find_candidate_section_pairs(passages, min_words))
        reference_ranges = (
            section_pairs.select("earlier.*")
            .groupBy("doc_id", "section")
            .agg(*_range_aggregates("first", "last"))
        )
        references = store(_extract_excerpts(reference_ranges, passages, min_words))
        n_shards = max(1, math.ceil(_sum_column(references, "n_words") / SHARD_WORDS))
        max_automata_bytes = _sum_column(
            references,
            (col("n_words") + 1) * AUTOMATON_BYTES_PER_WORD + octet_length("text"),
        )

        def hash_to_shard(doc_id_col: str, section_col: str) -> Column:
            return pmod(xxhash64(doc_id_col, section_col), lit(n_shards)).alias("shard")

        automata = store(
            _build_shard_automata(
                references.withColumn("shard", hash_to_shard("doc_id", "section")),
                n_shards,
            )
        )
        grouped_pairs = section_pairs.groupBy(
            "doc_id", "section", hash_to_shard("earlier.doc_id", "earlier.section")
        )
        excerpts = store(
            _extract_excerpts(
                grouped_pairs.agg(*_range_aggregates("first", "last")),
                passages,
                min_words,
            )
        )
        streams = _join_streams_with_automata(
            excerpts, automata, max_automata_bytes <= MAX_BROADCAST_BYTES, store
        )
        spans = map_batches(
            streams,
            partial(_match_streams, min_words=min_words),
            "doc_id bigint, start int, stop int",
        )
        return stored(
            spans.groupBy("doc_id").agg(
                collect_list(struct("start", "stop")).alias("spans")
            ),
            "repeats",
        )


def _sum_column(df: DataFrame, value: Column | str) -> int:
    return df.agg(F.sum(value)).first()[0] or 0


def _range_aggregates(first: str, last: str) -> tuple[Column, Column]:
    return F.min(first).alias("first"), F.max(last).alias("last")


def _find_candidate_passages(
    texts: DataFrame, min_words: int, store: Store
) -> DataFrame:
    """Return the `start`, `end` and `text` of each run of windows containing a duplicate anchor."""
    ngrams_per_window = max(1, min_words // 2)

    def select_anchors(batch: pa.RecordBatch) -> Postings:
        words = Words(batch["text"])
        ngram_hashes = window_hashes(words.hashes, min_words - ngrams_per_window + 1)
        starts = words.window_starts(min_words)
        # Pack each n-gram's window offset into the low bits, so one minimum gives the smallest hash and its position.
        offset_mask = np.uint64(2 ** ngrams_per_window.bit_length() - 1)
        masked_hashes = ngram_hashes & ~offset_mask
        min_hashes = masked_hashes.copy()
        for offset in range(1, ngrams_per_window):
            np.minimum(
                min_hashes[:-offset],
                masked_hashes[offset:] + np.uint64(offset),
                out=min_hashes[:-offset],
            )
        anchors = starts + (min_hashes[starts] & offset_mask).astype(np.int64)
        anchors = anchors[run_start_mask(anchors)]
        row_idx = words.owners[anchors]
        return Postings(
            ngram_hashes[anchors],
            batch["doc_id"].to_numpy()[row_idx],
            anchors - words.bounds[row_idx],
        )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        anchor_positions = batch["places"]
        row_idx = np.repeat(np.arange(len(batch)), anchor_positions.value_lengths())
        anchors = words.bounds[row_idx] + anchor_positions.flatten().to_numpy()
        first_windows = np.maximum(
            anchors - ngrams_per_window + 1, words.bounds[row_idx]
        )
        last_windows = np.minimum(anchors, words.bounds[row_idx + 1] - min_words)
        windows = np.flatnonzero(
            ranges_to_mask(first_windows, last_windows + 1, len(words))
        )
        row_idx = words.owners[windows]
        positions = windows - words.bounds[row_idx]
        run_starts = np.flatnonzero(
            run_start_mask(windows - np.arange(len(windows)))
            | (positions % WINDOWS_PER_SECTION == 0)
        )
        run_ends = np.append(run_starts[1:], len(windows)) - 1
        byte_spans = zip(
            words.starts[windows[run_starts]],
            words.stops[windows[run_ends] + min_words - 1],
        )
        return {
            "doc_id": batch["doc_id"].take(row_idx[run_starts]),
            "section": positions[run_starts] // WINDOWS_PER_SECTION,
            "start": positions[run_starts],
            "end": positions[run_ends],
            "text": [words.data[start:stop].tobytes() for start, stop in byte_spans],
        }

    n_anchors = (
        _sum_column(texts, octet_length("text"))
        / TYPICAL_WORD_BYTES
        * 2
        / (ngrams_per_window + 1)
    )
    duplicates = (
        find_duplicate_postings(texts, select_anchors, n_anchors)
        .select("doc_id", "place")
        .repartition("doc_id")
    )
    anchors_by_doc = store(
        duplicates.groupBy("doc_id").agg(
            sort_array(collect_set("place")).alias("places")
        )
    )
    candidates = split_by_join_candidacy(texts, anchors_by_doc, "doc_id")[0].join(
        anchors_by_doc, "doc_id"
    )
    return map_texts(
        candidates,
        extract_passages,
        "doc_id bigint, section bigint, start int, end int, text binary",
    )


def _find_candidate_section_pairs(passages: DataFrame, min_words: int) -> DataFrame:
    """Return each section's range of windows, `first` to `last`, with fingerprint matches in an `earlier` section."""

    def hash_windows(batch: pa.RecordBatch) -> Postings:
        words = Words(batch["text"])
        starts = words.window_starts(min_words)
        row_idx = words.owners[starts]
        positions = starts - words.bounds[row_idx] + batch["start"].to_numpy()[row_idx]
        return Postings(
            window_hashes(words.hashes, min_words)[starts],
            batch["doc_id"].to_numpy()[row_idx],
            positions,
        )

    duplicates = find_duplicate_postings(
        passages, hash_windows, _sum_column(passages, col("end") - col("start") + 1)
    )
    later_occurrences = duplicates.filter(
        "doc_id != earlier_doc_id OR place != earlier_place"
    ).withColumns(
        {
            "section": expr(f"place div {WINDOWS_PER_SECTION}"),
            "earlier_section": expr(f"earlier_place div {WINDOWS_PER_SECTION}"),
        }
    )
    earlier_range = struct(
        col("earlier_doc_id").alias("doc_id"),
        col("earlier_section").alias("section"),
        *_range_aggregates("earlier_place", "earlier_place"),
    )
    pairs = later_occurrences.groupBy(
        "doc_id", "section", "earlier_doc_id", "earlier_section"
    )
    return pairs.agg(
        *_range_aggregates("place", "place"), earlier_range.alias("earlier")
    ).drop("earlier_doc_id", "earlier_section")


def _extract_excerpts(
    window_ranges: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Clip each window range to the overlapping passages in its section and add `n_words`."""
    clipped = window_ranges.join(
        passages.hint("merge"), ["doc_id", "section"]
    ).withColumns({"first": greatest("first", "start"), "last": least("last", "end")})
    return clipped.filter("first <= last").withColumn(
        "n_words", col("last") - col("first") + min_words
    )


def _get_excerpt_words(excerpt: dict) -> list[bytes]:
    offset = excerpt["first"] - excerpt["start"]
    return excerpt["text"].split()[offset : offset + excerpt["n_words"]]


def _build_shard_automata(references: DataFrame, n_shards: int) -> DataFrame:
    """Return one row per shard with an automaton of its references in corpus order and their source positions."""

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard, shard_excerpts in zip(batch["shard"], batch["excerpts"]):
                excerpts = shard_excerpts.as_py()
                # Words are never empty, so an empty separator prevents matches from spanning two references.
                word_lists = [
                    [*_get_excerpt_words(excerpt), b""] for excerpt in excerpts
                ]
                automaton = build_automaton(list(itertools.chain(*word_lists))) | {
                    "shard": shard.as_py(),
                    "bounds": lengths_to_offsets([len(words) for words in word_lists]),
                    "doc_ids": [excerpt["doc_id"] for excerpt in excerpts],
                    "firsts": [excerpt["first"] for excerpt in excerpts],
                }
                yield {name: [value] for name, value in automaton.items()}

    partitioned = references.repartition(
        choose_task_count(references.sparkSession, n_shards, AUTOMATA_PER_TASK), "shard"
    )
    shards = partitioned.groupBy("shard").agg(
        sort_array(collect_list(struct(*EXCERPT_COLUMNS))).alias("excerpts")
    )
    schema = f"shard bigint, bounds array<bigint>, doc_ids array<bigint>, firsts array<int>, {AUTOMATON_SCHEMA}"
    return map_batches(shards, build_automata, schema)


def _join_streams_with_automata(
    excerpts: DataFrame, automata: DataFrame, can_broadcast: bool, store: Store
) -> DataFrame:
    """Join groups of about `STREAM_WORDS` excerpt words to their shard's automaton, salting hot shards to limit skew."""
    stream_counts = store(
        excerpts.groupBy("shard").agg(
            ceil(F.sum("n_words") / STREAM_WORDS).alias("n_streams")
        )
    )
    salt = pmod(F.hash("doc_id", "section"), "n_streams")
    salted = look_up(excerpts, stream_counts, "shard", "doc_id").withColumn(
        "stream", salt
    )
    n_tasks = choose_task_count(
        excerpts.sparkSession,
        _sum_column(stream_counts, "n_streams"),
        AUTOMATA_PER_TASK,
    )
    salted = salted.repartition(n_tasks, "shard", "stream")
    streams = salted.groupBy("shard", "stream").agg(
        collect_list(struct(*EXCERPT_COLUMNS)).alias("excerpts")
    )
    if can_broadcast:
        return streams.join(broadcast(automata), "shard")
    all_salts = explode(sequence(lit(0), col("n_streams") - 1))
    replicated_automata = look_up(automata, stream_counts, "shard", "shard").withColumn(
        "stream", all_salts
    )
    return streams.join(replicated_automata.hint("merge"), ["shard", "stream"])


def _match_streams(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    for batch in batches:
        for row_idx in range(len(batch)):
            automaton = SuffixAutomaton.from_row(batch, row_idx)
            offsets, doc_ids, ref_starts = (
                batch[name][row_idx].values.to_numpy()
                for name in ("bounds", "doc_ids", "firsts")
            )
            spans = {"doc_id": [], "start": [], "stop": []}
            for excerpt in batch["excerpts"][row_idx].as_py():
                lengths, ends = automaton.matching_statistics(
                    _get_excerpt_words(excerpt), min_words
                )
                ref_idx = np.searchsorted(offsets, ends, side="right") - 1
                ends_earlier = ref_starts[ref_idx] + ends - offsets[ref_idx] < excerpt[
                    "first"
                ] + np.arange(len(ends))
                is_earlier = (doc_ids[ref_idx] < excerpt["doc_id"]) | (
                    (doc_ids[ref_idx] == excerpt["doc_id"]) & ends_earlier
                )
                starts, stops = find_true_runs((lengths == min_words) & is_earlier)
                spans["doc_id"] += [excerpt["doc_id"]] * len(starts)
                spans["start"] += (excerpt["first"] + starts - min_words + 1).tolist()
                spans["stop"] += (excerpt["first"] + stops).tolist()
            yield spans


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed (null if unchanged), plus its original and removed word counts."""
    cleaned_texts = []
    word_counts = []
    removed_counts = []
    for batch in slice_batches(
        [pa.record_batch({"text": texts, "spans": spans})], "text", SLICE_BYTES
    ):
        words = Words(batch["text"])
        word_counts += words.counts.tolist()
        for row_idx, row_spans in enumerate(batch["spans"]):
            cleaned, n_removed = (
                _remove_spans_from_text(words, row_idx, row_spans.values)
                if row_spans.is_valid
                else (None, 0)
            )
            cleaned_texts.append(cleaned)
            removed_counts.append(n_removed)
    columns = (
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(word_counts),
        pa.array(removed_counts),
    )
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_spans_from_text(
    words: Words, number: int, spans: pa.StructArray
) -> tuple[bytes, int]:
    first_word, end_word = words.bounds[number : number + 2]
    first_byte, end_byte = words.byte_bounds[number : number + 2]
    is_removed = ranges_to_mask(
        spans.field("start").to_numpy(),
        spans.field("stop").to_numpy(),
        end_word - first_word,
    )
    starts, stops = find_true_runs(is_removed)
    byte_offsets = np.append(words.starts[first_word:end_word], end_byte)
    retained_ranges = zip(
        [first_byte, *byte_offsets[stops]], [*byte_offsets[starts], end_byte]
    )
    return b"".join(
        words.data[start:stop].tobytes() for start, stop in retained_ranges
    ), int(is_removed.sum())
